"""Each query with DuckDB SQL is compared with that SQL, row for row."""

import pytest

from fleetline.plans import queries as Q
from fleetline.plans.oracle import ORACLE_SQL
from tests.conftest import duck_views, norm_rows

QUERY_FUNCTIONS = {
    "parse_city_specs": Q.parse_city_specs_query,
}


def _query(name):
    return QUERY_FUNCTIONS.get(name) or getattr(Q, name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = _query(name)(spark, data_dir)
    con = duck_views(data_dir)
    cur = con.execute(ORACLE_SQL[name])
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == expected_cols
    got = df.collect()
    assert norm_rows(got) == norm_rows(expected)
