"""Near misses of targets, against a comparison of all names with all targets."""

import random
from collections import Counter

import pytest

from fleetline import schema as S
from fleetline.plans import queries as Q
from fleetline.plans.near_misses import names_within, target_near_misses


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_all_pairs_of_short_names(spark, most):
    rng = random.Random(most)
    made = lambda n: sorted({"".join(rng.choices("abé𝄞", k=rng.randint(0, 7))) for _ in range(n)})
    names, targets = made(150), made(60)
    found = names_within(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(t,) for t in targets], "target string"), most
    )
    want = {(n, t, d) for n in names for t in targets if (d := edits(n, t)) <= most}
    rows = [(r.name, r.target, r.edits) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_delivered_readings(spark, request, which):
    folder = request.getfixturevalue(which)
    blank = "".join(map(chr, [*range(9, 14), *range(28, 33), 0x1680, *range(0x2000, 0x2007), *range(0x2008, 0x200B), 0x2028, 0x2029, 0x205F, 0x3000]))
    key = lambda v: None if v is None else v.strip(blank).lower()
    places = Counter((key(r[0]), key(r[1])) for r in Q.readings(spark, folder).select(S.CITY, S.STATE).collect())
    want = set()
    for r in Q.target_lists(spark, folder).collect():
        if r.list_name not in (Q.EXTRACT_FIRST, Q.EXTRACT_SECOND):
            continue
        city, state = (key(part) for part in r.spec.split(";")[:2])
        for (c, s), rows in places.items():
            if c and abs(len(c) - len(city)) < 3 and not (c.endswith(city) and s is not None and s.endswith(state)):
                if (d := edits(city, c)) <= 2:
                    want.add((r.list_name, r.ord, c, s, d, rows))
    rows = [tuple(r) for r in Q.target_near_misses(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want and want


def test_misspelled_city_and_wrong_state(spark):
    readings = spark.createDataFrame(
        [("Brookfeld", "Ohio"), (" brookfield", "OHIO"), ("Brookfield", "Iowa"), ("Brookfield", None), ("", "Ohio"), (None, "Ohio")],
        f"{S.CITY} string, {S.STATE} string",
    )
    lists = spark.createDataFrame([("a", 1, "Brookfield; Ohio")] * 2, "list_name string, ord int, spec string")
    found = {tuple(r) for r in target_near_misses(readings, lists, ["a"]).collect()}
    assert found == {
        ("a", 1, "brookfeld", "ohio", 1, 1), ("a", 1, "brookfield", "iowa", 0, 1), ("a", 1, "brookfield", None, 0, 1),
    }
    assert target_near_misses(readings.limit(0), lists, ["a"]).count() == 0
