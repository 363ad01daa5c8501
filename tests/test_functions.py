"""Edge cases of the column expressions."""

import math

from pyspark.sql import functions as F

from fleetline.functions.numbers import epoch_time, java_double, lenient_int
from fleetline.functions.text import city_state_match, ends_with_ci, java_strip


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_int_keeps_whole_part(spark):
    got = _one(spark, ["23.9", "-5.9", ".5", "-.5", "+7", " 12 ", "007", "-2147483648"], lenient_int)
    assert got == [23, -5, 0, 0, 7, 12, 7, -2147483648]


def test_lenient_int_rejects_junk(spark):
    got = _one(spark, ["1e2", "abc", "1 .5", "", None, "2147483648", "23.9 C", "+", ".", "1..2"], lenient_int)
    assert got == [None] * 10


def test_java_double_accepts_java_forms(spark):
    got = _one(spark, [" 1.5 ", "1e2", "1.5d", "-1.2234E2", "NaN", "Infinity", "-Infinity", "999"], java_double)
    assert got[:4] == [1.5, 100.0, 1.5, -122.34]
    assert math.isnan(got[4]) and got[5] == math.inf and got[6] == -math.inf and got[7] == 999.0


def test_java_double_rejects(spark):
    got = _one(spark, [None, "", "n/a", "1,5", "null", "inf", "nan", "45,1"], java_double)
    assert got == [None] * 8


def test_java_strip_keeps_no_break_space(spark):
    got = _one(spark, ["\tWICHITA ", " Bramford ", " Linden ", None, "  "], java_strip)
    assert got == ["WICHITA", "Bramford", " Linden ", None, ""]


def test_suffix_rules(spark):
    rows = [
        ("\tWICHITA ", "kansas", "Wichita", "Kansas", True),
        ("Wichita", "Arkansas", "Wichita", "Kansas", True),
        ("SAN JOSÉ", "California", "San José", "California", True),
        ("San Jose", "California", "San José", "California", False),
        (None, "California", "San José", "California", False),
        ("South Calder Bay", "California", "Calder Bay", "California", True),
        ("Bramford", None, "Bramford", None, True),
        ("Bramford", "Oregon", "Bramford", None, False),
        ("Bramford", "Oregon", "", "", True),
    ]
    df = spark.createDataFrame(rows, "city string, state string, c string, s string, want boolean")
    got = df.select(city_state_match("city", "state", F.col("c"), F.col("s")).alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_ends_with_ci_null_rules(spark):
    df = spark.createDataFrame([(None, None), ("a", None), (None, "a"), ("ba", "A")], "v string, s string")
    assert [r[0] for r in df.select(ends_with_ci("v", "s")).collect()] == [True, False, False, True]


def test_epoch_time_range(spark):
    got = _one(spark, ["1772632511853", " 1772632511853 ", "1772632511", "0", "", "abc", "4102444800000"], epoch_time)
    assert got[0] is not None and got[1] == got[0]
    assert got[2:] == [None] * 5


def test_coordinate_status_classes(spark):
    from fleetline import schema as S
    from fleetline.plans.reports import coordinate_status

    rows = [
        (" 45.5 ", "-122.5", "valid"), ("1e1", "-1.2234E2", "valid"),
        (None, "1", "missing"), ("  ", "1", "missing"), ("", "1", "missing"),
        ("n/a", "1", "unparsable"), ("45,1", "1", "unparsable"), ("null", "1", "unparsable"),
        ("NaN", "1", "out_of_range"), ("91", "1", "out_of_range"), ("45", "-180.5", "out_of_range"),
        ("Infinity", "1", "out_of_range"),
    ]
    df = spark.createDataFrame(rows, f"{S.LAT} string, {S.LON} string, want string")
    got = [(r.status, r.want) for r in coordinate_status(df).collect()]
    assert all(a == b for a, b in got), got
