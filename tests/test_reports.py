"""Reports without fixed SQL: checked against brute force, exact counts or laws."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.plans import approx, learned
from fleetline.plans import queries as Q
from fleetline.plans.network import way_components


def _tokens(text):
    if text is None:
        return []
    out = []
    for t in text.split(","):
        t = t.strip()
        if t.isdigit() and t.isascii():
            out.append(int(t))
    return out


def test_way_components_match_union_find(spark, sf001):
    trips = Q.trips(spark, sf001)
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for (ways,) in trips.select(S.WAYS_ID).collect():
        seq = _tokens(ways)
        for w in seq:
            parent.setdefault(w, w)
        for a, b in zip(seq, seq[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for w in parent:
        members[find(w)].append(w)
    want = {w: (min(ms), len(ms)) for ms in members.values() for w in ms}
    got = {r.way: (r.component, r.size) for r in way_components(trips).collect()}
    assert got == want


def test_way_components_small_graph(spark):
    rows = [("a", "1, 2,3"), ("b", "3,4"), ("c", "9"), ("d", "7,x,8"), ("e", None), ("f", "[]"), ("g", "8, 7")]
    trips = spark.createDataFrame(rows, f"{S.TRIP_ID} string, {S.WAYS_ID} string")
    got = {r.way: (r.component, r.size) for r in way_components(trips).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 9: (9, 1), 7: (7, 2), 8: (7, 2)}


def test_approx_counts_within_bounds(spark, sf001):
    r = Q.readings(spark, sf001)
    exact = Q.vehicle_count(spark, sf001).first()["vehicles"]
    est = approx.approx_vehicle_count(r).first()["vehicles_estimate"]
    assert abs(est - exact) <= 0.02 * exact
    per_city = {row[S.CITY]: row for row in approx.approx_vehicles_per_city(r).collect()}
    for row in Q.vehicles_per_city(spark, sf001).collect():
        e = per_city[row[S.CITY]]
        assert e["rows"] == row["rows"]
        bound = 1 if row["vehicles"] < 20 else 0.05 * row["vehicles"]
        assert abs(e["vehicles_estimate"] - row["vehicles"]) <= bound


def test_approx_percentiles_rank_error(spark, sf001):
    r = Q.readings(spark, sf001)
    got = approx.approx_temperature_percentiles(r).first()
    from fleetline.functions.numbers import lenient_int, present

    t = F.col(S.TEMPERATURE)
    values = sorted(x[0] for x in r.filter(present(t)).select(lenient_int(t)).collect() if x[0] is not None)
    n = len(values)
    assert got["count"] == n
    for q, v in ((0.5, got["p50"]), (0.9, got["p90"]), (0.99, got["p99"])):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n


def test_approx_top_cities(spark, sf001):
    r = Q.readings(spark, sf001)
    got = approx.approx_top_cities(r, 10).collect()
    counts = Counter(x[0] for x in r.select(S.CITY).collect() if x[0] is not None)
    kth = sorted(counts.values(), reverse=True)[9]
    n = r.count()
    assert len(got) == 10
    for row in got:
        assert abs(row["count_estimate"] - counts[row["city"]]) <= 0.001 * n
        assert counts[row["city"]] >= kth - 0.002 * n


def test_city_inference_learns_cities(spark, sf001):
    r = Q.readings(spark, sf001)
    acc = learned.city_inference_accuracy(r).first()
    assert acc["accuracy"] >= 0.9
    out = learned.infer_missing_city(r)
    keys = {x[0] for x in r.select(F.lower(F.trim(S.CITY))).distinct().collect()}
    preds = out.select("predicted_city").distinct().collect()
    assert all(p[0] is not None for p in preds)
    assert out.filter(F.trim(F.col(S.CITY)) != "").count() == 0


@pytest.mark.parametrize("shards", [1, 10])
def test_shard_laws(spark, sf001, shards):
    r = Q.readings(spark, sf001)
    per_vehicle = Q.R.vehicle_shards(r, shards)
    assert per_vehicle.agg(F.sum("rows")).first()[0] == r.count()
    assert per_vehicle.select("shard").distinct().count() <= shards
    bal = Q.R.shard_balance(r, shards).collect()
    assert sum(b["vehicles"] for b in bal) == Q.vehicle_count(spark, sf001).first()[0]
    busiest = per_vehicle.agg(F.max("rows")).first()[0]
    assert max(b["rows"] for b in bal) >= busiest


def test_location_clusters_partition_dense_cells(spark, sf001):
    r = Q.readings(spark, sf001)
    got = learned.location_clusters(r, cell_degrees=0.01, min_rows=5, density=2.0).collect()
    assert got
    assert all(c["rows"] >= 5 and c["vehicles"] >= 1 for c in got)
    assert all(c["min_lat"] <= c["center_lat"] <= c["max_lat"] for c in got)


def test_temperature_anomalies_flag_implausible(spark):
    base = {c: None for c in S.FEED_COLUMNS}
    # Invented readings of one vehicle: steady 20 degrees and two outliers.
    temps = ["20", "21", "19", "20.5", "22", "20", "21", "19", "20", "150", "-60", "20"]
    rows = [tuple(dict(base, **{S.VEHICLE: "v", S.TEMPERATURE: t, S.FUEL: "ELECTRIC"})[c]
                  for c in S.FEED_COLUMNS) for t in temps]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in S.FEED_COLUMNS))
    got = {r["temperature"]: r["reason"] for r in learned.battery_temperature_anomalies(df).collect()}
    assert got == {150: "physical", -60: "physical"}
