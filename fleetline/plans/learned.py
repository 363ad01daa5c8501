"""Jobs that learn from the fleet's own readings: city inference, hot spots and
battery temperature anomalies.  All are grid or group aggregations on Spark;
no model leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.numbers import java_double, lenient_int, present
from fleetline.functions.text import fold_key, java_strip
from fleetline.operators.graph import connected_components
from fleetline.operators.profile import distinct_with_null
from fleetline.session import materialize, sized_broadcast


def usable_points(df: DataFrame) -> DataFrame:
    """Adds ``_lat``/``_lon`` and keeps rows with finite in-range coordinates."""
    lat, lon = java_double(S.LAT), java_double(S.LON)
    finite = ~F.isnan(lat) & ~F.isnan(lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return df.withColumn("_lat", lat).withColumn("_lon", lon).filter(
        lat.isNotNull() & lon.isNotNull() & finite
    )


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _join_small(df: DataFrame, side: DataFrame, on, how: str = "left") -> DataFrame:
    return df.join(sized_broadcast(side), on, how)


# --- city inference -----------------------------------------------------------------

# Grid sizes in degrees, finest first: a row takes the majority city of the
# finest cell around it that holds labelled readings.
CITY_GRID_LEVELS = (0.01, 0.05, 0.25, 1.0, 5.0)


def city_cells(training: DataFrame, levels=CITY_GRID_LEVELS) -> DataFrame:
    """Labelled rows counted by city_key and their cells on all levels, in one pass over them."""
    cells = [
        _cell(F.col(c), size).alias(f"_{axis}{i}")
        for i, size in enumerate(levels) for axis, c in (("y", "_lat"), ("x", "_lon"))
    ]
    return materialize(training.groupBy(*cells, "_key").agg(F.count(F.lit(1)).alias("_n")))


def city_grid_model(cells: DataFrame, levels=CITY_GRID_LEVELS) -> list[DataFrame]:
    """Per level: (cell, majority city_key) from ``city_cells``."""
    models = []
    for i in range(len(levels)):
        counts = cells.groupBy(f"_y{i}", f"_x{i}", "_key").agg(F.sum("_n").alias("_n"))
        # Majority per cell; ties go to the smaller key.
        best = counts.groupBy(f"_y{i}", f"_x{i}").agg(
            F.max_by("_key", F.struct(F.col("_n"), F.lit(0) - F.hash("_key"), F.col("_key"))).alias(f"_c{i}")
        )
        # One row per occupied cell; checkpointed because the size check and
        # the join both read it.
        models.append(materialize(best))
    return models


def predict_city(points: DataFrame, models: list[DataFrame], levels=CITY_GRID_LEVELS,
                 fallback: Column | None = None) -> DataFrame:
    """Adds ``predicted_city`` from the finest level whose cell has a label."""
    out = points
    for i, size in enumerate(levels):
        out = out.withColumn(f"_y{i}", _cell(F.col("_lat"), size)).withColumn(
            f"_x{i}", _cell(F.col("_lon"), size)
        )
        out = _join_small(out, models[i], [f"_y{i}", f"_x{i}"])
    pred = F.coalesce(*[F.col(f"_c{i}") for i in range(len(levels))], *( [fallback] if fallback is not None else []))
    drop = [f"_{p}{i}" for i in range(len(levels)) for p in ("y", "x", "c")]
    return out.withColumn("predicted_city", pred).drop(*drop)


def infer_missing_city(readings: DataFrame) -> DataFrame:
    """Readings with usable coordinates but no city, plus a suggested city key.

    City keys (stripped, lower-cased names) are learned as the majority label
    of grid cells at several resolutions; the most common key overall is the
    last resort.
    """
    pts = usable_points(readings).withColumn("_key", fold_key(S.CITY))
    cells = city_cells(pts.filter(F.col("_key").isNotNull() & (F.col("_key") != "")))
    models = city_grid_model(cells)
    overall = cells.groupBy("_key").agg(F.sum("_n").alias("_n")).orderBy(F.col("_n").desc(), "_key").limit(1).select("_key")
    fallback = overall.scalar()
    unlabelled = pts.filter(F.col("_key").isNull() | (F.col("_key") == ""))
    return predict_city(unlabelled, models, fallback=fallback).select(*readings.columns, "predicted_city")


def city_inference_accuracy(readings: DataFrame) -> DataFrame:
    """Share of labelled rows for which the rule returns their own city key."""
    pts = usable_points(readings).withColumn("_key", fold_key(S.CITY))
    training = materialize(
        pts.filter(F.col("_key").isNotNull() & (F.col("_key") != "")).select("_lat", "_lon", "_key")
    )
    pred = predict_city(training, city_grid_model(city_cells(training)))
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_city") == F.col("_key")).cast("double")).alias("accuracy"),
    )


# --- hot spots ---------------------------------------------------------------------

def location_clusters(
    readings: DataFrame, cell_degrees: float = 0.002, min_rows: int = 5, density: float = 8.0,
) -> DataFrame:
    """Hot spots: connected groups of dense grid cells.

    Valid locations are counted per grid cell (about 200 m); a cell is dense
    when it holds at least ``min_rows`` readings and ``density`` times the
    mean of occupied cells, and dense cells touching each other
    (eight neighbours) form one cluster.  One row per cluster: cluster id (its
    smallest cell id), cells, rows, vehicles, centre and bounding box.
    """
    # Exact (0, 0) is the feed's placeholder for an unknown position.
    pts = usable_points(readings).filter(~((F.col("_lat") == 0) & (F.col("_lon") == 0)))
    pts = pts.withColumn("_cy", _cell(F.col("_lat"), cell_degrees)).withColumn(
        "_cx", _cell(F.col("_lon"), cell_degrees)
    )
    # Cell id packs (y, x) into one long; |y| < 45000 and |x| < 90000 cells.
    cell_id = (F.col("_cy") + F.lit(100_000)) * F.lit(1_000_000) + (F.col("_cx") + F.lit(200_000))
    pts = pts.withColumn("_cell", cell_id)
    # The only pass over the readings: what each vehicle adds to a cell.
    visits = materialize(pts.groupBy("_cell", "_cy", "_cx", S.VEHICLE).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_lat").alias("_lats"), F.sum("_lon").alias("_lons"),
        F.min("_lat").alias("min_lat"), F.max("_lat").alias("max_lat"),
        F.min("_lon").alias("min_lon"), F.max("_lon").alias("max_lon"),
    ))
    # One row per occupied cell: far fewer rows than readings; checkpointed
    # because the threshold, the neighbour links and the nodes all read it.
    occupied = materialize(visits.groupBy("_cell", "_cy", "_cx").agg(F.sum("_n").alias("_n")))
    mean_rows = occupied.agg(F.avg("_n")).scalar()
    dense = occupied.filter(
        (F.col("_n") >= min_rows) & (F.col("_n") >= F.lit(density) * mean_rows)
    )
    neighbours = dense.select(
        "_cell", F.explode(F.array(
            F.struct(F.col("_cy").alias("y"), (F.col("_cx") + 1).alias("x")),
            F.struct((F.col("_cy") + 1).alias("y"), (F.col("_cx") - 1).alias("x")),
            F.struct((F.col("_cy") + 1).alias("y"), F.col("_cx").alias("x")),
            F.struct((F.col("_cy") + 1).alias("y"), (F.col("_cx") + 1).alias("x")),
        )).alias("_nb")
    )
    other = dense.select(F.col("_cell").alias("dst"), F.col("_cy").alias("_ny"), F.col("_cx").alias("_nx"))
    edges = neighbours.join(
        other, (F.col("_nb.y") == F.col("_ny")) & (F.col("_nb.x") == F.col("_nx"))
    ).select(F.col("_cell").alias("src"), "dst")
    comps = connected_components(edges, dense.select(F.col("_cell").alias("node")))
    # Dense cells are few next to the readings: broadcast after a size check.
    member = visits.join(sized_broadcast(comps.withColumnRenamed("node", "_cell")), "_cell")
    return member.groupBy(F.col("component").alias("cluster")).agg(
        F.count_distinct("_cell").cast("long").alias("cells"),
        F.sum("_n").alias("rows"),
        distinct_with_null(S.VEHICLE).alias("vehicles"),
        (F.sum("_lats") / F.sum("_n")).alias("center_lat"),
        (F.sum("_lons") / F.sum("_n")).alias("center_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
    )


# --- battery temperature anomalies ------------------------------------------------------

def battery_temperature_anomalies(readings: DataFrame, k: float = 6.0, min_spread: int = 3) -> DataFrame:
    """Temperature readings implausible for their vehicle and fuel type.

    The whole-number temperature of each reading is compared with what the
    fleet learned as normal:

    * ``physical``: outside -40..90 degrees C, impossible for a traction battery;
    * ``fleet``: outside the 0.1-99.9 percentile range of the vehicle's fuel type;
    * ``vehicle``: further than ``k`` robust deviations (median absolute
      deviation, at least ``min_spread`` degrees) from the vehicle's median.

    Readings are first counted per vehicle, fuel type and temperature.  All references
    and reasons are worked out on those counts, so a vehicle that sends a third of the
    feed is no bottleneck; only the combinations to flag are joined back.
    Output: the flagged readings with temperature, the learned references and
    the reason.
    """
    t = F.col(S.TEMPERATURE)
    vals = readings.filter(present(t)).withColumn("temperature", lenient_int(t)).filter(
        F.col("temperature").isNotNull()
    ).withColumn("fuel_key", F.upper(java_strip(S.FUEL)))
    kinds = [S.VEHICLE, "fuel_key", "temperature"]
    counts = materialize(vals.groupBy(*kinds).agg(F.count(F.lit(1)).alias("_n")))
    fleet = counts.groupBy("fuel_key", "temperature").agg(F.sum("_n").alias("_n")).groupBy("fuel_key").agg(
        F.percentile("temperature", [0.001, 0.999], F.col("_n")).alias("_fb")
    ).select("fuel_key", F.col("_fb")[0].alias("fleet_low"), F.col("_fb")[1].alias("fleet_high"))
    med = counts.groupBy(S.VEHICLE).agg(F.percentile("temperature", 0.5, F.col("_n")).alias("vehicle_median"))
    away = F.abs(F.col("temperature") - F.col("vehicle_median"))
    dev = counts.join(med, S.VEHICLE).groupBy(S.VEHICLE, "vehicle_median").agg(
        F.greatest(F.percentile(away, 0.5, F.col("_n")), F.lit(float(min_spread))).alias("vehicle_spread")
    )
    reason = (
        F.when((F.col("temperature") < -40) | (F.col("temperature") > 90), "physical")
        .when((F.col("temperature") < F.col("fleet_low")) | (F.col("temperature") > F.col("fleet_high")), "fleet")
        .when(away > F.lit(k) * F.col("vehicle_spread"), "vehicle")
    )
    judged = _join_small(counts, fleet, "fuel_key").join(dev, S.VEHICLE, "left").withColumn("reason", reason)
    flagged = materialize(judged.filter("reason is not null").drop("_n").withColumnsRenamed({c: f"_{c}" for c in kinds}))
    same = F.lit(True)
    for c in kinds:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return vals.join(sized_broadcast(flagged), same).select(
        *readings.columns, "temperature", "vehicle_median", "vehicle_spread", "fleet_low", "fleet_high", "reason"
    )
