"""Named queries: each is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the feed tables as Parquet: ``readings``,
``trip_records``, ``boundaries`` and ``target_lists``.  Queries whose job
writes files put them under ``fleetline.session.output_root(spark)`` in a
folder named after the query, replacing what an earlier run left there.
Job parameters that a caller would pass (a city, a boundary name, a list) are
taken from the first entry of the matching target list, so every query runs
on what the tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetline import schema as S
from fleetline.plans import jobs as J
from fleetline.plans import reports as R
from fleetline.session import output_root, spread_scan
from fleetline.sources import boundaries as B
from fleetline.sources import feeds
from fleetline.sources.targets import parse_city_specs, target_list

EXTRACT_FIRST, EXTRACT_SECOND = "extract_first", "extract_second"
VALIDATE_HIGH, VALIDATE_LOW = "validate_high", "validate_low"
# First ids of the two extraction batches; the second leaves room for the first.
BATCH_STARTS = {EXTRACT_FIRST: 35_000_000_000, EXTRACT_SECOND: 35_007_000_000}
VALIDATION_START = 35_000_000_000


def scanned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings exactly as the scan delivers them (repeatable row order)."""
    return feeds.load_readings(spark, f"{data_dir}/readings.parquet")


def spread_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """Readings spread over the session's task slots when the scan is narrow."""
    return spread_scan(scanned_readings(spark, data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings for aggregation reports: partial aggregation keeps a narrow scan cheap."""
    return scanned_readings(spark, data_dir)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.load_trips(spark, f"{data_dir}/trip_records.parquet")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.read_boundary_table(spark, f"{data_dir}/boundaries.parquet")


def target_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/target_lists.parquet")


def _out(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def _first_target(spark: SparkSession, data_dir: str, list_name: str):
    row = (
        target_list(target_lists(spark, data_dir), list_name)
        .orderBy(S.LIST_ORD).limit(1).collect()
    )
    return (row[0]["city"], row[0]["state"]) if row else ("", "")


# --- loading -------------------------------------------------------------------

def load_readings(spark, data_dir):
    return scanned_readings(spark, data_dir)


def load_trips(spark, data_dir):
    return trips(spark, data_dir)


def load_boundaries(spark, data_dir):
    return B.load_boundaries(catalog(spark, data_dir))


def boundary_edges(spark, data_dir):
    return B.boundary_edges(catalog(spark, data_dir))


def parse_city_specs_query(spark, data_dir):
    return parse_city_specs(target_lists(spark, data_dir))


# --- whole-feed jobs -------------------------------------------------------------

def number_and_shard(spark, data_dir):
    # Numbering is light work: the scan is used as delivered, which keeps row
    # order repeatable without a checkpoint; the write shuffles by vehicle.
    r = scanned_readings(spark, data_dir)
    return J.number_and_shard(r, _out(spark, "number_and_shard"), 2, 10).frame


def assign_node_ids(spark, data_dir):
    from fleetline.operators.ids import number_rows_ordered

    r = readings(spark, data_dir)
    first = [S.SOURCE_FILE, S.EPOCH, S.VEHICLE]
    order = first + [c for c in r.columns if c not in first]
    return number_rows_ordered(r, 2, order)


def city_distribution(spark, data_dir):
    return J.city_distribution(readings(spark, data_dir), _out(spark, "city_distribution")).frame


def vehicle_count(spark, data_dir):
    return R.vehicle_count(readings(spark, data_dir))


def coverage_report(spark, data_dir):
    return R.coverage_report(readings(spark, data_dir))


def battery_temperature_stats(spark, data_dir):
    return R.battery_temperature_stats(readings(spark, data_dir))


def simplify_trips(spark, data_dir):
    return J.simplify_trips(trips(spark, data_dir), _out(spark, "simplify_trips")).frame


# --- one city / one boundary ---------------------------------------------------------

def extract_city(spark, data_dir):
    city, state = _first_target(spark, data_dir, EXTRACT_FIRST)
    r, spread = spread_readings(spark, data_dir)
    return J.extract_city(
        r, city, state, _out(spark, "extract_city"), BATCH_STARTS[EXTRACT_FIRST], 1, spread,
    ).frame


def validate_city(spark, data_dir):
    name, _ = _first_target(spark, data_dir, VALIDATE_HIGH)
    r, spread = spread_readings(spark, data_dir)
    return J.validate_city(
        r, catalog(spark, data_dir), name, _out(spark, "validate_city"), VALIDATION_START, 1, spread,
    ).frame


def points_in_boundary(spark, data_dir):
    name, _ = _first_target(spark, data_dir, VALIDATE_HIGH)
    return J.points_in_boundary(spread_readings(spark, data_dir)[0], catalog(spark, data_dir), name)


# --- target lists ---------------------------------------------------------------------

def match_cities(spark, data_dir):
    from fleetline.operators.matching import match_targets

    targets = target_list(target_lists(spark, data_dir), EXTRACT_FIRST)
    return match_targets(spread_readings(spark, data_dir)[0], targets)[0]


def allocate_id_blocks(spark, data_dir):
    targets = target_list(target_lists(spark, data_dir), EXTRACT_FIRST)
    r = spread_readings(spark, data_dir)[0]
    return J.allocate_id_blocks(r, targets, BATCH_STARTS[EXTRACT_FIRST], 10)


def extract_cities(spark, data_dir):
    r, spread = spread_readings(spark, data_dir)
    return J.extract_cities(
        r, target_lists(spark, data_dir), EXTRACT_FIRST,
        _out(spark, "extract_cities"), BATCH_STARTS[EXTRACT_FIRST], materialize=spread,
    ).frame


def validate_cities(spark, data_dir):
    r, spread = spread_readings(spark, data_dir)
    return J.validate_cities(
        r, catalog(spark, data_dir), target_lists(spark, data_dir),
        VALIDATE_HIGH, _out(spark, "validate_cities"), VALIDATION_START, materialize=spread,
    ).frame


def extract_and_validate_cities(spark, data_dir):
    r, spread = spread_readings(spark, data_dir)
    return J.extract_and_validate_cities(
        r, catalog(spark, data_dir), target_lists(spark, data_dir),
        EXTRACT_FIRST, _out(spark, "extract_and_validate_cities/extracted"),
        _out(spark, "extract_and_validate_cities/kept"), BATCH_STARTS[EXTRACT_FIRST],
        materialize=spread,
    ).frame


# --- profiles ---------------------------------------------------------------------------

def vehicles_per_city(spark, data_dir):
    return R.vehicles_per_city(readings(spark, data_dir))


def city_spelling_variants(spark, data_dir):
    return R.city_spelling_variants(readings(spark, data_dir))


def city_state_distribution(spark, data_dir):
    return R.city_state_distribution(readings(spark, data_dir))


def coverage_by_provider(spark, data_dir):
    return R.coverage_by_provider(readings(spark, data_dir))


def coverage_by_city(spark, data_dir):
    return R.coverage_by_city(readings(spark, data_dir))


def battery_temperature_stats_by_city(spark, data_dir):
    return R.battery_temperature_stats_by_city(readings(spark, data_dir))


def temperature_values(spark, data_dir):
    return R.temperature_values(readings(spark, data_dir))


def numeric_column_stats(spark, data_dir):
    return R.numeric_column_stats(readings(spark, data_dir))


def coordinate_quality(spark, data_dir):
    return R.coordinate_quality(readings(spark, data_dir), _out(spark, "coordinate_quality/quarantine"))


def vehicle_activity(spark, data_dir):
    return R.vehicle_activity(readings(spark, data_dir))


def vehicles_across_cities(spark, data_dir):
    return R.vehicles_across_cities(readings(spark, data_dir))


def ev_fleet_profile(spark, data_dir):
    return R.ev_fleet_profile(readings(spark, data_dir))


def vehicle_shards(spark, data_dir):
    return R.vehicle_shards(readings(spark, data_dir), 10)


def shard_balance(spark, data_dir):
    return R.shard_balance(readings(spark, data_dir), 10)


def readings_per_file(spark, data_dir):
    return R.readings_per_file(readings(spark, data_dir))


def readings_per_hour(spark, data_dir):
    return R.readings_per_hour(readings(spark, data_dir))


def readings_per_provider_hour(spark, data_dir):
    return R.readings_per_provider_hour(readings(spark, data_dir))


def late_readings(spark, data_dir):
    return R.late_readings(readings(spark, data_dir), 60)


def duplicate_readings(spark, data_dir):
    return R.duplicate_readings(readings(spark, data_dir))


def dedup_readings(spark, data_dir):
    out = _out(spark, "dedup_readings")
    R.dedup_readings(readings(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def trip_coverage_report(spark, data_dir):
    return R.trip_coverage_report(trips(spark, data_dir))


def truncated_ways_report(spark, data_dir):
    return R.truncated_ways_report(trips(spark, data_dir))


def trip_way_stats(spark, data_dir):
    return R.trip_way_stats(trips(spark, data_dir))


def trip_readings(spark, data_dir):
    return R.trip_readings(trips(spark, data_dir), spread_readings(spark, data_dir)[0])


def trip_segments(spark, data_dir):
    return R.trip_segments(readings(spark, data_dir), 10)


# --- boundaries --------------------------------------------------------------------------

def match_boundaries(spark, data_dir):
    from fleetline.plans.boundary_reports import match_boundaries as run

    return run(spread_readings(spark, data_dir)[0], catalog(spark, data_dir))


def boundary_retention(spark, data_dir):
    from fleetline.plans.boundary_reports import boundary_retention as run

    return run(spread_readings(spark, data_dir)[0], catalog(spark, data_dir))


def boundary_city_crosscheck(spark, data_dir):
    from fleetline.plans.boundary_reports import boundary_city_crosscheck as run

    return run(spread_readings(spark, data_dir)[0], catalog(spark, data_dir))


def boundary_rejects(spark, data_dir):
    from fleetline.plans.boundary_reports import boundary_rejects as run

    return run(
        spread_readings(spark, data_dir)[0], catalog(spark, data_dir), target_lists(spark, data_dir),
        VALIDATE_HIGH, _out(spark, "boundary_rejects/quarantine"),
    )


def unmatched_targets(spark, data_dir):
    from fleetline.plans.boundary_reports import unmatched_targets as run

    return run(readings(spark, data_dir), catalog(spark, data_dir), target_lists(spark, data_dir))


# --- approximate profiles ---------------------------------------------------------------

def approx_vehicle_count(spark, data_dir):
    from fleetline.plans import approx

    return approx.approx_vehicle_count(readings(spark, data_dir))


def approx_vehicles_per_city(spark, data_dir):
    from fleetline.plans import approx

    return approx.approx_vehicles_per_city(readings(spark, data_dir))


def approx_temperature_percentiles(spark, data_dir):
    from fleetline.plans import approx

    return approx.approx_temperature_percentiles(readings(spark, data_dir))


def approx_top_cities(spark, data_dir):
    from fleetline.plans import approx

    return approx.approx_top_cities(readings(spark, data_dir), 10)


# --- road network ------------------------------------------------------------------------

def way_components(spark, data_dir):
    from fleetline.plans.network import way_components as run

    return run(trips(spark, data_dir))


# --- learned from the fleet ---------------------------------------------------------------

def infer_missing_city(spark, data_dir):
    from fleetline.plans.learned import infer_missing_city as run

    return run(spread_readings(spark, data_dir)[0])


def location_clusters(spark, data_dir):
    from fleetline.plans.learned import location_clusters as run

    return run(spread_readings(spark, data_dir)[0])


def battery_temperature_anomalies(spark, data_dir):
    from fleetline.plans.learned import battery_temperature_anomalies as run

    return run(spread_readings(spark, data_dir)[0])


def city_inference_accuracy(spark, data_dir):
    from fleetline.plans.learned import city_inference_accuracy as run

    return run(spread_readings(spark, data_dir)[0])


# --- typed feed, charging, flows and all lists at once --------------------------------------

def clean_readings(spark, data_dir):
    from fleetline.plans.cleaning import clean_readings as run

    out = _out(spark, "clean_readings")
    return run(readings(spark, data_dir), f"{out}/good", f"{out}/quarantine")


def charging_sessions(spark, data_dir):
    from fleetline.plans.charging import charging_sessions as run

    return run(readings(spark, data_dir))


def trip_city_flows(spark, data_dir):
    from fleetline.plans.flows import trip_city_flows as run

    return run(trips(spark, data_dir), catalog(spark, data_dir))


def trip_energy_use(spark, data_dir):
    from fleetline.plans.energy import trip_energy_use as run

    return run(trips(spark, data_dir), readings(spark, data_dir))


def boundary_overlap(spark, data_dir):
    from fleetline.plans.overlaps import boundary_overlap as run

    return run(catalog(spark, data_dir))


def simplify_trip_lines(spark, data_dir):
    from fleetline.plans.simplify import simplify_trip_lines as run

    return run(spread_scan(trips(spark, data_dir))[0])


def target_near_misses(spark, data_dir):
    from fleetline.plans.near_misses import target_near_misses as run

    return run(readings(spark, data_dir), target_lists(spark, data_dir), [EXTRACT_FIRST, EXTRACT_SECOND])


def publish_readings_by_day(spark, data_dir):
    """Publishes all delivery files to a new table and reports its days."""
    from fleetline.session import scratch_path
    from fleetline.sources import days

    folder = scratch_path(spark, "readings-by-day")
    days.publish_by_day(readings(spark, data_dir), folder)
    return days.day_report(days.read_by_day(spark, folder))


def active_vehicles(spark, data_dir):
    """Keeps partial results of all delivery files in a new folder and reports from them."""
    from fleetline.plans import activity
    from fleetline.session import scratch_path

    folder = scratch_path(spark, "activity")
    activity.update_activity(readings(spark, data_dir), folder)
    return activity.active_vehicles(spark, folder)


def run_city_batches(spark, data_dir):
    from fleetline.plans.batches import run_city_batches as run

    return run(
        spread_readings(spark, data_dir)[0], catalog(spark, data_dir), target_lists(spark, data_dir),
        _out(spark, "run_city_batches"), BATCH_STARTS, VALIDATION_START,
    )
