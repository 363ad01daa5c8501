"""Target lists: ordered city specs that drive the multi-city jobs.

Extraction lists hold ``City;State`` specs, validation lists a city name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.text import java_strip


def parse_city_specs(target_lists: DataFrame) -> DataFrame:
    """list_name, ord, city, state from each spec.

    city: text before the first ';' (the whole spec without one), stripped;
    state: text after the first ';' up to the next ';' or the end, stripped,
    null when the spec has no ';'.
    """
    spec = F.col(S.LIST_SPEC)
    has_sep = F.instr(spec, ";") > 0
    city = F.when(has_sep, F.substring_index(spec, ";", 1)).otherwise(spec)
    rest = F.substring(spec, F.instr(spec, ";") + 1, F.lit(1 << 30))
    state = F.when(has_sep, F.substring_index(rest, ";", 1))
    return target_lists.select(
        S.LIST_NAME,
        F.col(S.LIST_ORD).cast("int").alias(S.LIST_ORD),
        java_strip(city).alias("city"),
        java_strip(state).alias("state"),
    )


def target_list(target_lists: DataFrame, list_name: str) -> DataFrame:
    """ord, city, state of one list."""
    return (
        parse_city_specs(target_lists.filter(F.col(S.LIST_NAME) == list_name))
        .select(S.LIST_ORD, "city", "state")
    )
