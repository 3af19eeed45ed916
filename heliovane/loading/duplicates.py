"""Merge duplicate locations that exact matching registered separately at nearly identical coordinates."""

from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs
from heliovane.operators.components import aggregate_location_components
from heliovane.operators.keys import deduplicate_by_key, semi_join
from heliovane.schemas import READING_KEY
from heliovane.session import run_concurrently
from heliovane.sources.table import publish

DUPLICATE_RADIUS_M = 100


def build_canonical_id_map(
    locations: DataFrame, radius_m: int = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Link locations within `radius_m` and map each to the lowest id and the size of its connected component."""
    coordinates = locations.selectExpr("id AS location_id", "latitude", "longitude")
    return aggregate_location_components(
        coordinates, radius_m, canonical_id="min(location_id)", group_size="count(*)"
    )


def merge_readings(readings: DataFrame, id_map: DataFrame) -> DataFrame:
    """Remap readings to canonical location ids, preserving the original location id as `source_id`.

    Groups with multiple locations are deduplicated, keeping the lowest reading id per timestamp. All other readings
    pass through.
    """
    duplicate_id_map = id_map.filter("group_size > 1").selectExpr(
        "location_id", "canonical_id"
    )
    other_columns = [column for column in readings.columns if column != "location_id"]
    remapped = readings.join(duplicate_id_map, "location_id").selectExpr(
        "canonical_id AS location_id", "location_id AS source_id", *other_columns
    )
    unchanged = readings.join(duplicate_id_map, "location_id", "left_anti").selectExpr(
        "*", "location_id AS source_id"
    )
    merged_readings = unchanged.unionByName(
        deduplicate_by_key(remapped, READING_KEY, ["id", "source_id"])
    )
    return merged_readings.selectExpr(*readings.columns, "source_id")


def merge_duplicates(
    locations: DataFrame,
    readings: DataFrame,
    folder: str,
    radius_m: int = DUPLICATE_RADIUS_M,
) -> DataFrame:
    """Publish the deduplicated `locations` and `weather_hourly` tables and the `id_map` to `folder`.

    Returns the id map with the number of readings kept and dropped for each original location.
    """
    id_map = publish(build_canonical_id_map(locations, radius_m), f"{folder}/id_map")
    canonical_ids = id_map.filter("location_id = canonical_id").selectExpr(
        "location_id AS id"
    )
    _, merged_readings = run_concurrently(
        locations.sparkSession,
        lambda: publish(
            semi_join(locations, canonical_ids, ["id"]), f"{folder}/locations"
        ),
        lambda: publish(merge_readings(readings, id_map), f"{folder}/weather_hourly"),
    )
    counts_before = readings.groupBy("location_id").agg(
        *alias_exprs(n_before="count(*)")
    )
    counts_after = merged_readings.groupBy(*alias_exprs(location_id="source_id")).agg(
        *alias_exprs(n_kept="count(*)")
    )
    summary = id_map.join(counts_before, "location_id", "left").join(
        counts_after, "location_id", "left"
    )
    return summary.fillna(0, ["n_before", "n_kept"]).selectExpr(
        *id_map.columns, "n_kept", "n_before - n_kept AS n_dropped"
    )
