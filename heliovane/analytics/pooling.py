"""Pooled means per site name.

Locations that share a name are pooled, with all readings weighted equally. Readings are pre-aggregated per location
before the join with locations, so raw readings are never shuffled, regardless of how many locations there are or
how many share a name. The inner join drops readings from unknown locations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs
from heliovane.functions.measures import (
    RESOURCES,
    WIND_WEIGHT,
    Measure,
    has,
    renewable_score,
)

INDEX_COLUMN = "combined_renewable_index"


def select_location_names(locations: DataFrame) -> DataFrame:
    return locations.selectExpr("id AS location_id", "name")


def join_location_names(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the location `name` to each row, dropping rows with no matching location."""
    return df.join(select_location_names(locations), "location_id")


def filter_paired_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings with both solar and wind values. Only these count towards the renewable index."""
    return readings.filter(has(*RESOURCES))


def totals(
    measures: Sequence[Measure], prefix: str = "", condition: str = ""
) -> dict[str, str]:
    """Build count, sum and max expressions per measure, named `prefix` followed by n_LABEL, sum_LABEL and max_LABEL."""
    filter_clause = condition and f" FILTER (WHERE {condition})"
    return {
        f"{prefix}{name}_{measure.label}": f"{agg_func}({measure.column}){filter_clause}"
        for measure in measures
        for name, agg_func in (("n", "count"), ("sum", "sum"), ("max", "max"))
    }


def pooled_agg_exprs(measures: Sequence[Measure], prefix: str = "") -> dict[str, str]:
    """Build expressions that merge `totals` into each measure's count (n_LABEL) and mean (null if it has no values)."""
    agg_exprs = {}
    for measure in measures:
        count = f"sum({prefix}n_{measure.label})"
        agg_exprs[f"n_{measure.label}"] = count
        agg_exprs[measure.mean] = (
            f"try_divide(sum({prefix}sum_{measure.label}), {count})"
        )
    return agg_exprs


def compute_location_totals(
    readings: DataFrame, measures: Sequence[Measure], **by: str
) -> DataFrame:
    """Compute `totals` grouped by location and any additional key expressions in `by`."""
    return readings.groupBy("location_id", *alias_exprs(**by)).agg(
        *alias_exprs(**totals(measures))
    )


def compute_means_by_name(
    locations: DataFrame, readings: DataFrame, measures: Sequence[Measure], **by: str
) -> DataFrame:
    """Compute each measure's count and mean independently per `name` and `by` keys, omitting groups with no values."""
    non_null_readings = readings.filter(
        " OR ".join(has(measure) for measure in measures)
    )
    named_totals = join_location_names(
        compute_location_totals(non_null_readings, measures, **by), locations
    )
    return named_totals.groupBy("name", *by).agg(
        *alias_exprs(**pooled_agg_exprs(measures))
    )


def index_columns(wind_weight: float = WIND_WEIGHT) -> list[str]:
    """Build select expressions for the count, means and renewable index from `pooled_agg_exprs` of paired readings."""
    means = [measure.mean for measure in RESOURCES]
    return [
        "n_solar AS n_hours",
        *means,
        f"{renewable_score(wind_weight=wind_weight)} AS {INDEX_COLUMN}",
    ]


def compute_index_by_name(
    locations: DataFrame, readings: DataFrame, wind_weight: float = WIND_WEIGHT
) -> DataFrame:
    """Compute the renewable index per name, returning `name` and the `index_columns`."""
    means = compute_means_by_name(
        locations, filter_paired_readings(readings), RESOURCES
    )
    return means.selectExpr("name", *index_columns(wind_weight))


def compute_index_by_location(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the coordinates, `totals` and renewable index of each known location with paired readings."""
    coordinates = locations.selectExpr("id AS location_id", "latitude", "longitude")
    score = renewable_score("sum_solar / n_solar", "(sum_wind / n_wind)")
    location_totals = compute_location_totals(
        filter_paired_readings(readings), RESOURCES
    )
    return location_totals.join(coordinates, "location_id").selectExpr(
        "*", f"{score} AS {INDEX_COLUMN}"
    )
