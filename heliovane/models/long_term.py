"""Measure-correlate-predict (MCP): estimate long-term mean wind speed from a neighbour with a longer history."""

from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs
from heliovane.functions.geo import AXES
from heliovane.functions.measures import WIND
from heliovane.operators.proximity import as_points, top_k_within_radius
from heliovane.operators.series import (
    build_day_vectors,
    filter_on_the_hour,
    group_overlapping_hours,
)
from heliovane.session import materialize

SEARCH_RADIUS_M = 50_000
MIN_OVERLAP_HOURS = 24


def find_reference_neighbours(
    locations: DataFrame, wind_readings: DataFrame, radius_m: int
) -> DataFrame:
    """For each location, return the id and mean wind of the longest series within the radius, if longer than its own."""
    stats = (
        filter_on_the_hour(wind_readings)
        .groupBy(*alias_exprs(id="location_id"))
        .agg(*alias_exprs(n="count(*)", mean=f"avg({WIND.column})"))
    )
    stats = materialize(stats.join(as_points(locations, "id"), "id"))
    best_matches = top_k_within_radius(
        stats.selectExpr("struct(id AS location_id, n AS n_own) AS probe", *AXES),
        stats.selectExpr(
            "struct(id, n, mean) AS target", "-n AS priority", "0 AS layer", *AXES
        ),
        radius_m,
        cost="struct(priority, target)",
    )
    return best_matches.filter("target.n > probe.n_own").selectExpr(
        "probe.location_id",
        "target.id AS reference_id",
        "target.mean AS long_term_mean",
    )


def estimate_long_term_wind(
    locations: DataFrame, readings: DataFrame, radius_m: int = SEARCH_RADIUS_M
) -> DataFrame:
    """Regress each location's wind on its reference neighbour's, and predict at that neighbour's long-term mean."""
    wind_readings = readings.filter(WIND.is_plausible)
    day_vectors = build_day_vectors(wind_readings, WIND)
    paired = (
        find_reference_neighbours(locations, wind_readings, radius_m)
        .join(
            day_vectors.selectExpr("location_id", "day_no", "wind AS day_a"),
            "location_id",
        )
        .join(
            day_vectors.selectExpr(
                "location_id AS reference_id", "day_no", "wind AS day_b"
            ),
            ["reference_id", "day_no"],
        )
    )
    regressions = group_overlapping_hours(
        paired, "location_id", "reference_id", "long_term_mean"
    ).agg(
        *alias_exprs(
            n_shared="count(*)",
            varies="min(value_b) < max(value_b)",
            slope="regr_slope(value_a, value_b)",
            mean_a="avg(value_a)",
            mean_b="avg(value_b)",
        )
    )
    return regressions.filter(f"varies AND n_shared >= {MIN_OVERLAP_HOURS}").selectExpr(
        "location_id",
        "reference_id",
        "n_shared",
        "slope",
        "mean_a + slope * (long_term_mean - mean_b) AS long_term_wind_ms",
    )
