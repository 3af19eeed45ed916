"""Readings aggregated by latitude/longitude grid cell."""

from pyspark.sql import DataFrame

from heliovane.analytics.pooling import (
    INDEX_COLUMN,
    compute_index_by_location,
    pooled_agg_exprs,
)
from heliovane.functions import round_for_comparison, alias_exprs
from heliovane.functions.measures import (
    RESOURCES,
    SOLAR,
    TEMPERATURE,
    WIND,
    renewable_score,
)
from heliovane.operators.series import filter_on_the_hour

REGION_DEGREES = 10
REGION_COLUMNS = ("region_lat", "region_lon")


def _cell_corner_exprs(degrees: int) -> list[str]:
    """Build expressions that floor latitude and longitude to multiples of `degrees`. Integer overflow yields null."""
    return [
        f"try_cast(double(floor({axis} / {degrees})) * {degrees} AS INT)"
        for axis in ("latitude", "longitude")
    ]


def assign_regions(locations: DataFrame, degrees: int = REGION_DEGREES) -> DataFrame:
    """Map each `location_id` to the south-west corner of its region."""
    south, west = _cell_corner_exprs(degrees)
    return locations.selectExpr(
        "id AS location_id", f"{south} AS region_lat", f"{west} AS region_lon"
    )


def compute_regional_series(
    locations: DataFrame, readings: DataFrame, degrees: int = REGION_DEGREES
) -> DataFrame:
    """Compute an hourly series of mean solar, wind and temperature per region. Locations are weighted equally."""
    with_region = filter_on_the_hour(readings).join(
        assign_regions(locations, degrees), "location_id"
    )
    means = {
        measure.mean: f"avg({measure.column})" for measure in (SOLAR, WIND, TEMPERATURE)
    }
    return with_region.groupBy(*REGION_COLUMNS, "timestamp_utc").agg(
        *alias_exprs(n_locations="count(*)", **means)
    )


def build_resource_map(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each one-degree cell's renewable index over all its readings, and find its highest-scoring location."""
    south, west = _cell_corner_exprs(1)
    by_cell = compute_index_by_location(locations, readings).groupBy(
        *alias_exprs(cell_lat=south, cell_lon=west)
    )
    agg_exprs = pooled_agg_exprs(RESOURCES)
    return by_cell.agg(
        *alias_exprs(
            n_locations="count(*)",
            n_hours=agg_exprs["n_solar"],
            combined_renewable_index=renewable_score(
                agg_exprs[SOLAR.mean], agg_exprs[WIND.mean]
            ),
            best_location_id=f"min_by(location_id, struct(-{round_for_comparison(INDEX_COLUMN)}, location_id))",
        )
    )
