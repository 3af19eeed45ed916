"""Data quality checks for two assumptions that loading doesn't validate: UTC timestamps and a single wind speed unit.

A location that violates either has values that look plausible individually but distort every comparison.
"""

from pyspark.sql import DataFrame

from heliovane.analytics.maps import REGION_COLUMNS, assign_regions
from heliovane.functions import round_for_comparison, geo, alias_exprs, times
from heliovane.functions.measures import SOLAR, WIND
from heliovane.operators.keys import join_aggregates
from heliovane.operators.series import filter_on_the_hour

MAX_SOLAR_NOON_OFFSET_HOURS = 2
KMH_PER_MS = 3.6
# A ratio above this is unlikely to be explained by site exposure alone.
WIND_RATIO_THRESHOLD = 2.5
AREA_DEGREES = 2


def check_solar_noon_offset(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute how many hours the centre of each location's mean solar profile lags solar noon at its longitude.

    A series stored in local time shows roughly its UTC offset. Only locations with a value for every hour of the
    day and a clear diurnal cycle are checked.
    """
    by_hour = filter_on_the_hour(readings.filter(SOLAR.is_plausible)).groupBy(
        *alias_exprs(id="location_id", hour=times.HOUR_OF_DAY)
    )
    profiles = by_hour.agg(*alias_exprs(mean=f"avg({SOLAR.column})")).groupBy("id")
    profiles = profiles.agg(
        *alias_exprs(
            n_hours="count(*)",
            total="sum(mean)",
            x="sum(mean * cos(radians(15 * hour)))",
            y="sum(mean * sin(radians(15 * hour)))",
        )
    )
    eligible = profiles.filter("n_hours = 24 AND hypot(x, y) > total / 10").join(
        locations.filter(geo.is_on_globe()), "id"
    )
    offset = "pmod((degrees(atan2(y, x)) + longitude) / 15, 24) - 12"
    return eligible.selectExpr(
        "id AS location_id", f"{offset} AS offset_hours"
    ).selectExpr(
        "*",
        f"abs({round_for_comparison('offset_hours')}) > {MAX_SOLAR_NOON_OFFSET_HOURS} AS is_suspect",
    )


def check_wind_units(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the median daily ratio of each location's mean wind speed to that of the other locations in its area.

    Values that are out of range in both m/s and km/h are excluded. The leave-one-out mean is derived by subtracting
    the location's own value from the area total, which avoids a pairwise join of locations.
    """
    in_range = readings.filter(
        f"{WIND.column} BETWEEN {WIND.lowest} AND {WIND.highest * KMH_PER_MS}D"
    )
    daily = filter_on_the_hour(in_range).groupBy(
        "location_id", *alias_exprs(day=times.DAY)
    )
    areas = assign_regions(locations.filter(geo.is_on_globe()), AREA_DEGREES)
    daily = daily.agg(*alias_exprs(wind=f"avg({WIND.column})")).join(
        areas, "location_id"
    )

    area_day_key = [*REGION_COLUMNS, "day"]
    totals = (
        daily.groupBy(*area_day_key)
        .agg(*alias_exprs(n="count(*)", total="sum(wind)"))
        .filter("n > 1")
    )
    ratios = join_aggregates(daily, totals, area_day_key).groupBy("location_id")
    ratios = ratios.agg(
        *alias_exprs(
            n_days="count(*)",
            wind_ratio="median(try_divide(wind * (n - 1), total - wind))",
        )
    )
    return ratios.selectExpr(
        "*",
        f"({round_for_comparison('wind_ratio')} > {WIND_RATIO_THRESHOLD}) IS TRUE AS is_suspect",
    )
