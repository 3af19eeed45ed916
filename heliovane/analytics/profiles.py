"""Diurnal and seasonal profiles of solar and wind. Only readings with a valid, on-the-hour timestamp are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.analytics.pooling import (
    index_columns,
    compute_location_totals,
    compute_means_by_name,
    pooled_agg_exprs,
    filter_paired_readings,
    join_location_names,
)
from heliovane.functions import round_for_comparison, alias_exprs, times
from heliovane.functions.measures import RESOURCES, WIND, Measure
from heliovane.operators.series import filter_on_the_hour
from heliovane.session import materialize

# IANA names that are missing from Java's list of zone IDs, mapped to equivalent zones.
_TIMEZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "ROC": "Asia/Taipei",
}


def compute_hourly_means(
    locations: DataFrame, readings: DataFrame, measure: Measure
) -> DataFrame:
    """Compute the count and mean of a measure per `name` and UTC `hour`."""
    return compute_means_by_name(
        locations, filter_on_the_hour(readings), [measure], hour=times.HOUR_OF_DAY
    )


def find_peak_hour(
    locations: DataFrame, readings: DataFrame, measure: Measure
) -> DataFrame:
    """Return the hour with the highest mean for each name, along with that mean. Ties are broken by earliest hour."""
    peak_expr = f"min_by(struct(hour, {measure.mean}), struct(-{round_for_comparison(measure.mean)}, hour))"
    peaks = (
        compute_hourly_means(locations, readings, measure)
        .groupBy("name")
        .agg(*alias_exprs(peak=peak_expr))
    )
    return peaks.selectExpr("name", "peak.*")


def compare_profiles(
    locations: DataFrame,
    readings: DataFrame,
    measure: Measure,
    names: Sequence[str] | None = None,
    top_n: int = 3,
) -> DataFrame:
    """Pivot the hourly means of `names` into columns, defaulting to the `top_n` names with the highest overall mean.

    Returns `hour` and the column pairs name_1 and LABEL_1, name_2 and LABEL_2, and so on. Missing values are null.
    """
    profiles = compute_hourly_means(locations, readings, measure)
    if names is None:
        profiles = materialize(profiles)
        overall_mean = (
            f"sum({measure.mean} * n_{measure.label}) / sum(n_{measure.label})"
        )
        ranked_names = (
            profiles.groupBy("name")
            .agg(*alias_exprs(level=round_for_comparison(overall_mean)))
            .orderBy(F.desc("level"), "name")
        )
        names = [row.name for row in ranked_names.take(top_n)]
        names += [None] * (top_n - len(names))

    columns = []
    for position, name in enumerate(names, start=1):
        name_literal = F.lit(name).cast("string")
        mean = F.max(F.when(F.col("name") == name_literal, F.col(measure.mean)))
        columns += [
            name_literal.alias(f"name_{position}"),
            mean.alias(f"{measure.label}_{position}"),
        ]
    return (
        profiles.filter(F.col("name").isin(list(names)))
        .groupBy("hour")
        .agg(*columns)
        .orderBy("hour")
    )


def compute_wind_trend(
    locations: DataFrame, readings: DataFrame, first_hour: int = 3, last_hour: int = 15
) -> DataFrame:
    """Classify each name's wind profile between two UTC hours as 'rising', 'falling' or 'flat' by least-squares slope."""
    means = compute_hourly_means(locations, readings, WIND).filter(
        f"hour BETWEEN {first_hour} AND {last_hour}"
    )
    endpoint_exprs = {
        f"wind_at_{hour}": f"max({WIND.mean}) FILTER (WHERE hour = {hour})"
        for hour in (first_hour, last_hour)
    }
    regressions = means.groupBy("name").agg(
        *alias_exprs(
            n_profile_hours="int(count(*))",
            **endpoint_exprs,
            slope=f"regr_slope({WIND.mean}, hour)",
        )
    )
    trend = f"CASE sign({round_for_comparison('slope')}) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' ELSE 'flat' END"
    return regressions.filter("n_profile_hours >= 2").selectExpr(
        "*", f"{trend} AS trend"
    )


def compute_month_hour_profile(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute solar and wind counts and means per name, calendar `month` and UTC `hour`, across all years."""
    month = f"month({times.DAY})"
    return compute_means_by_name(
        locations,
        filter_on_the_hour(readings),
        RESOURCES,
        month=month,
        hour=times.HOUR_OF_DAY,
    )


def compute_monthly_rollup(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the renewable index at each aggregation `level`: name and month, name, month, and grand total."""
    monthly_totals = compute_location_totals(
        filter_on_the_hour(filter_paired_readings(readings)),
        RESOURCES,
        obs_month=times.to_year_month(),
    )
    level = "elt(int(grouping_id()) + 1, 'name_month', 'name', 'month', 'all')"
    cube = (
        join_location_names(monthly_totals, locations)
        .cube("name", "obs_month")
        .agg(*alias_exprs(level=level, **pooled_agg_exprs(RESOURCES)))
    )
    return cube.filter("n_solar > 0").selectExpr(
        "level", "name", "obs_month", *index_columns()
    )


def local_time_profile(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute mean solar and wind per location and local hour. Timezones that aren't IANA names fall back to UTC."""
    timezones = locations.selectExpr(
        "id AS location_id", f"{_target_timezone_expr(locations.sparkSession)} AS zone"
    )
    converted_hour = f"hour(convert_timezone('UTC', zone, {times.PARSED_TIMESTAMP}))"
    local_hour = f"IF(zone IS NULL, {times.HOUR_OF_DAY}, {converted_hour})"
    by_hour = (
        filter_on_the_hour(readings)
        .join(timezones, "location_id")
        .groupBy("location_id", *alias_exprs(local_hour=local_hour))
    )
    return by_hour.agg(
        *alias_exprs(
            n_hours="count(*)",
            **{measure.mean: f"avg({measure.column})" for measure in RESOURCES},
        )
    )


def _target_timezone_expr(spark: SparkSession) -> str:
    """Build an expression that resolves a location's `timezone` to a zone ID, or null if no conversion is needed.

    Spark also accepts offsets and abbreviations and raises on anything else, so names are validated against Java's list.
    """
    java_zone_ids = (
        getattr(spark._jvm, "java.time.ZoneId")
        .getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    zone_literals = ", ".join(
        f"'{zone}'"
        for zone in java_zone_ids
        if zone not in ("UTC", "GMT") and not zone.startswith("SystemV")
    )
    alias_clauses = " ".join(
        f"WHEN timezone = '{name}' THEN '{zone}'"
        for name, zone in _TIMEZONE_ALIASES.items()
    )
    return f"CASE {alias_clauses} WHEN timezone IN ({zone_literals}) THEN timezone END"
