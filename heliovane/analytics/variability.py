"""Resource variability over time per location. Only readings with a valid, on-the-hour timestamp are used."""

from pyspark.sql import DataFrame

from heliovane.analytics.pooling import INDEX_COLUMN, filter_paired_readings
from heliovane.functions import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    alias_exprs,
    over,
    times,
)
from heliovane.functions.measures import (
    RESOURCES,
    SOLAR,
    WIND,
    has,
    unpivot_measures,
    renewable_score,
)
from heliovane.operators.series import (
    BLOCK_KEY,
    IN_OWN_BLOCK,
    to_hourly_series,
    assign_overlapping_blocks,
    find_runs,
)
from heliovane.schemas import READING_KEY

# An hour is low-resource if wind (m/s) and solar (W/m^2) are both below these thresholds.
# A spell is at least MIN_SPELL_HOURS consecutive low-resource hours.
LOW_WIND, LOW_SOLAR = 3, 100
MIN_SPELL_HOURS = 12


def ramp_statistics(readings: DataFrame) -> DataFrame:
    """Compute the count and size of ramps (changes between consecutive hours) per location and resource."""
    series = assign_overlapping_blocks(
        to_hourly_series(readings, SOLAR.column, WIND.column), look_back=1
    )
    window = over(BLOCK_KEY, "hour_no")
    ramps = series.selectExpr(
        "*",
        f"hour_no - lag(hour_no) {window} AS step",
        *(f"{m.column} - lag({m.column}) {window} AS {m.label}" for m in RESOURCES),
    ).filter(f"step = 1 AND {IN_OWN_BLOCK}")

    stats_template = "struct(count({0}) n_ramps, max({0}) max_ramp, min({0}) min_ramp, avg(abs({0})) mean_abs_ramp)"
    summary = ramps.groupBy("location_id").agg(
        *alias_exprs(**{m.label: stats_template.format(m.label) for m in RESOURCES})
    )
    unpivoted = summary.selectExpr(
        "location_id", unpivot_measures(RESOURCES, ramps=lambda m: m.label)
    )
    return unpivoted.selectExpr("location_id", "measure", "ramps.*").filter(
        "n_ramps > 0"
    )


def find_low_resource_spells(
    readings: DataFrame,
    wind_threshold: float = LOW_WIND,
    solar_threshold: float = LOW_SOLAR,
    min_hours: int = MIN_SPELL_HOURS,
) -> DataFrame:
    """Find each location's runs of consecutive hours with both low wind and low solar, with their length and means."""
    low_readings = readings.filter(
        f"{WIND.column} < {wind_threshold} AND {SOLAR.column} < {solar_threshold}"
    )
    series = to_hourly_series(low_readings, "1L AS n_hours", WIND.column, SOLAR.column)
    spells = find_runs(
        series,
        "hour_no",
        reach=1,
        totals=dict.fromkeys(["n_hours", WIND.column, SOLAR.column], "sum"),
    )
    return spells.filter(f"n_hours >= {min_hours}").selectExpr(
        "location_id",
        f"{times.format_epoch_hour('first_time')} AS start_time",
        f"{times.format_epoch_hour('last_time')} AS end_time",
        "n_hours",
        *(f"{measure.column} / n_hours AS {measure.mean}" for measure in (WIND, SOLAR)),
    )


def compute_rolling_index(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """For each reading, compute its location's renewable index over a trailing time window of `window_hours`."""
    # Plain sums of non-null values are the cheapest aggregates to compute over a sliding frame.
    terms = {"n": "1"} | {measure.label: measure.column for measure in RESOURCES}
    term_exprs = (
        f"IF({has(*RESOURCES)}, coalesce({value}, 0D), 0D) AS {name}"
        for name, value in terms.items()
    )
    series = assign_overlapping_blocks(
        to_hourly_series(readings, "timestamp_utc", *term_exprs),
        look_back=window_hours - 1,
    )
    trailing_window = over(
        BLOCK_KEY,
        "hour_no",
        f"RANGE BETWEEN {window_hours - 1} PRECEDING AND CURRENT ROW",
    )
    sums = series.selectExpr(
        "*", *(f"sum({name}) {trailing_window} AS sum_{name}" for name in terms)
    ).filter(IN_OWN_BLOCK)
    mean_exprs = [
        f"try_divide(sum_{measure.label}, sum_n) AS {measure.mean}"
        for measure in RESOURCES
    ]
    return sums.selectExpr(
        *READING_KEY, "bigint(sum_n) AS n_hours", *mean_exprs
    ).selectExpr("*", f"{renewable_score()} AS {INDEX_COLUMN}")


def compute_firming_storage(readings: DataFrame) -> DataFrame:
    """Compute the storage each location needs to deliver its mean output continuously, in hours of mean output.

    This is the largest increase in the cumulative deficit relative to the mean. Each time block is aggregated to its
    final, minimum and maximum cumulative deficit and its largest increase, from which cross-block increases are derived.
    """
    output_expr = f"greatest({renewable_score(SOLAR.column, WIND.column)}, 0) AS output"
    series = assign_overlapping_blocks(
        to_hourly_series(filter_paired_readings(readings), output_expr)
    )
    # The means and the cumulative sums reuse this shuffle, so the readings are scanned only once.
    series = series.filter("location_id IS NOT NULL AND block IS NOT NULL").repartition(
        *BLOCK_KEY
    )

    location_window = over(["location_id"])
    block_totals = series.groupBy(*BLOCK_KEY).agg(
        *alias_exprs(n="count(hour_no)", total="sum(output)")
    )
    means = block_totals.selectExpr(
        *BLOCK_KEY,
        f"sum(total) {location_window} / sum(n) {location_window} AS mean_output",
    ).filter("mean_output > 0")

    cumulative_window = over(BLOCK_KEY, "hour_no", CUMULATIVE_FRAME)
    deficits = series.join(means, list(BLOCK_KEY)).selectExpr(
        "*", f"sum(1 - output / mean_output) {cumulative_window} AS level"
    )
    deficit_increases = deficits.selectExpr(
        "*", f"level - least(min(level) {cumulative_window}, 0) AS rise"
    )
    block_stats = deficit_increases.groupBy(*BLOCK_KEY).agg(
        *alias_exprs(
            n_hours="count(*)",
            mean_output="max(mean_output)",
            total="max_by(level, hour_no)",
            lowest="min(level)",
            highest="max(level)",
            rise="max(rise)",
        )
    )

    preceding_window = over(["location_id"], "block", PRECEDING_ROWS_FRAME)
    cross_block_stats = block_stats.selectExpr(
        "*", f"coalesce(sum(total) {preceding_window}, 0) AS opening"
    )
    cross_block_stats = cross_block_stats.selectExpr(
        "*",
        f"opening + highest - least(min(opening + lowest) {preceding_window}, 0) AS long_rise",
    )
    return cross_block_stats.groupBy("location_id").agg(
        *alias_exprs(
            n_hours="sum(n_hours)",
            mean_output="max(mean_output)",
            storage_hours="max(greatest(rise, long_rise))",
        )
    )
