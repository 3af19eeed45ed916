"""Completeness and validity checks for stored readings, and interpolation of short gaps."""

from pyspark.sql import DataFrame

from heliovane.functions import PRECEDING_ROWS_FRAME, alias_exprs, over, times
from heliovane.functions.measures import (
    MEASURE_COLUMNS,
    MEASURES,
    WIND,
    has,
    unpivot_measures,
)
from heliovane.operators.keys import anti_join
from heliovane.operators.series import (
    BLOCK_KEY,
    IN_OWN_BLOCK,
    to_hourly_series,
    assign_overlapping_blocks,
    filter_on_the_hour,
)

MAX_INTERPOLATION_GAP_HOURS = 6
STUCK_HOURS = 6


def find_orphan_readings(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return readings with no matching location. The reports silently exclude these."""
    orphans = anti_join(
        readings, locations.selectExpr("id AS location_id"), ["location_id"]
    )
    return orphans.selectExpr(*readings.columns)


def compute_coverage(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the time range, reading counts and gap statistics of each location's hourly series.

    Each day's hours are packed into an integer bitmask before the shuffle. Gaps within a day are runs of zero
    bits, and gaps between days are found with a window over days.
    """
    daily = filter_on_the_hour(readings).groupBy(
        "location_id", *alias_exprs(day_no=times.EPOCH_DAY)
    )
    daily = daily.agg(
        *alias_exprs(
            bits=f"bit_or(shiftleft(1, {times.HOUR_OF_DAY}))",
            n_complete=f"count_if({has(*MEASURES)})",
        )
    )
    zero_run_lengths = (
        "transform(regexp_extract_all(bin(bits), '(0+)1'), gap -> length(gap))"
    )
    daily = daily.selectExpr(
        "*",
        "day_no * 24 + bit_count((bits & -bits) - 1) AS first_hour",
        "day_no * 24 + length(bin(bits)) - 1 AS last_hour",
        f"IF(bit_count(bits) = 24, array(), {zero_run_lengths}) AS gaps_within",
    )
    daily = daily.selectExpr(
        "*",
        f"first_hour - lag(last_hour) {over(['location_id'], 'day_no')} - 1 AS gap_before",
    )
    count_aggs = dict(
        n_hours="sum(bit_count(bits))",
        n_complete="sum(n_complete)",
        n_gaps="sum(size(gaps_within)) + count_if(gap_before > 0)",
        missing_hours="max(last_hour) - min(first_hour) + 1 - sum(bit_count(bits))",
        longest_gap_hours="max(greatest(gap_before, array_max(gaps_within), 0L))",
    )
    range_aggs = dict(
        first_time=times.format_epoch_hour("min(first_hour)"),
        last_time=times.format_epoch_hour("max(last_hour)"),
    )
    coverage = daily.groupBy("location_id").agg(
        *alias_exprs(**range_aggs, **count_aggs)
    )
    return (
        locations.selectExpr("id AS location_id")
        .join(coverage, "location_id", "left")
        .fillna(0, list(count_aggs))
    )


def interpolate_gaps(
    readings: DataFrame, max_gap_hours: int = MAX_INTERPOLATION_GAP_HOURS
) -> DataFrame:
    """Return linearly interpolated values for each measure's gaps (missing rows or nulls) up to `max_gap_hours`."""
    preceding_window = over(BLOCK_KEY, "hour_no", PRECEDING_ROWS_FRAME)
    gap_exprs = []
    for m in MEASURES:
        gap_exprs.append(
            f"last({m.column}) IGNORE NULLS {preceding_window} AS {m.label}_before"
        )
        gap_exprs.append(
            f"hour_no - 1 - max(IF({has(m)}, hour_no, NULL)) {preceding_window} AS {m.label}_hole"
        )
    series = assign_overlapping_blocks(
        to_hourly_series(readings, *MEASURE_COLUMNS), look_back=max_gap_hours + 1
    ).selectExpr("*", *gap_exprs)

    rows_after_gaps = series.filter(IN_OWN_BLOCK).filter(
        " OR ".join(f"{m.label}_hole > 0" for m in MEASURES)
    )
    unpivot_expr = unpivot_measures(
        MEASURES,
        before=lambda m: f"{m.label}_before",
        after=lambda m: m.column,
        gap_hours=lambda m: f"{m.label}_hole",
    )
    gaps = rows_after_gaps.selectExpr("location_id", "hour_no", unpivot_expr)
    gaps = gaps.filter(f"after IS NOT NULL AND gap_hours BETWEEN 1 AND {max_gap_hours}")
    return gaps.selectExpr("*", "explode(sequence(1, gap_hours)) AS step").selectExpr(
        "location_id",
        "measure",
        f"{times.format_epoch_hour('hour_no - gap_hours - 1 + step')} AS timestamp_utc",
        "before + (after - before) * step / (gap_hours + 1) AS value",
        "gap_hours",
    )


def compute_quality_flags(
    readings: DataFrame, stuck_hours: int = STUCK_HOURS
) -> DataFrame:
    """Return one row per reading and `flag`: LABEL_range for an out-of-range value, 'wind_stuck' for constant wind."""
    id_columns = ("id", "location_id", "timestamp_utc")
    out_of_range = readings.filter(
        " OR ".join(f"NOT {measure.is_plausible}" for measure in MEASURES)
    )
    unpivoted = out_of_range.selectExpr(
        *id_columns,
        unpivot_measures(
            MEASURES, value=lambda m: m.column, ok=lambda m: m.is_plausible
        ),
    )
    range_flags = unpivoted.filter("NOT ok").selectExpr(
        *id_columns, "concat(measure, '_range') AS flag", "value"
    )

    # Among rows with the same wind speed, n adjacent rows are consecutive hours if and only if they span n - 1 hours.
    span = stuck_hours - 1
    series = assign_overlapping_blocks(
        to_hourly_series(readings.filter(has(WIND)), "id", f"{WIND.column} AS value"),
        span,
        span,
    )
    partition_keys = [*BLOCK_KEY, "value"]
    with_run_ends = series.selectExpr(
        "*",
        f"hour_no - lag(hour_no, {span}) {over(partition_keys, 'hour_no')} = {span} AS ends_run",
    )
    forward_window = over(
        partition_keys, "hour_no", f"ROWS BETWEEN CURRENT ROW AND {span} FOLLOWING"
    )
    stuck = with_run_ends.selectExpr(
        "*", f"max(ends_run) {forward_window} AS is_stuck"
    ).filter(f"is_stuck AND {IN_OWN_BLOCK}")
    return range_flags.union(
        stuck.selectExpr(
            "id",
            "location_id",
            times.format_epoch_hour("hour_no"),
            "'wind_stuck'",
            "value",
        )
    )
