"""Operators on each location's time series.

Windows are partitioned by time block and never span a location's full history, so a location with a very long
history is spread across tasks instead of causing skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData

from heliovane.functions import CUMULATIVE_FRAME, alias_exprs, over, times
from heliovane.functions.measures import Measure

BLOCK_HOURS = 4096
BLOCK_KEY = ("location_id", "block")
IN_OWN_BLOCK = f"block = floor(hour_no / {BLOCK_HOURS})"


def filter_on_the_hour(readings: DataFrame) -> DataFrame:
    """Keep the readings whose time is a valid timestamp in the exact format YYYY-MM-DDTHH:00."""
    return readings.filter(times.IS_WHOLE_HOUR)


def to_hourly_series(readings: DataFrame, *columns: str) -> DataFrame:
    """Select `location_id`, the epoch hour `hour_no` and `columns` from the on-the-hour readings."""
    return filter_on_the_hour(readings).selectExpr(
        "location_id", f"{times.EPOCH_HOUR} AS hour_no", *columns
    )


def assign_overlapping_blocks(
    series: DataFrame, look_back: int = 0, look_ahead: int = 0, hours: int = BLOCK_HOURS
) -> DataFrame:
    """Add `block`, replicating boundary rows so that each block includes `look_back` and `look_ahead` extra hours.

    Partition windows by `BLOCK_KEY`, then filter on `IN_OWN_BLOCK` to drop the replicated rows.
    """
    first_block, last_block = (
        f"floor((hour_no + {shift}) / {hours})" for shift in (-look_ahead, look_back)
    )
    block_expr = (
        f"explode(sequence({first_block}, {last_block}))"
        if look_back or look_ahead
        else first_block
    )
    return series.selectExpr("*", f"{block_expr} AS block")


def find_runs(
    points: DataFrame,
    time_col: str,
    reach: int,
    totals: Mapping[str, str],
    block: int = BLOCK_HOURS,
) -> DataFrame:
    """Sessionize each location's distinct integer times into maximal runs with consecutive times at most `reach` apart.

    Returns `location_id`, `first_time`, `last_time` and the columns in `totals`, which maps each column to its
    aggregate function ('sum', 'min' or 'max'). Runs are first found within blocks of `block` time units, and
    only those near a block boundary are merged in a location-wide window.
    """
    intervals = points.selectExpr(
        "location_id",
        f"floor({time_col} / {block}) AS block",
        f"{time_col} AS first_time",
        f"{time_col} AS last_time",
        *totals,
    )
    is_interior = f"floor((first_time - {reach}) / {block}) = floor((last_time + {reach}) / {block})"
    partial_runs = merge_runs(intervals, BLOCK_KEY, reach, totals).selectExpr(
        "location_id",
        f"IF({is_interior}, block, NULL) AS block",
        "first_time",
        "last_time",
        *totals,
    )
    return merge_runs(partial_runs, BLOCK_KEY, reach, totals).drop("block")


def merge_runs(
    intervals: DataFrame, by: Sequence[str], reach: int, totals: Mapping[str, str]
) -> DataFrame:
    """Within each group, merge disjoint [`first_time`, `last_time`] intervals that are at most `reach` apart."""
    starts_run = f"IF(first_time - lag(last_time) {over(by, 'first_time')} <= {reach}, 0, 1) AS opens"
    with_run_id = intervals.selectExpr("*", starts_run).selectExpr(
        "*", f"sum(opens) {over(by, 'first_time', CUMULATIVE_FRAME)} AS run"
    )
    total_exprs = {
        column: f"{aggregate}({column})" for column, aggregate in totals.items()
    }
    agg_exprs = alias_exprs(
        first_time="min(first_time)", last_time="max(last_time)", **total_exprs
    )
    return with_run_id.groupBy(*by, "run").agg(*agg_exprs).drop("run")


def build_day_vectors(readings: DataFrame, *measures: Measure) -> DataFrame:
    """Pivot to one row per `location_id` and `day_no`, with an array of 24 hourly values under each measure's label.

    Missing hours are null. Days are aggregated before the shuffle, so joins between series shuffle 1/24 of the rows.
    """
    hourly = filter_on_the_hour(readings).selectExpr(
        "location_id",
        f"{times.EPOCH_DAY} AS day_no",
        f"{times.HOUR_OF_DAY} AS hour",
        *(m.column for m in measures),
    )
    vectors = {
        m.label: "array("
        + ", ".join(
            f"max({m.column}) FILTER (WHERE hour = {hour})" for hour in range(24)
        )
        + ")"
        for m in measures
    }
    return hourly.groupBy("location_id", "day_no").agg(
        *alias_exprs(n_hours="count(*)", **vectors)
    )


def group_overlapping_hours(day_pairs: DataFrame, *keys: str) -> GroupedData:
    """Explode `day_a` and `day_b` into hourly `value_a` and `value_b`, drop pairs with a null, and group by `keys`."""
    hourly = day_pairs.selectExpr(
        *keys, "inline(arrays_zip(day_a, day_b)) AS (value_a, value_b)"
    )
    return hourly.filter("value_a IS NOT NULL AND value_b IS NOT NULL").groupBy(*keys)
