"""Global ranks, row numbers and running totals without a single-partition sort.

The sort key is split at quantiles into one range per shuffle partition. Each range is processed as its own window
partition and then offset by the total of all preceding ranges.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from heliovane.functions import (
    UNBOUNDED_FRAME,
    PRECEDING_ROWS_FRAME,
    round_for_comparison,
    alias_exprs,
    over,
)
from heliovane.operators import parcels
from heliovane.session import get_shuffle_partitions, task_count

# For k up to this threshold, Spark automatically limits each task to k rows per group before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
_CANDIDATES_PER_TASK = 1_000_000
_SAMPLES_PER_RANGE = 50


def cut_points(
    rows: DataFrame,
    order: str,
    n_rows: int | None = None,
    n_partitions: int | None = None,
) -> list[float]:
    """Return boundaries of the numeric expression `order` that split `rows` into similar-sized ranges ([] if empty).

    Boundaries are estimated from a bounded sample. They affect load balancing only, never results.
    """
    if not (row_count := n_rows or rows.count()):
        return []
    n_partitions = max(n_partitions or get_shuffle_partitions(rows.sparkSession), 2)
    sample = rows.selectExpr(f"double({order})").sample(
        min(_SAMPLES_PER_RANGE * n_partitions / row_count, 1.0), seed=0
    )
    values = sorted(
        value + 0.0 for (value,) in sample.collect() if math.isfinite(value)
    ) or [0.0]
    return [
        values[len(values) * part // n_partitions] for part in range(1, n_partitions)
    ]


def _assign_ranges(rows: DataFrame, order: str, cuts: Sequence[float]) -> DataFrame:
    """Add a `_range` index that increases with `order`. Each cut point gets its own range, flagged by `_on_cut`."""
    cuts = set(cuts) or {0.0}
    splits = sorted(
        {-math.inf, math.inf, *cuts, *(math.nextafter(cut, math.inf) for cut in cuts)}
    )
    keyed = rows.selectExpr("*", f"double({order}) + 0D AS _order")
    bucketed = Bucketizer(
        splits=splits, inputCol="_order", outputCol="_range", handleInvalid="keep"
    ).transform(keyed)
    on_cut_expr = f"_order IN ({', '.join(f'{cut!r}D' for cut in sorted(cuts))})"
    return bucketed.selectExpr(
        *rows.columns, "int(_range) AS _range", f"{on_cut_expr} AS _on_cut"
    )


def assign_range_partitions(
    rows: DataFrame, order: str, cuts: Sequence[float]
) -> DataFrame:
    """Add the partition ID `_part`: the number of distinct `cuts` less than the numeric expression `order`."""
    return _assign_ranges(rows, order, cuts).selectExpr(
        *rows.columns, "int(_range DIV 2) AS _part"
    )


def _with_prefix_aggregate(
    rows: DataFrame, by: Sequence[str], agg_func: str, value: str
) -> DataFrame:
    """Add `agg_func(value)` over the group's preceding ranges as `_carry`, and over all its ranges as `overall`."""
    totals = rows.groupBy(*by, "_range").agg(*alias_exprs(total=f"{agg_func}({value})"))
    if by:
        prefix_expr, overall_expr = (
            f"{agg_func}(total) {over(by, '_range', frame)}"
            for frame in (PRECEDING_ROWS_FRAME, UNBOUNDED_FRAME)
        )
        prefixes = totals.selectExpr(
            *by, "_range", f"{prefix_expr} AS _carry", f"{overall_expr} AS overall"
        )
        return rows.join(prefixes, [*by, "_range"])

    # Without grouping columns there is only one total per range, few enough to inline in the plan as literals.
    totals_by_range = dict(totals.collect())
    running_totals = [None]
    for range_id in range(max(totals_by_range, default=0) + 1):
        non_null = [
            total
            for total in (running_totals[-1], totals_by_range.get(range_id))
            if total is not None
        ]
        running_totals.append(
            {"sum": sum, "max": max}[agg_func](non_null) if non_null else None
        )
    literals = ", ".join(
        "NULL" if total is None else f"'{total!r}'" for total in running_totals
    )
    prefixes = f"CAST(array({literals}) AS ARRAY<{dict(totals.dtypes)['total']}>)"
    return rows.selectExpr(
        "*", f"{prefixes}[_range] AS _carry", f"element_at({prefixes}, -1) AS overall"
    )


def with_running(
    rows: DataFrame,
    agg_func: str,
    value: str,
    order: str,
    by: Sequence[str] = (),
    cuts: Sequence[float] = (),
    then: Sequence[str] = (),
) -> DataFrame:
    """Add the 'sum' or 'max' of `value` over the group's preceding rows (`earlier`) and all its rows (`overall`).

    `order` is a numeric sort key with few ties per group, and the `then` columns break ties. For the first row,
    `earlier` is 0 for 'sum' and null for 'max'. `rows` is scanned up to three times, so materialize expensive inputs.
    """
    running_expr = {
        "sum": "coalesce(_carry, 0) + coalesce(_local, 0)",
        "max": "greatest(_carry, _local)",
    }[agg_func]
    bucketed = _assign_ranges(rows, order, cuts or cut_points(rows, order))
    window = over([*by, "_range"], ", ".join([order, *then]), PRECEDING_ROWS_FRAME)
    windowed = bucketed.selectExpr("*", f"{agg_func}({value}) {window} AS _local")
    return _with_prefix_aggregate(windowed, by, agg_func, value).selectExpr(
        *rows.columns, f"{running_expr} AS earlier", "overall"
    )


def with_ids(
    rows: DataFrame, order: str, *then: str, after: int = 0, cuts: Sequence[float] = ()
) -> DataFrame:
    """Add a consecutive `id` starting at `after` + 1, sorted by the numeric column `order` with `then` breaking ties."""
    counted = with_running(rows, "sum", "1L", order, cuts=cuts, then=then)
    return counted.selectExpr(f"{after}L + earlier + 1 AS id", *rows.columns)


def with_ids_in_bulk(
    rows: DataFrame, n_rows: int, order: str, *then: str, after: int = 0
) -> DataFrame:
    """Assign IDs like `with_ids` to `n_rows` narrow rows, scaling to inputs as large as the readings table.

    Large inputs are shuffled in batches via `parcels`. The number of ranges scales with the row count, so task size
    stays bounded.
    """
    if n_rows <= parcels.ROWS_PER_PART:
        return with_ids(
            rows, order, *then, after=after, cuts=cut_points(rows, order, n_rows)
        )
    n_partitions = task_count(rows.sparkSession, n_rows, parcels.ROWS_PER_PART)
    partitioned = assign_range_partitions(
        rows, order, cut_points(rows, order, n_rows, n_partitions)
    )
    partition_sizes = dict(partitioned.groupBy("_part").count().collect())
    first_ids = list(
        accumulate(
            (partition_sizes.get(part, 0) for part in range(n_partitions)),
            initial=after + 1,
        )
    )
    schema = rows.selectExpr("0L AS id", "*").schema
    return parcels.gather(
        partitioned,
        n_partitions,
        partial(_assign_partition_ids, [order, *then], first_ids),
        schema,
    )


def _assign_partition_ids(
    order: Sequence[str], first_ids: Sequence[int], part: int, rows: pa.Table
) -> pa.Table:
    ids = pa.array(first_ids[part] + np.arange(len(rows), dtype=np.int64))
    return rows.sort_by([(column, "ascending") for column in order]).add_column(
        0, "id", ids
    )


def with_rank(rows: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a higher non-null score, compared at six decimals.

    A very frequent score becomes a cut point. Rows on a cut point are all tied, so they are salted across tasks to
    avoid skew. `rows` is scanned three times, so materialize it first.
    """
    order = f"-{round_for_comparison(score)}"
    bucketed = _assign_ranges(rows, order, cut_points(rows, order))
    salt = f"IF(_on_cut, pmod(hash({', '.join(rows.columns)}), {get_shuffle_partitions(rows.sparkSession)}), 0)"
    ranked = bucketed.selectExpr(
        "*", f"rank() {over([*by, '_range', salt], order)} AS _local"
    )
    return _with_prefix_aggregate(ranked, by, "sum", "1L").selectExpr(
        "int(coalesce(_carry, 0) + _local) AS rank", *rows.columns
    )


def top_per_group(rows: DataFrame, by: Sequence[str], order: str, k: int) -> DataFrame:
    """Return the top `k` rows per group by the ORDER BY list `order`, with their 1-based `position`.

    If the candidates from all tasks could overload a single task, a salted partial top-k runs first.
    """

    def select_top_k(candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return candidates.selectExpr(
            "*", f"row_number() {over(partition_by, order)} AS position"
        ).filter(f"position <= {k}")

    n_partitions = get_shuffle_partitions(rows.sparkSession)
    if k > _WINDOW_GROUP_LIMIT_THRESHOLD or k * n_partitions > _CANDIDATES_PER_TASK:
        salt = f"pmod(hash({', '.join(rows.columns)}), {math.isqrt(n_partitions) + 1})"
        rows = select_top_k(rows, [*by, salt]).drop("position")
    return select_top_k(rows, by)
