"""Key-based operators: deduplication, aggregation and skew-resistant joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions import alias_exprs
from heliovane.operators import parcels
from heliovane.session import fits_broadcast, get_shuffle_partitions, stage, task_count

# Target rows per side of a block, and output pairs per task, in a many-to-many join.
BLOCK_SIDE = 256
_PAIRS_PER_TASK = 20_000_000
# Number of hash buckets, and target rows per task, when aggregating by key.
_NUM_BUCKETS = 2**16
ROWS_PER_TASK = 1_000_000


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for `n_rows` narrow rows, capped so that small inputs do not get a task on every core."""
    return min(
        task_count(spark, n_rows, ROWS_PER_TASK), 20 * n_rows // ROWS_PER_TASK + 1
    )


def reduce_by_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_exprs: Mapping[str, str],
    bucket_by: Sequence[str],
    other: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Evaluate `agg_exprs` per key for nearly unique keys, optionally joining the result to `other` on the key.

    Map-side aggregation of such rows would hold a task's entire input in memory for little benefit. Instead, rows are
    hashed into buckets and repartitioned according to the row count. Rows with equal `bucket_by` expressions, which
    must depend only on the key, share a bucket and compress well together. Only skewed buckets are aggregated
    map-side, so a hot key shuffles one row per task. Both inputs are scanned at least twice.
    """
    bucket_expr = f"pmod(hash({', '.join(bucket_by)}), {_NUM_BUCKETS}) AS _lot"
    rows = rows.selectExpr("*", bucket_expr)
    key = ["_lot", *key]
    stats_exprs = (
        "coalesce(sum(count), 0)",
        f"collect_list(_lot) FILTER (WHERE count > {ROWS_PER_TASK})",
    )
    n_rows, skewed_buckets = (
        rows.groupBy("_lot").count().selectExpr(*stats_exprs).first()
    )
    n_rows += 0 if other is None else other.count()
    tasks = min(tasks_for_rows(rows.sparkSession, n_rows), _NUM_BUCKETS)

    is_skewed = F.col("_lot").isin(skewed_buckets)
    reduced = (
        rows.filter(~is_skewed)
        .repartitionById(tasks, "_lot")
        .groupBy(*key)
        .agg(*alias_exprs(**agg_exprs))
    )
    if skewed_buckets:
        reduced = reduced.union(
            rows.filter(is_skewed).groupBy(*key).agg(*alias_exprs(**agg_exprs))
        )
    if other is not None:
        reduced = reduced.join(
            other.selectExpr("*", bucket_expr).repartitionById(tasks, "_lot"), key, how
        )
    return reduced.drop("_lot")


def deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket_by: Sequence[str] = (),
    known: DataFrame | None = None,
) -> DataFrame:
    """Keep the entire first row per key, ordered by the `order` columns, excluding keys that exist in `known`.

    Rows that tie on key and order must be exact duplicates. Rows are aggregated map-side, so a hot key shuffles one
    row per task. For mostly unique keys, pass `bucket_by` (see `reduce_by_key`). Large inputs are then shuffled in
    batches via `parcels`, which requires integer or string key columns.
    """
    if (
        bucket_by
        and (n_rows := rows.count() + (0 if known is None else known.count()))
        > parcels.ROWS_PER_PART
    ):
        return _deduplicate_in_bulk(rows, key, order, bucket_by, known, n_rows)
    value_cols = [column for column in rows.columns if column not in (*key, *order)]
    if len(order) == 1:
        # Separate numeric buffers allow hash aggregation; a struct forces sort-based aggregation.
        agg_exprs = {order[0]: f"min({order[0]})"} | {
            column: f"min_by({column}, {order[0]})" for column in value_cols
        }
        output_cols = [*key, *agg_exprs]
    else:
        agg_exprs = {"first": f"min(struct({', '.join([*order, *value_cols])}))"}
        output_cols = [*key, "first.*"]
    if bucket_by:
        return reduce_by_key(
            rows, key, agg_exprs, bucket_by, known, "left_anti"
        ).selectExpr(*output_cols)
    deduplicated = (
        rows.groupBy(*key).agg(*alias_exprs(**agg_exprs)).selectExpr(*output_cols)
    )
    return deduplicated if known is None else anti_join(deduplicated, known, key)


def _deduplicate_in_bulk(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket_by: Sequence[str],
    known: DataFrame | None,
    n_rows: int,
) -> DataFrame:
    """Deduplicate with a batched shuffle. Keys in `known` become marker rows that sort first and are then dropped."""
    output_cols = [
        *key,
        *order,
        *(column for column in rows.columns if column not in (*key, *order)),
    ]
    candidates = rows.selectExpr("*", "true AS _is_new")
    if known is not None:
        existing_keys = known.selectExpr(*key, "false AS _is_new").dropna()
        candidates = candidates.unionByName(existing_keys, allowMissingColumns=True)
    n_partitions = task_count(rows.sparkSession, n_rows, parcels.ROWS_PER_PART)
    candidates = candidates.selectExpr(
        "*", f"pmod(hash({', '.join(bucket_by)}), {n_partitions}) AS _part"
    )
    return (
        parcels.firsts(candidates, n_partitions, key, ["_is_new", *order])
        .filter("_is_new")
        .selectExpr(*output_cols)
    )


def anti_join(rows: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `known`."""
    return rows.join(known.selectExpr(*key), list(key), "left_anti")


def semi_join(rows: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `known`."""
    return rows.join(known.selectExpr(*key), list(key), "left_semi")


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to `aggregates`, which has one row per key.

    Spark's skew join optimization applies only if both sides come directly from a shuffle. An aggregate is already
    partitioned by its key and would not be shuffled again, so it is rebalanced first.
    """
    return rows.join(aggregates.hint("rebalance"), list(key), how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, which has one row per key, without shuffling all rows of a key to one partition.

    Unless `lookup` is small enough to broadcast, rows are salted by hashing the `salt` expression, and each lookup row
    is replicated only for the salt values that occur with its key. In that case `rows` is scanned twice, and `tasks`
    sets the number of partitions (chosen by Spark if omitted).
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(key), how)
    salted = rows.selectExpr(
        "*",
        f"pmod(xxhash64({salt}), {get_shuffle_partitions(rows.sparkSession)}) AS _lane",
    )
    replicated = salted.select(*key, "_lane").distinct().join(lookup, list(key))
    if tasks is None:
        return salted.join(replicated, [*key, "_lane"], how).drop("_lane")
    task_expr = f"pmod(hash({', '.join(key)}, _lane), {tasks}) AS _task"
    salted, replicated = (
        df.selectExpr("*", task_expr).repartitionById(tasks, "_task")
        for df in (salted, replicated)
    )
    return salted.join(replicated, ["_task", *key, "_lane"], how).drop("_task", "_lane")


def join_in_blocks(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, spreading output pairs evenly across tasks even when both sides share a hot key.

    Each key's cross product is split into a grid of blocks, and each input row is replicated along one grid row or
    column. The task count is based on the number of output pairs, which cannot be inferred from the input sizes.
    Both inputs are scanned multiple times.
    """
    left_counts = left.groupBy(*key).agg(*alias_exprs(_m="count(*)"))
    right_counts = right.groupBy(*key).agg(*alias_exprs(_n="count(*)"))
    key_counts = stage(left_counts.join(right_counts, list(key)))
    n_pairs = key_counts.selectExpr("coalesce(sum(double(_m) * _n), 0)").first()[0]
    tasks = max(
        task_count(left.sparkSession, n_pairs, _PAIRS_PER_TASK),
        get_shuffle_partitions(left.sparkSession),
    )
    block_key = [*key, "_m_block", "_n_block"]

    def assign_blocks(
        rows: DataFrame, count_col: str, other_count_col: str
    ) -> DataFrame:
        hash_cols = ", ".join(rows.columns)
        block_expr = f"pmod(hash({hash_cols}), ceil({count_col} / {BLOCK_SIDE})) AS {count_col}_block"
        replicate_expr = f"explode(sequence(0L, ({other_count_col} - 1) DIV {BLOCK_SIDE})) AS {other_count_col}_block"
        with_counts = join_salted(rows, key_counts, key, salt=hash_cols)
        return with_counts.selectExpr(
            *rows.columns, block_expr, replicate_expr
        ).repartition(tasks, *block_key)

    return (
        assign_blocks(left, "_m", "_n")
        .join(assign_blocks(right, "_n", "_m"), block_key)
        .drop("_m_block", "_n_block")
    )


def highest(rows: DataFrame, column: str) -> int:
    """Return the maximum ID in `column`, or 0 if there are no rows."""
    return rows.selectExpr(f"coalesce(max({column}), 0)").first()[0]
