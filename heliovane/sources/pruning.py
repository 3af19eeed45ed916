"""Prune a large table to the rows a batch can match, so that a small load avoids shuffling the whole store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions import alias_exprs, times
from heliovane.session import estimated_bytes, materialize

# For tables up to this size, a full scan is cheaper than pruning.
SMALL_TABLE_BYTES = 128 * 2**20
# Maximum number of batch keys to broadcast. Each key is only a few numeric values.
MOST_BROADCAST_KEYS = 1_000_000
MAX_TIME_SPANS = 36


def is_small(table: DataFrame) -> bool:
    return estimated_bytes(table) <= SMALL_TABLE_BYTES


def prune_by_key(table: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Filter `table` to rows whose numeric `key` occurs in `batch`, unless pruning is not worth the cost."""
    return table if is_small(table) else filter_by_batch_keys(table, batch, key)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter `table` to rows whose numeric `key` occurs in `batch`, using a broadcast semi join to avoid a shuffle.

    Return `table` unchanged if there are too many keys to broadcast.
    """
    keys = materialize(batch.selectExpr(*key).distinct())
    return (
        table.join(F.broadcast(keys), list(key), "left_semi")
        if keys.count() <= MOST_BROADCAST_KEYS
        else table
    )


class BatchExtent:
    """The locations, months and time ranges covered by a batch of readings with `observed_at` and `obs_month`."""

    _PAIR = ("location_id", "obs_month")

    def __init__(self, batch: DataFrame):
        location_months = batch.groupBy(*self._PAIR).agg(
            *alias_exprs(first="min(observed_at)", last="max(observed_at)")
        )
        self._pairs = materialize(location_months)
        range_exprs = dict(
            first=times.format_timestamp("min(first)"),
            last=times.format_timestamp("max(last)"),
        )
        self._months = (
            self._pairs.groupBy("obs_month")
            .agg(*alias_exprs(n_pairs="count(*)", **range_exprs))
            .collect()
        )

    @property
    def months(self) -> list[int]:
        return [month.obs_month for month in self._months]

    def in_times(self, stored: DataFrame) -> DataFrame:
        """Filter to the batch's time range in each month, where useful, so min/max statistics can skip files."""
        range_predicates = [
            f"timestamp_utc >= '{month.first}' AND timestamp_utc <= '{month.last}'"
            for month in self._months
        ]
        should_prune = 0 < len(range_predicates) <= MAX_TIME_SPANS and all(
            month.first for month in self._months
        )
        return stored.filter(" OR ".join(range_predicates)) if should_prune else stored

    def by_location(self, stored: DataFrame) -> DataFrame:
        """Filter to the batch's (location, month) keys with a broadcast semi join, unless there are too many keys."""
        if sum(month.n_pairs for month in self._months) > MOST_BROADCAST_KEYS:
            return stored
        return stored.join(
            F.broadcast(self._pairs.selectExpr(*self._PAIR)),
            list(self._PAIR),
            "left_semi",
        )
