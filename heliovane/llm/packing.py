"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliovane.llm.texts import (
    LARGE_ROW_WRITE_OPTIONS,
    split_by_offsets,
    positions_within_runs,
    iter_chunk_slices,
)
from heliovane.llm.tokenizer import TEXT_BYTES_AT_ONCE, Tokenizer, coalesce_documents
from heliovane.operators.ordering import with_running
from heliovane.session import get_shuffle_partitions, stage

END_OF_TEXT_ID = 50256


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int = END_OF_TEXT_ID,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Tokenize and split `docs` with `split_into_sequences`, then batch the result with `batch_by_length`."""
    sequences_df = stage(
        split_into_sequences(docs, tokenizer, end_id, max_length),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    return batch_by_length(sequences_df, n_buckets, token_budget)


def split_into_sequences(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the ids into sequences of `max_length` plus a remainder.

    Returns `doc_id`, `piece`, `n_tokens` and `token_ids`. No token is dropped. Null or empty text yields one sequence
    containing only `end_id`. Duplicate rows and rows with a null id are processed like any other.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"], TEXT_BYTES_AT_ONCE)
        ):
            token_ids, offsets = tokenizer.encode(chunk["text"], end_id)
            n_pieces = -(-np.diff(offsets) // max_length)
            row_idx = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_idx = positions_within_runs(n_pieces)
            piece_offsets = np.append(
                offsets[row_idx] + piece_idx * max_length, len(token_ids)
            )
            columns = dict(
                piece=piece_idx,
                n_tokens=np.diff(piece_offsets),
                token_ids=split_by_offsets(token_ids, piece_offsets),
            )
            yield pa.record_batch(dict(doc_id=chunk["doc_id"].take(row_idx), **columns))

    return coalesce_documents(docs).mapInArrow(
        split_batches, "doc_id long, piece long, n_tokens long, token_ids binary"
    )


def batch_by_length(
    sequences_df: DataFrame, n_buckets: int, token_budget: int
) -> DataFrame:
    """Add `bucket`, `padded_length`, `batch_id` and `slot` columns to the output of `split_into_sequences`.

    A batch holds as many padded sequences from one bucket as fit into `token_budget`; only a bucket's last batch
    may hold fewer. Batch ids are consecutive from 0. Within a bucket, sequences are assigned in the order of a
    hash of `doc_id`, `piece` and `n_tokens`, which mixes sources and does not depend on partitioning.
    `sequences_df` is scanned three times.
    """
    # The histogram has at most one row per possible length.
    histogram = np.array(
        sorted(sequences_df.groupBy("n_tokens").count().collect()), np.int64
    ).reshape(-1, 2)
    lengths, counts = histogram.T
    if lengths.max(initial=0) > token_budget:
        raise ValueError(
            f"A sequence of {lengths.max()} tokens does not fit into a batch of {token_budget}."
        )
    bounds = compute_bucket_bounds(lengths, counts, n_buckets)
    rows_per_batch = token_budget // bounds
    bucket_sizes = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, bounds)], prepend=0
    )
    n_batches = -(-bucket_sizes // rows_per_batch)

    def lookup_by_bucket(values: np.ndarray) -> str:
        return (
            f"get(CAST(array({', '.join(map(str, values))}) AS ARRAY<BIGINT>), bucket)"
        )

    bucket_expr = " + ".join(["0", *(f"int(n_tokens > {bound})" for bound in bounds)])
    bucketed_df = sequences_df.selectExpr(
        "*", f"{bucket_expr} AS bucket", "xxhash64(doc_id, piece, n_tokens) AS draw"
    )
    # Hashes are uniformly distributed, so equal-width ranges spread even the largest bucket across all tasks.
    hash_splits = np.linspace(
        -(2.0**63), 2.0**63, get_shuffle_partitions(sequences_df.sparkSession) + 2
    )[1:-1].tolist()
    return with_running(
        bucketed_df, "sum", "1L", "draw", by=["bucket"], cuts=hash_splits
    ).selectExpr(
        *sequences_df.columns,
        "bucket",
        f"{lookup_by_bucket(bounds)} AS padded_length",
        f"{lookup_by_bucket(np.cumsum(n_batches) - n_batches)} + earlier DIV {lookup_by_bucket(rows_per_batch)} AS batch_id",
        f"earlier % {lookup_by_bucket(rows_per_batch)} AS slot",
    )


def compute_bucket_bounds(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return up to `n_buckets` padded lengths that minimise padding for a histogram of ascending `lengths`.

    Uses dynamic programming: `cost[k, j]` is the minimum padded size of the `j` shortest lengths in at most `k`
    buckets. Ties are broken in favour of the lower boundary.
    """
    if n_buckets < 1:
        raise ValueError("There must be at least one bucket.")
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    cost = np.zeros((n_buckets + 1, len(lengths) + 1), np.int64)
    cost[0, 1:] = np.iinfo(np.int64).max // 2
    best_split = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        cost[1:, end], best_split[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = best_split[n_buckets + 1 - len(bounds), end]
    return np.array(bounds[::-1], np.int64)
