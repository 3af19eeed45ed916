"""Exact substring deduplication, with a count-min sketch as a prefilter to skip most of the exact matching.

Documents are hash-partitioned into buckets of a few megabytes. This is the only shuffle of text, and three passes
read its output:

1. Each bucket counts its word windows in a sketch. The sketch grows with the corpus, so it is sharded: buckets
   send their non-zero cells to the shards, which sum the counts and return which of those cells reached two.
2. A window is a duplicate candidate if all its cells reached two. The sketch only overestimates, so there are no
   false negatives. Only candidates are grouped, by a 128-bit digest of their words. They are packed into one row
   per bucket and digest shard, which avoids shuffling and sorting a row per window.
3. Each bucket receives the positions of its confirmed duplicate windows and removes their words.

A bucket emits each cell and digest only once, so even a passage found in a third of all documents causes no skew.
"""

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from heliovane.llm.texts import (
    split_by_offsets,
    flatten_binary,
    cast_to_long,
    positions_within_runs,
    iter_chunk_slices,
    rehash,
    hash_ranges,
    to_utf8,
    hash_words,
)
from heliovane.session import get_shuffle_partitions, task_count

# A word plus its space averages about six bytes, giving each sketch row a load factor of about 1/6.
CELLS_PER_BYTE = 1.0
_MAX_CELLS_PER_SHARD = 2**25
_BUCKETS_PER_TASK = 16
_DIGEST_BYTES = 16

_CELLS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "shard": pa.int64(), "cells": pa.binary()}
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shard": pa.int64(),
        "positions": pa.binary(),
        "digests": pa.binary(),
    }
)
_DUPLICATES_SCHEMA = pa.schema({"bucket": pa.int64(), "positions": pa.binary()})
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        n_words=pa.int64(),
        n_removed=pa.int64(),
        removed=pa.list_(_SPAN_TYPE),
        text=pa.binary(),
    )
)


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, **search_options: float
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs at another position in any document.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including
    the first, and duplicates are detected on the original input. For each row, returns `doc_id`, `n_words`,
    `n_removed`, the `removed` word index ranges (end exclusive) and `text`, the remaining words joined by spaces.
    Null or empty text has no words, and no words are removed from text shorter than a window. Matching ignores
    document ids, so repeated rows count as duplicates of each other. `search_options` are passed to `WindowSearch`
    and only affect performance, never the result.
    """
    search = WindowSearch(docs, window, **search_options)
    cogrouped = search.buckets.groupBy("bucket").cogroup(
        search.verdicts().groupBy("bucket")
    )
    deduped = cogrouped.applyInArrow(
        lambda rows, flagged: _remove_duplicate_spans(window, rows, flagged),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    return deduped.withColumn("text", F.col("text").cast("string"))


class WindowSearch:
    """Duplicate window detection (passes 1 and 2). A window's position is the index of its first word in its bucket."""

    def __init__(
        self,
        docs: DataFrame,
        window: int,
        depth: int = 2,
        cells_per_byte: float = CELLS_PER_BYTE,
        bucket_bytes: int = 8 * 2**20,
    ):
        if window < 1 or depth < 1:
            raise ValueError(
                "A window needs at least one word, and the sketch at least one row."
            )
        spark = docs.sparkSession
        texts = docs.select(cast_to_long(), to_utf8("text").alias("text"))
        n_bytes = texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
        n_buckets = task_count(spark, n_bytes, bucket_bytes)
        self._tasks = max(get_shuffle_partitions(spark), n_buckets // _BUCKETS_PER_TASK)
        bucketed = texts.withColumn(
            "bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_buckets))
        )
        self.buckets = bucketed.repartition(self._tasks, "bucket")
        width = max(math.ceil(n_bytes * cells_per_byte), 1)
        n_shards = task_count(spark, depth * width, _MAX_CELLS_PER_SHARD)
        self._sketch = _CountMinSketch(
            window, depth, width, math.ceil(depth * width / n_shards)
        )
        # Even if every window is a candidate, a digest shard holds no more windows than a bucket does.
        self._digest_shards = n_buckets

    def candidates(self) -> DataFrame:
        """Return windows with a merged sketch count of at least two, as packed `positions` and `digests` by `shard`."""
        sketch = self._sketch
        n_shards = self._digest_shards
        cells_schema = from_arrow_schema(_CELLS_SCHEMA)
        partial_counts = self.buckets.groupBy("bucket").applyInArrow(
            lambda rows: sketch.count(rows), cells_schema
        )
        shards = partial_counts.repartition(self._tasks, "shard").groupBy("shard")
        cell_bitmaps = shards.applyInArrow(
            lambda rows: sketch.merge(rows), cells_schema
        )
        cogrouped = self.buckets.groupBy("bucket").cogroup(
            cell_bitmaps.groupBy("bucket")
        )
        schema = from_arrow_schema(_CANDIDATES_SCHEMA)
        return cogrouped.applyInArrow(
            lambda rows, bitmaps: _find_candidates(sketch, n_shards, rows, bitmaps),
            schema,
        )

    def verdicts(self) -> DataFrame:
        """Return rows of `bucket` and packed candidate `positions`, with confirmed duplicates flagged."""
        shards = self.candidates().repartition(self._tasks, "shard").groupBy("shard")
        return shards.applyInArrow(
            _confirm_duplicates, from_arrow_schema(_DUPLICATES_SCHEMA)
        )


class _CountMinSketch:
    """Layout of a count-min sketch whose counters saturate at two. Its rows are concatenated and split into shards."""

    def __init__(self, window: int, depth: int, width: int, shard_size: int):
        self.window = window
        self.depth = depth
        self.width = width
        self.shard_size = shard_size

    def count(self, rows: pa.Table) -> pa.Table:
        """Build the partial sketch for one bucket, with one row per shard in which it has non-zero cells."""
        _, hashes = _hash_windows(rows["text"].to_pylist(), self.window)
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        shards, sizes = np.unique(cells // self.shard_size, return_counts=True)
        parts = _encode_delta_varints(cells % self.shard_size, counts > 1, sizes)
        return pa.table(
            [pa.repeat(rows["bucket"][0], len(shards)), shards, parts], _CELLS_SCHEMA
        )

    def merge(self, parts: pa.Table) -> pa.Table:
        """Sum one shard's partial sketches and return, for each, a bitmap of which of its cells reached two."""
        counters = np.zeros(self.shard_size, np.uint8)
        packed = parts["cells"].combine_chunks()
        bitmaps = []
        for cells, is_saturated, _ in (
            _decode_delta_varints(packed[chunk]) for chunk in iter_chunk_slices(packed)
        ):
            cells, counts = np.unique(
                np.concatenate([cells, cells[is_saturated]]), return_counts=True
            )
            counters[cells] = np.minimum(counters[cells] + counts, 2)
        for cells, _, sizes in (
            _decode_delta_varints(packed[chunk]) for chunk in iter_chunk_slices(packed)
        ):
            bit_indices, offsets = _compute_bit_layout(sizes)
            bits = np.zeros(8 * offsets[-1], bool)
            bits[bit_indices] = counters[cells] > 1
            bitmaps.append(split_by_offsets(np.packbits(bits), offsets))
        return pa.table(
            [parts["bucket"], parts["shard"], pa.concat_arrays(bitmaps)], _CELLS_SCHEMA
        )

    def candidates(self, texts: list[bytes], bitmaps: pa.Table) -> np.ndarray:
        """Return the positions of a bucket's windows whose count reached two in every sketch row."""
        positions, hashes = _hash_windows(texts, self.window)
        cells, inverse = np.unique(self._cells(hashes), return_inverse=True)
        bit_indices, _ = _compute_bit_layout(
            np.unique(cells // self.shard_size, return_counts=True)[1]
        )
        bits = np.unpackbits(
            flatten_binary(bitmaps.sort_by("shard")["cells"].combine_chunks())[0]
        )
        return positions[bits[bit_indices][inverse].reshape(self.depth, -1).all(axis=0)]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cell index of every window in each sketch row, in row-major order."""
        rows = [
            (rehash(hashes, row) % self.width).view(np.int64) + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(rows)


def _find_candidates(
    sketch: _CountMinSketch, n_shards: int, rows: pa.Table, bitmaps: pa.Table
) -> pa.Table:
    """Return one bucket's candidates grouped by digest shard, flagging duplicates within the bucket."""
    texts = _sort_bucket(rows)["text"].to_pylist()
    bucket = rows["bucket"][0]
    positions = sketch.candidates(texts, bitmaps)
    digests = np.frombuffer(
        b"".join(_iter_window_digests(texts, positions, sketch.window)), np.int64
    ).reshape(-1, 2)
    is_first, is_duplicate = _flag_duplicate_digests(digests)
    # Later occurrences are known duplicates, so they are routed to a dedicated per-bucket shard without a digest.
    shard = np.where(is_first, digests[:, 0] % n_shards, n_shards + bucket.as_py())
    order, (shards, sizes) = np.argsort(shard, kind="stable"), np.unique(
        shard, return_counts=True
    )
    packed_digests = split_by_offsets(
        digests[order[is_first[order]]].ravel(),
        2 * np.append(0, np.cumsum(sizes * (shards < n_shards))),
    )
    packed_positions = _encode_delta_varints(
        positions[order], is_duplicate[order], sizes
    )
    return pa.table(
        [pa.repeat(bucket, len(shards)), shards, packed_positions, packed_digests],
        _CANDIDATES_SCHEMA,
    )


def _confirm_duplicates(parts: pa.Table) -> pa.Table:
    """Group one shard's digests and additionally flag windows that occur in multiple buckets."""
    positions, is_duplicate, sizes = _decode_delta_varints(
        parts["positions"].combine_chunks()
    )
    _, is_cross_bucket = _flag_duplicate_digests(
        flatten_binary(parts["digests"].combine_chunks())[0]
    )
    is_duplicate[np.flatnonzero(is_cross_bucket)] = True
    return pa.table(
        [parts["bucket"], _encode_delta_varints(positions, is_duplicate, sizes)],
        _DUPLICATES_SCHEMA,
    )


def _flag_duplicate_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over concatenated digests: first occurrences, and values that occur more than once."""
    n_digests = digests.nbytes // _DIGEST_BYTES
    values = pa.Array.from_buffers(
        pa.binary(_DIGEST_BYTES), n_digests, [None, pa.py_buffer(digests.ravel())]
    )
    # Dictionary indices are assigned in order of first occurrence.
    indices = values.dictionary_encode().indices.to_numpy()
    return (
        np.diff(np.maximum.accumulate(indices), prepend=-1) > 0,
        np.bincount(indices)[indices] > 1,
    )


def _encode_delta_varints(
    values: np.ndarray, flags: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Encode runs of ascending cell indices or positions as varints of `2 * delta + flag`, about two bytes each."""
    flagged_deltas = (
        2 * np.where(positions_within_runs(sizes), np.diff(values, prepend=0), values)
        + flags
    )
    n_bytes = 1 + np.searchsorted(128 ** np.arange(1, 5), flagged_deltas, "right")
    data = (
        np.repeat(flagged_deltas, n_bytes) >> 7 * positions_within_runs(n_bytes)
    ).astype(np.uint8) | 128
    ends = np.cumsum(n_bytes)
    data[ends - 1] &= 127
    return split_by_offsets(data, np.append(0, ends[np.cumsum(sizes) - 1]))


def _decode_delta_varints(
    packed: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_binary(packed)
    ends = np.flatnonzero(data < 128) + 1
    n_bytes = np.diff(ends, prepend=0)
    sizes = np.diff(np.searchsorted(ends, offsets, "right"))
    flagged_deltas = np.add.reduceat(
        (data & 127) << 7 * positions_within_runs(n_bytes), ends - n_bytes
    )
    prefix_sums = np.append(0, np.cumsum(flagged_deltas >> 1))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[np.cumsum(sizes) - sizes], sizes),
        flagged_deltas & 1 == 1,
        sizes,
    )


def _compute_bit_layout(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit indices and byte offsets for consecutive byte-aligned bitmaps of the given sizes."""
    offsets = np.append(0, np.cumsum((sizes + 7) // 8))
    return np.repeat(8 * offsets[:-1], sizes) + positions_within_runs(sizes), offsets


def _sort_bucket(rows: pa.Table) -> pa.Table:
    """Sort a bucket deterministically so that window positions don't depend on input row order."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _hash_windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and rolling hash of every window that doesn't cross a document boundary."""
    hashes_by_text = [hash_words(text.split()) for text in texts]
    word_hashes = np.concatenate(hashes_by_text)
    sizes = np.array([len(hashes) for hashes in hashes_by_text])
    positions = np.flatnonzero(
        np.repeat(np.cumsum(sizes), sizes) - np.arange(len(word_hashes)) >= window
    )
    return positions, hash_ranges(word_hashes, positions, positions + window)


def _group_positions_by_text(
    texts: list[bytes], positions: np.ndarray
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield each text's words and the positions within it, relative to its start. `positions` must be ascending."""
    word_offset = 0
    for words in map(bytes.split, texts):
        start, end = np.searchsorted(positions, [word_offset, word_offset + len(words)])
        yield words, positions[start:end] - word_offset
        word_offset += len(words)


def _iter_window_digests(
    texts: list[bytes], positions: np.ndarray, window: int
) -> Iterator[bytes]:
    for words, starts in _group_positions_by_text(texts, positions):
        if len(starts):
            joined, offsets = b" ".join(words), np.cumsum(
                [0, *map(len, words)]
            ) + np.arange(len(words) + 1)
            byte_ranges = zip(
                offsets[starts].tolist(), (offsets[starts + window] - 1).tolist()
            )
            yield b"".join(
                [
                    xxhash.xxh3_128_digest(joined[start:end])
                    for start, end in byte_ranges
                ]
            )


def _remove_duplicate_spans(
    window: int, rows: pa.Table, flagged_candidates: pa.Table
) -> pa.Table:
    rows, results = _sort_bucket(rows), []
    candidates, is_duplicate, _ = _decode_delta_varints(
        flagged_candidates["positions"].combine_chunks()
    )
    positions = np.sort(candidates[is_duplicate])
    for doc_id, (words, starts) in zip(
        rows["doc_id"].to_pylist(),
        _group_positions_by_text(rows["text"].to_pylist(), positions),
    ):
        remaining_words, spans = words, []
        if len(starts):
            breaks = np.flatnonzero(np.diff(starts) > window)
            keep_mask = np.ones(len(words), bool)
            for start, last_start in zip(
                starts[[0, *(breaks + 1)]], starts[[*breaks, -1]]
            ):
                spans.append(dict(start=start, end=last_start + window))
                keep_mask[start : last_start + window] = False
            remaining_words = list(compress(words, keep_mask.tolist()))
        word_counts = dict(
            n_words=len(words), n_removed=len(words) - len(remaining_words)
        )
        results.append(
            dict(
                doc_id=doc_id,
                **word_counts,
                removed=spans,
                text=b" ".join(remaining_words)
            )
        )
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)
