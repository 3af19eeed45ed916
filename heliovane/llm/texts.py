"""Helpers for processing text with NumPy in bounded chunks, plus shared hashing and sampling utilities."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate chunk size for text processing, which bounds intermediate array sizes. A longer text is not split.
CHUNK_BYTES = 2**20

# Parquet options for intermediate tables with large values: compressed, with row groups that fit in task memory.
LARGE_ROW_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}

# SplitMix64 constants: the odd increment and the finaliser multipliers.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def to_utf8(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def cast_to_long(col_name: str = "doc_id") -> Column:
    return F.col(col_name).cast("long").alias(col_name)


def row_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(cast_to_long(), F.xxhash64(to_utf8("text")).alias("text_hash"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows, selected by content hash so that the result is deterministic."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**40))
    sampled = df.where(row_hash < 2**40 * 2 * max_rows // max(df.count(), max_rows))
    return sampled.distinct().orderBy(row_hash).limit(max_rows)


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices that split binary `values` into chunks of about `chunk_bytes` bytes."""
    chunk_ids = (
        np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of binary `values`, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into binary values at `offsets`, which are measured in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def apply_text_udf(
    func: Callable[[pa.Array], Sequence],
    return_type: str,
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of UTF-8 texts in an Arrow UDF, returning a column of SQL type `return_type`."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield pa.array(func(texts[chunk]), arrow_type)

    return F.arrow_udf(apply_in_chunks, return_type)(to_utf8(text_col))


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes. Several times faster than `to_pylist` for many short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts to strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash modulo 2**64 of each `values[start:end]`, in time independent of the range lengths."""
    powers, inv_powers = (
        np.cumprod(np.full(len(values), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inv_powers[starts]


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Derive new 64-bit hashes from `hashes`. Different seeds give uncorrelated results."""
    mixed = hashes + np.uint64((seed + 1) * _HASH_BASE % 2**64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> 30
        mixed *= np.uint64(multiplier)
    return mixed ^ mixed >> 31


def iter_windows(words: Sequence[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Yield every sliding window of `size` consecutive words."""
    return zip(*(words[start:] for start in range(size)))


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
