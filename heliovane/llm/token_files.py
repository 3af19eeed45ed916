"""Read and write token ids as compressed binary files, in document order.

All files share one Huffman code, built from corpus-wide token frequencies. All numbers are little-endian.

    file    "HVTOKEN1", ids per block (u32), vocabulary size (u32), a code length per id (u8), frames
    frame   document count, block count, stream word count, CRC-32 of the body (u32 each); document ids (i64),
            token counts (i64) and null flags (u8); a bit offset per block (u64); the bitstream (u32)

The manifest records each file's `start` offset, the total number of tokens in all preceding files.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.llm import files
from heliovane.llm.huffman import HuffmanCode, compute_code_lengths
from heliovane.llm.texts import (
    LARGE_ROW_WRITE_OPTIONS,
    split_by_offsets,
    flatten_binary,
    cast_to_long,
    iter_chunk_slices,
)
from heliovane.operators.ordering import with_running
from heliovane.session import stage, task_count

_MAGIC = b"HVTOKEN1"
_FILE_HEADER, _FRAME_HEADER = "<8sII", "<IIII"
_FRAME_DTYPES = ("<i8", "<i8", "?", "<u8", "<u4")
_IDS_PER_FRAME = 2**19

_WRITE_RESULT_SCHEMA = (
    "number int, file string, n_docs long, n_tokens long, n_bytes long"
)
_READ_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_files(
    tokens: DataFrame,
    folder: str,
    id_type: np.dtype,
    max_code_bits: int = 20,
    block_size: int = 256,
    ids_per_file: int = 2**25,
) -> DataFrame:
    """Write rows of `doc_id` and `token_ids`, packed as `id_type`, to an empty `folder` and return the manifest.

    Documents are sorted by ascending id, nulls first, with ties broken by their packed tokens. Duplicate rows are
    preserved, and null `token_ids` are treated as empty. Empty input produces no token files.
    """
    spark = tokens.sparkSession
    files.require_empty_folder(spark, folder)
    tokens = stage(
        tokens.select(
            cast_to_long(), F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
        ),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    counts = count_ids(tokens, id_type)
    n_files = task_count(spark, counts.sum(), ids_per_file)
    sorted_tokens = tokens.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id", "token_ids"
    )
    write_partition = partial(
        _write_file,
        folder,
        compute_code_lengths(counts, max_code_bits),
        id_type,
        block_size,
    )
    file_stats = stage(sorted_tokens.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA))
    manifest = with_running(file_stats, "sum", "n_tokens", "number").selectExpr(
        *file_stats.columns, "earlier AS start"
    )
    manifest.write.parquet(f"{folder}/{files.MANIFEST}")
    return spark.read.parquet(f"{folder}/{files.MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, its global token offset `start`, `n_tokens` and `token_ids`.

    Token ids are packed as little-endian unsigned 32-bit integers. A corrupt or truncated file fails the job.
    """
    return files.read_manifest(spark, folder).mapInArrow(
        partial(_read_files, folder), _READ_SCHEMA
    )


def count_ids(tokens: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Count occurrences of each token id. Partitions are pre-aggregated and the driver collects one count per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["token_ids"]):
                id_counts = np.bincount(
                    flatten_binary(batch["token_ids"][chunk])[0].view(id_type),
                    minlength=len(totals),
                )
                id_counts[: len(totals)] += totals
                totals = id_counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = tokens.select("token_ids").mapInArrow(
        count_partition, "id long, n long"
    )
    ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = totals
    return counts


def _write_file(
    folder: str,
    lengths: np.ndarray,
    id_type: np.dtype,
    block_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frame_bytes = _IDS_PER_FRAME * id_type.itemsize
    frames = (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["token_ids"], frame_bytes)
    )
    if (first_frame := next(frames, None)) is None:
        return
    code = HuffmanCode(lengths)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:07}.huff"
    n_docs = 0
    n_tokens = 0
    with files.create_file(folder, file_name) as stream:
        stream.write(
            struct.pack(_FILE_HEADER, _MAGIC, block_size, len(lengths))
            + lengths.tobytes()
        )
        for frame in chain([first_frame], frames):
            packed, offsets = flatten_binary(frame["token_ids"])
            words, block_offsets = code.encode(packed.view(id_type), block_size)
            doc_ids, sizes = frame["doc_id"], np.diff(offsets) // id_type.itemsize
            sections = (
                doc_ids.fill_null(0),
                sizes,
                doc_ids.is_null(),
                block_offsets,
                words,
            )
            body = b"".join(
                np.asarray(section, dtype).tobytes()
                for section, dtype in zip(sections, _FRAME_DTYPES)
            )
            stream.write(
                struct.pack(
                    _FRAME_HEADER,
                    len(frame),
                    len(block_offsets),
                    len(words),
                    zlib.crc32(body),
                )
                + body
            )
            n_docs, n_tokens = n_docs + len(frame), n_tokens + int(sizes.sum())
        file_stats = dict(n_docs=[n_docs], n_tokens=[n_tokens], n_bytes=[stream.tell()])
    yield pa.record_batch(
        dict(
            number=pa.array([partition_id], pa.int32()), file=[file_name], **file_stats
        )
    )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{entry['file']}"
        start = entry["start"]
        for doc_ids, sizes, ids in _read_frames(path, entry["n_bytes"]):
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            columns = dict(
                doc_id=doc_ids,
                start=start + offsets[:-1],
                n_tokens=sizes,
                token_ids=split_by_offsets(ids, offsets),
            )
            yield pa.record_batch(columns)
            start += len(ids)


def _read_frames(
    path: str, n_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, per-document token counts and concatenated token ids of each frame in a file."""
    with files.open_file(path) as stream:

        def read_exact(size: int) -> bytes:
            nonlocal n_bytes
            if size > n_bytes or len(data := stream.read(size)) < size:
                raise ValueError(f"{path} is damaged: it ends too early.")
            n_bytes -= size
            return data

        magic, block_size, vocab_size = struct.unpack(
            _FILE_HEADER, read_exact(struct.calcsize(_FILE_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError(f"{path} is no token file.")
        code = HuffmanCode(np.frombuffer(read_exact(vocab_size), np.uint8))
        while n_bytes:
            n_docs, n_blocks, n_words, checksum = struct.unpack(
                _FRAME_HEADER, read_exact(struct.calcsize(_FRAME_HEADER))
            )
            counts = n_docs, n_docs, n_docs, n_blocks, n_words
            sections = [
                read_exact(count * np.dtype(dtype).itemsize)
                for count, dtype in zip(counts, _FRAME_DTYPES)
            ]
            if zlib.crc32(b"".join(sections)) != checksum:
                raise ValueError(f"{path} is damaged: a frame fails its checksum.")
            doc_ids, sizes, is_null, block_offsets, words = map(
                np.frombuffer, sections, _FRAME_DTYPES
            )
            ids = code.decode(words, block_offsets, block_size).ravel()[: sizes.sum()]
            yield pa.array(doc_ids, mask=is_null), sizes, ids.astype("<u4", copy=False)
