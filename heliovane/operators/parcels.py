"""Moving many narrow rows to given tasks in compressed parcels.

Row by row, a reading takes several times the space that it has in a Parquet file. So each task hands the shuffle its
rows for another task as a few small Parquet buffers.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A task holds about this many unpacked rows at a time.
_ROWS_PER_CHUNK = 500_000
# A part that is gathered whole has about this many rows. For fewer rows in all, a plain shuffle is quicker.
ROWS_PER_PART = 1_500_000
_ROWS_PER_BATCH = 2**16
_PARCEL_SCHEMA = "part int, parcel binary"


def deal(
    rows: DataFrame,
    n_parts: int,
    newer: DataFrame | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Move each row to the partition that its integer `_part` names, and drop that column.

    `newer` rows, with the same columns, take the place of the rows with their `key`, which must have the same part.
    """

    def packed(unpacked: DataFrame, is_newer: bool) -> DataFrame:
        return unpacked.mapInArrow(_pack, _PARCEL_SCHEMA).selectExpr(
            "*", f"{is_newer} AS is_newer"
        )

    parcels = (
        packed(rows, False)
        if newer is None
        else packed(rows, False).union(packed(newer, True))
    )
    schema = rows.drop("_part").schema.toNullable()
    return parcels.repartitionById(n_parts, "part").mapInArrow(
        partial(_unpack, list(key)), schema
    )


def gather(
    rows: DataFrame,
    n_parts: int,
    finish: Callable[[int, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Bring the rows of each integer `_part` together, and return what `finish` makes of its number and its rows."""
    return shuffle_parcels(rows, n_parts).mapInArrow(
        partial(_finalize_partitions, finish), schema.toNullable()
    )


def firsts(
    rows: DataFrame, n_parts: int, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The row of each `key` that comes first by the `order` columns. The rows of a key must have the same `_part`.

    Rows are reduced before they are packed as well, so a key that is repeated without end costs one row per portion.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _iter_chunks(batches):
            yield from _pack(_deduplicate_table(portion, key, order).to_batches())

    finish = partial(
        _finalize_partitions,
        lambda _, gathered: _deduplicate_table(gathered, key, order),
    )
    schema = rows.drop("_part").schema.toNullable()
    return (
        rows.mapInArrow(pack, _PARCEL_SCHEMA)
        .repartitionById(n_parts, "part")
        .mapInArrow(finish, schema)
    )


def shuffle_parcels(rows: DataFrame, n_parts: int) -> DataFrame:
    """The rows of each integer `_part`, still packed, as `part` and `parcel` in the partition of that number."""
    return rows.mapInArrow(_pack, _PARCEL_SCHEMA).repartitionById(n_parts, "part")


def unpack_parcels(parcels: Iterable[bytes]) -> pa.Table:
    """The rows of one or more parcels."""
    opened = (
        pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)
        for parcel in parcels
    )
    return pa.concat_tables(opened).combine_chunks()


def _deduplicate_table(
    rows: pa.Table, key: Sequence[str], order: Sequence[str]
) -> pa.Table:
    rows = rows.combine_chunks()
    ranked = pc.sort_indices(rows, [(column, "ascending") for column in order])
    places = (
        rows.select(key)
        .take(ranked)
        .append_column("_place", pa.array(np.arange(len(rows))))
    )
    best = places.group_by(list(key), use_threads=False).aggregate([("_place", "min")])[
        "_place_min"
    ]
    return rows.take(ranked.take(np.sort(best.to_numpy())))


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n_rows = [], 0
    for batch in batches:
        held.append(batch)
        if (n_rows := n_rows + batch.num_rows) >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(held)
            held, n_rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _choose_encodings(schema: pa.Schema) -> dict:
    """Ids and times differ little from row to row, and measured values recur. Both hold in small parcels too."""
    deltas = {}
    for field in schema:
        if pa.types.is_integer(field.type) or pa.types.is_timestamp(field.type):
            deltas[field.name] = "DELTA_BINARY_PACKED"
        elif field.type in (pa.string(), pa.large_string()):
            deltas[field.name] = "DELTA_BYTE_ARRAY"
    return dict(
        column_encoding=deltas,
        use_dictionary=[name for name in schema.names if name not in deltas],
    )


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for portion in _iter_chunks(batches):
        # All columns become nullable, so that parcels from any source unpack to one schema.
        portion = pa.table(portion.columns, names=portion.column_names).sort_by("_part")
        encodings = _choose_encodings(portion.drop_columns("_part").schema)
        for part, start, size in zip(
            *np.unique(
                portion["_part"].to_numpy(), return_index=True, return_counts=True
            )
        ):
            rows = portion.slice(start, size).drop_columns("_part")
            parcel = pa.BufferOutputStream()
            pq.write_table(
                rows, parcel, compression="zstd", write_statistics=False, **encodings
            )
            yield pa.record_batch(
                {
                    "part": pa.array([part], pa.int32()),
                    "parcel": [parcel.getvalue().to_pybytes()],
                }
            )


def _unpack(
    key: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    received = [row for batch in batches for row in batch.to_pylist()]

    def opened(is_newer: bool) -> Iterator[pa.RecordBatch]:
        for row in received:
            if row["is_newer"] == is_newer:
                yield from pq.ParquetFile(pa.BufferReader(row["parcel"])).iter_batches(
                    use_threads=False
                )

    replaced = []
    for batch in opened(True):
        replaced.append(batch.select(key))
        yield batch
    for portion in _iter_chunks(opened(False)):
        if replaced:
            portion = portion.join(
                pa.Table.from_batches(replaced),
                key,
                join_type="left anti",
                use_threads=False,
            )
        yield from portion.to_batches()


def _finalize_partitions(
    finish: Callable[[int, pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    received = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            received[row["part"]].append(row["parcel"])
    for part, parcels in received.items():
        yield from finish(part, unpack_parcels(parcels)).to_batches(_ROWS_PER_BATCH)
