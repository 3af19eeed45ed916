"""Read tables from a single-file SQLite database for migration to the cluster."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

IDS_PER_TASK = 2_000_000
_MAX_TASKS = 10_000
_ROWS_PER_BATCH = 20_000


def _connect_read_only(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"{Path(path).as_uri()}?mode=ro", uri=True))


def _column_select_expr(field: StructField) -> str:
    """Build the SELECT expression for a field. SQLite allows text in REAL columns; such values are read as null."""
    column = f'"{field.name}"'
    if isinstance(field.dataType, DoubleType):
        return f"CASE WHEN typeof({column}) IN ('real', 'integer') THEN CAST({column} AS REAL) END"
    return column


def read_sqlite(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType,
    ids_per_task: int = IDS_PER_TASK,
) -> DataFrame:
    """Read a SQLite table in parallel, one rowid range per task. `path` must be accessible from every executor."""
    path = str(Path(path).resolve())
    with _connect_read_only(path) as conn:
        min_rowid, max_rowid = (
            conn.execute(f'SELECT {agg}(rowid) FROM "{table}"').fetchone()[0]
            for agg in ("min", "max")
        )
    if min_rowid is None:
        return spark.createDataFrame([], schema)
    step = max(ids_per_task, (max_rowid - min_rowid) // _MAX_TASKS + 1)
    query = f'SELECT {", ".join(map(_column_select_expr, schema))} FROM "{table}" WHERE rowid BETWEEN ? AND ?'
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect_read_only(path) as conn:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = conn.execute(query, (start, min(start + step - 1, max_rowid)))
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    yield pa.record_batch(
                        [list(column) for column in zip(*rows)], schema=arrow_schema
                    )

    return spark.range(
        min_rowid, max_rowid + 1, step, (max_rowid - min_rowid) // step + 1
    ).mapInArrow(read_ranges, schema)
