"""Plain Parquet tables: any reader of the directory sees exactly the table's rows.

Inserts use Spark's append mode. Updates write the affected partitions to a staging directory and swap them in only
once they are complete, so an interrupted job loses no data. Replaced partitions are backed up under
`_work/TABLE/replaced` next to the table. Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliovane.operators.keys import anti_join, semi_join
from heliovane.session import COMPACT_WRITE_OPTIONS, materialize, stage
from heliovane.sources.files import Folder

# Sorting this many rows takes about 0.5 GB of memory per task.
ROWS_PER_FILE = 3_000_000
# A partition is compacted when its file count exceeds SPARE_FILES plus one file per _BYTES_PER_FILE of data.
SPARE_FILES, _BYTES_PER_FILE = 32, 4 * 2**20


class Table:
    """A Parquet table with a declared schema, an optional `key` and an optional integer `partition` column."""

    write_options: Mapping[str, str | int] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = tuple(key)
        self.partition = partition
        self.path = str(path).rstrip("/")
        parent, separator, self._name = self.path.rpartition("/")
        self._parent, self._work = (
            Folder(spark, parent if separator else "."),
            f"_work/{self._name}",
        )
        self._identity = [*filter(None, [partition]), *key]

    def exists(self) -> bool:
        return self._parent.has(self._name)

    def create(self) -> None:
        """Create the table if it doesn't exist, writing an empty Parquet file to record the schema."""
        self.finish_rewrite()
        if not self.exists():
            empty_df = self.read().drop(self.partition or "")
            empty_df.write.parquet(
                f"{self.path}/{self.partition}=0" if self.partition else self.path
            )

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read all or the given partitions. Later appends don't affect the result, but a rewrite invalidates it."""
        if self._parent.has(f"{self._work}/ready"):
            raise OSError(
                f"A rewrite of {self.path} is not finished. If its job was stopped, run that again."
            )
        paths = [
            f"{self._parent.path}/{folder}"
            for folder in self._folders(partitions)
            if self._parent.has(folder)
        ]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def append(
        self, rows: DataFrame, n_rows: int | None = None, like: DataFrame | None = None
    ) -> None:
        """Append `rows`, which are evaluated several times unless the table has no key and `n_rows` is given.

        `like` is a cheaper DataFrame with the same keys, used by tables that sample their own range boundaries.
        """
        n_rows = rows.count() if n_rows is None else n_rows
        if n_rows:
            self._write(rows, self._name, n_rows, None, like)

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, append them and return them."""
        rows = materialize(self._conform(rows))
        self.append(rows)
        return rows

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[int] = (),
        n_rows: int = 0,
        newer: DataFrame | None = None,
    ) -> None:
        """Overwrite the table, or only the given `partitions` if it is partitioned. `n_rows` is a row count estimate.

        If given, `newer` is upserted into `rows` by key before writing.
        """
        self.finish_rewrite()
        staging_dir = f"{self._work}/drafts/{uuid.uuid4().hex}"
        self._write(rows, staging_dir, n_rows, newer)
        for value in partitions if self.partition else ():
            self._parent.make(f"{staging_dir}/{self.partition}={value}")
        self._parent.move(staging_dir, f"{self._work}/ready")
        self.finish_rewrite()

    def rewrite(self, rows: DataFrame, scope: DataFrame | None = None) -> None:
        """Rewrite affected partitions so that `rows` replace the stored rows matching their keys, or `scope` if given."""
        rows = self._conform(rows)
        if partitions := self._partitions_of(rows if scope is None else scope):
            stored = self.read(partitions)
            n_rows = stored.count() + rows.count()
            if scope is None:
                self.replace(stored, partitions, n_rows, newer=rows)
            else:
                self.replace(
                    anti_join(stored, scope, scope.columns).unionByName(rows),
                    partitions,
                    n_rows,
                )

    def upsert(self, rows: DataFrame, scope: DataFrame | None = None) -> None:
        """Upsert like `rewrite`, but rewrite only the partitions where a stored row changes and append to the rest."""
        rows = stage(self._conform(rows), **COMPACT_WRITE_OPTIONS)
        scope = (
            rows.select(*self._identity)
            if scope is None
            else materialize(scope.distinct())
        )
        existing = semi_join(
            self.read(self._partitions_of(scope)), scope, scope.columns
        ).select(*self.schema.names)
        in_changed_partition = self._part.isin(
            self._partitions_of(existing.subtract(rows))
        )
        self.append(
            stage(
                rows.subtract(existing).filter(~in_changed_partition),
                **COMPACT_WRITE_OPTIONS,
            )
        )
        self.rewrite(
            rows.filter(in_changed_partition), scope.filter(in_changed_partition)
        )

    def compact(self, spare_files: int = SPARE_FILES) -> None:
        """Compact partitions that have accumulated many small files from appends."""

        def is_fragmented(folder: str) -> bool:
            n_files, n_bytes = self._parent.usage(folder)
            return n_files > spare_files + n_bytes / _BYTES_PER_FILE

        self.finish_rewrite()
        if self.exists() and is_fragmented(self._name):
            names = self._parent.names(self._name) if self.partition else ["=0"]
            partitions = [int(name.partition("=")[2]) for name in names if "=" in name]
            if fragmented := [
                value for value in partitions if is_fragmented(*self._folders([value]))
            ]:
                rows = self.read(fragmented)
                self.replace(
                    rows if self._identity else rows.hint("rebalance"),
                    fragmented,
                    rows.count(),
                )

    def finish_rewrite(self) -> None:
        """Commit a fully staged rewrite by swapping it in. Writers call this first to recover from an interruption."""
        ready_dir = f"{self._work}/ready"
        if not self._parent.has(ready_dir):
            return
        backup_dir = f"{self._work}/replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        for subpath in (
            [f"/{name}" for name in self._parent.names(ready_dir) if "=" in name]
            if self.partition
            else [""]
        ):
            if self._parent.has(self._name + subpath):
                self._parent.move(self._name + subpath, backup_dir + subpath)
            self._parent.move(ready_dir + subpath, self._name + subpath)
        if self.partition:
            self._parent.move(ready_dir, f"{backup_dir}/_draft")

    @property
    def _part(self) -> Column:
        """The partition column, or the constant 0 for an unpartitioned table."""
        return F.expr(self.partition or "0")

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of `rows` to match the table schema."""
        return rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def _layout(self) -> list[Column]:
        """Return the sort columns that order rows within and across files."""
        return list(map(F.col, self._identity))

    def _dealt(
        self,
        rows: DataFrame,
        newer: DataFrame | None,
        n_rows: int,
        n_ranges: int,
        like: DataFrame | None,
    ) -> DataFrame:
        """Upsert `newer` into `rows` and repartition the result into `n_ranges` ranges of the sort columns."""
        if newer is not None:
            rows = anti_join(rows, newer, self._identity).unionByName(newer)
        if not (sort_columns := self._layout()):
            return rows
        return (
            rows.repartitionByRange(n_ranges, *sort_columns)
            if n_ranges > 1
            else rows.repartition(self._part)
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        n_rows: int,
        newer: DataFrame | None = None,
        like: DataFrame | None = None,
    ) -> None:
        """Write `rows` so that each file holds one sorted range of a single partition."""
        newer = None if newer is None else self._conform(newer)
        rows = self._dealt(
            self._conform(rows), newer, n_rows, math.ceil(n_rows / ROWS_PER_FILE), like
        )
        rows = rows.selectExpr(*self.schema.names)
        if sort_columns := self._layout():
            rows = rows.sortWithinPartitions(*sort_columns)
        writer = rows.write.options(**self.write_options)
        # With the default attempt id, Spark would also commit files left behind by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        writer.parquet(
            f"{self._parent.path}/{folder}", mode="append", partitionBy=self.partition
        )

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        return sorted(
            value for (value,) in rows.select(self._part).distinct().collect()
        )

    def _folders(self, partitions: Sequence[int] | None) -> list[str]:
        if partitions is None or not self.partition:
            return [self._name]
        return [f"{self._name}/{self.partition}={value}" for value in partitions]


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory at `path` with `rows` and return a DataFrame over the written files."""
    Table(rows.sparkSession, path, rows.schema).replace(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
