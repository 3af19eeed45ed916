"""Spark session configuration and shared storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_STAGING_SCOPE = "heliovane.staging.scope"

# Results do not depend on these settings, the session time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Weather data compresses so well that even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the Python call site of every expression often takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of a streaming load generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Write options for data as large as the readings. Small row groups bound read memory for long strings and arrays.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 2**20}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("heliovane").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="heliovane-"))
    return sc.getCheckpointDir()


def resolve_work_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return `folder` if given, otherwise a unique path under the shared folder."""
    return str(
        folder or f"{get_shared_folder(spark).rstrip('/')}/heliovane-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def stage(
    rows: DataFrame, partition: str | None = None, **write_options: str | int
) -> DataFrame:
    """Write `rows` to a new Parquet staging folder and read it back.

    Prefer this to `materialize` for results as large as the readings, since Parquet is compact and columnar.
    Filters on the `partition` column benefit from partition pruning.
    The folder is deleted when the application or the enclosing `staging_scope` exits.
    """
    spark = rows.sparkSession
    scope = spark.sparkContext.getLocalProperty(_STAGING_SCOPE)
    folder = f"{scope}/{uuid.uuid4().hex}" if scope else resolve_work_folder(spark)
    rows.write.options(**write_options).parquet(
        folder, mode="errorifexists", partitionBy=partition
    )
    if not scope:
        file_system, staging_path = _get_fs_and_path(spark, folder)
        file_system.deleteOnExit(staging_path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Direct `stage` output from this thread and its `run_concurrently` actions to a new folder, deleted on exit."""
    sc = spark.sparkContext
    folder = resolve_work_folder(spark)
    (file_system, staging_path), outer_scope = _get_fs_and_path(
        spark, folder
    ), sc.getLocalProperty(_STAGING_SCOPE)
    file_system.mkdirs(staging_path)
    sc.setLocalProperty(_STAGING_SCOPE, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_STAGING_SCOPE, outer_scope)
        file_system.delete(staging_path, True)


def _get_fs_and_path(spark: SparkSession, folder: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive work. Large scans are returned unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores) if estimated_bytes(rows) < cores * 2 * 2**20 else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, total_work: float, max_per_task: float) -> int:
    """Return the number of tasks needed for `total_work` at up to `max_per_task` each, with at least one per core."""
    return max(
        math.ceil(total_work / max_per_task), spark.sparkContext.defaultParallelism
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
