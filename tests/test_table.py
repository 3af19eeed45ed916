import pytest
from pyspark.errors import PySparkException

from heliovane.loading.migration import copy_readings
from heliovane.schemas import build_schema
from heliovane.sources import table as table_module
from heliovane.sources.files import Folder
from heliovane.sources.store import WeatherStore
from heliovane.sources.table import Table, publish
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    hour,
    read_with_plain_spark,
    make_readings_df,
)

SCHEMA = build_schema(id="long", value="string", part="integer")


@pytest.fixture(params=[None, "part"])
def table(request, spark, tmp_path):
    return Table(spark, tmp_path / "table", SCHEMA, key=["id"], partition=request.param)


def rows(table, *values):
    return make_df(table.spark, values, SCHEMA).coalesce(1)


def assert_table_rows(table, expected):
    assert_same_rows(table.read(), expected)
    assert_same_rows(read_with_plain_spark(table.spark, table.path), expected)


def test_create_makes_empty_table_and_is_idempotent(table):
    table.create()
    assert (
        read_with_plain_spark(table.spark, table.path).schema
        == table.read().schema
        == SCHEMA
        and table.read().isEmpty()
    )
    table.append(rows(table))
    table.append(rows(table, (1, "a", 1)))
    table.create()
    assert_table_rows(table, [(1, "a", 1)])


def test_uncommitted_writes_are_not_visible(table):
    table.append(rows(table, (1, "a", 1)))
    failing_df = table.read().selectExpr(
        "id", "string(raise_error('stop')) AS value", "part"
    )
    for write in (table.append, table.rewrite):
        with pytest.raises(PySparkException):
            write(failing_df)
    orphaned_task_dir = f"{table.path}/_temporary/0/task_1_0001_m_000000"
    rows(table, (2, "never finished", 1)).write.parquet(
        orphaned_task_dir, partitionBy=table.partition
    )
    table.append(rows(table, (3, "c", 2)))
    assert_table_rows(table, [(1, "a", 1), (3, "c", 2)])


@pytest.mark.parametrize("n_moves", [1, 2])
def test_rewrite_interrupted_between_moves_is_recoverable(table, monkeypatch, n_moves):
    table.append(rows(table, (1, "a", 1), (2, "b", 2), (3, "c", 2)))
    allowed_moves = iter([Folder.move] * n_moves)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Folder, "move", lambda *args: next(allowed_moves)(*args))
        table.rewrite(rows(table, (1, "x", 1), (2, "y", 2)))
    with pytest.raises(OSError, match="not finished"):
        table.read()
    table.finish_rewrite()
    assert_table_rows(table, [(1, "x", 1), (2, "y", 2), (3, "c", 2)])


def test_replace_overwrites_table_or_given_partitions_and_retains_old_files(
    table, tmp_path
):
    table.append(rows(table, (1, "a", 1), (2, "b", 2), (4, "d", 4)))
    files_before = {file.name for file in list_data_files(tmp_path)}
    table.replace(rows(table, (3, "c", 2)), [2, 4])
    assert_table_rows(table, [(3, "c", 2)] + [(1, "a", 1)] * bool(table.partition))
    assert files_before < {file.name for file in list_data_files(tmp_path)}


def test_upsert_rewrites_only_changed_partitions(table, tmp_path):
    table.append(rows(table, (1, "a", 1), (2, "b", 2)))
    files_before = list_data_files(table.path)
    updates = [(1, "new", 1), (2, "b", 2), (3, "c", 2)]
    table.upsert(rows(table, *updates))
    assert_table_rows(table, updates)
    assert {
        file.parent.name for file in files_before - list_data_files(table.path)
    } == {"part=1" if table.partition else "table"}

    files_after = list_data_files(tmp_path)
    table.upsert(rows(table, *updates))
    assert list_data_files(tmp_path) == files_after
    table.upsert(rows(table), scope=rows(table, (1, None, 1)).drop("value"))
    assert_table_rows(table, updates[1:])


def test_compaction_limits_file_count_and_skips_single_file_partitions(table):
    table.append(rows(table, (0, "a", 1)))
    (first_file,) = list_data_files(table.path)
    for id in range(1, 7):
        table.append(rows(table, (id, "b", 2)))
        table.compact(spare_files=2)
        assert len(list_data_files(table.path)) <= 3
    assert first_file.exists() == bool(table.partition) and table.read().count() == 7


@pytest.mark.parametrize("rows_per_file, most_files", [(10**6, 3), (1000, 6)])
def test_file_count_depends_on_row_count_not_task_count(
    spark, tmp_path, monkeypatch, rows_per_file, most_files
):
    monkeypatch.setattr(table_module, "ROWS_PER_FILE", rows_per_file)
    readings = make_readings_df(
        spark, [(id, hour(h), None, None, None) for id in range(2) for h in range(2000)]
    )
    stored_df = copy_readings(
        WeatherStore(spark, tmp_path), readings.repartition(32)
    ).readings.read()
    file_days = (
        stored_df.selectExpr("input_file_name() AS file", "date(observed_at) AS day")
        .distinct()
        .toPandas()
    )
    assert (
        most_files - 2 <= file_days.file.nunique() <= most_files
        and len(file_days) < file_days.day.nunique() + most_files
    )


def test_publish_overwrites_existing_data_and_schema(spark, tmp_path):
    publish(spark.range(3), tmp_path / "result")
    publish(spark.range(2).selectExpr("id AS renamed"), tmp_path / "result")
    assert_same_rows(
        read_with_plain_spark(spark, tmp_path / "result").select("renamed"),
        [(0,), (1,)],
    )
