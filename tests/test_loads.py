"""Tests that loads into a populated store are idempotent and leave unrelated data unchanged."""

from datetime import datetime

import pytest

from heliovane import schemas
from heliovane.loading.corrections import merge_corrections
from heliovane.loading.migration import copy_locations, copy_readings
from heliovane.loading.offers import load_offers
from heliovane.plans.catalog import PLANS
from heliovane.sources import pruning
from heliovane.sources.inputs import Inputs
from heliovane.sources.store import WeatherStore
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    list_data_files,
    make_df,
    hour,
    query,
    read_with_plain_spark,
    make_readings_df,
    collect_rows,
    run_reference_sql,
)

STORED_READINGS = [
    (1, hour(0), 1.0, None, 1.0),
    (1, "2024-01-20T00:00", 2.0, 2.0, 2.0),
    (1, "2024-06-01T00:00", 3.0, 3.0, 3.0),
    (2, hour(0), 4.0, 4.0, 4.0),
    (2, "junk", 5.0, 5.0, 5.0),
]


@pytest.fixture(params=[0, 1000], ids=["huge batch", "small batch"])
def large_store(request, spark, tmp_path, monkeypatch):
    """Return a store that is treated as too large for a full scan, so reads are pruned."""
    monkeypatch.setattr(pruning, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(pruning, "MOST_BROADCAST_KEYS", request.param)
    return copy_readings(
        WeatherStore(spark, tmp_path), make_readings_df(spark, STORED_READINGS)
    )


def offers(spark):
    rows = [
        (1, hour(0), None, 5.0, 6.0),
        (1, hour(0), None, None, 7.0),
        (1, hour(1), None, None, None),
    ]
    return make_df(
        spark,
        [(seq, 1, datetime(2024, 1, 2), *row) for seq, row in enumerate(rows)],
        schemas.OFFERS,
    )


def read_stored_readings(store):
    return store.readings.read().select(*schemas.READINGS.names[1:])


def test_load_prunes_reads_to_incoming_timestamps(spark, large_store):
    before = collect_rows(read_stored_readings(large_store))
    assert {
        row.timestamp_utc for row in large_store.readings.near(offers(spark)).collect()
    } == {hour(0)}
    assert load_offers(large_store, offers(spark)).count() == 1
    assert_same_rows(
        read_stored_readings(large_store), [*before, (1, hour(1), None, None, None)]
    )


def test_copy_readings_is_idempotent_even_with_malformed_timestamps(spark, large_store):
    assert_same_rows(
        read_stored_readings(
            copy_readings(large_store, make_readings_df(spark, STORED_READINGS))
        ),
        STORED_READINGS,
    )


def test_import_rejects_conflicting_location_id(spark, tmp_path):
    store = copy_locations(
        WeatherStore(spark, tmp_path),
        make_df(spark, [(1, "A", 1.0, 1.0, "UTC")], schemas.LOCATIONS),
    )
    with pytest.raises(ValueError, match="id 1 for another site"):
        copy_locations(
            store, make_df(spark, [(1, "B", 1.0, 1.0, "UTC")], schemas.LOCATIONS)
        )


def test_import_rejects_conflicting_reading_id(spark, large_store):
    with pytest.raises(ValueError, match="id 1 for another reading"):
        copy_readings(
            large_store, make_readings_df(spark, [(7, hour(0), None, None, None)])
        )


def test_merge_rewrites_only_changed_partitions_and_preserves_other_rows(
    spark, large_store
):
    unchanged = collect_rows(
        read_stored_readings(large_store).where(
            f"location_id != 1 OR timestamp_utc != '{hour(0)}'"
        )
    )
    incoming = offers(spark).union(
        make_df(
            spark, [(9, 1, datetime(2024, 7, 1), *STORED_READINGS[2])], schemas.OFFERS
        )
    )
    files_before = list_data_files(large_store.readings.path)
    changes = merge_corrections(large_store, incoming)
    assert_same_rows(
        changes,
        [
            (1, hour(0), "updated", 1.0, 5.0, 7.0),
            (1, hour(1), "inserted", None, None, None),
        ],
    )
    assert {
        file.parent.name
        for file in files_before ^ list_data_files(large_store.readings.path)
    } == {"obs_month=202401"}

    files_after = list_data_files(large_store.folder)
    assert (
        merge_corrections(large_store, incoming).isEmpty()
        and list_data_files(large_store.folder) == files_after
    )
    written = read_with_plain_spark(spark, large_store.readings.path)
    assert_same_rows(
        written.select(read_stored_readings(large_store).columns),
        unchanged + collect_rows(changes.drop("action")),
    )
    assert_same_rows(
        written.select("id", "timestamp_utc"),
        enumerate([*(row[1] for row in STORED_READINGS), hour(1)], start=1),
    )


def test_consolidation_rerun_writes_nothing_and_external_readers_see_same_rows(
    spark, odd_folder, tmp_path
):
    columns = PLANS["store_consolidation"](spark, odd_folder, tmp_path).columns
    files_before = list_data_files(tmp_path)
    PLANS["store_consolidation"](spark, odd_folder, tmp_path)
    assert list_data_files(tmp_path) == files_before
    rows = query(
        f"SELECT {', '.join(columns)} FROM '{tmp_path}/weather_hourly/*/*.parquet'",
        odd_folder,
    )
    assert_matches_reference_sql(rows, "store_consolidation", odd_folder)


def test_daily_summary_rerun_leaves_no_duplicates_for_external_readers(
    spark, odd_folder, tmp_path
):
    for _ in range(2):
        PLANS["daily_resource_summary"](spark, odd_folder, tmp_path)
    assert_matches_reference_sql(
        read_with_plain_spark(spark, tmp_path / "daily"),
        "daily_resource_summary",
        odd_folder,
    )


@pytest.mark.parametrize(
    "plan",
    [
        "hourly_insert_ignore",
        "store_import",
        "reading_rejects",
        "daily_resource_summary",
    ],
)
def test_plan_is_idempotent(spark, odd_folder, tmp_path, plan):
    PLANS[plan](spark, odd_folder, tmp_path)
    assert_matches_reference_sql(
        PLANS[plan](spark, odd_folder, tmp_path), plan, odd_folder
    )


def test_location_registration_is_idempotent_with_stable_ids(
    spark, odd_folder, tmp_path
):
    first, second = (
        PLANS["location_get_or_create"](spark, odd_folder, tmp_path) for _ in range(2)
    )
    assert second.where("status = 'created'").isEmpty()
    assert_same_rows(second.drop("status"), first.drop("status"))


def test_incremental_refresh_is_idempotent(spark, odd_folder, tmp_path):
    first, second = (
        PLANS["report_incremental_refresh"](spark, odd_folder, tmp_path)
        for _ in range(2)
    )
    expected = first.selectExpr(
        "name",
        "n_after AS n_before",
        "n_after",
        "index_after AS index_before",
        "index_after",
    )
    assert_same_rows(second, expected)


def test_merged_tables_contain_canonical_locations_and_unique_readings(
    spark, odd_folder, tmp_path
):
    PLANS["merge_duplicate_locations"](spark, odd_folder, tmp_path)
    expected = run_reference_sql("merge_duplicate_locations", odd_folder).to_pandas()
    readings = read_with_plain_spark(spark, tmp_path / "weather_hourly").toPandas()
    assert_same_rows(
        read_with_plain_spark(spark, tmp_path / "locations").select("id"),
        zip(set(expected.canonical_id)),
    )
    assert (
        len(readings)
        == Inputs(spark, odd_folder).readings.count() - expected.n_dropped.sum()
    )
    assert not readings.duplicated(["location_id", "timestamp_utc"]).any()
    assert set(readings.location_id).isdisjoint(
        set(expected.location_id) - set(expected.canonical_id)
    )
