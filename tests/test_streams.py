"""Test that streaming jobs produce the expected results with out-of-order batches and mid-batch failures."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from heliovane import schemas
from heliovane.loading.migration import copy_readings
from heliovane.plans.streams import stream_fetch_health
from heliovane.sources.inputs import Inputs, read_stream
from heliovane.sources.store import WeatherStore
from heliovane.sources.table import Table
from heliovane.streaming.loads import OfferLoader, ResponseLoader
from heliovane.streaming.monitors import FetchHealth, HighWindEpisodes, LatestConditions
from heliovane.streaming.summaries import LiveDailySummary, LiveIndex, LiveTopHours
from tests.support import (
    TABLES,
    assert_matches_reference_sql,
    assert_same_rows,
    make_df,
    query,
    started_ahead,
)

# Plan name -> (source table, table whose write triggers the injected failure, job factory).
JOBS = {
    "stream_ingest_responses": (
        "archive_responses",
        "locations",
        lambda tables, out: ResponseLoader(
            WeatherStore(tables.spark, out), tables.sites
        ),
    ),
    "stream_hourly_insert_ignore": (
        "raw_readings",
        "weather_hourly",
        lambda tables, out: OfferLoader(
            copy_readings(WeatherStore(tables.spark, out), tables.readings)
        ),
    ),
    "stream_renewable_index": (
        "raw_readings",
        "renewable_index",
        lambda t, out: LiveIndex(t.spark, out, t.locations),
    ),
    "stream_top_hours": (
        "raw_readings",
        "first_offers",
        lambda t, out: LiveTopHours(t.spark, out, t.locations),
    ),
    "stream_daily_summary": (
        "raw_readings",
        "first_offers",
        lambda t, out: LiveDailySummary(t.spark, out),
    ),
    "stream_latest_conditions": (
        "raw_readings",
        "latest",
        lambda t, out: LatestConditions(t.spark, out),
    ),
    "stream_high_wind_episodes": (
        "raw_readings",
        "strong_times",
        lambda t, out: HighWindEpisodes(t.spark, out),
    ),
    "stream_fetch_health": (
        "archive_responses",
        "daily_health",
        lambda t, out: FetchHealth(t.spark, out),
    ),
}


@pytest.fixture(scope="module")
def stops():
    """Yield a set of table paths; adding a path makes the job fail right after its next write to that table."""
    failure_paths = set()
    original_write = Table._write

    def write_then_fail(table, *args):
        original_write(table, *args)
        if table.path in failure_paths:
            failure_paths.remove(table.path)
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_then_fail)
        patch.setattr("heliovane.sources.pruning.SMALL_TABLE_BYTES", 0)
        yield failure_paths


@pytest.fixture(scope="module")
def finished_job(request, spark, odd_folder, tmp_path_factory, stops):
    def run_job(plan):
        source, failing_table, make_job = JOBS[plan]
        rows = pq.read_table(f"{odd_folder}/{source}.parquet")
        landing_dir, output_dir = (
            tmp_path_factory.mktemp(f"{plan}_{suffix}") for suffix in ("landing", "out")
        )
        job = make_job(Inputs(spark, odd_folder), output_dir)

        def process_batch(batch_id: int):
            pq.write_table(
                rows.take(list(range(batch_id, rows.num_rows, 3))),
                landing_dir / f"{batch_id}.parquet",
            )
            return job.catch_up(
                read_stream(spark, str(landing_dir), TABLES[source], files_per_batch=1)
            )

        assert not process_batch(0).isEmpty()
        stops.add(f"{output_dir}/{failing_table}")
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            process_batch(1)
        process_batch(2)
        return job

    with started_ahead(request, run_job) as get_job:
        yield get_job


def test_stream_resumes_when_files_are_added_to_source_folder(
    spark, odd_folder, tmp_path
):
    responses = pq.read_table(f"{odd_folder}/archive_responses.parquet")
    source_dir = tmp_path / "archive_responses.parquet"
    source_dir.mkdir()
    for name, batch in {"early": responses[:50], "late": responses[50:]}.items():
        pq.write_table(batch, source_dir / f"{name}.parquet")
        health_df = stream_fetch_health(spark, tmp_path, tmp_path / "out")
    assert_matches_reference_sql(health_df, "stream_fetch_health", odd_folder)


def test_late_row_merges_episodes_across_month_boundary_without_reading_other_partitions(
    spark, tmp_path
):
    job = HighWindEpisodes(spark, tmp_path)

    def process_batch(*times):
        rows = [
            (0, 0, datetime(2024, 9, 1), 1, f"2024-{time}:00", None, 20.0, None)
            for time in times
        ]
        job.run_batch(job.prepare(make_df(spark, rows, schemas.OFFERS)))
        return job.result().selectExpr("substr(start_time, 6, 8)", "n_times")

    initial_df = process_batch(
        "01-15T00", "01-31T18", "01-31T20", "02-01T02", "06-10T00"
    )
    assert_same_rows(
        initial_df, [("01-15T00", 1), ("01-31T18", 2), ("02-01T02", 1), ("06-10T00", 1)]
    )
    # Corrupt the February and June partitions so that any read of them fails.
    for file in tmp_path.glob("strong_times/obs_month=20240[26]/*.parquet"):
        file.write_bytes(b"unreadable")
    assert_same_rows(
        process_batch("01-31T23"), [("01-15T00", 1), ("01-31T18", 4), ("06-10T00", 1)]
    )
