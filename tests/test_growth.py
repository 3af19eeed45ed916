"""Scalability tests: check on small tables that task and shuffle sizes stay bounded. All data is synthetic."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heliovane import schemas
from heliovane.analytics import distributions
from heliovane.loading import ingest, offers
from heliovane.loading.migration import copy_readings
from heliovane.models import imputation, supply_mix
from heliovane.operators import keys, ordering, parcels
from heliovane.plans import loads
from heliovane.plans.catalog import PLANS
from heliovane.sources import archive, store, table
from heliovane.sources.inputs import Inputs
from heliovane.streaming import summaries
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    list_data_files,
    make_df,
    hour,
    payload,
    make_readings_df,
    collect_rows,
    write_tables,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df) -> int:
    return max(
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )


def count_shuffled_rows(df, column: str) -> int:
    """Execute `df` and count the rows written by shuffles that include `column`. Requires AQE to be disabled."""
    df.collect()
    n_rows = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return n_rows


def spy_on(monkeypatch, target, name: str) -> list:
    """Patch a function and return a list that records the positional arguments and result of each call."""
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((args, result))
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def fixed_plans(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def parcelled(monkeypatch):
    """Lower the size thresholds so small inputs take the bulk path, and record writes that use packed batches."""
    monkeypatch.setattr(table, "ROWS_PER_FILE", 300)
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 1000)
    return spy_on(monkeypatch, store, "deal")


@pytest.fixture
def gathered(monkeypatch):
    """Lower the partition size so small inputs take the bulk path, and record calls to `parcels.gather`."""
    monkeypatch.setattr(parcels, "ROWS_PER_PART", 500)
    return spy_on(monkeypatch, parcels, "gather")


def test_cell_calendars_do_not_shuffle_individual_hours(spark):
    hours = [("a", [63, -1, 64, -65]), ("a", [0, 63, 500_000]), ("b", list(range(128)))]
    calendars = supply_mix._build_calendars(
        spark.createDataFrame(hours, "cell string, hour_no array<int>")
    )
    assert not any(
        "Exchange" in line and "hour_no#" in line
        for line in get_executed_plan(calendars).splitlines()
    )
    assert_same_rows(
        calendars,
        [("a", 6, [-65, -1, 0, 63, 64, 500_000]), ("b", 128, list(range(128)))],
    )


def test_bulk_rewrite_shuffles_once_and_preserves_values_and_sort_order(
    cluster, tmp_path, parcelled
):
    rows = [
        (id, hour(h), None, h / 7, float("inf"))
        for id in (1, 2**40)
        for h in range(600, 900)
    ]
    rows += [(1, "junk", float("nan"), -0.0, 0.0), (None, None, 1.0, 2.0, 3.0)]
    readings = copy_readings(
        store.WeatherStore(cluster, tmp_path), make_readings_df(cluster, rows)
    ).readings
    stored = readings.read()
    updates = stored.filter("id % 7 = 1").withColumn(
        "temperature_c", stored.wind_speed_ms
    )
    expected = collect_rows(stored.filter("id % 7 != 1").union(updates))
    assert sorted(repr(row[1:6]) for row in collect_rows(stored)) == sorted(
        map(repr, rows)
    )

    readings.rewrite(updates)
    assert sorted(map(repr, collect_rows(readings.read()))) == sorted(
        map(repr, expected)
    )
    assert (
        len(parcelled) == 2
        and get_executed_plan(parcelled[-1][1]).count("Exchange") == 1
    )
    for file in list_data_files(tmp_path / "weather_hourly" / "obs_month=202401"):
        sort_keys = [
            (ts[:10], id, ts)
            for id, ts in collect_rows(pq.ParquetFile(file).read(list(readings.key)))
        ]
        assert sort_keys == sorted(sort_keys)


def test_reduce_by_key_with_join_shuffles_each_side_once(cluster, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 100)
    left = cluster.range(1000).selectExpr("id DIV 2 AS key")
    right = cluster.range(0, 500, 5).toDF("key")
    reduced = keys.reduce_by_key(
        left, ["key"], {"n": "count(*)"}, ["key DIV 10"], right, "left_anti"
    )
    assert get_executed_plan(reduced).count("Exchange") == 2
    assert_same_rows(reduced, [(key, 2) for key in range(500) if key % 5])


def test_bulk_upsert_of_corrections_matches_reference_sql(
    cluster, odd_folder, parcelled
):
    assert_matches_reference_sql(
        PLANS["hourly_upsert_corrections"](cluster, odd_folder),
        "hourly_upsert_corrections",
        odd_folder,
    )
    assert any(updates is not None for (_, _, updates, _), _ in parcelled)


def make_neighbour_readings(spark):
    """Build three co-located sites with five days of readings (wind = day index). Site 1 is missing the fourth day."""
    locations = make_df(
        spark,
        [(id, "Twin", 40.0, -105.0, "UTC") for id in (1, 2, 3)],
        schemas.LOCATIONS,
    )
    hours = [(id, h) for id in (1, 2, 3) for h in range(120) if id > 1 or h // 24 != 3]
    return locations, make_readings_df(
        spark, [(id, hour(h), None, float(h // 24), None) for id, h in hours]
    )


def test_normals_and_pooled_anomalies_are_staged_at_daily_grain(
    cluster, tmp_path, monkeypatch
):
    stage_calls = spy_on(monkeypatch, imputation, "stage")
    [errors] = imputation.backtest_imputation(
        *make_neighbour_readings(cluster), tmp_path, 1, hidden_share=0.4
    ).collect()
    assert errors.n_hidden > 0 and errors.n_hidden % 24 == 0
    assert max(df.count() for _, df in stage_calls if "actual" not in df.columns) < 24


def test_daily_summary_does_not_materialize_readings_or_leave_staged_files(
    cluster, odd_folder, tmp_path, monkeypatch
):
    materialize_calls = spy_on(monkeypatch, summaries, "materialize")
    stage_calls = spy_on(monkeypatch, table, "stage")
    job = summaries.LiveDailySummary(cluster, tmp_path)
    job.run_batch(job.prepare(Inputs(cluster, odd_folder).offers))
    assert_matches_reference_sql(job.result(), "stream_daily_summary", odd_folder)
    assert not any("timestamp_utc" in df.columns for _, df in materialize_calls)
    files = [
        Path(urlsplit(file).path) for _, df in stage_calls for file in df.inputFiles()
    ]
    assert files and not any(file.exists() for file in files)


def test_bulk_consolidation_ids_match_reference_sql(
    cluster, odd_folder, parcelled, monkeypatch
):
    reduce_calls = spy_on(monkeypatch, keys, "reduce_by_key")
    assert_matches_reference_sql(
        PLANS["store_consolidation"](cluster, odd_folder),
        "store_consolidation",
        odd_folder,
    )
    assert parcelled and len(reduce_calls) == 2


def test_load_reads_parsed_responses_from_files_instead_of_cache(
    cluster, odd_folder, tmp_path
):
    tables = Inputs(cluster, odd_folder)
    with ingest.open_load(
        store.WeatherStore(cluster, tmp_path), tables.sites, tables.responses
    ) as load:
        load.register_locations()
        plan = get_executed_plan(load.offered_readings())
    assert (
        "FileScan" in plan
        and "InMemoryTableScan" not in plan
        and "from_json" not in plan
    )


def assert_loads_from_files(session, plan: str, folder: str, monkeypatch) -> None:
    """Assert that the plan matches its reference SQL and inserts readings directly from zstd Parquet files."""
    insert_calls = spy_on(monkeypatch, store.ReadingTable, "insert_first")
    assert_matches_reference_sql(PLANS[plan](session, folder), plan, folder)
    files = [incoming.inputFiles() for (_, incoming, *_), _ in insert_calls]
    assert files and all(
        names and all(name.endswith(".zstd.parquet") for name in names)
        for names in files
    )


def test_restarted_load_reads_compressed_files_in_both_runs(
    spark, odd_folder, monkeypatch
):
    assert_loads_from_files(spark, "ingest_restart", odd_folder, monkeypatch)


def test_ingest_to_ranking_reads_compressed_files(spark, odd_folder, monkeypatch):
    assert_loads_from_files(spark, "ingest_to_ranking", odd_folder, monkeypatch)


def test_streaming_ingest_reads_compressed_files(spark, odd_folder, monkeypatch):
    assert_loads_from_files(spark, "stream_ingest_responses", odd_folder, monkeypatch)


def test_dense_area_is_pooled_per_day_using_all_neighbours(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(imputation, "_CROWDED_AREA", 2)
    imputed = imputation.impute_outages(*make_neighbour_readings(cluster), tmp_path)
    # Two days have weight 2 and the next period's have weight 3, so the normal is 20 / 10 for site 1 and 29 / 13 for its neighbours.
    assert_same_rows(
        imputed,
        [(1, "wind", hour(h), 20 / 10 + 3 - 29 / 13, 24, 2) for h in range(72, 96)],
    )


@pytest.mark.parametrize("n_repeats", [0, 500])
def test_offer_deduplication_scales_partitions_with_row_count(
    cluster, monkeypatch, n_repeats
):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 100)
    reading_keys = [(id, hour(h)) for id in range(400) for h in range(4)]
    arrivals = enumerate(reading_keys + reading_keys[:1] * n_repeats)
    rows = [
        (seq, 1, datetime(2024, 2, 1), *key, None, float(seq), None)
        for seq, key in arrivals
    ]
    deduplicated = offers.first_offers(
        make_df(cluster, rows[::-1], schemas.OFFERS), "wind_speed_ms"
    )
    assert ("Union" in get_executed_plan(deduplicated)) == bool(n_repeats)
    assert_same_rows(
        deduplicated, [(*key, seq, float(seq)) for seq, key in enumerate(reading_keys)]
    )
    assert (
        deduplicated.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .filter("count > 200")
        .isEmpty()
    )


def test_bulk_offer_load_inserts_each_key_once(
    cluster, odd_folder, tmp_path, parcelled
):
    for _ in range(2):
        stored = PLANS["hourly_insert_ignore"](cluster, odd_folder, tmp_path)
    assert_matches_reference_sql(stored, "hourly_insert_ignore", odd_folder)
    assert parcelled


def test_streaming_top_hours_ranks_only_k_candidates(
    cluster, odd_folder, tmp_path, monkeypatch
):
    ranking_calls = spy_on(monkeypatch, summaries, "best_hours")
    tables = Inputs(cluster, odd_folder)
    job = summaries.LiveTopHours(cluster, tmp_path, tables.locations)
    job.run_batch(job.prepare(tables.offers))
    assert_matches_reference_sql(job.result(), "stream_top_hours", odd_folder)
    assert [candidates.count() for (candidates, *_), _ in ranking_calls] == [
        job.k,
        job.k,
    ]


def test_percentiles_range_partition_only_large_groups(cluster, monkeypatch):
    with_running_calls = spy_on(monkeypatch, distributions, "with_running")
    sizes = {"Large": 101, None: 61, "Small": 11}
    locations = make_df(
        cluster,
        [(id, name, 0.0, 0.0, "UTC") for id, name in enumerate(sizes)],
        schemas.LOCATIONS,
    )
    rows = [
        (id, hour(h), None, float(h), None)
        for id, size in enumerate(sizes.values())
        for h in range(size)
    ]
    medians = distributions.compute_exact_percentiles(
        locations, make_readings_df(cluster, rows), [50], values_per_task=50
    )
    assert_same_rows(
        medians, [(name, "wind", size, (size - 1) / 2) for name, size in sizes.items()]
    )
    assert {row.name for row in with_running_calls[0][1].collect()} == {"Large", None}


def test_retry_shuffles_only_requested_response_bodies(fixed_plans, tmp_path):
    day = date(2024, 1, 1)
    responses = [
        (n, n, day, day, datetime(2024, 1, 2), 200, f"answer {n}", None)
        for n in range(100)
    ]
    log = store.WeatherStore(fixed_plans, tmp_path).call_log
    stub_archive = archive.scripted_archive(
        make_df(fixed_plans, responses, schemas.RESPONSES), log
    )
    due = make_df(
        fixed_plans,
        [(1, 7), (2, 8), (3, 500)],
        schemas.build_schema(response_id="long", site_seq="long"),
    )
    fetched = stub_archive.prepare(due).select("site_seq", "body")
    assert count_shuffled_rows(fetched, "body") == 2
    assert_same_rows(fetched, [(7, "answer 7"), (8, "answer 8"), (500, None)])


def test_bulk_id_assignment_scales_partitions_with_row_count(cluster, gathered):
    df = cluster.range(7999, -1, -1).selectExpr(
        f"{2**40} + id DIV 10 AS arrival", "int(id % 10) AS pos"
    )
    numbered = ordering.with_ids_in_bulk(df, 8000, "arrival", "pos", after=2**50)
    assert sorted(collect_rows(numbered)) == [
        (2**50 + n + 1, 2**40 + n // 10, n % 10) for n in range(8000)
    ]
    assert max_partition_rows(numbered) < 1000


def make_response_tables(n_sites: int = 60, n_hours: int = 50) -> dict:
    """Build site and response tables with one response per site, where wind speed equals the hour index."""
    day = date(2024, 1, 1)
    body = payload([hour(h) for h in range(n_hours)], list(map(float, range(n_hours))))
    return dict(
        sites=[(n, f"Site {n}", 1.0, 2.0) for n in range(n_sites)],
        archive_responses=[
            (n, n, day, day, datetime(2024, 2, 1), 200, body, None)
            for n in range(n_sites)
        ],
    )


def test_interrupted_bulk_load_writes_exactly_the_first_half(
    cluster, tmp_path, gathered, monkeypatch
):
    monkeypatch.setattr(loads, "ingest", lambda *_: None)
    partial_result = loads.ingest_restart(
        cluster, write_tables(tmp_path, **make_response_tables(n_sites=21))
    )
    expected = [
        (f"Site {n}", n_obs) for n, n_obs in enumerate([50] * 10 + [25] + [0] * 10)
    ]
    assert_same_rows(partial_result.select("name", "n_obs"), expected)
    assert any(
        result.columns[0] == "id" and result.count() == 21 * 50
        for _, result in gathered
    )


def test_bulk_load_assigns_ids_once_in_small_partitions(
    cluster, tmp_path, gathered, parcelled, monkeypatch
):
    cut_points_calls = spy_on(monkeypatch, store, "cut_points")
    loads.ingest_to_ranking(
        cluster, write_tables(tmp_path, **make_response_tables()), tmp_path / "store"
    )
    stored = store.WeatherStore(cluster, tmp_path / "store").readings.read()
    expected = [(n + 1, n // 50 + 1, hour(n % 50), float(n % 50)) for n in range(3000)]
    assert_same_rows(
        stored.select("id", *schemas.READING_KEY, "wind_speed_ms"), expected
    )
    [numbered] = [result for _, result in gathered if "id" in result.columns]
    assert max_partition_rows(numbered) < 1000
    assert cut_points_calls and not any(
        "Exchange" in get_executed_plan(df) for (df, *_), _ in cut_points_calls
    )


def test_streaming_flatten_scales_partitions_with_reading_count(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 200)
    partition_counts, flatten = [], ingest.flatten

    def flatten_spy(responses, *extra_columns):
        partition_counts.append(responses.rdd.getNumPartitions())
        return flatten(responses, *extra_columns)

    monkeypatch.setattr(ingest, "flatten", flatten_spy)
    loaded = PLANS["stream_ingest_responses"](
        cluster, write_tables(tmp_path, **make_response_tables())
    )
    assert_same_rows(
        loaded.select("name", "n_obs", "avg_wind_ms"),
        [(f"Site {n}", 50, 24.5) for n in range(60)],
    )
    assert max(partition_counts) == 3000 / 200


def test_outage_detection_shuffles_bitmaps_and_handles_any_gap_alignment(fixed_plans):
    gaps = [
        (-130, 7),
        (-70, 6),
        (-3, 7),
        (20, 9),
        (40, 24),
        (128, 64),
        (200, 300),
        (569, 7),
        (640, 7),
        (703, 1),
    ]
    missing = {start + n: size for start, size in gaps for n in range(size)}
    rows = [(1, h, None, None if h in missing else 1.0, 1.0) for h in range(-192, 6400)]
    schema = (
        "location_id long, hour_no int, temperature double, wind double, solar double"
    )
    outage_hours = imputation.find_outage_hours(
        fixed_plans.createDataFrame(rows, schema), longer_than=6
    )
    assert count_shuffled_rows(outage_hours, "location_id") < len(rows) / 16
    assert_same_rows(
        outage_hours, [(1, "wind", size, h) for h, size in missing.items() if size > 6]
    )


def test_hourly_readings_join_normals_in_packed_batches(
    fixed_plans, tmp_path, monkeypatch
):
    pooling_calls = spy_on(monkeypatch, imputation, "_pooled_anomalies")
    imputed = imputation.impute_outages(*make_neighbour_readings(fixed_plans), tmp_path)
    assert_same_rows(
        imputed,
        [(1, "wind", hour(h), 20 / 10 + 3 - 29 / 13, 24, 2) for h in range(72, 96)],
    )
    assert count_shuffled_rows(pooling_calls[0][1], "wind") == 2 * len(
        imputation.AREA_WIDTHS_KM
    )


def test_bulk_deduplication_shuffles_packed_batches_and_preserves_values(
    fixed_plans, gathered
):
    values = [None, float("nan"), float("inf"), -0.0, 1.5]
    reading_keys = [(id, hour(h)) for id in (None, 1, 2**40) for h in range(200)] + [
        (1, None)
    ]
    rows = [
        (*key, n // 7, n % 7, values[n % 5])
        for n, key in enumerate(reading_keys * 2 + reading_keys[-2:] * 1000)
    ]
    key_schema = "location_id long, timestamp_utc string"
    incoming = fixed_plans.createDataFrame(
        rows[::-1], f"{key_schema}, arrival long, pos int, value double"
    )
    existing = fixed_plans.createDataFrame(
        [(1, hour(0)), (1, hour(0)), (None, hour(1)), (1, None), (5, "junk")],
        key_schema,
    )
    deduplicated = keys.deduplicate_by_key(
        incoming, schemas.READING_KEY, ["arrival", "pos"], schemas.READING_DAY, existing
    )
    assert count_shuffled_rows(deduplicated, "timestamp_utc") == 0
    expected = [row for row in rows[: len(reading_keys)] if row[:2] != (1, hour(0))]
    assert sorted(repr(tuple(row)) for row in deduplicated.collect()) == sorted(
        map(repr, expected)
    )


def test_offers_in_packed_batches_are_inserted_once(
    cluster, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(parcels, "ROWS_PER_PART", 2000)
    dedup_calls = spy_on(monkeypatch, parcels, "firsts")
    for _ in range(2):
        stored = PLANS["hourly_insert_ignore"](cluster, odd_folder, tmp_path)
    assert_matches_reference_sql(stored, "hourly_insert_ignore", odd_folder)
    assert len(dedup_calls) == 2


def test_packed_batch_is_compact_and_round_trips_losslessly():
    rng, size = np.random.default_rng(0), 5000
    columns = dict(
        seq=2**40 + np.arange(size),
        timestamp_utc=[None, "", *(hour(h) for h in range(size - 2))],
    )
    for name in ("temperature_c", "wind_speed_ms"):
        columns[name] = [
            0.0,
            -0.0,
            None,
            float("nan"),
            float("inf"),
            *(rng.integers(200, size=size - 5) / 10),
        ]
    arrow_table = pa.table(columns)
    [packed] = parcels._pack(
        arrow_table.append_column("_part", pa.array([0] * size)).to_batches()
    )
    [serialized] = packed["parcel"].to_pylist()
    assert repr(parcels.unpack_parcels([serialized]).to_pylist()) == repr(
        arrow_table.to_pylist()
    )
    assert len(serialized) < 4 * size
