"""Tests for the main ingestion pipeline. All sites and responses are synthetic."""

import json
from datetime import date, datetime

import pytest

from heliovane import schemas
from heliovane.loading.ingest import ingest, open_load
from heliovane.plans import loads
from heliovane.sources.inputs import Inputs
from heliovane.sources.store import SurrogateKeyReadings, WeatherStore
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_df,
    hour,
    payload,
    collect_rows,
    write_tables,
)

ALPHA = ("Alpha", 10.0, 20.0)


@pytest.fixture
def store(spark, tmp_path):
    return WeatherStore(spark, tmp_path)


def load(store, sites, responses):
    """Ingest responses, given as (site_seq, status, body) tuples, for sites numbered from 1."""
    day = date(2024, 1, 1)
    fetched_at = datetime(2024, 1, 2)
    rows = [
        (n, site, day, day, fetched_at, status, body, None)
        for n, (site, status, body) in enumerate(responses)
    ]
    site_rows = [(site_seq, *site) for site_seq, site in enumerate(sites, start=1)]
    return ingest(
        store,
        make_df(store.spark, site_rows, schemas.SITES),
        make_df(store.spark, rows, schemas.RESPONSES),
    )


def read_wind_speeds(store):
    return store.readings.read().select("location_id", "timestamp_utc", "wind_speed_ms")


def test_deduplication_keeps_first_reading_within_response_and_across_loads(store):
    load(
        store,
        [ALPHA],
        [(1, 200, payload([hour(0), hour(1), hour(1)], [2.0, None, 3.5]))],
    )
    second_body = json.dumps(
        json.loads(payload([hour(1), hour(-9000)], [8.0, 9.0]))
        | {"timezone": "Europe/Berlin"}
    )
    report = load(
        store,
        [("Alpha", 10.00001, 20.0), ALPHA],
        [(2, 200, second_body), (1, 200, "{}")],
    )

    assert_same_rows(
        read_wind_speeds(store),
        [(1, hour(0), 2.0), (1, hour(1), None), (1, hour(-9000), 9.0)],
    )
    locations = store.locations.read().select("id", "latitude", "timezone")
    assert_same_rows(locations, [(1, 10.0, "UTC"), (2, 10.00001, "UTC")])
    assert (report.new_locations.count(), report.new_readings.count()) == (1, 1)


def test_failures_are_quarantined_and_rerun_is_idempotent(store):
    sites = [
        ALPHA,
        ("Down", 1.0, 1.0),
        (None, 2.0, 2.0),
        ("Nowhere", float("nan"), 2.0),
    ]
    body = payload([hour(0), None, "2024-02-30T01:00"], [1.0, 2.0, 3.0])
    responses = [
        (1, 200, body),
        (2, None, None),
        (2, 503, body),
        (2, 200, "<html>"),
        (3, 200, body),
        (9, 200, body),
    ]
    load(store, sites, responses)
    assert set(load(store, sites, responses).counts().values()) == {0}

    def read_reasons(name, key):
        return store.quarantine(name).read().select(key, "reason")

    assert_same_rows(read_wind_speeds(store), [(1, hour(0), 1.0)])
    assert_same_rows(store.locations.read().select("name"), [("Alpha",)])
    assert_same_rows(
        read_reasons("refused_sites", "site_seq"),
        [(3, "no_name"), (4, "no_coordinates")],
    )
    assert_same_rows(
        read_reasons("skipped_readings", "pos"), [(1, "no_time"), (2, "bad_time")]
    )
    failures = ["no_answer", "http_error", "bad_body", "refused_site", "unlisted_site"]
    assert_same_rows(
        read_reasons("failed_responses", "response_id"), enumerate(failures, start=1)
    )


def test_interrupted_load_leaves_no_orphans_and_restart_preserves_written_rows(
    spark, store, odd_folder
):
    tables = Inputs(spark, odd_folder)
    with open_load(store, tables.sites, tables.responses) as partial_load:
        partial_load.register_locations()
        partial_load.add_readings(share=0.3)
    locations = set(collect_rows(store.locations.read()))
    readings = set(collect_rows(store.readings.read()))
    assert readings and {row[1] for row in readings} <= {row[0] for row in locations}

    assert_matches_reference_sql(
        loads.ingest_archive(spark, odd_folder, store.folder),
        "ingest_archive",
        odd_folder,
    )
    assert set(collect_rows(store.locations.read())) == locations
    assert set(collect_rows(store.readings.read())) > readings


def test_simulated_interruption_stops_halfway_through_a_single_response(
    spark, tmp_path, monkeypatch
):
    body = payload([hour(n) for n in range(10)], [1.0] * 10)
    day = date(2024, 1, 1)
    response = 1, 1, day, day, datetime(2024, 1, 2), 200, body, None
    folder = write_tables(tmp_path, sites=[(1, *ALPHA)], archive_responses=[response])
    monkeypatch.setattr(loads, "ingest", lambda *_: None)
    assert loads.ingest_restart(spark, folder).first().n_obs == 5


def test_incremental_load_continues_id_sequence_without_scanning_readings(
    spark, store, monkeypatch
):
    load(
        store,
        [ALPHA],
        [
            (1, 200, payload([hour(5), hour(1)], [1.0, 2.0])),
            (1, 200, payload([hour(0)], [3.0])),
        ],
    )
    stored = store.readings.read()
    with monkeypatch.context() as patch:
        patch.setattr(SurrogateKeyReadings, "near", lambda *_: stored)
        patch.setattr(SurrogateKeyReadings, "read", None)
        load(store, [ALPHA, ("Beta", 1.0, 2.0)], [(2, 200, payload([hour(0)], [4.0]))])
    readings = Inputs(spark, store.folder).readings.select(
        "id", "location_id", "wind_speed_ms"
    )
    assert_same_rows(readings, [(1, 1, 1.0), (2, 1, 2.0), (3, 1, 3.0), (4, 2, 4.0)])
