"""Tests for fetching, using fakes in place of the remote archive. No test opens a network connection."""

import socket
import uuid
from datetime import date, datetime
from urllib.parse import parse_qsl, urlsplit

import pytest
import requests

from heliovane import schemas
from heliovane.loading.planning import build_site_requests, split_requests
from heliovane.loading.sync import sync, sync_requests
from heliovane.plans import calls as call_plans
from heliovane.sources.archive import (
    Archive,
    fetch,
    get_logged_requests,
    recorded_archive,
    remote_archive,
    scripted_archive,
)
from heliovane.sources.store import CallLog, WeatherStore
from tests.support import assert_same_rows, make_df, hour, payload, write_tables

SITES = [(1, "Alpha", 10.0, 20.0), (2, "Beta", 11.0, 21.0), (3, "Gamma", 12.0, 22.0)]


def make_counting_archive(folder, silent_site=None):
    """Build a fake archive that records each call as a file in `folder`.

    Calls for `silent_site` time out; all others return one reading.
    """
    folder.mkdir()
    body = payload([hour(0)], [4.0])

    def call(request, timeout):
        (folder / f"{request['site_seq']} {timeout} {uuid.uuid4()}").touch()
        if request["site_seq"] == silent_site:
            raise TimeoutError("made up")
        return 200, body

    return Archive(lambda: call, threads_per_task=2)


def read_calls(folder):
    return sorted(tuple(map(int, file.name.split()[:2])) for file in folder.iterdir())


def test_fetch_sends_each_request_once_and_continues_after_failure(spark, tmp_path):
    archive = make_counting_archive(tmp_path / "calls", silent_site=2)
    requests_df = build_site_requests(make_df(spark, SITES, schemas.SITES))
    responses = fetch(
        requests_df, archive, WeatherStore(spark, tmp_path).call_log, tasks=1
    )
    expected = [(1, 200, None), (2, None, "TimeoutError: made up"), (3, 200, None)]
    assert_same_rows(responses.select("site_seq", "http_status", "error"), expected)
    assert responses.select("response_id").distinct().count() == 3
    assert read_calls(tmp_path / "calls") == [(1, 10), (2, 10), (3, 10)]


def test_sync_retries_only_failed_calls(spark, tmp_path):
    store = WeatherStore(spark, tmp_path / "store")
    sites = make_df(spark, SITES, schemas.SITES)
    first_run = sync(
        store, sites, make_counting_archive(tmp_path / "first", silent_site=2), tasks=2
    )
    second_run = sync(store, sites, make_counting_archive(tmp_path / "second"), tasks=2)
    assert (
        first_run.failed_responses.count(),
        second_run.failed_responses.count(),
    ) == (1, 0)
    assert read_calls(tmp_path / "second") == [(2, 10)]
    assert_same_rows(
        store.locations.read().select("id", "name"),
        [(1, "Alpha"), (2, "Gamma"), (3, "Beta")],
    )
    assert_same_rows(
        store.readings.read().select("observed_at"), [(datetime(2024, 1, 1),)] * 3
    )

    with pytest.raises(ValueError, match="site_seq 1 meant another site"):
        sync(
            store,
            make_df(spark, [(1, "Other", 0.0, 0.0)], schemas.SITES),
            make_counting_archive(tmp_path / "third"),
        )


def test_sync_loads_responses_from_interrupted_run_without_refetching(spark, tmp_path):
    store = WeatherStore(spark, tmp_path / "store")
    sites = make_df(spark, SITES, schemas.SITES)
    fetch(
        build_site_requests(sites),
        make_counting_archive(tmp_path / "stopped", silent_site=3),
        store.call_log,
        tasks=1,
    )
    sync(store, sites, make_counting_archive(tmp_path / "resumed"), tasks=1)
    assert read_calls(tmp_path / "resumed") == [(3, 10)]
    assert_same_rows(store.readings.read().select("location_id"), [(1,), (2,), (3,)])


def test_remote_call_passes_query_params_and_timeout(spark, monkeypatch):
    sent = []

    def send(session, request, timeout, **options):
        sent.append((urlsplit(request.url), timeout))
        raise requests.ConnectTimeout()

    monkeypatch.setattr(requests.Session, "send", send)
    request = (
        build_site_requests(make_df(spark, SITES[:1], schemas.SITES)).first().asDict()
    )
    with pytest.raises(OSError):
        remote_archive("https://archive.invalid/hours").connect()(request, 10)

    [(url, timeout)] = sent
    assert (url.netloc, url.path, timeout) == ("archive.invalid", "/hours", 10)
    assert dict(parse_qsl(url.query)) == {
        "latitude": "10.0",
        "longitude": "20.0",
        "hourly": "temperature_2m,wind_speed_10m,shortwave_radiation",
        "start_date": "2024-01-01",
        "end_date": "2025-01-01",
        "timezone": "UTC",
    }


def test_split_requests_cover_date_range_without_overlap(spark):
    requests_df = build_site_requests(
        make_df(spark, SITES[:1], schemas.SITES), date(2024, 2, 1), date(2024, 2, 21)
    )
    day_ranges = split_requests(requests_df, 10).selectExpr(
        "day(start_date)", "day(end_date)"
    )
    assert_same_rows(day_ranges, [(1, 10), (11, 20), (21, 21)])


def test_interrupted_fetch_preserves_completed_batches(spark, tmp_path):
    store = WeatherStore(spark, tmp_path / "store")
    sites = make_df(spark, SITES, schemas.SITES)
    original_call = make_counting_archive(tmp_path / "stopped").connect()

    def call(request, timeout):
        if request["site_seq"] == 3:
            raise RuntimeError("stopped for the test")
        return original_call(request, timeout)

    with pytest.raises(Exception, match="stopped for the test"):
        sync(store, sites, Archive(lambda: call), tasks=1, calls_per_task=2)
    sync(store, sites, make_counting_archive(tmp_path / "resumed"), tasks=1)
    assert read_calls(tmp_path / "resumed") == [(3, 10)]
    assert_same_rows(
        store.readings.read().select("id", "location_id"), [(1, 1), (2, 2), (3, 3)]
    )


def test_rate_limit_applies_across_threads(spark, tmp_path):
    archive = make_counting_archive(tmp_path / "calls")._replace(calls_per_second=4)
    requests_df = build_site_requests(make_df(spark, SITES, schemas.SITES))
    responses = fetch(
        requests_df, archive, WeatherStore(spark, tmp_path).call_log, tasks=1
    )
    fetch_times = [row.fetched_at for row in responses.collect()]
    assert (max(fetch_times) - min(fetch_times)).total_seconds() > 0.4


def test_real_http_client_returns_success_and_error_responses(
    spark, tmp_path, monkeypatch
):
    real_archive = remote_archive("https://archive.invalid/hours", threads_per_task=1)

    def connect():
        import io
        from unittest import mock

        def send(adapter, request, **options):
            response = requests.Response()
            response.status_code, body = (
                (429, b"slow down") if "latitude=11" in request.url else (200, b"{}")
            )
            response.raw = io.BytesIO(body)
            return response

        return mock.patch.object(requests.adapters.HTTPAdapter, "send", send)(
            real_archive.connect()
        )

    monkeypatch.setattr(
        call_plans, "remote_archive", lambda: real_archive._replace(connect=connect)
    )
    outcomes = call_plans.archive_fetch_live(
        spark, write_tables(tmp_path, sites=SITES)
    ).drop("start_date", "end_date")
    assert_same_rows(
        outcomes, [(1, "ok", 200, 2), (2, "http_error", 429, None), (3, "ok", 200, 2)]
    )


def test_second_replay_retries_only_failed_requests(spark, tmp_path):
    day = date(2024, 1, 1)
    fetched_at = datetime(2024, 1, 2)
    responses = [
        (1, 200, payload([hour(0), "junk"], [1.0, 2.0])),
        (2, 503, None),
        (9, 200, "{}"),
    ]
    log = [
        (site, site, day, day, fetched_at, status, body, None)
        for site, status, body in responses
    ]
    folder = write_tables(tmp_path, sites=SITES, archive_responses=log)
    store = WeatherStore(spark, tmp_path / "store")
    for _ in range(2):
        call_plans.fetch_and_load(spark, folder, store.folder)
    assert_same_rows(store.call_log.read().select("site_seq"), zip([1, 2, 2, 9]))
    assert store.quarantine("skipped_readings").read().count() == 1


@pytest.mark.parametrize(
    "cause, n_sites, is_paced", [(socket.gaierror, 40, False), (TimeoutError, 8, True)]
)
def test_only_sent_requests_count_toward_rate_limit(
    spark, tmp_path, cause, n_sites, is_paced
):
    def call(request, timeout):
        raise requests.ConnectionError("made up") from cause()

    requests_df = build_site_requests(
        make_df(spark, [(n, "Site", 1.0, 2.0) for n in range(n_sites)], schemas.SITES)
    )
    archive = Archive(lambda: call, threads_per_task=4, calls_per_second=4)
    responses = fetch(
        requests_df, archive, WeatherStore(spark, tmp_path).call_log, tasks=1
    ).collect()
    fetch_times = [row.fetched_at for row in responses]
    assert [row.error for row in responses] == ["ConnectionError: made up"] * n_sites
    assert ((max(fetch_times) - min(fetch_times)).total_seconds() > 1.5) == is_paced


def make_call_log(spark, *responses):
    """Build a synthetic call log DataFrame from (site_seq, status, body) tuples."""
    day = date(2024, 1, 1)
    fetched_at = datetime(2024, 1, 2)
    rows = [
        (n, site, day, day, fetched_at, status, body, None)
        for n, (site, status, body) in enumerate(responses)
    ]
    return make_df(spark, rows, schemas.RESPONSES)


def spy_on_prepare(archive):
    prepare_calls = []
    return (
        archive._replace(
            prepare=lambda pending: prepare_calls.append(pending)
            or archive.prepare(pending)
        ),
        prepare_calls,
    )


def test_recorded_responses_are_joined_once_for_all_batches(spark, tmp_path):
    expected = [(site, 200, f"answer {site}") for site in range(1, 6)]
    recorded = make_call_log(spark, *expected)
    archive, prepare_calls = spy_on_prepare(recorded_archive(recorded))
    responses = fetch(
        get_logged_requests(recorded),
        archive,
        WeatherStore(spark, tmp_path).call_log,
        tasks=1,
        calls_per_task=2,
    )
    assert_same_rows(responses.select("response_id", "http_status", "body"), expected)
    assert len(prepare_calls) == 1


def test_batched_replay_joins_once_and_loads_all_readings(spark, tmp_path):
    recorded = make_call_log(
        spark, *((site, 200, payload([hour(0)], [float(site)])) for site in (1, 2, 3))
    )
    archive, prepare_calls = spy_on_prepare(recorded_archive(recorded))
    store = WeatherStore(spark, tmp_path)
    sites = make_df(spark, SITES, schemas.SITES)
    sync_requests(
        store, sites, get_logged_requests(recorded), archive, tasks=1, calls_per_task=2
    )
    assert_same_rows(
        store.readings.read().select("location_id", "wind_speed_ms"),
        [(1, 1.0), (2, 2.0), (3, 3.0)],
    )
    assert len(prepare_calls) == 1


def test_scripted_archive_joins_once_per_fetch_and_responds_in_order(spark, tmp_path):
    log = WeatherStore(spark, tmp_path).call_log
    recorded = make_call_log(
        spark, (1, 503, "first"), (1, 200, "second"), (1, 200, "third")
    )
    archive, prepare_calls = spy_on_prepare(scripted_archive(recorded, log))
    requests_df = build_site_requests(
        make_df(spark, SITES[:1], schemas.SITES), date(2024, 2, 1), date(2024, 2, 20)
    )
    for _ in range(2):
        fetch(split_requests(requests_df, 10), archive, log, tasks=1, calls_per_task=1)
    assert_same_rows(
        log.read().select("response_id", "body"),
        enumerate(["first", "second", "third", None], start=1),
    )
    assert len(prepare_calls) == 2


def test_batch_uses_all_tasks_without_shuffle_and_writes_compressed_files(
    spark, tmp_path, monkeypatch
):
    plans, original_append = [], CallLog.append

    def spy_on_append(log, rows, n_rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        original_append(log, rows, n_rows)

    monkeypatch.setattr(CallLog, "append", spy_on_append)
    expected = [(site, 200, f"answer {site}") for site in range(1, 9)]
    recorded = make_call_log(spark, *expected)
    log = WeatherStore(spark, tmp_path).call_log
    responses = fetch(
        get_logged_requests(recorded),
        recorded_archive(recorded),
        log,
        tasks=2,
        calls_per_task=2,
    )
    assert_same_rows(responses.select("response_id", "http_status", "body"), expected)
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
    calls_per_file = (
        responses.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    )
    assert [
        (file.endswith(".zstd.parquet"), n_calls) for file, n_calls in calls_per_file
    ] == [(True, 2)] * 4
