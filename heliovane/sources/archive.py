"""Call the weather archive API from the executors and persist its responses.

An `Archive` is either the remote service or a replay of recorded responses. Both write to the same call log, which is
the input to the load.
"""

import errno
import math
import socket
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from heliovane import schemas
from heliovane.functions import alias_exprs, over
from heliovane.operators.keys import highest
from heliovane.operators.ordering import top_per_group, with_ids
from heliovane.schemas import REQUEST_KEY
from heliovane.session import COMPACT_WRITE_OPTIONS, materialize, stage
from heliovane.sources.pruning import filter_by_batch_keys
from heliovane.sources.table import Table

# Endpoint, query parameters and request timeout for the public archive API.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
QUERY_PARAMETERS = (
    "latitude",
    "longitude",
    "hourly",
    "start_date",
    "end_date",
    "timezone",
)
TIMEOUT_SECONDS = 10

# Default rate limit for calls that reach the remote archive, shared across all tasks.
CALLS_PER_SECOND = 10
# Number of calls a task makes before its responses are persisted.
CALLS_PER_TASK = 500
# Maximum number of response bodies a task holds in memory.
_CALLS_PER_BATCH = 64

Call = Callable[[dict, float], tuple[int, str | None]]


class Archive(NamedTuple):
    """A backend that serves archive requests.

    `connect` runs once per task and returns a callable that takes a request row and a timeout in seconds, returns
    the status and body, and raises `OSError` if there is no response. `prepare` runs once on all requests in a fetch
    and adds the columns that the callable needs.
    """

    connect: Callable[[], Call]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    threads_per_task: int = 1
    calls_per_second: float = math.inf


def remote_archive(
    url: str = ARCHIVE_URL,
    threads_per_task: int = 4,
    calls_per_second: float = CALLS_PER_SECOND,
) -> Archive:
    """Return an archive backed by the HTTP API. Requests must include the `QUERY_PARAMETERS` columns."""
    return Archive(
        partial(_connect_over_http, url), None, threads_per_task, calls_per_second
    )


def _connect_over_http(url: str) -> Call:
    import requests

    thread_local = threading.local()

    def call(request: dict, timeout: float) -> tuple[int, str]:
        if not hasattr(thread_local, "session"):
            thread_local.session = requests.Session()
        response = thread_local.session.get(
            url,
            params={name: request[name] for name in QUERY_PARAMETERS},
            timeout=timeout,
        )
        return response.status_code, response.text

    return call


def recorded_archive(responses: DataFrame) -> Archive:
    """Return an offline stub that replays each request's first response from the call log `responses`."""
    first_response_ids = responses.groupBy(*REQUEST_KEY).agg(
        *alias_exprs(recorded_id="min(response_id)")
    )
    return _build_stub_archive(
        responses,
        lambda requests: requests.join(first_response_ids, list(REQUEST_KEY), "left"),
    )


def scripted_archive(responses: DataFrame, log: Table) -> Archive:
    """Return a stub that replays a site's nth row of `responses` on its nth call, counting calls already in `log`."""

    def match_responses(requests: DataFrame) -> DataFrame:
        prior_call_counts = (
            log.read().groupBy("site_seq").agg(*alias_exprs(n_earlier="count(*)"))
        )
        position = f"coalesce(n_earlier, 0) + row_number() {over(['site_seq'], 'response_id')} AS position"
        numbered_requests = materialize(
            requests.join(prior_call_counts, "site_seq", "left").selectExpr(
                "*", position
            )
        )
        scripted_ids = responses.selectExpr("site_seq", "response_id AS recorded_id")
        scripted_ids = top_per_group(
            scripted_ids,
            ["site_seq"],
            "recorded_id",
            highest(numbered_requests, "position"),
        )
        return numbered_requests.join(scripted_ids, ["site_seq", "position"], "left")

    return _build_stub_archive(responses, match_responses)


def _build_stub_archive(
    responses: DataFrame, match_responses: Callable[[DataFrame], DataFrame]
) -> Archive:
    """Build a stub that replays `responses` by the `recorded_id` that `match_responses` assigns to each request.

    Unmatched requests time out.
    """
    recorded = responses.selectExpr("response_id AS recorded_id", "http_status", "body")

    def join_responses(requests: DataFrame) -> DataFrame:
        staged_requests = stage(match_responses(requests))
        # Filter first so that retrying a few calls does not reshuffle all recorded bodies.
        return staged_requests.join(
            filter_by_batch_keys(recorded, staged_requests, ["recorded_id"]),
            "recorded_id",
            "left",
        )

    return Archive(lambda: _replay, join_responses)


def _replay(request: dict, timeout: float) -> tuple[int, str | None]:
    if request["http_status"] is None:
        raise TimeoutError(f"no answer within {timeout} seconds")
    return request["http_status"], request["body"]


def fetch(
    requests: DataFrame,
    archive: Archive,
    log: Table,
    timeout: float = TIMEOUT_SECONDS,
    tasks: int | None = None,
    calls_per_task: int = CALLS_PER_TASK,
) -> DataFrame:
    """Send each request once, append responses and failures to the call log, and return the appended rows.

    Requests are sent in slices of `tasks * calls_per_task`, and each slice is persisted before the next starts. An
    interrupted run therefore loses at most one slice, and a retried task resends only its own calls. Failed calls are
    logged without failing the job. Response IDs follow site list and date order rather than completion order, so
    timing never affects which reading is kept during deduplication.
    """
    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    last_id = highest(log.read(), "response_id")
    requests = materialize(requests)
    slice_size = tasks * calls_per_task
    n_requests = requests.count()
    pending = with_ids(requests, *REQUEST_KEY, after=last_id).withColumnRenamed(
        "id", "response_id"
    )
    if archive.prepare:
        pending = archive.prepare(stage(pending))
    # Write one file per slice and task, so a slice needs no shuffle and its cost is independent of the other slices.
    offset_expr = f"(response_id - {last_id + 1})"
    n_slices = max(math.ceil(n_requests / slice_size), 1)
    pending = pending.selectExpr("*", f"{offset_expr} DIV {slice_size} AS slice_no")
    partition_id = F.expr(f"int(slice_no * {tasks} + {offset_expr} % {tasks})")
    pending = stage(
        pending.repartitionById(n_slices * tasks, partition_id),
        "slice_no",
        **COMPACT_WRITE_OPTIONS,
    )
    for slice_no, n_sent in enumerate(range(0, n_requests, slice_size)):
        n_calls = min(slice_size, n_requests - n_sent)
        n_partitions = min(tasks, n_calls)
        slice_requests = (
            pending.where(f"slice_no = {slice_no}")
            .drop("slice_no")
            .coalesce(n_partitions)
        )
        # Spark packs several files into one partition when there are more files than cores.
        if slice_requests.rdd.getNumPartitions() < n_partitions:
            slice_requests = slice_requests.repartition(n_partitions)
        pause = n_partitions / archive.calls_per_second
        send_partition = partial(
            _send_all, archive.connect, archive.threads_per_task, timeout, pause
        )
        log.append(
            slice_requests.mapInArrow(send_partition, schemas.RESPONSES), n_calls
        )
    return log.read().where(f"response_id > {last_id}")


def get_logged_requests(responses: DataFrame) -> DataFrame:
    """Return the distinct request keys in a call log."""
    return responses.selectExpr(*REQUEST_KEY).distinct()


def _send_all(
    connect: Callable[[], Call],
    threads: int,
    timeout: float,
    pause: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    call = connect()
    schema = to_arrow_schema(schemas.RESPONSES)
    rate_limit_lock = threading.Lock()
    # A call that never left this host does not count toward the rate limit, so the next call can reuse its permit.
    unused_permits = threading.Semaphore(0)

    def send_request(request: dict) -> dict:
        entry = {name: request[name] for name in ("response_id", *REQUEST_KEY)}
        with rate_limit_lock:
            unused_permits.acquire(timeout=pause)
        try:
            entry["http_status"], entry["body"] = call(request, timeout)
        except OSError as error:
            entry["error"] = f"{type(error).__name__}: {error}"
            if _is_unreachable_error(error):
                unused_permits.release()
        return entry | {"fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)}

    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _CALLS_PER_BATCH):
                requests = batch.slice(start, _CALLS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(send_request, requests)), schema
                )


def _is_unreachable_error(error: BaseException | None) -> bool:
    """Return whether the exception chain contains a DNS resolution failure or a network down/unreachable error."""
    while error is not None:
        if isinstance(error, socket.gaierror) or getattr(error, "errno", 0) in (
            errno.ENETDOWN,
            errno.ENETUNREACH,
        ):
            return True
        error = error.__cause__ or error.__context__
    return False
