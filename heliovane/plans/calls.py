"""Plans for the archive API: building requests, fetching data and inspecting responses."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.functions.measures import SOLAR, WIND
from heliovane.loading import payloads, planning
from heliovane.loading.ingest import summarize_locations
from heliovane.loading.sites import publish_validated_sites
from heliovane.loading.sync import summarize_calls, sync, sync_requests
from heliovane.schemas import REQUEST_KEY
from heliovane.session import resolve_work_folder
from heliovane.sources.archive import (
    fetch,
    get_logged_requests,
    recorded_archive,
    remote_archive,
    scripted_archive,
)
from heliovane.sources.inputs import Inputs
from heliovane.sources.store import WeatherStore
from heliovane.sources.table import Table


def _open_call_log(spark: SparkSession, out_dir: str | None) -> Table:
    return WeatherStore(spark, resolve_work_folder(spark, out_dir)).call_log


def _select_call_outcomes(responses: DataFrame) -> DataFrame:
    body_size = "IF(http_status < 400, bigint(coalesce(octet_length(body), 0)), NULL)"
    return responses.selectExpr(
        *REQUEST_KEY,
        f"{payloads.CALL_OUTCOME} AS outcome",
        "http_status",
        f"{body_size} AS body_bytes",
    )


def site_list_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the site list, classifying each entry as accepted, incomplete, invalid or duplicate."""
    validated = publish_validated_sites(
        Inputs(spark, data_dir).sites, resolve_work_folder(spark, out_dir)
    )
    return validated.selectExpr("site_seq", "status", "first_seq")


def archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive request parameters for every listed site."""
    return planning.build_site_requests(Inputs(spark, data_dir).sites)


def open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests still pending after an interrupted or partially failed run."""
    tables = Inputs(spark, data_dir)
    return planning.find_pending_requests(tables.sites, tables.responses)


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests needed to backfill each location's history, skipping complete days."""
    tables = Inputs(spark, data_dir)
    return planning.backfill_requests(tables.locations, tables.readings)


def archive_fetch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the logged requests against the recorded archive, save the responses and return each call's outcome."""
    responses = Inputs(spark, data_dir).responses
    return _select_call_outcomes(
        fetch(
            get_logged_requests(responses),
            recorded_archive(responses),
            _open_call_log(spark, out_dir),
        )
    )


def archive_fetch_live(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Call the remote archive for every listed site, save the responses and return each call's outcome."""
    requests = planning.build_site_requests(Inputs(spark, data_dir).sites)
    return _select_call_outcomes(
        fetch(requests, remote_archive(), _open_call_log(spark, out_dir))
    )


def archive_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end sync twice against a mock archive and return the outcome for each listed site."""
    tables = Inputs(spark, data_dir)
    store = WeatherStore(spark, resolve_work_folder(spark, out_dir))
    for _ in range(2):
        sync(store, tables.sites, scripted_archive(tables.responses, store.call_log))
    output_columns = (
        "site_seq",
        "n_calls",
        "outcome",
        "id AS location_id",
        "n_obs",
        SOLAR.mean,
        WIND.mean,
    )
    return summarize_calls(store, tables.sites).selectExpr(*output_columns)


def fetch_and_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the logged requests that still lack a valid response, load the results and summarize each location."""
    tables = Inputs(spark, data_dir)
    store = WeatherStore(spark, resolve_work_folder(spark, out_dir))
    sync_requests(
        store,
        tables.sites,
        get_logged_requests(tables.responses),
        recorded_archive(tables.responses),
    )
    return summarize_locations(store).selectExpr(
        "id AS location_id", "name", "n_obs", SOLAR.mean, WIND.mean
    )


def payload_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each saved response, report its timezone and array lengths, and quarantine malformed bodies."""
    return payloads.inspect_responses(
        Inputs(spark, data_dir).responses,
        f"{resolve_work_folder(spark, out_dir)}/bad_bodies",
    )


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid response to one row per hour, using the store's column names."""
    return payloads.flatten(
        payloads.decode(Inputs(spark, data_dir).responses), "site_seq"
    )
