"""Incrementally sync the store for a site list: fetch missing data from the archive and ingest the responses."""

from datetime import date

from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs
from heliovane.loading import planning
from heliovane.loading.ingest import LoadReport, ingest, summarize_locations
from heliovane.loading.payloads import decode
from heliovane.loading.sites import (
    IS_COMPLETE,
    filter_complete_entries,
    lookup_locations,
)
from heliovane.operators.keys import anti_join, highest, join_aggregates, semi_join
from heliovane.schemas import REQUEST_KEY, SITES, build_schema
from heliovane.sources.archive import Archive, fetch
from heliovane.sources.store import WeatherStore
from heliovane.sources.table import Table


def sync(
    store: WeatherStore,
    sites: DataFrame,
    archive: Archive,
    start: date = planning.DEFAULT_START_DATE,
    end: date = planning.DEFAULT_END_DATE,
    max_days: int | None = None,
    **fetch_options: int | None,
) -> LoadReport:
    """Run `sync_requests` for every complete entry from `start` to `end`, with at most `max_days` per request."""
    requests = planning.build_site_requests(sites.filter(IS_COMPLETE), start, end)
    if max_days:
        requests = planning.split_requests(requests, max_days)
    return sync_requests(store, sites, requests, archive, **fetch_options)


def sync_requests(
    store: WeatherStore,
    sites: DataFrame,
    requests: DataFrame,
    archive: Archive,
    **fetch_options: int | None,
) -> LoadReport:
    """Send the requests that have no successful response in the store's call log, and ingest all new responses.

    A rerun retries only the failed calls, and an interruption loses no logged response. The log references sites
    by `site_seq`, so the site list may grow or shrink, but a `site_seq` must always identify the same site.
    """
    all_sites = _merge_site_history(store, sites)
    # High-water marks: the maximum response id of each ingested batch of the log.
    checkpoints = Table(
        store.spark, f"{store.folder}/loaded_calls", build_schema(response_id="long")
    )

    def ingest_and_checkpoint(responses: DataFrame) -> LoadReport:
        report = ingest(store, all_sites, responses)
        checkpoints.append(
            responses.selectExpr("max(response_id) AS response_id").dropna()
        )
        return report

    pending = store.call_log.read().filter(
        f"response_id > {highest(checkpoints.read(), 'response_id')}"
    )
    if not pending.isEmpty():
        ingest_and_checkpoint(pending)
    failed = (
        store.quarantine("failed_responses")
        .read()
        .filter("reason NOT IN ('unlisted_site', 'refused_site')")
    )
    succeeded = anti_join(
        store.call_log.read(), failed, [*REQUEST_KEY, "response_id", "fetched_at"]
    )
    return ingest_and_checkpoint(
        fetch(
            anti_join(requests, succeeded, REQUEST_KEY),
            archive,
            store.call_log,
            **fetch_options,
        )
    )


def summarize_calls(store: WeatherStore, sites: DataFrame) -> DataFrame:
    """Return `n_calls` and the latest `outcome` per logged `site_seq`, plus its `summarize_locations` row if 'ok'."""
    calls = decode(store.call_log.read()).groupBy("site_seq")
    calls = calls.agg(
        *alias_exprs(n_calls="count(*)", outcome="max_by(status, response_id)")
    )
    registered = lookup_locations(
        filter_complete_entries(sites), store.locations.read()
    )
    registered = registered.selectExpr(
        "site_seq", "'ok' AS outcome", "location_id AS id"
    )
    return calls.join(
        join_aggregates(registered, summarize_locations(store), ["id"]),
        ["site_seq", "outcome"],
        "left",
    )


def _merge_site_history(store: WeatherStore, sites: DataFrame) -> DataFrame:
    """Save new entries to the site history, and return `sites` plus the historical entries the log may reference."""
    history = Table(store.spark, f"{store.folder}/sites", SITES)
    new_sites = (
        sites.filter(IS_COMPLETE).selectExpr(*SITES.names).subtract(history.read())
    )
    if conflict := semi_join(new_sites, history.read(), ["site_seq"]).first():
        raise ValueError(
            f"site_seq {conflict.site_seq} meant another site before; give {conflict.name!r} a new number."
        )
    history.add(new_sites)
    return sites.unionByName(anti_join(history.read(), sites, ["site_seq"]))
