"""The main ingestion job: load locations and readings from the site list and the archive API responses.

Every step is idempotent and inserts only missing rows, so repeating a load or retrying it after a failure at any
point produces the same locations and readings. Locations are written before their readings.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs, times
from heliovane.functions.measures import RESOURCES
from heliovane.loading import sites as site_list
from heliovane.loading.offers import IS_VALID_OFFER, filter_invalid_offers
from heliovane.loading.payloads import decode, flatten
from heliovane.operators.keys import (
    deduplicate_by_key,
    highest,
    join_salted,
    tasks_for_rows,
)
from heliovane.operators.ordering import with_ids_in_bulk
from heliovane.schemas import READING_DAY, READING_KEY, SITE_KEY
from heliovane.session import COMPACT_WRITE_OPTIONS, run_concurrently, stage
from heliovane.sources.pruning import prune_by_key
from heliovane.sources.store import Origin, WeatherStore

ARCHIVE_ORIGIN = Origin("archive")
_ORDER_COLUMNS = ("arrival", "pos")


class LoadReport(NamedTuple):
    """The rows that one run added to the store and its quarantine tables."""

    new_locations: DataFrame
    new_readings: DataFrame
    refused_sites: DataFrame
    failed_responses: DataFrame
    skipped_readings: DataFrame

    def counts(self) -> dict[str, int]:
        return {name: df.count() for name, df in self._asdict().items()}


class BatchLoader:
    """Loads a batch of decoded responses, accepting those with status 'ok' and a complete site entry."""

    def __init__(
        self,
        store: WeatherStore,
        sites: DataFrame,
        responses: DataFrame,
        origin: Origin,
    ):
        self._store = store
        self._sites = sites
        self._answers = responses
        self._origin = origin
        self._asked = prune_by_key(sites, responses, ["site_seq"])
        self._entries = site_list.filter_complete_entries(self._asked)

    def register_locations(self) -> DataFrame:
        """Register each new site that has an accepted response, using the timezone of the first one."""
        first_response_aggs = alias_exprs(
            arrival="min(arrival)", timezone="min_by(timezone, arrival)"
        )
        ok_responses = self._answers.filter("status = 'ok'").withColumnRenamed(
            "response_id", "arrival"
        )
        matched_entries = (
            ok_responses.groupBy("site_seq")
            .agg(*first_response_aggs)
            .join(self._entries, "site_seq")
        )
        candidate_sites = matched_entries.groupBy(*SITE_KEY).agg(
            *alias_exprs(site_seq="min(site_seq)"), *first_response_aggs
        )
        return site_list.register(
            self._store, candidate_sites, self._origin, self._last_location_id
        )

    def offered_readings(self) -> DataFrame:
        """Return the valid readings from accepted responses. Locations must be registered first."""
        return (
            self._readings(self._answers)
            .filter(IS_VALID_OFFER)
            .withColumnRenamed("response_id", "arrival")
        )

    def add_readings(self, share: float = 1.0) -> DataFrame:
        """Insert new readings, considering only the first `share` of the distinct reading keys in arrival order."""
        offers = stage(self.offered_readings(), **COMPACT_WRITE_OPTIONS)
        if share < 1:
            deduplicated = stage(
                deduplicate_by_key(offers, READING_KEY, _ORDER_COLUMNS, READING_DAY),
                **COMPACT_WRITE_OPTIONS,
            )
            n_keys = deduplicated.count()
            earliest = with_ids_in_bulk(deduplicated, n_keys, *_ORDER_COLUMNS).filter(
                f"id <= {int(share * n_keys)}"
            )
            offers = stage(earliest.drop("id"), **COMPACT_WRITE_OPTIONS)
        return self._store.readings.insert_first(offers, self._origin, _ORDER_COLUMNS)

    def report_refused_sites(self) -> DataFrame:
        return self._store.set_aside(
            "refused_sites", site_list.filter_incomplete_entries(self._sites)
        )

    def report_failed_responses(self) -> DataFrame:
        requested_sites = self._asked.selectExpr(
            "site_seq", f"{site_list.IS_COMPLETE} AS is_complete"
        )
        reason_expr = """CASE WHEN status != 'ok' THEN status
                         WHEN is_complete IS NULL THEN 'unlisted_site'
                         WHEN NOT is_complete THEN 'refused_site' END"""
        classified = self._answers.join(requested_sites, "site_seq", "left").selectExpr(
            "*", f"{reason_expr} AS reason"
        )
        return self._store.set_aside(
            "failed_responses", classified.filter("reason IS NOT NULL")
        )

    def report_skipped_readings(self) -> DataFrame:
        with_invalid_times = self._answers.filter(
            f"exists(time, timestamp_utc -> {times.IS_VALID_TIMESTAMP} IS NOT TRUE)"
        )
        return self._store.set_aside(
            "skipped_readings",
            filter_invalid_offers(self._readings(with_invalid_times)),
        )

    def _readings(self, responses: DataFrame) -> DataFrame:
        """Flatten the accepted subset of `responses` into readings.

        Location ids are joined before flattening, in one salted shuffle that avoids skew across sites.
        """
        locations = site_list.read_candidate_locations(self._store, self._entries)
        location_ids = site_list.lookup_locations(self._entries, locations).selectExpr(
            "site_seq", "location_id"
        )
        return flatten(
            join_salted(
                responses,
                location_ids,
                ["site_seq"],
                salt="response_id",
                tasks=self._tasks,
            ),
            "location_id",
        )

    @cached_property
    def _tasks(self) -> int:
        """The number of tasks used to flatten the responses, based on their total reading count."""
        return tasks_for_rows(
            self._store.spark,
            self._answers.selectExpr("coalesce(sum(n_rows), 0)").first()[0],
        )

    def _last_location_id(self) -> int:
        """Return the highest location id, including those of orphaned readings so that they are not reused."""
        referenced_ids = self._store.readings.ids_in_use().selectExpr("location_id")
        return highest(
            self._store.locations.read().selectExpr("id").union(referenced_ids), "id"
        )


@contextmanager
def open_load(
    store: WeatherStore,
    sites: DataFrame,
    responses: DataFrame,
    origin: Origin = ARCHIVE_ORIGIN,
) -> Iterator[BatchLoader]:
    """Yield a loader to run step by step. Bodies are parsed once, and each step reads only the columns it needs."""
    decoded = stage(decode(responses), **COMPACT_WRITE_OPTIONS)
    yield BatchLoader(store.recover(), sites, decoded, origin)


def ingest(
    store: WeatherStore,
    sites: DataFrame,
    responses: DataFrame,
    origin: Origin = ARCHIVE_ORIGIN,
) -> LoadReport:
    """Load all valid responses and quarantine the rest with a reason.

    Readings are deduplicated by location and timestamp, keeping the entire first row by `response_id` and then by
    position in the response. Existing locations and readings are not modified. Both tables exist afterwards, even
    if nothing was loaded.
    """
    with open_load(store, sites, responses, origin) as loader:
        new_locations = loader.register_locations()
        steps = (
            loader.add_readings,
            loader.report_refused_sites,
            loader.report_failed_responses,
            loader.report_skipped_readings,
        )
        report = LoadReport(new_locations, *run_concurrently(store.spark, *steps))
    store.create()
    return report


def summarize_locations(store: WeatherStore) -> DataFrame:
    """Return each stored location with its reading count, first and last timestamp, and mean solar and wind."""
    stats = store.readings.read().groupBy(*alias_exprs(id="location_id"))
    stats = stats.agg(
        *alias_exprs(
            n_obs="count(*)",
            first_time=times.format_timestamp("min(observed_at)"),
            last_time=times.format_timestamp("max(observed_at)"),
            **{measure.mean: f"avg({measure.column})" for measure in RESOURCES},
        )
    )
    return store.locations.read().join(stats, "id", "left").fillna({"n_obs": 0})


def summarize_load(store: WeatherStore, report: LoadReport) -> DataFrame:
    """Extend `summarize_locations` with `is_new` and the prior and added reading counts. Call right after the load."""
    added_counts = report.new_readings.groupBy(*alias_exprs(id="location_id")).agg(
        *alias_exprs(added="count(*)")
    )
    new_locations = report.new_locations.selectExpr("id", "true AS created")
    summary = summarize_locations(store)
    return (
        summary.join(added_counts, "id", "left")
        .join(new_locations, "id", "left")
        .selectExpr(
            *summary.columns,
            "created IS NOT NULL AS is_new",
            "n_obs - coalesce(added, 0) AS n_before",
            "coalesce(added, 0) AS n_added",
        )
    )
