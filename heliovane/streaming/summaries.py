"""Streaming summaries of offers, deduplicated to the first offer per location and timestamp.

Without a watermark, Spark's state store would grow without bound, so the deduplicated offers are stored in a
Parquet ledger partitioned by month instead. After each micro-batch, the affected part of a summary is recomputed
from the ledger, which makes replaying a batch idempotent.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane import schemas
from heliovane.analytics.incremental import IndexSummary
from heliovane.analytics.pooling import compute_location_totals, join_location_names
from heliovane.analytics.reports import TOP_HOURS, best_hours, get_top_hours_from_peaks
from heliovane.functions import alias_exprs, over, times
from heliovane.functions.measures import RESOURCES, SOLAR, WIND, Measure
from heliovane.loading.offers import prepare_offers_for_insert
from heliovane.operators.keys import anti_join, semi_join
from heliovane.schemas import READING_KEY
from heliovane.session import run_concurrently, materialize
from heliovane.sources.store import Origin, ReadingTable
from heliovane.sources.table import Table
from heliovane.streaming.job import StreamJob

LATENESS_THRESHOLD_HOURS = 168

_STREAM_ORIGIN = Origin("feed_stream", unordered=True)


class FirstOfferSummary(StreamJob):
    """Stores deduplicated offers in `ledger`, with the extra columns `kept`, and refreshes a summary per batch."""

    def __init__(self, spark: SparkSession, folder: str, **kept: str):
        super().__init__(spark, folder)
        self.ledger = ReadingTable(
            spark, f"{folder}/first_offers", schemas.ledger_schema(**kept)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        offers = prepare_offers_for_insert(stream)
        return offers.selectExpr(
            *(column for column in offers.columns if column in self.ledger.schema.names)
        )

    def absorb(self, batch: DataFrame) -> None:
        self.ledger.insert_first(batch, _STREAM_ORIGIN)
        self.refresh(batch)

    @abstractmethod
    def refresh(self, batch: DataFrame) -> None:
        """Recompute the summary from the ledger for the keys in `batch`."""


class LiveIndex(FirstOfferSummary):
    """Maintains the renewable index per site name in the `renewable_index` table."""

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame):
        super().__init__(spark, folder)
        self.summary = IndexSummary(spark, folder, locations)

    def tables(self) -> list[Table]:
        return [self.ledger, self.summary.totals, self.summary.index]

    def refresh(self, batch: DataFrame) -> None:
        self.summary.update(self.ledger.months_near(batch))

    def result(self) -> DataFrame:
        return self.summary.read()


class LiveTopHours(FirstOfferSummary):
    """Maintains leaderboards of the top `k` solar and top `k` wind hours across known locations in `boards`."""

    _BOARDS = schemas.build_schema(
        measure="string",
        position="integer",
        name="string",
        location_id="long",
        timestamp_utc="string",
        value="double",
    )

    def __init__(
        self, spark: SparkSession, folder: str, locations: DataFrame, k: int = TOP_HOURS
    ):
        super().__init__(spark, folder)
        self.boards = Table(spark, f"{folder}/boards", self._BOARDS)
        self.locations = locations
        self.k = k

    def tables(self) -> list[Table]:
        return [self.ledger, self.boards]

    def refresh(self, batch: DataFrame) -> None:
        candidates, current_top = self.ledger.near(batch), self.boards.read()
        # Broadcast the leaderboards, which have at most 2 * k rows.
        already_ranked = materialize(
            candidates.join(F.broadcast(current_top), list(READING_KEY))
        )
        current_top = anti_join(current_top, already_ranked, READING_KEY)
        if already_ranked.filter(
            f"value IS DISTINCT FROM IF(measure = 'wind', {WIND.column}, {SOLAR.column})"
        ).count():
            # An earlier offer replaced a ranked reading, so unranked rows may now qualify. Rescan the full ledger.
            candidates, current_top = self.ledger.read(), current_top.limit(0)
        peaks = materialize(
            join_location_names(
                compute_location_totals(candidates, RESOURCES), self.locations
            )
        )
        top_hours = DataFrame.union(
            *(
                self._leaders(measure, candidates, peaks, current_top)
                for measure in RESOURCES
            )
        )
        rank_expr = f"row_number() {over(['measure'], 'value DESC, name, timestamp_utc, location_id')} AS position"
        self.boards.replace(top_hours.selectExpr("*", rank_expr))

    def _leaders(
        self,
        measure: Measure,
        candidates: DataFrame,
        peaks: DataFrame,
        current_top: DataFrame,
    ) -> DataFrame:
        """Return the top `k` hours among `current_top` and `candidates`, whose per-location maxima are `peaks`."""
        id_columns = ("name", *READING_KEY)
        existing_top = current_top.filter(f"measure = '{measure.label}'").selectExpr(
            *id_columns, "value"
        )
        candidate_top = get_top_hours_from_peaks(
            self.locations, candidates, peaks, measure, self.k
        ).selectExpr(*id_columns, measure.column)
        top_hours = best_hours(candidate_top.union(existing_top), measure, self.k)
        return top_hours.selectExpr(
            f"'{measure.label}' AS measure", *id_columns, f"{measure.column} AS value"
        )

    def result(self) -> DataFrame:
        return self.boards.read()


class LiveDailySummary(FirstOfferSummary):
    """Aggregates solar and wind by location and day in `daily`. Late readings are counted and sent to a side output."""

    _DAILY = schemas.build_schema(
        location_id="long",
        day="date",
        n_on_time="long",
        n_late="long",
        avg_solar_wm2="double",
        avg_wind_ms="double",
        max_wind_ms="double",
        obs_month="integer",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_hours: int = LATENESS_THRESHOLD_HOURS,
    ):
        super().__init__(
            spark, folder, temperature_c="double", received_at="timestamp_ntz"
        )
        self.daily = Table(
            spark,
            f"{folder}/daily",
            self._DAILY,
            key=["location_id", "day"],
            partition="obs_month",
        )
        self._late = ReadingTable(spark, f"{folder}/late_readings", self.ledger.schema)
        self._is_late = f"received_at > {times.PARSED_TIMESTAMP} + INTERVAL '{late_after_hours}' HOUR"

    def tables(self) -> list[Table]:
        return [self.ledger, self.daily, self._late]

    def refresh(self, batch: DataFrame) -> None:
        day_expr = "substr(timestamp_utc, 1, 10) AS day"
        affected_keys = materialize(
            batch.selectExpr("location_id", day_expr).distinct()
        )
        day_starts = affected_keys.selectExpr(
            "location_id", "concat(day, 'T00:00') AS timestamp_utc"
        )
        readings, stored_late = (
            table.months_near(day_starts).selectExpr("*", day_expr)
            for table in (self.ledger, self._late)
        )
        late_rows = semi_join(
            readings.filter(self._is_late), affected_keys, affected_keys.columns
        )
        # An on-time offer can supersede a late one, so also replace the late readings for the affected days.
        scope = semi_join(stored_late, affected_keys, affected_keys.columns).selectExpr(
            "obs_month", *READING_KEY
        )
        run_concurrently(
            self.spark,
            lambda: self._refresh_days(readings, affected_keys),
            lambda: self._late.upsert(late_rows, scope),
        )

    def _refresh_days(self, readings: DataFrame, affected_keys: DataFrame) -> None:
        """Upsert daily aggregates for `affected_keys`, aggregating before the join to avoid shuffling raw readings."""
        grouped = readings.selectExpr("*", f"{self._is_late} AS is_late").groupBy(
            "obs_month", "location_id", "day"
        )
        agg_exprs = alias_exprs(
            n_on_time="count_if(NOT is_late)",
            n_late="count_if(is_late)",
            avg_solar_wm2=f"avg({SOLAR.column}) FILTER (WHERE NOT is_late)",
            avg_wind_ms=f"avg({WIND.column}) FILTER (WHERE NOT is_late)",
            max_wind_ms=f"max({WIND.column}) FILTER (WHERE NOT is_late)",
        )
        self.daily.upsert(
            semi_join(grouped.agg(*agg_exprs), affected_keys, affected_keys.columns)
        )

    def late_readings(self) -> DataFrame:
        """Return the side output: deduplicated offers that arrived too late for the daily aggregates."""
        return self._late.read()

    def result(self) -> DataFrame:
        return self.daily.read().drop("obs_month")
