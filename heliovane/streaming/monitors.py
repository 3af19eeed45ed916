"""Streaming monitors for archive API health, the latest weather conditions and high-wind episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane import schemas
from heliovane.functions import alias_exprs, times
from heliovane.functions.measures import MEASURE_COLUMNS, WIND
from heliovane.loading.offers import filter_valid_offers
from heliovane.operators.keys import semi_join
from heliovane.operators.series import merge_runs
from heliovane.session import materialize
from heliovane.sources.table import Table
from heliovane.streaming.job import StreamJob

TOO_MANY_REQUESTS = 429
STRONG_WIND = 15
MAX_EPISODE_GAP_HOURS = 3


class FetchHealth(StreamJob):
    """Counts archive API calls by outcome and UTC day in the `daily_health` table. The state is one row per day."""

    output_mode = "complete"

    _COUNTS = dict(
        n_calls="count(*)",
        n_ok="count_if(http_status < 400)",
        n_throttled=f"count_if(http_status = {TOO_MANY_REQUESTS})",
        n_http_error=f"count_if(http_status >= 400 AND http_status != {TOO_MANY_REQUESTS})",
        n_no_answer="count_if(http_status IS NULL)",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schemas.build_schema(
            day="date", **dict.fromkeys(self._COUNTS, "long"), failure_rate="double"
        )
        self.table = Table(spark, f"{folder}/daily_health", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        daily_counts = stream.groupBy(*alias_exprs(day="CAST(fetched_at AS DATE)")).agg(
            *alias_exprs(**self._COUNTS)
        )
        return daily_counts.selectExpr(
            "*", "(n_calls - n_ok) / n_calls AS failure_rate"
        )

    def tables(self) -> list[Table]:
        return [self.table]

    def absorb(self, batch: DataFrame) -> None:
        self.table.replace(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestConditions(StreamJob):
    """Tracks each location's latest reading with a non-null measure in `latest`. Ties go to the higher `seq`.

    The state is one row per location, and each micro-batch upserts only the locations it contains.
    """

    output_mode = "update"

    _LATEST = schemas.build_schema(
        location_id="long",
        timestamp_utc="string",
        seq="long",
        **dict.fromkeys(MEASURE_COLUMNS, "double"),
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/latest", self._LATEST, key=["location_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        measures = ", ".join(MEASURE_COLUMNS)
        non_null_offers = filter_valid_offers(stream).filter(
            f"coalesce({measures}) IS NOT NULL"
        )
        latest = non_null_offers.groupBy("location_id").agg(
            *alias_exprs(newest=f"max(struct(timestamp_utc, seq, {measures}))")
        )
        return latest.selectExpr("location_id", "newest.*")

    def tables(self) -> list[Table]:
        return [self.table]

    def absorb(self, batch: DataFrame) -> None:
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class HighWindEpisodes(StreamJob):
    """Sessionizes high-wind readings per location into `episodes`, using all offers rather than the first per key.

    A late reading can extend or merge episodes of any age, so high-wind timestamps are stored by month in
    `strong_times`, and each micro-batch recomputes only the (location, month) pairs it affects. Episode segments
    near a month boundary, at most two per pair, are stored in `border_pieces`. The episodes formed by merging
    those segments are stored in partition 0.
    """

    _STRONG = schemas.build_schema(
        location_id="long", minute_no="long", peak_wind_ms="double", obs_month="integer"
    )
    _FIGURES = dict(n_times="long", peak_wind_ms="double", obs_month="integer")
    _PIECES = schemas.build_schema(
        location_id="long", first_time="long", last_time="long", **_FIGURES
    )
    _EPISODES = schemas.build_schema(
        location_id="long", start_time="string", end_time="string", **_FIGURES
    )
    _TOTALS = {"n_times": "sum", "peak_wind_ms": "max"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wind_threshold: float = STRONG_WIND,
        max_gap_hours: int = MAX_EPISODE_GAP_HOURS,
    ):
        super().__init__(spark, folder)
        self.strong = wind_threshold
        self._reach = 60 * max_gap_hours
        table_options = dict(key=["location_id"], partition="obs_month")
        self.strong_times = Table(
            spark, f"{folder}/strong_times", self._STRONG, **table_options
        )
        self.border_pieces = Table(
            spark, f"{folder}/border_pieces", self._PIECES, **table_options
        )
        self.episodes = Table(
            spark, f"{folder}/episodes", self._EPISODES, **table_options
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        high_wind = filter_valid_offers(
            stream.filter(f"{WIND.column} >= {self.strong} AND {WIND.is_plausible}")
        )
        return high_wind.selectExpr(
            "location_id",
            f"{times.EPOCH_MINUTE} AS minute_no",
            f"{WIND.column} AS peak_wind_ms",
        )

    def tables(self) -> list[Table]:
        return [self.strong_times, self.border_pieces, self.episodes]

    def absorb(self, batch: DataFrame) -> None:
        inserted = self.strong_times.add(
            self._peaks(batch.selectExpr("*", f"{_month_of('minute_no')} AS obs_month"))
        )
        affected_keys = inserted.selectExpr("location_id", "obs_month").distinct()
        months = [
            month for (month,) in inserted.selectExpr("obs_month").distinct().collect()
        ]
        history = self._peaks(
            semi_join(
                self.strong_times.read(months), affected_keys, affected_keys.columns
            )
        )
        point_intervals = history.selectExpr(
            "*", "minute_no AS first_time", "minute_no AS last_time", "1L AS n_times"
        )
        segments = materialize(
            merge_runs(
                point_intervals, affected_keys.columns, self._reach, self._TOTALS
            )
        )

        is_interior = F.expr(
            f"{_month_of(f'first_time - {self._reach}')} = {_month_of(f'last_time + {self._reach}')}"
        )
        self.border_pieces.upsert(segments.filter(~is_interior), scope=affected_keys)
        # Segments only grow, so a location with no boundary segment now had none before either.
        boundary_keys = (
            segments.filter(~is_interior)
            .selectExpr("location_id", "0 AS obs_month")
            .distinct()
        )
        boundary_segments = (
            self.border_pieces.read()
            .drop("obs_month")
            .join(boundary_keys, "location_id")
        )
        episodes = segments.filter(is_interior).union(
            merge_runs(
                boundary_segments, affected_keys.columns, self._reach, self._TOTALS
            )
        )
        time_exprs = (
            f"{times.format_epoch_minute('first_time')} AS start_time",
            f"{times.format_epoch_minute('last_time')} AS end_time",
        )
        self.episodes.upsert(
            episodes.selectExpr("*", *time_exprs),
            scope=affected_keys.union(boundary_keys),
        )

    @staticmethod
    def _peaks(high_wind: DataFrame) -> DataFrame:
        return high_wind.groupBy("location_id", "obs_month", "minute_no").agg(
            *alias_exprs(peak_wind_ms="max(peak_wind_ms)")
        )

    def result(self) -> DataFrame:
        return self.episodes.read().drop("obs_month")


def _month_of(epoch_minute_expr: str) -> str:
    return times.to_year_month(
        f"date_from_unix_date(int(floor(({epoch_minute_expr}) / 1440)))"
    )
