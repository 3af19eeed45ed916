"""Plans that run a streaming job over all available input. Rerunning with the same `out_dir` resumes the job."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.functions.measures import SOLAR, WIND
from heliovane.loading.migration import copy_readings
from heliovane.schemas import SITE_KEY
from heliovane.session import resolve_work_folder
from heliovane.sources.inputs import Inputs
from heliovane.sources.store import WeatherStore
from heliovane.streaming.loads import OfferLoader, ResponseLoader
from heliovane.streaming.monitors import FetchHealth, HighWindEpisodes, LatestConditions
from heliovane.streaming.summaries import LiveDailySummary, LiveIndex, LiveTopHours


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest archive responses into a store as they arrive and return a summary per location."""
    tables = Inputs(spark, data_dir)
    loader = ResponseLoader(
        WeatherStore(spark, resolve_work_folder(spark, out_dir)), tables.sites
    )
    return loader.catch_up(tables.response_stream).selectExpr(
        *SITE_KEY, "timezone", "n_obs", SOLAR.mean, WIND.mean
    )


def stream_hourly_insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream raw readings into a copy of the stored readings and return the inserted rows."""
    tables = Inputs(spark, data_dir)
    store = copy_readings(
        WeatherStore(spark, resolve_work_folder(spark, out_dir)), tables.readings
    )
    return OfferLoader(store).catch_up(tables.offer_stream)


def stream_renewable_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the renewable index for each site name."""
    tables = Inputs(spark, data_dir)
    return LiveIndex(
        spark, resolve_work_folder(spark, out_dir), tables.locations
    ).catch_up(tables.offer_stream)


def stream_top_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the top ten solar hours and top ten wind hours."""
    tables = Inputs(spark, data_dir)
    return LiveTopHours(
        spark, resolve_work_folder(spark, out_dir), tables.locations
    ).catch_up(tables.offer_stream)


def stream_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily solar and wind per location, quarantining readings over a week late."""
    return LiveDailySummary(spark, resolve_work_folder(spark, out_dir)).catch_up(
        Inputs(spark, data_dir).offer_stream
    )


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the latest known weather conditions for each location."""
    return LatestConditions(spark, resolve_work_folder(spark, out_dir)).catch_up(
        Inputs(spark, data_dir).offer_stream
    )


def stream_high_wind_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the high-wind episodes for each location."""
    return HighWindEpisodes(spark, resolve_work_folder(spark, out_dir)).catch_up(
        Inputs(spark, data_dir).offer_stream
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily failure rate of archive API calls."""
    return FetchHealth(spark, resolve_work_folder(spark, out_dir)).catch_up(
        Inputs(spark, data_dir).response_stream
    )
