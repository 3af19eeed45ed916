"""Plans that populate or update a store, and plans that audit a load."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.analytics import feed
from heliovane.analytics.incremental import refresh_index
from heliovane.analytics.rankings import rank_by_renewable_index
from heliovane.functions.measures import MEASURE_COLUMNS, SOLAR, WIND
from heliovane.loading import corrections, migration, offers
from heliovane.loading.ingest import (
    ingest,
    summarize_load,
    summarize_locations,
    open_load,
)
from heliovane.loading.sites import get_or_create
from heliovane.schemas import READING_KEY, SITE_KEY
from heliovane.session import resolve_work_folder
from heliovane.sources.inputs import Inputs
from heliovane.sources.store import WeatherStore


def _open_inputs_and_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Inputs, WeatherStore]:
    return Inputs(spark, data_dir), WeatherStore(
        spark, resolve_work_folder(spark, out_dir)
    )


def ingest_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the site list and archive responses, and return every stored reading with its location."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    ingest(store, tables.sites, tables.responses)
    locations = store.locations.read().selectExpr(
        "id AS location_id", *SITE_KEY, "timezone"
    )
    return locations.join(
        store.readings.read().selectExpr(*READING_KEY, *MEASURE_COLUMNS), "location_id"
    )


def ingest_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the responses into a copy of the existing tables, and summarize the rows added per location."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    migration.copy_tables(store, tables.locations, tables.readings)
    summary = summarize_load(store, ingest(store, tables.sites, tables.responses))
    return summary.selectExpr(
        "id AS location_id", "name", "is_new", "n_before", "n_added", WIND.mean
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test recovery: abort a load after the earlier half of its readings, rerun it and summarize each location."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    with open_load(store, tables.sites, tables.responses) as partial_load:
        partial_load.register_locations()
        partial_load.add_readings(share=0.5)
    ingest(store, tables.sites, tables.responses)
    return summarize_locations(store).selectExpr(
        *SITE_KEY, "n_obs", "first_time", "last_time", SOLAR.mean
    )


def ingest_to_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the responses, then rank the stored site names by renewable index."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    ingest(store, tables.sites, tables.responses)
    return rank_by_renewable_index(store.locations.read(), store.readings.read())


def store_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the existing tables into a store with typed timestamps, and reconcile row counts by month."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    return migration.summarize_months(
        migration.import_tables(store, tables.locations, tables.readings)
    )


def store_consolidation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load incoming readings, then responses, into a copy of the existing tables, and return all readings with ids."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    migration.copy_tables(store, tables.locations, tables.readings)
    offers.load_offers(store, tables.offers)
    ingest(store, tables.sites, tables.responses)
    return store.readings.read().selectExpr("id", *READING_KEY, *MEASURE_COLUMNS)


def create_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a store if it does not exist, copy the existing tables into it, and return each table's row count."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    migration.copy_tables(store, tables.locations, tables.readings)
    location_count = store.locations.read().selectExpr(
        "'locations' AS table_name", "count(*) AS n_rows"
    )
    return location_count.union(
        store.readings.read().selectExpr("'weather_hourly'", "count(*)")
    )


def location_get_or_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each listed site's location id, inserting new sites into a copy of the locations table."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    return get_or_create(
        migration.copy_locations(store, tables.locations), tables.sites
    )


def hourly_insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert incoming readings with new keys into a copy of the readings table, and return the full table."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    offers.load_offers(migration.copy_readings(store, tables.readings), tables.offers)
    return store.readings.read().selectExpr(*READING_KEY, *MEASURE_COLUMNS)


def hourly_upsert_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming readings into a copy of the readings table, applying corrections, and return the changes."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    return corrections.merge_corrections(
        migration.copy_readings(store, tables.readings), tables.offers
    )


def reading_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid incoming readings, and return them with their rejection reasons."""
    tables, store = _open_inputs_and_store(spark, data_dir, out_dir)
    store.set_aside("rejected_offers", offers.filter_invalid_offers(tables.offers))
    return (
        store.quarantine("rejected_offers")
        .read()
        .selectExpr("seq", "load_id", *READING_KEY, "reason")
    )


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a published renewable index with incoming readings, and return the change per site name."""
    tables = Inputs(spark, data_dir)
    return refresh_index(
        tables.locations,
        tables.readings,
        tables.offers,
        resolve_work_folder(spark, out_dir),
    )


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate ids to the readings a load would insert, in arrival order, after the highest stored id."""
    tables = Inputs(spark, data_dir)
    return offers.assign_new_reading_ids(tables.offers, tables.readings)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of each load's incoming rows."""
    tables = Inputs(spark, data_dir)
    return offers.audit_loads(tables.offers, tables.readings)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the null fills and value changes discarded by first-write-wins deduplication."""
    tables = Inputs(spark, data_dir)
    return corrections.summarize_ignored_corrections(tables.offers, tables.readings)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of locations and location-hours in the feed, by month and in total."""
    return feed.compute_feed_coverage(Inputs(spark, data_dir).offers)


def feed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations that account for a disproportionate share of the feed."""
    return feed.find_heavy_hitters(Inputs(spark, data_dir).offers)
