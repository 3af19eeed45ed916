"""Migrate existing location and reading tables into a store. Every step is idempotent."""

from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs, times
from heliovane.functions.measures import MEASURE_COLUMNS, MEASURES
from heliovane.loading.offers import IS_VALID_OFFER, filter_invalid_offers
from heliovane.operators.keys import anti_join, semi_join
from heliovane.schemas import SITE_KEY
from heliovane.session import run_concurrently
from heliovane.sources.store import Origin, WeatherStore

IMPORT_ORIGIN = Origin("import")


def _with_lineage(df: DataFrame) -> DataFrame:
    return IMPORT_ORIGIN.label(df.selectExpr("*", "id AS arrival"))


def copy_locations(store: WeatherStore, locations: DataFrame) -> WeatherStore:
    """Insert missing locations, preserving their ids. Raise ValueError if an id belongs to a different site."""
    stored = store.recover().locations.read()
    new_locations = anti_join(locations, stored, ["id", *SITE_KEY])
    if conflict := semi_join(new_locations, stored, ["id"]).first():
        raise ValueError(
            f"The store uses id {conflict.id} for another site than {conflict.name!r}."
        )
    store.locations.append(_with_lineage(new_locations))
    return store


def copy_readings(store: WeatherStore, readings: DataFrame) -> WeatherStore:
    """Insert missing readings, preserving their ids. Rows with a malformed timestamp go to month partition 0."""
    store.recover().readings.append_numbered(
        store.readings.absent(_with_lineage(readings))
    )
    return store


def copy_tables(
    store: WeatherStore, locations: DataFrame, readings: DataFrame
) -> WeatherStore:
    """Copy both tables into the store as they are."""
    return copy_readings(copy_locations(store, locations), readings).create()


def import_tables(
    store: WeatherStore, locations: DataFrame, readings: DataFrame
) -> WeatherStore:
    """Like `copy_tables`, but quarantine readings with no location id or valid timestamp in `malformed_readings`."""
    copy_locations(store, locations)
    run_concurrently(
        store.spark,
        lambda: copy_readings(store, readings.filter(IS_VALID_OFFER)),
        lambda: store.set_aside("malformed_readings", filter_invalid_offers(readings)),
    )
    return store.create()


def summarize_months(store: WeatherStore) -> DataFrame:
    """Return row, location and non-null value counts and the time range for each stored month.

    Month 0 covers the readings quarantined during import.
    """
    columns = ("location_id", *MEASURE_COLUMNS)
    malformed = (
        store.quarantine("malformed_readings")
        .read()
        .selectExpr(*columns, "0 AS obs_month")
    )
    all_readings = store.readings.read().unionByName(
        malformed, allowMissingColumns=True
    )
    count_aggs = {
        f"n_{measure.label}": f"count({measure.column})" for measure in MEASURES
    }
    by_location = all_readings.groupBy("obs_month", "location_id").agg(
        *alias_exprs(
            n_rows="count(*)",
            **count_aggs,
            first_time="min(observed_at)",
            last_time="max(observed_at)",
        )
    )
    return by_location.groupBy("obs_month").agg(
        *alias_exprs(
            n_rows="sum(n_rows)",
            n_locations="count(location_id)",
            **{name: f"sum({name})" for name in count_aggs},
            first_time=times.format_timestamp("min(first_time)"),
            last_time=times.format_timestamp("max(last_time)"),
        )
    )
