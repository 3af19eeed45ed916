"""Late-arriving offers that fill in or change a reading: measure the impact of ignoring them, or upsert them."""

from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs
from heliovane.functions.measures import MEASURE_COLUMNS, MEASURES, unpivot_measures
from heliovane.loading.offers import filter_valid_offers
from heliovane.operators.keys import reduce_by_key
from heliovane.schemas import READING_DAY, READING_KEY
from heliovane.session import COMPACT_WRITE_OPTIONS, stage
from heliovane.sources.store import Origin, WeatherStore

CORRECTIONS_ORIGIN = Origin("corrections")


def _join_offered_and_stored_values(offers: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each measure's first, latest non-null and `stored` value per offered key. Expects valid offers."""
    first_aggs = {f"first_{name}": f"min_by({name}, seq)" for name in MEASURE_COLUMNS}
    latest_aggs = {
        f"latest_{name}": f"max_by({name}, seq) FILTER (WHERE {name} IS NOT NULL)"
        for name in MEASURE_COLUMNS
    }
    return reduce_by_key(
        offers,
        READING_KEY,
        dict(last_seq="max(seq)", **first_aggs, **latest_aggs),
        READING_DAY,
        stored,
    )


def summarize_ignored_corrections(offers: DataFrame, readings: DataFrame) -> DataFrame:
    """Report how many values the latest offers would fill in or change, and by how much, per location and measure."""
    stored = readings.selectExpr("*", "true AS is_stored")
    unpivot_expr = unpivot_measures(
        MEASURES,
        kept=lambda m: f"IF(is_stored, {m.column}, first_{m.column})",
        latest=lambda m: f"latest_{m.column}",
    )
    values = _join_offered_and_stored_values(
        filter_valid_offers(offers), stored
    ).selectExpr("location_id", unpivot_expr)
    ignored_corrections = values.filter(
        "latest IS NOT NULL AND kept IS DISTINCT FROM latest"
    )
    return ignored_corrections.groupBy("location_id", "measure").agg(
        *alias_exprs(
            n_filled="count_if(kept IS NULL)",
            n_changed="count(kept)",
            mean_abs_change="avg(abs(latest - kept))",
            max_abs_change="max(abs(latest - kept))",
        )
    )


def merge_corrections(store: WeatherStore, offers: DataFrame) -> DataFrame:
    """Upsert offers into the store, using the latest non-null value of each measure.

    Only month partitions with a changed value are rewritten, and readings keep their ids. New keys are
    appended. Returns the changed readings with their `action`: 'inserted' or 'updated'.
    """
    table = store.recover().readings
    offers = filter_valid_offers(offers)
    has_changed = " OR ".join(
        f"coalesce(latest_{name}, {name}) IS DISTINCT FROM {name}"
        for name in MEASURE_COLUMNS
    )
    joined = _join_offered_and_stored_values(offers, table.near(offers))
    changes = joined.filter(f"id IS NULL OR {has_changed}").selectExpr(
        "id",
        *READING_KEY,
        *(f"coalesce(latest_{name}, {name}) AS {name}" for name in MEASURE_COLUMNS),
        "last_seq",
    )
    changes = stage(
        CORRECTIONS_ORIGIN.label(changes.withColumnRenamed("last_seq", "arrival")),
        **COMPACT_WRITE_OPTIONS,
    )
    table.rewrite(changes.filter("id IS NOT NULL"))
    table.append_new(changes.filter("id IS NULL").drop("id"))
    return changes.selectExpr(
        *READING_KEY,
        "IF(id IS NULL, 'inserted', 'updated') AS action",
        *MEASURE_COLUMNS,
    )
