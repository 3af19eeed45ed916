"""Load offers (candidate readings delivered row by row). The first write wins for each location and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions import alias_exprs, times
from heliovane.functions.measures import MEASURE_COLUMNS
from heliovane.operators.keys import deduplicate_by_key, highest
from heliovane.operators.ordering import with_ids
from heliovane.schemas import READING_DAY, READING_KEY
from heliovane.session import run_concurrently, stage
from heliovane.sources.store import Origin, WeatherStore

FEED_ORIGIN = Origin("feed")

IS_VALID_OFFER = f"(location_id IS NOT NULL AND timestamp_utc IS NOT NULL AND {times.IS_VALID_TIMESTAMP})"


def filter_valid_offers(offers: DataFrame) -> DataFrame:
    """Return offers with a location id (registered or not) and a valid timestamp, replacing NaN with null."""
    columns = [
        f"nanvl({name}, NULL) AS {name}" if name in MEASURE_COLUMNS else name
        for name in offers.columns
    ]
    return offers.filter(IS_VALID_OFFER).selectExpr(*columns)


def filter_invalid_offers(offers: DataFrame) -> DataFrame:
    """Return invalid offers with all their columns and a `reason`: 'no_location', 'no_time' or 'bad_time'."""
    reason_expr = """CASE WHEN location_id IS NULL THEN 'no_location'
                     WHEN timestamp_utc IS NULL THEN 'no_time'
                     ELSE 'bad_time' END"""
    return offers.filter(f"NOT {IS_VALID_OFFER}").selectExpr(
        "*", f"{reason_expr} AS reason"
    )


def prepare_offers_for_insert(offers: DataFrame) -> DataFrame:
    """Return valid offers in the schema expected by `ReadingTable.insert_first`."""
    return filter_valid_offers(offers).withColumnRenamed("seq", "arrival")


def first_offers(
    offers: DataFrame, *columns: str, known: DataFrame | None = None
) -> DataFrame:
    """Return the key, `seq` and `columns` of the first valid offer for each reading key not in `known`."""
    valid_offers = filter_valid_offers(offers).selectExpr(*READING_KEY, "seq", *columns)
    return deduplicate_by_key(valid_offers, READING_KEY, ["seq"], READING_DAY, known)


def find_new_readings(
    offers: DataFrame, readings: DataFrame, *columns: str
) -> DataFrame:
    """Return the deduplicated offers that a load would insert into `readings`."""
    return first_offers(offers, *columns, known=readings)


def load_offers(
    store: WeatherStore, offers: DataFrame, origin: Origin = FEED_ORIGIN
) -> DataFrame:
    """Insert new readings into the store, quarantine invalid offers and return the inserted readings."""
    store.recover()
    inserted, _ = run_concurrently(
        store.spark,
        lambda: store.readings.insert_first(prepare_offers_for_insert(offers), origin),
        lambda: store.set_aside("rejected_offers", filter_invalid_offers(offers)),
    )
    store.create()
    return inserted


def assign_new_reading_ids(offers: DataFrame, readings: DataFrame) -> DataFrame:
    """Assign consecutive ids to new readings in arrival order, starting after the highest id in `readings`."""
    return with_ids(
        stage(find_new_readings(offers, readings)), "seq", after=highest(readings, "id")
    )


def audit_loads(offers: DataFrame, readings: DataFrame) -> DataFrame:
    """Count delivered rows per `load_id` by outcome: repeated, rejected, already stored, offered before or inserted.

    Each table is scanned once. Before the join to stored readings, offers are pre-aggregated per key and load into
    bitmaps of 64 consecutive `seq` values, whose bit counts give the number of distinct offers. A single aggregation
    then computes the load totals and finds the load that first offered each new key, so all offers for a hot key
    never have to be shuffled to one task.
    """
    key_columns = alias_exprs(
        **{column: f"IF({IS_VALID_OFFER}, {column}, NULL)" for column in READING_KEY}
    )
    seq_buckets = offers.groupBy(
        *key_columns, "load_id", *alias_exprs(word="seq >> 6")
    ).agg(
        *alias_exprs(
            n_rows="count(*)",
            n_offers="bit_count(bit_or(shiftleft(1L, int(seq & 63))))",
            seq="min(seq)",
        )
    )
    # Rejected offers have null keys and never match. Salt them with their bucket (`word`) to avoid join skew.
    seq_buckets = seq_buckets.withColumn(
        "location_id", F.coalesce("location_id", "word")
    )
    stored_keys = readings.filter(IS_VALID_OFFER).selectExpr(
        *READING_KEY, "true AS is_stored"
    )
    outcome_expr = "CASE WHEN is_stored THEN 'stored' WHEN timestamp_utc IS NULL THEN 'rejected' ELSE 'new' END AS fate"
    classified = seq_buckets.join(stored_keys, list(READING_KEY), "left").selectExpr(
        "*", outcome_expr
    )

    # Every bucket is aggregated by load. Buckets with a new key are duplicated to be aggregated by key as well.
    counts = classified.selectExpr(
        "*", "explode(IF(fate = 'new', array(false, true), array(false))) AS of_key"
    )
    group_columns = alias_exprs(
        owner="IF(of_key, location_id, load_id)", time="IF(of_key, timestamp_utc, NULL)"
    )
    count_aggs = {
        f"n_{outcome}": f"sum(IF(fate = '{outcome}', n_offers, 0))"
        for outcome in ("rejected", "stored", "new")
    }
    count_aggs |= dict(n_delivered="sum(n_rows)", n_repeated="sum(n_rows - n_offers)")
    counts = counts.groupBy("of_key", *group_columns).agg(
        *alias_exprs(load_id="min_by(load_id, seq)", **count_aggs)
    )
    load_aggs = {name: f"sum({name}) FILTER (WHERE NOT of_key)" for name in count_aggs}
    return (
        counts.groupBy("load_id")
        .agg(*alias_exprs(n_inserted="count_if(of_key)", **load_aggs))
        .selectExpr(
            "load_id",
            "n_delivered",
            "n_repeated",
            "n_rejected",
            "n_stored AS n_already_stored",
            "n_new - n_inserted AS n_offered_before",
            "n_inserted",
        )
    )
