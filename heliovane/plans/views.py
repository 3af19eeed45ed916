"""Views of the intermediate load and report steps, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.analytics import pooling
from heliovane.analytics.pooling import INDEX_COLUMN
from heliovane.analytics.reports import Reports
from heliovane.functions import alias_exprs, times
from heliovane.functions.measures import (
    MEASURE_COLUMNS,
    MEASURES,
    SOLAR,
    TEMPERATURE,
    WIND,
    has,
    renewable_score,
)
from heliovane.loading import offers, payloads, sites
from heliovane.schemas import READING_KEY
from heliovane.sources.inputs import Inputs, read_stored_tables


def _read_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode(Inputs(spark, data_dir).responses).filter("status = 'ok'")


def listed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site list used as input to a load."""
    return Inputs(spark, data_dir).sites


def known_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sites that are already registered, with their location IDs."""
    tables = Inputs(spark, data_dir)
    return sites.lookup_locations(
        sites.filter_complete_entries(tables.sites), tables.locations
    ).selectExpr("site_seq", "location_id")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the site entries and raw readings that a load rejects, by reason."""
    tables = Inputs(spark, data_dir)
    rejected_sites = sites.filter_incomplete_entries(tables.sites).selectExpr(
        "'sites' AS table_name", "reason"
    )
    rejected_offers = offers.filter_invalid_offers(tables.offers).selectExpr(
        "'raw_readings'", "reason"
    )
    return (
        rejected_sites.union(rejected_offers)
        .groupBy("table_name", "reason")
        .agg(*alias_exprs(n_rows="count(*)"))
    )


def answer_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timezone of each valid response, defaulting to UTC."""
    return _read_valid_responses(spark, data_dir).selectExpr("response_id", "timezone")


def answer_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each array in each valid response, or 0 if the array is missing."""
    lengths = ", ".join(
        f"'{json_field}', size({name})"
        for name, json_field in payloads.ARRAY_FIELDS.items()
    )
    return _read_valid_responses(spark, data_dir).selectExpr(
        "response_id", f"explode(map({lengths})) AS (member, n_elements)"
    )


def answer_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings each valid response yields and those dropped by truncating its arrays to the shortest."""
    max_length = (
        "greatest(" + ", ".join(f"size({name})" for name in payloads.ARRAY_FIELDS) + ")"
    )
    return _read_valid_responses(spark, data_dir).selectExpr(
        "response_id", "n_rows", f"{max_length} - n_rows AS n_cut"
    )


def first_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw readings, keeping the first valid row per location and timestamp."""
    return offers.first_offers(Inputs(spark, data_dir).offers, *MEASURE_COLUMNS)


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming (location, timestamp) keys that are not yet stored, each with its first sequence number."""
    tables = Inputs(spark, data_dir)
    return offers.find_new_readings(tables.offers, tables.readings)


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings used as input to the reports."""
    return Inputs(spark, data_dir).readings


def readings_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings aliased to the archive's variable names, for comparison with its responses."""
    variables = [f"{measure.column} AS {measure.variable}" for measure in MEASURES]
    return Inputs(spark, data_dir).readings.selectExpr(
        "location_id", "timestamp_utc AS time", *variables
    )


def solar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings used in the solar reports."""
    return (
        Inputs(spark, data_dir)
        .readings.filter(has(SOLAR))
        .selectExpr(*READING_KEY, SOLAR.column)
    )


def index_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings used in the renewable index."""
    paired = pooling.filter_paired_readings(Inputs(spark, data_dir).readings)
    return paired.selectExpr(*READING_KEY, SOLAR.column, WIND.column)


def reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewable score of each reading, or null if solar or wind is missing."""
    score = renewable_score(SOLAR.column, WIND.column)
    return Inputs(spark, data_dir).readings.selectExpr(
        *READING_KEY, f"{score} AS score"
    )


def named_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of known locations, joined with their site names."""
    locations, readings = read_stored_tables(spark, data_dir)
    return pooling.join_location_names(readings, locations).selectExpr(
        "name", *READING_KEY, *MEASURE_COLUMNS
    )


def location_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each measure for every location, or null if it has no values."""
    locations, readings = read_stored_tables(spark, data_dir)
    totals = pooling.select_location_names(locations).join(
        pooling.compute_location_totals(readings, MEASURES), "location_id", "left"
    )
    return totals.selectExpr(
        "location_id", "name", *(f"max_{measure.label}" for measure in MEASURES)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each measure per location ID."""
    totals = pooling.compute_location_totals(Inputs(spark, data_dir).readings, MEASURES)
    return totals.selectExpr(
        "location_id", *(f"n_{measure.label}" for measure in MEASURES)
    )


def location_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean solar, mean wind and the renewable index per location, before aggregation by site name."""
    means = [
        f"sum_{measure.label} / n_{measure.label} AS {measure.mean}"
        for measure in (SOLAR, WIND)
    ]
    return pooling.compute_index_by_location(
        *read_stored_tables(spark, data_dir)
    ).selectExpr("location_id", *means, INDEX_COLUMN)


def longest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation counts in descending order."""
    return (
        Reports(*read_stored_tables(spark, data_dir))
        .observation_counts()
        .orderBy(F.desc("n_obs"), "name")
    )


def hour_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored readings by the raw hour substring of their timestamp."""
    return (
        Inputs(spark, data_dir)
        .readings.groupBy(*alias_exprs(hour_text=times.HOUR_TEXT))
        .agg(*alias_exprs(n_rows="count(*)"))
    )


def report_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct stored timestamp to its hour bucket in the standard profiles."""
    timestamps = Inputs(spark, data_dir).readings.selectExpr("timestamp_utc").distinct()
    return timestamps.selectExpr("timestamp_utc", f"{times.LENIENT_HOUR} AS hour")


def hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and malformed timestamps in each hour bucket of the standard profiles."""
    by_hour = Inputs(spark, data_dir).readings.groupBy(
        *alias_exprs(hour=times.LENIENT_HOUR)
    )
    return by_hour.agg(
        *alias_exprs(
            n_rows="count(*)", n_malformed=f"count_if(NOT {times.IS_VALID_TIMESTAMP})"
        )
    )


def profile_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size for each point of the standard profiles, ordered by name and hour."""
    means = pooling.compute_means_by_name(
        *read_stored_tables(spark, data_dir), (SOLAR, WIND), hour=times.LENIENT_HOUR
    )
    return means.selectExpr("name", "hour", "n_solar", "n_wind").orderBy("name", "hour")


def temperature_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature per site name, in descending order."""
    return Reports(*read_stored_tables(spark, data_dir)).mean(TEMPERATURE)


def temperature_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature per site name and UTC hour."""
    return Reports(*read_stored_tables(spark, data_dir)).diurnal_profile(TEMPERATURE)


def temperature_top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hours by temperature across all locations."""
    return Reports(*read_stored_tables(spark, data_dir)).top_hours(TEMPERATURE)
