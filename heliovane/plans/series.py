"""Plans that analyze each location's time series: data quality, energy and variability."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.analytics import conventions, dispatch, energy, quality, variability
from heliovane.session import resolve_work_folder
from heliovane.sources.inputs import Inputs, read_stored_tables
from heliovane.sources.table import publish


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings that have no matching location."""
    return quality.find_orphan_readings(*read_stored_tables(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the completeness of each location's hourly time series."""
    return quality.compute_coverage(*read_stored_tables(spark, data_dir))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate values for gaps of up to six hours in each location's time series."""
    return quality.interpolate_gaps(Inputs(spark, data_dir).readings)


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values flagged as implausible or stuck."""
    return quality.compute_quality_flags(Inputs(spark, data_dir).readings)


def solar_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset of each location's solar noon from the time expected for UTC timestamps."""
    return conventions.check_solar_noon_offset(*read_stored_tables(spark, data_dir))


def wind_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's wind speed with that of its area to detect unit mismatches."""
    return conventions.check_wind_units(*read_stored_tables(spark, data_dir))


def daily_resource_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish temperature, wind and solar energy per location and day."""
    return publish(
        energy.compute_daily_summary(Inputs(spark, data_dir).readings),
        f"{resolve_work_folder(spark, out_dir)}/daily",
    )


def capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity factors for a generic wind turbine and solar panel at each location."""
    return energy.capacity_factors(Inputs(spark, data_dir).readings)


def solar_wind_complementarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well wind compensates for low solar radiation at each location."""
    return energy.compute_complementarity(Inputs(spark, data_dir).readings)


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per location and month."""
    return energy.degree_days(Inputs(spark, data_dir).readings)


def ramp_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-over-hour solar and wind ramp statistics for each location."""
    return variability.ramp_statistics(Inputs(spark, data_dir).readings)


def low_resource_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least twelve hours with both low wind and low solar radiation."""
    return variability.find_low_resource_spells(Inputs(spark, data_dir).readings)


def rolling_renewable_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable index over a trailing 24-hour window for each location and hour."""
    return variability.compute_rolling_index(Inputs(spark, data_dir).readings)


def firming_storage_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours of storage each location needs to deliver its mean output continuously."""
    return variability.compute_firming_storage(Inputs(spark, data_dir).readings)


def hybrid_plant_dispatch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the hourly battery state of charge, curtailment and shortfall of a hybrid wind and solar plant."""
    return dispatch.publish_dispatch(
        Inputs(spark, data_dir).readings, resolve_work_folder(spark, out_dir)
    )
