"""Plans that train a model on the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.functions.measures import SOLAR, WIND
from heliovane.models.clusters import cluster_wind_shapes
from heliovane.models.forecast import backtest_forecast
from heliovane.models.imputation import backtest_imputation, impute_outages
from heliovane.models.long_term import estimate_long_term_wind
from heliovane.models.modes import compute_weather_modes
from heliovane.models.supply_mix import plan_supply_mix
from heliovane.models.typical_days import select_typical_days
from heliovane.models.weibull import fit_weibull
from heliovane.session import resolve_work_folder
from heliovane.sources.inputs import Inputs, read_stored_tables


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Weibull shape and scale parameters to each location's wind speeds."""
    return fit_weibull(Inputs(spark, data_dir).readings)


def wind_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the locations into five clusters by diurnal wind profile."""
    return cluster_wind_shapes(
        Inputs(spark, data_dir).readings, resolve_work_folder(spark, out_dir)
    )


def wind_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a day-ahead wind forecast model and backtest it on the last quarter."""
    return backtest_forecast(
        Inputs(spark, data_dir).readings, WIND, resolve_work_folder(spark, out_dir)
    )


def solar_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a day-ahead solar forecast model and backtest it on the last quarter."""
    return backtest_forecast(
        Inputs(spark, data_dir).readings, SOLAR, resolve_work_folder(spark, out_dir)
    )


def long_term_wind_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate long-term mean wind speed for locations with a short history, using a neighbour with a longer one."""
    return estimate_long_term_wind(*read_stored_tables(spark, data_dir))


def representative_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reduce each location's complete days to four weighted representative days."""
    return select_typical_days(
        Inputs(spark, data_dir).readings, resolve_work_folder(spark, out_dir)
    )


def long_gap_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute outages that are too long to interpolate, using season, hour and neighbouring locations."""
    return impute_outages(
        *read_stored_tables(spark, data_dir), resolve_work_folder(spark, out_dir)
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate long-outage imputation on held-out date ranges."""
    return backtest_imputation(
        *read_stored_tables(spark, data_dir), resolve_work_folder(spark, out_dir)
    )


def regional_weather_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the five dominant modes of correlated solar and wind shortfall across locations."""
    return compute_weather_modes(
        *read_stored_tables(spark, data_dir), resolve_work_folder(spark, out_dir)
    )


def steady_supply_mix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the wind and solar capacities that best approximate a constant supply in each one-degree cell."""
    return plan_supply_mix(
        *read_stored_tables(spark, data_dir), resolve_work_folder(spark, out_dir)
    )
