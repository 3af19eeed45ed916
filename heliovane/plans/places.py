"""Geospatial plans: maps, nearest neighbours and site selection."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.analytics import maps, neighbours, siting
from heliovane.loading.duplicates import merge_duplicates
from heliovane.session import resolve_work_folder
from heliovane.sources.inputs import Inputs, read_stored_tables
from heliovane.sources.table import publish


def regional_hourly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one hourly series of solar, wind and temperature per ten-degree region."""
    series = maps.compute_regional_series(*read_stored_tables(spark, data_dir))
    return publish(series, f"{resolve_work_folder(spark, out_dir)}/regional_series")


def grid_cell_resource_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable index and top-ranked location of each one-degree cell."""
    return maps.build_resource_map(*read_stored_tables(spark, data_dir))


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest registered locations within 50 km of each listed site."""
    tables = Inputs(spark, data_dir)
    return neighbours.nearest_locations(tables.sites, tables.locations)


def candidate_site_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listed site's renewable index from the locations within 50 km."""
    tables = Inputs(spark, data_dir)
    return neighbours.estimate_site_index(
        tables.sites, tables.locations, tables.readings
    )


def neighbour_wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind speed correlation between locations within 25 km of each other."""
    return neighbours.compute_wind_correlation(*read_stored_tables(spark, data_dir))


def merge_duplicate_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge locations within 100 m of each other, publish the deduplicated tables and return each location's outcome."""
    return merge_duplicates(
        *read_stored_tables(spark, data_dir), resolve_work_folder(spark, out_dir)
    )


def resource_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones of high-scoring locations that could share a grid connection."""
    return siting.resource_zones(*read_stored_tables(spark, data_dir))


def spaced_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-ranked locations to build on such that no two are within 25 km of each other."""
    return siting.select_spaced_sites(*read_stored_tables(spark, data_dir))
