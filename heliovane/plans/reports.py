"""The standard reports and additional comparisons across site names."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.analytics import distributions, profiles, rankings
from heliovane.analytics.pooling import INDEX_COLUMN
from heliovane.analytics.reports import Reports, ReportSuite, union_reports
from heliovane.functions.measures import SOLAR, WIND
from heliovane.session import resolve_work_folder
from heliovane.sources.inputs import read_stored_tables
from heliovane.sources.table import publish


def observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings for each location."""
    return Reports(*read_stored_tables(spark, data_dir)).observation_counts()


def solar_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean solar radiation per site name, in descending order."""
    return Reports(*read_stored_tables(spark, data_dir)).mean(SOLAR)


def solar_top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hours by solar radiation across all locations."""
    return Reports(*read_stored_tables(spark, data_dir)).top_hours(SOLAR)


def solar_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean solar radiation per site name and UTC hour."""
    return Reports(*read_stored_tables(spark, data_dir)).diurnal_profile(SOLAR)


def wind_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean wind speed per site name, in descending order."""
    return Reports(*read_stored_tables(spark, data_dir)).mean(WIND)


def wind_top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hours by wind speed across all locations."""
    return Reports(*read_stored_tables(spark, data_dir)).top_hours(WIND)


def wind_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean wind speed per site name and UTC hour."""
    return Reports(*read_stored_tables(spark, data_dir)).diurnal_profile(WIND)


def renewable_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewable index (mean solar + 100 * mean wind) per site name, in descending order."""
    return Reports(*read_stored_tables(spark, data_dir)).renewable_index()


def report_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all eight standard reports in one job and return their union in long format."""
    return union_reports(
        ReportSuite(*read_stored_tables(spark, data_dir)).publish(
            resolve_work_folder(spark, out_dir)
        )
    )


def renewable_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank site names by renewable index."""
    return rankings.rank_by_renewable_index(
        *read_stored_tables(spark, data_dir)
    ).selectExpr("rank", "name", INDEX_COLUMN)


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per site name with its means, maxima, ranks and shares of the top hours."""
    return rankings.site_scorecard(*read_stored_tables(spark, data_dir))


def normalized_renewable_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a renewable score normalized to [0, 1], independent of units and of any fixed weight."""
    return rankings.compute_normalized_index(*read_stored_tables(spark, data_dir))


def index_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of the ranking to the wind weight."""
    return rankings.compute_weight_sensitivity(*read_stored_tables(spark, data_dir))


def pareto_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site names on the Pareto frontier of solar and wind."""
    return rankings.pareto_sites(*read_stored_tables(spark, data_dir))


def solar_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour and value of the peak in each site name's solar profile."""
    return profiles.find_peak_hour(*read_stored_tables(spark, data_dir), SOLAR)


def wind_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly wind profiles of the three windiest site names side by side."""
    return profiles.compare_profiles(*read_stored_tables(spark, data_dir), WIND)


def wind_profile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether wind speed rises or falls from 03:00 to 15:00 UTC for each site name."""
    return profiles.compute_wind_trend(*read_stored_tables(spark, data_dir))


def month_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean solar radiation and wind speed per site name, month and hour."""
    return profiles.compute_month_hour_profile(*read_stored_tables(spark, data_dir))


def monthly_resource_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable index by site name and month, with subtotals for each and a grand total."""
    return profiles.compute_monthly_rollup(*read_stored_tables(spark, data_dir))


def local_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean solar radiation and wind speed per location and local hour."""
    return profiles.local_time_profile(*read_stored_tables(spark, data_dir))


def top_hours_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten solar hours and top ten wind hours for each site name."""
    return distributions.get_top_hours_per_name(*read_stored_tables(spark, data_dir))


def wind_speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind speed histogram and duration curve for each site name."""
    return distributions.compute_wind_distribution(*read_stored_tables(spark, data_dir))


def resource_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact solar and wind percentiles per site name."""
    return distributions.compute_exact_percentiles(*read_stored_tables(spark, data_dir))


def approx_resource_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly solar and wind quantiles across all locations."""
    _, readings = read_stored_tables(spark, data_dir)
    return distributions.estimate_monthly_quantiles(readings)


def sampled_renewable_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a deterministic, equal-size sample per site name and estimate the renewable index from it."""
    locations, readings = read_stored_tables(spark, data_dir)
    sample = publish(
        distributions.sample_per_name(locations, readings),
        f"{resolve_work_folder(spark, out_dir)}/sample",
    )
    return distributions.estimate_index_from_sample(locations, readings, sample)
