"""Distributions of readings: histograms, exact and approximate quantiles, and samples."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.analytics.pooling import (
    compute_index_by_name,
    filter_paired_readings,
    join_location_names,
)
from heliovane.analytics.reports import TOP_HOURS
from heliovane.functions import (
    UNBOUNDED_FRAME,
    MERGE_SALT,
    CUMULATIVE_FRAME,
    alias_exprs,
    over,
    times,
)
from heliovane.functions.measures import (
    RESOURCES,
    SOLAR,
    WIND,
    Measure,
    has,
    unpivot_measures,
    renewable_score,
)
from heliovane.operators.ordering import top_per_group, with_running
from heliovane.operators.series import filter_on_the_hour
from heliovane.schemas import READING_KEY
from heliovane.session import stage

PERCENTILES = (10, 50, 90, 99)
MAX_SPEED_BIN = 25
SAMPLE_SIZE = 200
# A KLL sketch of this size has a rank error below 0.1 percentage points with 99% confidence.
_SKETCH_SIZE = 4000


def compute_wind_distribution(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the hour count, share and exceedance share (that bin or above) per name and 1 m/s wind speed bin."""
    speed_bin = f"int(floor(least({WIND.column}, {MAX_SPEED_BIN})))"
    counts = (
        readings.filter(f"{WIND.column} >= 0")
        .groupBy("location_id", *alias_exprs(speed_bin=speed_bin))
        .count()
    )
    bins = (
        join_location_names(counts, locations)
        .groupBy("name", "speed_bin")
        .agg(*alias_exprs(n_hours="sum(count)"))
    )
    total_hours = f"sum(n_hours) {over(['name'])}"
    exceedance_hours = f"sum(n_hours) {over(['name'], 'speed_bin DESC')}"
    return bins.selectExpr(
        "*",
        f"n_hours / {total_hours} AS share",
        f"{exceedance_hours} / {total_hours} AS exceedance_share",
    )


def compute_exact_percentiles(
    locations: DataFrame,
    readings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    values_per_task: int = 2_000_000,
) -> DataFrame:
    """Compute exact, linearly interpolated solar and wind percentiles per name.

    Readings are reduced to value counts, and a cumulative count gives each value its range of ranks. To handle skew,
    that count is range-partitioned by value across tasks, but only for names with more than `values_per_task` readings.
    """
    group_cols = ["name", "measure"]

    def count_values(location_subset: DataFrame) -> DataFrame:
        values = join_location_names(readings, location_subset).selectExpr(
            "name", unpivot_measures(RESOURCES, value=lambda m: m.column)
        )
        return (
            values.filter("value IS NOT NULL")
            .groupBy(*group_cols, "value")
            .agg(*alias_exprs(n="count(*)"))
        )

    name_counts = (
        join_location_names(readings.groupBy("location_id").count(), locations)
        .groupBy("name")
        .agg(*alias_exprs(n="sum(count)"))
    )
    large_names = stage(
        name_counts.filter(f"n > {values_per_task}").selectExpr("name AS large_name")
    )
    is_large = F.expr("name <=> large_name")
    running_count, total_count = (
        f"sum(n) {over(group_cols, 'value', frame)}"
        for frame in (CUMULATIVE_FRAME, UNBOUNDED_FRAME)
    )
    small_group_counts = count_values(
        locations.join(large_names, is_large, "left_anti")
    )
    ranked_dfs = [
        small_group_counts.selectExpr(
            "*", f"{running_count} - n AS earlier", f"{total_count} AS overall"
        )
    ]
    if not large_names.isEmpty():
        large_group_counts = stage(
            count_values(
                stage(
                    locations.join(large_names, is_large, "left_semi").select(
                        "id", "name"
                    )
                )
            )
        )
        # Wrap the key in a struct so that joins on it are null-safe.
        large_group_counts = large_group_counts.selectExpr(
            "*", "struct(name, measure) AS pool"
        )
        ranked_dfs.append(
            with_running(large_group_counts, "sum", "n", order="value", by=["pool"])
        )

    def value_at(position: str) -> str:
        return f"max(value) FILTER (WHERE earlier <= {position})"

    percentile_exprs = {}
    for percentile in percentiles:
        rank_x100 = f"({percentile} * (overall - 1))"
        lower = value_at(f"{rank_x100} DIV 100")
        upper = value_at(f"{rank_x100} DIV 100 + 1")
        percentile_exprs[f"p{percentile}"] = (
            f"{lower} + ({upper} - {lower}) * ({rank_x100} % 100) / 100"
        )
    results = [
        df.groupBy(*group_cols, "overall").agg(*alias_exprs(**percentile_exprs))
        for df in ranked_dfs
    ]
    return reduce(DataFrame.union, results).withColumnRenamed("overall", "n_values")


def estimate_monthly_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly solar and wind quantiles across all locations using mergeable KLL sketches."""
    hourly = filter_on_the_hour(readings).selectExpr(
        "*", f"{times.to_year_month()} AS obs_month", f"{MERGE_SALT} AS lane"
    )
    sketch_exprs = {
        measure.label: f"kll_sketch_agg_double({measure.column}, {_SKETCH_SIZE})"
        for measure in RESOURCES
    }
    partial_sketches = hourly.groupBy("obs_month", "lane").agg(
        *alias_exprs(**sketch_exprs)
    )
    partial_sketches = partial_sketches.selectExpr(
        "obs_month", unpivot_measures(RESOURCES, sketch=lambda m: m.label)
    )
    monthly = partial_sketches.filter("kll_sketch_get_n_double(sketch) > 0").groupBy(
        "obs_month", "measure"
    )
    monthly = monthly.agg(
        *alias_exprs(sketch=f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})")
    )

    quantiles = ", ".join(
        f"{p}, kll_sketch_get_quantile_double(sketch, {p / 100}D)" for p in percentiles
    )
    return monthly.selectExpr(
        "*", f"explode(map({quantiles})) AS (percent, value)"
    ).selectExpr(
        "obs_month",
        "measure",
        "percent",
        "kll_sketch_get_n_double(sketch) AS n_values",
        "value",
    )


def sample_per_name(
    locations: DataFrame, readings: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to `size` readings with both solar and wind per name, uniformly and without replacement.

    Readings are ordered by a hash of their key, so the sample does not depend on row order.
    """
    paired = filter_paired_readings(readings).selectExpr(
        "location_id", "timestamp_utc", SOLAR.column, WIND.column
    )
    hashed = join_location_names(paired, locations).selectExpr(
        "*", f"xxhash64({seed}L, location_id, timestamp_utc) AS lot"
    )
    return top_per_group(
        hashed, ["name"], "lot, location_id, timestamp_utc", size
    ).drop("lot", "position")


def estimate_index_from_sample(
    locations: DataFrame, readings: DataFrame, sample: DataFrame
) -> DataFrame:
    """Estimate each name's renewable index from `sample`, and report the sample and population sizes."""
    score = renewable_score(SOLAR.column, WIND.column)
    estimates = sample.groupBy("name").agg(
        *alias_exprs(n_sampled="count(*)", estimated_index=f"avg({score})")
    )
    return (
        compute_index_by_name(locations, readings)
        .selectExpr("name", "n_hours")
        .join(estimates, "name")
    )


def get_top_hours_per_name(
    locations: DataFrame, readings: DataFrame, k: int = TOP_HOURS
) -> DataFrame:
    """Return the top `k` solar and top `k` wind readings per name.

    Ties are broken by ascending timestamp string, then location id. The top `k` per location are selected first,
    so only those rows are joined and ranked per name.
    """
    order_by = "value DESC, timestamp_utc, location_id"

    def get_top_per_location(measure: Measure) -> DataFrame:
        values = readings.filter(has(measure)).selectExpr(
            *READING_KEY, f"{measure.column} AS value"
        )
        top_k = top_per_group(values, ["location_id"], order_by, k)
        return top_k.selectExpr(f"'{measure.label}' AS measure", *values.columns)

    candidates = join_location_names(
        get_top_per_location(SOLAR).union(get_top_per_location(WIND)), locations
    )
    top_k = top_per_group(candidates, ["name", "measure"], order_by, k)
    return top_k.selectExpr(
        "name", "measure", "position", "location_id", "timestamp_utc", "value"
    )
