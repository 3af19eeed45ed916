"""Rankings and comparisons by site name. Means are compared at six decimal places, and ties share a rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.analytics.pooling import (
    INDEX_COLUMN,
    compute_location_totals,
    compute_index_by_name,
    select_location_names,
    pooled_agg_exprs,
)
from heliovane.analytics.reports import get_top_hours_from_peaks
from heliovane.functions import round_for_comparison, alias_exprs, over
from heliovane.functions.measures import RESOURCES, WIND_WEIGHT, renewable_score
from heliovane.operators.keys import semi_join
from heliovane.operators.ordering import with_rank, with_running
from heliovane.session import materialize

SENSITIVITY_WIND_WEIGHTS = (25, 50, 100, 200, 400)
# Means are treated as all equal if their range is below this.
MIN_NORMALIZATION_RANGE = 1e-9


def rank_by_renewable_index(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each site name's `rank` by renewable index, along with the index and its inputs."""
    return with_rank(
        materialize(compute_index_by_name(locations, readings)), INDEX_COLUMN
    )


def compute_weight_sensitivity(
    locations: DataFrame,
    readings: DataFrame,
    weights: Sequence[int] = SENSITIVITY_WIND_WEIGHTS,
) -> DataFrame:
    """Compute each site name's index and rank at each wind weight, and its rank gain over the default weight."""
    weights_sql = ", ".join(map(str, sorted({*weights, WIND_WEIGHT})))
    means = materialize(compute_index_by_name(locations, readings)).selectExpr(
        "*", f"explode(array({weights_sql})) AS wind_weight"
    )
    scores = means.selectExpr(
        "name",
        "wind_weight",
        f"{renewable_score(wind_weight='wind_weight')} AS weighted_index",
    )
    baseline_rank = f"max(IF(wind_weight = {WIND_WEIGHT}, rank, NULL)) {over(['name'])}"
    ranked = with_rank(scores, "weighted_index", by=["wind_weight"])
    return ranked.selectExpr(
        *scores.columns, "rank", f"{baseline_rank} - rank AS rank_gain"
    )


def compute_normalized_index(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Min-max normalize mean solar and mean wind across site names to [0, 1], and average the two scores."""
    means = materialize(compute_index_by_name(locations, readings))
    bound_exprs = [
        f"{agg}({measure.mean}) AS {agg}_{measure.label}"
        for measure in RESOURCES
        for agg in ("min", "max")
    ]
    scale = means.selectExpr(f"struct({', '.join(bound_exprs)})").scalar()

    score_exprs = []
    for measure in RESOURCES:
        min_value = f"scale.min_{measure.label}"
        value_range = f"(scale.max_{measure.label} - scale.min_{measure.label})"
        score_exprs.append(
            f"IF({value_range} < {MIN_NORMALIZATION_RANGE}, 0D, ({measure.mean} - {min_value}) / {value_range}) AS {measure.label}_score"
        )
    scored = means.withColumn("scale", scale).selectExpr("name", *score_exprs)
    return scored.selectExpr("*", "(solar_score + wind_score) / 2 AS normalized_index")


def pareto_sites(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the site names on the Pareto front of mean solar and mean wind.

    Avoids pairwise comparison: a site is non-dominated if it has the maximum wind for its solar value, and
    strictly higher wind than every site with higher solar.
    """
    means = compute_index_by_name(locations, readings).drop(INDEX_COLUMN)
    rounded_means = materialize(
        means.selectExpr(
            "*", *(f"{round_for_comparison(m.mean)} AS {m.label}" for m in RESOURCES)
        )
    )
    max_wind_by_solar = rounded_means.groupBy("solar").agg(
        *alias_exprs(wind="max(wind)")
    )
    pareto_front = with_running(
        max_wind_by_solar, "max", "wind", order="-solar"
    ).filter("earlier IS NULL OR wind > earlier")
    return semi_join(rounded_means, pareto_front, ["solar", "wind"]).selectExpr(
        *means.columns
    )


def site_scorecard(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per site name with the mean, maximum, rank and count of top-ten readings for solar and wind."""
    location_totals = select_location_names(locations).join(
        compute_location_totals(readings, RESOURCES), "location_id", "left"
    )
    max_aggs = {
        f"max_{measure.label}": f"max(max_{measure.label})" for measure in RESOURCES
    }
    site_stats = materialize(
        location_totals.groupBy("name").agg(
            *alias_exprs(
                n_locations="count(*)", **pooled_agg_exprs(RESOURCES), **max_aggs
            )
        )
    )

    scorecard = site_stats
    columns = ["name", "n_locations"]
    for measure in RESOURCES:
        label = measure.label
        ranks = with_rank(
            site_stats.filter(f"n_{label} > 0").selectExpr("name", measure.mean),
            measure.mean,
        )
        top_hour_names = (
            get_top_hours_from_peaks(locations, readings, site_stats, measure)
            .agg(F.collect_list("name"))
            .scalar()
        )
        scorecard = scorecard.join(
            ranks.selectExpr("name", f"rank AS {label}_rank"), "name", "left"
        )
        scorecard = scorecard.withColumn(f"{label}_leaders", top_hour_names)
        columns += [
            measure.mean,
            f"max_{label} AS max_{label}_{measure.unit}",
            f"{label}_rank",
            f"size(filter({label}_leaders, leader -> leader = name)) AS top_{label}_hours",
        ]
    return scorecard.selectExpr(*columns)
