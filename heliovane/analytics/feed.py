"""Profiling for a feed of incoming readings before it is loaded."""

from pyspark.sql import DataFrame

from heliovane.functions import MERGE_SALT, alias_exprs, times
from heliovane.loading.offers import IS_VALID_OFFER

HEAVY_HITTER_PERCENT = 1
# A theta sketch keeps the 2**14 lowest hashes: it is exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def compute_feed_coverage(offers: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct locations and keys per month. Month 0 holds the grand total."""
    distinct_exprs = {
        "approx_locations": "location_id",
        "approx_keys": "xxhash64(location_id, timestamp_utc)",
    }
    sketch_exprs = {
        name: f"theta_sketch_agg({expr}, {_SKETCH_BITS})"
        for name, expr in distinct_exprs.items()
    }
    valid_offers = offers.filter(IS_VALID_OFFER).selectExpr(
        "*", f"{times.to_year_month()} AS month", f"{MERGE_SALT} AS lane"
    )
    partial_sketches = valid_offers.groupBy("month", "lane").agg(
        *alias_exprs(n_rows="count(*)", **sketch_exprs)
    )

    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
        for name in distinct_exprs
    }
    with_total = partial_sketches.selectExpr(
        "*", "explode(array(month, 0)) AS obs_month"
    )
    return with_total.groupBy("obs_month").agg(
        *alias_exprs(n_rows="sum(n_rows)", **estimate_exprs)
    )


def find_heavy_hitters(
    offers: DataFrame, min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return the locations that account for at least `min_percent` of the incoming rows with a non-null location.

    Partial aggregation runs before the shuffle, so exact counts cost no more than a sketch would.
    """
    counts = (
        offers.filter("location_id IS NOT NULL")
        .groupBy("location_id")
        .agg(*alias_exprs(approx_rows="count(*)"))
    )
    with_total = counts.withColumn(
        "n_total", counts.selectExpr("sum(approx_rows)").scalar()
    )
    return with_total.filter(f"100 * approx_rows >= {min_percent} * n_total")
