"""Nearest-neighbour search, spatial interpolation and wind correlation. Points with invalid coordinates never match."""

from functools import reduce

from pyspark.sql import DataFrame

from heliovane.analytics.pooling import INDEX_COLUMN, compute_index_by_location
from heliovane.functions import correlation, geo, alias_exprs
from heliovane.functions.geo import AXES
from heliovane.functions.measures import WIND, has
from heliovane.operators import proximity
from heliovane.operators.keys import anti_join, join_aggregates, join_in_blocks
from heliovane.operators.proximity import as_points, filter_within_radius, pairs_within
from heliovane.operators.series import build_day_vectors, group_overlapping_hours
from heliovane.session import materialize

SEARCH_RADIUS_M = 50_000
CORRELATION_RADIUS_M = 25_000
# Lower bound on distance in inverse-distance weights, so that one very close location cannot take all the weight.
MIN_DISTANCE_M = 1_000
MIN_SHARED_HOURS = 24

_PATCH_SIDE_M, _DENSE_PATCH_SPOTS = 250, 32
_TOTALS = dict(n_locations="sum(n_locations)", index_sum="sum(index_sum)")


def _sites_to_points(sites: DataFrame, *columns: str) -> DataFrame:
    return as_points(sites, *columns, latitude="lat", longitude="lon")


def nearest_locations(
    sites: DataFrame, locations: DataFrame, k: int = 3, radius_m: int = SEARCH_RADIUS_M
) -> DataFrame:
    """Find the `k` nearest locations within the radius for each site row. Ties are broken by lowest location id."""
    probes = _sites_to_points(sites, "site_seq AS probe")
    targets = as_points(locations, "id AS target")
    neighbours = proximity.find_nearest_neighbours(probes, targets, radius_m, k)
    return neighbours.selectExpr(
        "probe AS site_seq", "position", "target AS location_id", "distance_m"
    )


def estimate_site_index(
    sites: DataFrame,
    locations: DataFrame,
    readings: DataFrame,
    radius_m: int = SEARCH_RADIUS_M,
) -> DataFrame:
    """Estimate each site's renewable index by inverse-square-distance weighting of all locations within the radius.

    Both sides are first reduced to distinct points. Each site is then joined to every point in range, with the join
    balanced across tasks. Dense grid cells (patches) are weighted as a whole where possible. The result is exact
    either way.
    """
    location_points = as_points(
        compute_index_by_location(locations, readings),
        "1L AS n_locations",
        f"{INDEX_COLUMN} AS index_sum",
    )
    points = location_points.groupBy(*AXES).agg(*alias_exprs(**_TOTALS))
    points = materialize(
        points.selectExpr("*", f"{geo.grid_cell(_PATCH_SIDE_M)} AS patch")
    )
    patches = points.groupBy("patch").agg(
        *alias_exprs(n_spots="count(*)", **_TOTALS, **proximity.BOUNDING_BOX)
    )
    patches = materialize(
        patches.filter(f"n_spots > {_DENSE_PATCH_SPOTS}").drop("n_spots")
    )

    valid_sites = sites.filter(geo.is_on_globe("lat", "lon"))
    site_points = _sites_to_points(
        valid_sites.selectExpr("lat", "lon").distinct(), "lat", "lon"
    )
    pair_dfs = [
        pairs_within(
            site_points, anti_join(points, patches, ["patch"]).drop("patch"), radius_m
        )
    ]
    if not patches.isEmpty():
        pair_dfs += _join_patches(site_points, patches, points, radius_m)
    select_exprs = (
        "lat",
        "lon",
        *_TOTALS,
        f"1 / pow(greatest(distance_m, {MIN_DISTANCE_M}), 2) AS weight",
    )
    weighted_pairs = reduce(
        DataFrame.union, (pairs.selectExpr(*select_exprs) for pairs in pair_dfs)
    )
    estimates = weighted_pairs.groupBy("lat", "lon").agg(
        *alias_exprs(
            n_found="sum(n_locations)",
            estimated_index="sum(weight * index_sum) / sum(weight * n_locations)",
        )
    )
    return join_aggregates(valid_sites, estimates, ["lat", "lon"], "left").selectExpr(
        "site_seq", "coalesce(n_found, 0) AS n_neighbours", "estimated_index"
    )


def _join_patches(
    site_points: DataFrame, patches: DataFrame, points: DataFrame, radius_m: int
) -> list[DataFrame]:
    """Return site-patch pairs where all points in the patch have equal weight, and site-point pairs for the rest."""
    corners = patches.selectExpr("*", *(f"min_{axis} AS {axis}" for axis in AXES))
    nearby = pairs_within(site_points, corners, radius_m + 2 * _PATCH_SIDE_M).drop(
        "distance_m", *AXES
    )
    has_uniform_weight = f"{geo.chord_to_arc_metres(proximity.MAX_SQ_DIST_TO_BOX)} <= least(greatest(distance_m, {MIN_DISTANCE_M}), {radius_m})"
    nearby = filter_within_radius(
        nearby, radius_m, proximity.MIN_SQ_DIST_TO_BOX
    ).selectExpr("*", f"{has_uniform_weight} AS is_even")
    nearby = materialize(nearby.drop(*proximity.BOUNDING_BOX))
    point_pairs = join_in_blocks(
        nearby.filter("NOT is_even").drop("distance_m", *_TOTALS), points, ["patch"]
    )
    return [nearby.filter("is_even"), filter_within_radius(point_pairs, radius_m)]


def compute_wind_correlation(
    locations: DataFrame, readings: DataFrame, radius_m: int = CORRELATION_RADIUS_M
) -> DataFrame:
    """Compute the wind speed correlation for each pair of locations within the radius with enough overlapping hours.

    Daily wind vectors are joined on grid cell and date, so locations with no days in common are never paired.
    """
    day_vectors = build_day_vectors(readings.filter(has(WIND)), WIND).join(
        as_points(locations, "id AS location_id"), "location_id"
    )
    day_vectors = materialize(day_vectors)
    left, right = (
        day_vectors.selectExpr(
            f"location_id AS location_{side}", f"wind AS day_{side}", "day_no", *AXES
        )
        for side in "ab"
    )
    pairs = pairs_within(left, right, radius_m, on=["day_no"]).filter(
        "location_a < location_b"
    )
    correlations = group_overlapping_hours(
        pairs, "location_a", "location_b", "distance_m"
    ).agg(
        *alias_exprs(n_hours="count(*)", correlation=correlation("value_a", "value_b"))
    )
    return correlations.filter(f"n_hours >= {MIN_SHARED_HOURS}")
