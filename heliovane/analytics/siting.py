"""Site selection: contiguous zones of high-index locations, and greedy selection with a minimum spacing."""

from pyspark.sql import DataFrame

from heliovane.analytics.pooling import INDEX_COLUMN, compute_index_by_location
from heliovane.functions import round_for_comparison, alias_exprs
from heliovane.functions.geo import AXES
from heliovane.operators.components import aggregate_location_components
from heliovane.operators.proximity import as_points, pairs_within
from heliovane.operators.spacing import select_spaced_points
from heliovane.session import materialize

MIN_ZONE_INDEX = 600
ZONE_LINK_DISTANCE_M = 25_000
SPACING_M = 25_000


def resource_zones(
    locations: DataFrame,
    readings: DataFrame,
    min_index: float = MIN_ZONE_INDEX,
    link_distance_m: int = ZONE_LINK_DISTANCE_M,
) -> DataFrame:
    """Return each location that meets `min_index`, with its zone's id (minimum location id), size and mean index.

    Zones are the connected components formed by linking such locations within `link_distance_m` of each other.
    """
    eligible = compute_index_by_location(locations, readings).filter(
        f"{round_for_comparison(INDEX_COLUMN)} >= {min_index}"
    )
    eligible = materialize(
        eligible.selectExpr("location_id", "latitude", "longitude", INDEX_COLUMN)
    )
    return aggregate_location_components(
        eligible,
        link_distance_m,
        zone_id="min(location_id)",
        zone_size="count(*)",
        zone_index=f"avg({INDEX_COLUMN})",
    )


def select_spaced_sites(
    locations: DataFrame, readings: DataFrame, spacing_m: int = SPACING_M
) -> DataFrame:
    """Greedily select locations by descending index, skipping any within `spacing_m` of one already selected.

    Returns a row for every location with an index. Where `selected` is false, `blocked_by` is the first selected
    location within `spacing_m`.
    """
    candidates = materialize(
        compute_index_by_location(locations, readings).selectExpr(
            "location_id", "latitude", "longitude", INDEX_COLUMN
        )
    )
    points = as_points(
        candidates,
        "location_id AS id",
        f"{round_for_comparison(INDEX_COLUMN)} AS score",
    )
    selected = select_spaced_points(points, spacing_m).selectExpr(
        "id AS blocker", "struct(-score, id) AS turn", *AXES
    )

    # Selected points are spaced apart, so each location matches only a few of them.
    conflicts = pairs_within(points, selected, spacing_m, sparse_targets=True).filter(
        "id != blocker"
    )
    blocked = conflicts.groupBy(*alias_exprs(location_id="id")).agg(
        *alias_exprs(blocked_by="min_by(blocker, turn)")
    )
    return candidates.join(blocked, "location_id", "left").selectExpr(
        "location_id", INDEX_COLUMN, "blocked_by IS NULL AS selected", "blocked_by"
    )
