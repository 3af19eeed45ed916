"""Distance joins between points on the globe, implemented as equi-joins on grid cells.

Both sides have the columns x, y and z. *Probes* are the query points, and *targets* are the points being searched.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from heliovane.functions import geo, alias_exprs
from heliovane.functions.geo import AXES
from heliovane.operators.keys import (
    anti_join,
    join_aggregates,
    join_in_blocks,
    semi_join,
)
from heliovane.operators.ordering import top_per_group
from heliovane.session import materialize, spread, stage

# A cell with more targets than this is dense, and is subdivided instead of searched exhaustively.
CROWD = 128
_SPLITS_PER_AXIS = 8

_PROBE_COLUMNS = ("probe", "probe_x", "probe_y", "probe_z")
_RANKING_KEY = ["probe", "layer"]
_INDEXED_AXES = list(enumerate(AXES))

# Bounding box aggregates, and the squared chord distances from a probe to a point and to a bounding box.
BOUNDING_BOX = {
    f"{bound}_{axis}": f"{bound}({axis})" for axis in AXES for bound in ("min", "max")
}
SQ_DIST_TO_POINT = geo.squared_chord(f"probe_{a} - {a}" for a in AXES)
MIN_SQ_DIST_TO_BOX = geo.squared_chord(
    f"greatest(min_{a} - probe_{a}, probe_{a} - max_{a}, 0)" for a in AXES
)
MAX_SQ_DIST_TO_BOX = geo.squared_chord(
    f"greatest(probe_{a} - min_{a}, max_{a} - probe_{a})" for a in AXES
)


def as_points(
    df: DataFrame,
    *columns: str,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> DataFrame:
    """Return `columns` and Cartesian x, y, z for the rows with valid coordinates."""
    return df.filter(geo.is_on_globe(latitude, longitude)).selectExpr(
        *columns, *geo.to_cartesian(latitude, longitude)
    )


def _cell_side(radius_m: int) -> int:
    """Return a cell width such that a probe's search radius fits in a 2x2x2 block of cells."""
    return 2 * (radius_m + 1)


def _explode_probe_cells(probes: DataFrame, radius_m: int) -> DataFrame:
    """Explode each probe to one row per candidate `cell`, renaming its coordinates to probe_x, probe_y and probe_z."""
    side = _cell_side(radius_m)
    cells = ", ".join(
        "array("
        + ", ".join(
            f"floor({axis} / {side} - 0.5) + {offset}"
            for axis, offset in zip(AXES, offsets)
        )
        + ")"
        for offsets in product((0, 1), repeat=3)
    )
    other_columns = [column for column in probes.columns if column not in AXES]
    return probes.selectExpr(
        *other_columns,
        *(f"{a} AS probe_{a}" for a in AXES),
        f"explode(array({cells})) AS cell",
    )


def _assign_cells(targets: DataFrame, radius_m: int) -> DataFrame:
    return targets.selectExpr("*", f"{geo.grid_cell(_cell_side(radius_m))} AS cell")


def filter_within_radius(
    pairs: DataFrame, radius_m: int, squared_chord: str = SQ_DIST_TO_POINT
) -> DataFrame:
    """Keep the pairs at most `radius_m` apart and add their great-circle `distance_m` in whole metres."""
    in_range = pairs.filter(f"{squared_chord} < {geo.squared_chord_limit(radius_m)!r}D")
    return in_range.selectExpr(
        "*", f"{geo.chord_to_arc_metres(squared_chord)} AS distance_m"
    )


def pairs_within(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: int,
    on: Sequence[str] = (),
    sparse_targets: bool = False,
) -> DataFrame:
    """Join each probe to every target within `radius_m` that matches on the `on` columns, adding `distance_m`.

    Use this when all pairs are needed; otherwise see `top_k_within_radius`. To handle skew, the pairs of a dense cell
    are spread across tasks, which reads both sides several times. Set `sparse_targets` to skip this if the targets
    are known to be sparse.
    """
    side = _cell_side(radius_m)
    axis_gaps = (
        f"greatest(cell[{n}] * {side} - probe_{a}, probe_{a} - (cell[{n}] + 1) * {side}, 0)"
        for n, a in _INDEXED_AXES
    )
    probe_cells = _explode_probe_cells(probes, radius_m).filter(
        f"{geo.squared_chord(axis_gaps)} <= {(radius_m + 1) ** 2}L"
    )
    members = _assign_cells(targets, radius_m)
    join_key = ["cell", *on]
    pairs = (
        probe_cells.join(members, join_key)
        if sparse_targets
        else join_in_blocks(probe_cells, members, join_key)
    )
    return filter_within_radius(pairs, radius_m).drop("cell")


def top_k_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: int,
    cost: str,
    k: int = 1,
    allowed: str = "true",
) -> DataFrame:
    """Find the exact `k` lowest-cost targets within `radius_m` for each probe and layer.

    probes:  `probe`, x, y, z. Points with the same `probe` are treated as one query.
    targets: unique `target`, numeric `priority`, integer `layer`, x, y, z. Read multiple times.
    cost:    SQL expression, non-decreasing in both `distance_m` and the pair (`priority`, `target`).
    allowed: SQL predicate on `probe` and `layer`.

    Returns `probe`, `layer`, `target`, `distance_m` and the 1-based rank `position`.

    If no cell is dense, probes are joined directly to the targets in their cells. Otherwise the search uses branch
    and bound, which avoids a quadratic join between large numbers of identical or nearly identical points.
    """
    search = _TopKSearch(radius_m, cost, k, allowed)
    members = _assign_cells(targets, radius_m)
    if members.groupBy("cell", "layer").count().filter(f"count > {CROWD}").isEmpty():
        candidates = search.candidates(
            _explode_probe_cells(probes, radius_m).join(members, "cell")
        )
    else:
        # Among targets with identical coordinates, only the first k per layer can appear in the result.
        members = top_per_group(members, ["layer", *AXES], "priority, target", k)
        candidates = _search_cells(
            search, _explode_probe_cells(spread(probes), radius_m), members
        )
    return search.best(candidates).drop("cost")


class _TopKSearch(NamedTuple):
    radius_m: int
    cost: str
    k: int
    allowed: str

    def candidates(self, pairs: DataFrame, condition: str = "true") -> DataFrame:
        in_range = filter_within_radius(
            pairs.filter(self.allowed), self.radius_m
        ).filter(condition)
        return in_range.selectExpr(
            *_RANKING_KEY, "target", "distance_m", f"{self.cost} AS cost"
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, _RANKING_KEY, "cost", self.k)


def _search_cells(
    search: _TopKSearch,
    probe_cells: DataFrame,
    members: DataFrame,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Return a superset of the top k among the `previous` candidates and the members of the probed cells."""
    members = materialize(_subdivide(members))
    subcells = spread(stage(_summarize_cells(members)))

    # Seed the top k with each subcell's `leader`, its first target in priority order.
    pairs = (
        probe_cells.selectExpr(*_PROBE_COLUMNS, "cell AS parent")
        .join(subcells, "parent")
        .filter(search.allowed)
    )
    seeds = search.candidates(pairs)
    top_k = materialize(
        search.best(seeds if previous is None else seeds.union(previous))
    )

    # Prune subcells that cannot improve the top k. The lower bound on a subcell's cost combines its leader's
    # priority with the distance to its bounding box.
    is_better = f"to_beat IS NULL OR {search.cost} < to_beat"
    kth_costs = top_k.filter(f"position = {search.k}").selectExpr(
        *_RANKING_KEY, "cost AS to_beat"
    )
    in_range = filter_within_radius(
        pairs.filter("size > 1"), search.radius_m, MIN_SQ_DIST_TO_BOX
    ).join(kth_costs, _RANKING_KEY, "left")
    to_search = materialize(
        in_range.filter(is_better).selectExpr(
            *_PROBE_COLUMNS, "cell", "size", "to_beat"
        )
    )

    # Search the remaining targets of small subcells exhaustively, and recurse into subcells that are still dense.
    remaining = anti_join(members, subcells, ["target"])
    pairs = to_search.filter(f"size <= {CROWD}").join(remaining, "cell")
    candidates = top_k.drop("position").union(search.candidates(pairs, is_better))
    dense_cells = to_search.filter(f"size > {CROWD}")
    if dense_cells.isEmpty():
        return candidates
    return _search_cells(
        search,
        dense_cells,
        semi_join(remaining, dense_cells.selectExpr("cell").distinct(), ["cell"]),
        candidates,
    )


def _subdivide(members: DataFrame) -> DataFrame:
    """Assign members to subcells, keeping their original cell as `parent`. Only dense cells are split.

    Splitting at quantiles along each axis shrinks subcells at a steady rate, however skewed the points are.
    """
    quantiles = ", ".join(
        f"{i / _SPLITS_PER_AXIS}D" for i in range(1, _SPLITS_PER_AXIS)
    )
    split_points = {
        f"cuts_{axis}": f"percentile_approx({axis}, array({quantiles}), 100)"
        for axis in AXES
    }
    dense_cells = (
        members.groupBy("cell", "layer")
        .agg(*alias_exprs(size="count(*)", **split_points))
        .filter(f"size > {CROWD}")
    )
    buckets = ", ".join(
        f"coalesce(aggregate(cuts_{a}, 0L, (n, cut) -> n + bigint(sign({a} - cut))), 0)"
        for a in AXES
    )
    return join_aggregates(members, dense_cells, ["cell", "layer"], "left").selectExpr(
        "cell AS parent",
        f"concat(cell, array(layer, {buckets})) AS cell",
        "layer",
        "priority",
        "target",
        *AXES,
    )


def _summarize_cells(members: DataFrame) -> DataFrame:
    """Return each cell's `size`, bounding box and first target in priority order."""
    cells = members.groupBy("parent", "cell", "layer").agg(
        *alias_exprs(
            size="count(*)",
            leader="min(struct(priority, target, x, y, z))",
            **BOUNDING_BOX,
        )
    )
    return cells.selectExpr(
        "parent", "cell", "layer", "size", "leader.*", *BOUNDING_BOX
    )


def find_nearest_neighbours(
    probes: DataFrame, targets: DataFrame, radius_m: int, k: int
) -> DataFrame:
    """Find the `k` nearest targets within `radius_m` of each `probe`, breaking ties by lowest `target`."""
    uniform_targets = targets.selectExpr("target", "0 AS priority", "0 AS layer", *AXES)
    return top_k_within_radius(
        probes, uniform_targets, radius_m, "struct(distance_m, target)", k
    ).drop("layer")
