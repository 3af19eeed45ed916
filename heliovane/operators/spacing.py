"""Distributed greedy selection of points with a minimum spacing, equivalent to the sequential algorithm."""

from functools import reduce
from itertools import count, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from heliovane.functions.geo import AXES, squared_chord_limit
from heliovane.operators.keys import anti_join
from heliovane.operators.ordering import top_per_group
from heliovane.operators.proximity import pairs_within
from heliovane.session import materialize

# Maximum number of points processed per tile in one pass. Lower-ranked points are deferred to a later pass.
TURNS_PER_TILE = 50_000
# Tile widths in radii. Wide tiles resolve long dependency chains in one pass, and narrow ones parallelize dense areas.
_WIDE, _NARROW = 64, 6
# Each pass shifts the grid by this fraction of the tile width, so that no point stays near a boundary.
_TILE_SHIFT_FRACTION = 0.382


def select_spaced_points(points: DataFrame, radius_m: int) -> DataFrame:
    """Select the points (`id`, `score`, x, y, z) that have no higher-ranked selected point within `radius_m`.

    Points are ranked by descending score, then by id. In each pass, every tile resolves what it can from its own
    points and a surrounding margin. The selected points then eliminate all candidates within the radius, in any
    tile, and the rest go into the next pass. A few passes are enough unless scores decrease monotonically along a
    chain of points, which takes about one pass per tile crossed.
    """
    selected = []
    pending = points.selectExpr("id", "score", *AXES)

    def select_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _select_guaranteed_points(tile, radius_m)[["id", "score", *AXES]]

    for iteration in count():
        n_pending = pending.count()
        if not n_pending:
            break
        may_overflow = n_pending > TURNS_PER_TILE
        width = _NARROW if may_overflow and iteration % 3 == 0 else _WIDE
        candidates = _assign_tiles(
            pending,
            width * (radius_m + 1),
            margin=radius_m + 1,
            offset=iteration * _TILE_SHIFT_FRACTION,
        )
        if may_overflow:
            candidates = top_per_group(
                candidates, ["tile"], "score DESC, id", TURNS_PER_TILE
            )
        selected.append(
            materialize(
                candidates.groupBy("tile").applyInPandas(select_in_tile, pending.schema)
            )
        )
        resolved = pairs_within(
            pending, selected[-1].selectExpr(*AXES), radius_m, sparse_targets=True
        )
        pending = materialize(anti_join(pending, resolved, ["id"]))
    return reduce(DataFrame.unionByName, selected or [pending])


def _assign_tiles(
    points: DataFrame, side: int, margin: int, offset: float
) -> DataFrame:
    """Explode each point to one row per `tile` that contains it (`is_own`) or lies within `margin` of it."""

    def build_tile_expr(shifts: tuple[int, ...]) -> str:
        indices = ", ".join(
            f"floor(({axis} + {shift}) / {side} + {offset}D)"
            for axis, shift in zip(AXES, shifts)
        )
        return f"concat_ws(' ', CAST(array({indices}) AS ARRAY<STRING>))"

    nearby_tiles = ", ".join(
        build_tile_expr(shifts) for shifts in product((-margin, margin), repeat=3)
    )
    exploded = points.selectExpr(
        "*", f"explode(array_distinct(array({nearby_tiles}))) AS tile"
    )
    return exploded.selectExpr("*", f"tile = {build_tile_expr((0, 0, 0))} AS is_own")


def _select_guaranteed_points(tile: pd.DataFrame, radius_m: int) -> pd.DataFrame:
    """Return the tile's own points that are selected regardless of any points beyond its margin.

    A point in the margin may be blocked from further out, so it is uncertain, as is every point it could block.
    """
    tile = tile.sort_values("x")
    points = tile[list(AXES)].to_numpy()
    is_own = tile["is_own"].to_numpy()
    starts, ends = (
        np.searchsorted(points[:, 0], points[:, 0] + dx)
        for dx in (-radius_m - 1, radius_m + 1)
    )
    is_blocked = np.zeros(len(tile), bool)
    is_uncertain = ~is_own
    selected_rows = []
    for row in np.lexsort((tile["id"], -tile["score"])).tolist():
        if is_blocked[row]:
            continue
        if not is_uncertain[row]:
            selected_rows.append(row)
        mask = is_uncertain if is_uncertain[row] else is_blocked
        candidates = starts[row] + np.flatnonzero(~mask[starts[row] : ends[row]])
        mask[
            candidates[
                np.square(points[candidates] - points[row]).sum(axis=1)
                < squared_chord_limit(radius_m)
            ]
        ] = True
    return tile.iloc[selected_rows]
