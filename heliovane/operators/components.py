"""Connected components of points linked by a distance threshold."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs
from heliovane.functions.geo import AXES, EARTH_RADIUS_M, is_on_globe
from heliovane.operators.keys import join_aggregates
from heliovane.operators.proximity import as_points, top_k_within_radius
from heliovane.session import materialize

LINKS_PER_TASK = 1_000_000

# A grid cell ID packs the cell's three coordinates into one integer.
_AXIS_BITS = 21
# Successive passes work on tiles that are 2**bits cells wide. The last tile covers the globe.
_TILE_BITS = (8, 11, 14, 17, _AXIS_BITS)


def aggregate_location_components(
    locations: DataFrame, radius_m: int, **agg_exprs: str
) -> DataFrame:
    """Return each `location_id` in `locations` with `agg_exprs` evaluated over its connected component.

    A location with an invalid `latitude` or `longitude` forms a singleton component.
    """
    connected = find_connected_components(as_points(locations, "*"), radius_m)
    singletons = locations.where(f"NOT {is_on_globe()}").selectExpr(
        "*", "false AS on_globe", "location_id AS component"
    )
    members = materialize(
        singletons.union(connected.selectExpr(*locations.columns, "true", "component"))
    )
    group_key = ["on_globe", "component"]
    aggregates = members.groupBy(*group_key).agg(*alias_exprs(**agg_exprs))
    return join_aggregates(members, aggregates, group_key).selectExpr(
        "location_id", *agg_exprs
    )


def find_connected_components(points: DataFrame, radius_m: int) -> DataFrame:
    """Add a `component` ID shared by points that are transitively connected by links of at most `radius_m`.

    Points (x, y, z) are binned into cells small enough that all points in a cell are linked, so the graph is built on
    cells and one pair of points is enough to link two of them. Linked cells are merged per tile. Links that cross a
    tile boundary carry over to a pass with wider tiles, so the number of passes is independent of the graph diameter.
    `points` is scanned multiple times.
    """
    labelled = points.selectExpr("*", f"{_cell_id_expr(radius_m)} AS component")
    probes = labelled.selectExpr("component AS probe", *AXES)
    targets = labelled.selectExpr(
        "struct(x, y, z) AS target", "0 AS priority", "component AS layer", *AXES
    )
    matches = top_k_within_radius(
        probes, targets, radius_m, cost="priority", allowed="probe < layer"
    )
    links = materialize(matches.selectExpr("probe AS a", "layer AS b"))

    min_tasks = points.sparkSession.sparkContext.defaultParallelism
    for bits in _TILE_BITS:
        n_links = links.count()
        if not n_links:
            break
        tasks = max(math.ceil(n_links / LINKS_PER_TASK), min_tasks)
        labels = materialize(_label_by_tile(links, bits, tasks))
        min_labels = labels.selectExpr("node AS component", "labels[0] AS lowest")
        labelled = labelled.join(min_labels, "component", "left").selectExpr(
            *points.columns, "coalesce(lowest, component) AS component"
        )
        links = labels.selectExpr("labels[0] AS a", "explode(labels) AS b").where(
            "a < b"
        )
        min_tasks = 1
    return labelled


def _cell_id_expr(radius_m: int) -> str:
    """Build the SQL expression for a point's cell ID in a grid of cubes with diagonal `radius_m`."""
    cell_size = radius_m / math.sqrt(3)
    offset = 1 << (_AXIS_BITS - 1)
    if not EARTH_RADIUS_M / offset < cell_size < 40_000:
        raise ValueError("Links must be between 11 metres and 69 kilometres long.")
    return " + ".join(
        f"shiftleft(floor({axis} / {cell_size}) + {offset}, {i * _AXIS_BITS})"
        for i, axis in enumerate(AXES)
    )


def _label_by_tile(links: DataFrame, tile_bits: int, tasks: int) -> DataFrame:
    """Return each `node` with its sorted per-tile `labels`. All labels of a node belong to the same component."""
    axis_mask = (1 << _AXIS_BITS) - (1 << tile_bits)
    tile_mask = sum(axis_mask << (i * _AXIS_BITS) for i in range(len(AXES)))
    bucketed = links.selectExpr(
        "a", "b", f"pmod(xxhash64(a & {tile_mask}L), {tasks}) AS task"
    )
    labels = bucketed.groupBy("task").applyInPandas(
        _label_components, "node long, label long"
    )
    return labels.groupBy("node").agg(
        *alias_exprs(labels="array_sort(collect_set(label))")
    )


def _label_components(links: pd.DataFrame) -> pd.DataFrame:
    nodes, labels = find_component_roots(links[["a", "b"]].to_numpy())
    return pd.DataFrame({"node": nodes, "label": labels})


def find_component_roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in one task's (n, 2) edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(links.ravel(), return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return nodes, nodes[root]
