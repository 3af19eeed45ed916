"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs
from heliovane.operators.keys import join_salted
from heliovane.session import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between numeric ids `a` and `b`, map each non-root `node` to its component's minimum id, `root`.

    The edge count never grows, each iteration halves long paths, and no step needs all of a node's edges in one
    task. Each iteration is staged to shared storage, so losing an executor costs at most that iteration.
    """
    edges = stage(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*alias_exprs(lowest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if that is smaller still."""
    joined = join_salted(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        salt="node",
        how="left",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_salted(edges, _get_min_neighbours(edges), ["node"], salt="root")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, leads_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*alias_exprs(is_inner="any(leads_down) AND count(*) > 1"))
        .filter("is_inner")
        .count()
        == 0
    )
