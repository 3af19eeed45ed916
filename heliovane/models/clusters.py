"""K-means clustering of locations by the shape of their daily wind profile, such as afternoon or night peaks."""

from collections.abc import Sequence

import numpy as np
from numpy.random import Generator
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs, times
from heliovane.functions.measures import WIND
from heliovane.operators.series import filter_on_the_hour
from heliovane.session import materialize
from heliovane.sources.table import publish

DEFAULT_NUM_CLUSTERS = 5
# Clustering has converged once at most this fraction of locations is closer to another cluster's centroid.
MAX_REASSIGNED_FRACTION = 0.005

_POINTS_PER_CLUSTER = 20
_NUM_RESTARTS = 50
_MEAN_SHAPE = "array(" + ", ".join(f"avg(shape[{hour}])" for hour in range(24)) + ")"
# Distances between shapes below this tolerance are rounding error.
_SHAPE_TOLERANCE = 1e-10

Centroids = Sequence[Sequence[float]]


def compute_wind_shapes(readings: DataFrame) -> DataFrame:
    """Compute each location's `shape`: its hourly mean wind speeds, normalized by their unweighted mean.

    Only locations with plausible wind values in all 24 hours are included.
    """
    hourly = filter_on_the_hour(readings.filter(WIND.is_plausible)).groupBy(
        "location_id", *alias_exprs(hour=times.HOUR_OF_DAY)
    )
    hourly = hourly.agg(*alias_exprs(n="count(*)", mean=f"avg({WIND.column})"))
    profiles = hourly.groupBy("location_id").agg(
        *alias_exprs(
            n_values="sum(n)",
            level="avg(mean)",
            means="sort_array(collect_list(struct(hour, mean))).mean",
        )
    )
    valid_profiles = profiles.filter("size(means) = 24 AND level > 0")
    return valid_profiles.selectExpr(
        "location_id", "n_values", "transform(means, mean -> mean / level) AS shape"
    )


def cluster_wind_shapes(
    readings: DataFrame, output_dir: str, k: int = DEFAULT_NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each location's `cluster` and `distance` to its centroid. Publish the centroids as `cluster_shapes`."""
    shapes = materialize(compute_wind_shapes(readings))
    if shapes.isEmpty():
        assignments = shapes.selectExpr("*", "0 AS cluster", "0D AS distance")
    else:
        assignments = _run_lloyd_iterations(shapes, _init_centroids(shapes, k, seed), k)
    centroids = assignments.groupBy("cluster").agg(
        *alias_exprs(n_locations="count(*)", shape=_MEAN_SHAPE)
    )
    publish(centroids, f"{output_dir}/cluster_shapes")
    return assignments.selectExpr("location_id", "n_values", "cluster", "distance")


def _init_centroids(shapes: DataFrame, k: int, seed: int) -> Centroids:
    """Choose initial centroids from the best of several k-means restarts.

    K-means is prone to poor local optima, and restarts on the full dataset are expensive. MLlib therefore first
    reduces the shapes to a fixed number of weighted points, and the restarts run on those.
    """
    vectors = shapes.select(array_to_vector("shape").alias("features"))
    # The default solver fails if there are fewer shapes than centroids.
    model = KMeans(k=_POINTS_PER_CLUSTER * k, seed=seed, maxIter=3, solver="row").fit(
        vectors
    )
    points = np.round(model.clusterCenters(), 12)
    weights = np.array(model.summary.clusterSizes[: len(points)])
    rng = np.random.default_rng(seed)
    restarts = (
        _weighted_k_means(points[weights > 0], weights[weights > 0], k, rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(restarts)[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: Generator
) -> tuple[float, Centroids]:
    """Run weighted k-means once with k-means++ initialization, and return the cost and centroids."""

    def squared_distances(centroids: Centroids) -> np.ndarray:
        return np.square(points[:, None] - np.array(centroids)).sum(axis=2)

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            points[
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            ].tolist()
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    while True:
        labels = squared_distances(centroids).argmin(axis=1)
        masks = (labels == label for label in np.unique(labels))
        means = [
            np.average(points[mask], axis=0, weights=weights[mask]).tolist()
            for mask in masks
        ]
        if (
            cost := weights @ squared_distances(means).min(axis=1)
        ) >= weights @ squared_distances(centroids).min(axis=1):
            return cost, means
        centroids = means


def _with_nearest_centroid(
    shapes: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the nearest centroid's index as `output_col`, and all centroid distances as `<output_col>_distances`."""
    literals = ", ".join(
        "array(" + ", ".join(f"{value!r}D" for value in centroid) + ")"
        for centroid in centroids
    )
    squared_diffs = "zip_with(shape, centre, (a, b) -> (a - b) * (a - b))"
    distances = f"transform(array({literals}), centre -> sqrt(aggregate({squared_diffs}, 0D, (total, term) -> total + term)))"
    nearest = f"int(array_position({output_col}_distances, array_min({output_col}_distances))) - 1"
    return shapes.selectExpr("*", f"{distances} AS {output_col}_distances").selectExpr(
        "*", f"{nearest} AS {output_col}"
    )


def _run_lloyd_iterations(shapes: DataFrame, centroids: Centroids, k: int) -> DataFrame:
    """Run Lloyd's algorithm on all shapes until the assignments converge and no empty cluster can be reseeded.

    A single aggregation per iteration checks the current assignments against their means and computes the next means.
    """
    clusters = (
        _with_nearest_centroid(shapes, centroids, "next")
        .groupBy("next")
        .agg(*alias_exprs(mean=_MEAN_SHAPE))
        .collect()
    )
    means = [row.mean for row in sorted(clusters)]
    while True:
        assignments = _with_nearest_centroid(
            _with_nearest_centroid(shapes, centroids, "cluster"), means, "next"
        )
        agg_exprs = alias_exprs(
            mean=_MEAN_SHAPE,
            size="count(*)",
            strays="count_if(next != cluster)",
            farthest="max(struct(array_min(next_distances) AS distance, shape))",
        )
        same_cluster_count = len(clusters) == len(centroids) == len(means)
        clusters = sorted(assignments.groupBy("next").agg(*agg_exprs).collect())
        centroids = means
        means = [row.mean for row in clusters]
        if (
            len(means) < k
            and (farthest := max(row.farthest for row in clusters)).distance
            > _SHAPE_TOLERANCE
        ):
            means.append(farthest.shape)
        elif (
            same_cluster_count
            and sum(row.strays - MAX_REASSIGNED_FRACTION * row.size for row in clusters)
            <= 0
        ):
            return materialize(
                assignments.selectExpr(
                    *shapes.columns, "cluster", "next_distances[cluster] AS distance"
                )
            )
