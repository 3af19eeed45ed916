"""Select weighted representative days from each location's history with k-medoids, for use in grid planning models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliovane.analytics.pooling import filter_paired_readings
from heliovane.functions.measures import SOLAR, WIND, WIND_WEIGHT
from heliovane.operators.series import build_day_vectors
from heliovane.session import stage
from heliovane.sources.table import publish

DEFAULT_NUM_TYPICAL_DAYS = 4

_ASSIGNMENT_SCHEMA = "location_id long, day_no int, solar array<double>, wind array<double>, chosen int, distance double, weight long"
# Maximum number of pairwise distances per chunk, so memory does not grow quadratically with series length.
_DISTANCES_AT_ONCE = 2_000_000


def select_typical_days(
    readings: DataFrame, output_dir: str, k: int = DEFAULT_NUM_TYPICAL_DAYS
) -> DataFrame:
    """Return each complete day with its representative day, the `distance` to it and the representative's `weight`.

    A day's feature vector is its 24 solar values plus its 24 wind values scaled by the wind weight. A task processes
    one location at a time, with one row per day. Publishes the representative days' hours as `typical_hours`.
    """

    def assign(days: pa.Table) -> pa.Table:
        return _assign_days(days, k)

    complete_days = (
        build_day_vectors(filter_paired_readings(readings), SOLAR, WIND)
        .filter("n_hours = 24")
        .drop("n_hours")
    )
    assignments = stage(
        complete_days.groupBy("location_id")
        .applyInArrow(assign, _ASSIGNMENT_SCHEMA)
        .selectExpr(
            "location_id",
            "date_from_unix_date(day_no) AS day",
            "date_from_unix_date(chosen) AS representative_day",
            "distance",
            "weight",
            "IF(day_no = chosen, arrays_zip(solar, wind), NULL) AS hours",
        )
    )
    hours = assignments.selectExpr(
        "location_id", "day", "weight", "posexplode(hours) AS (hour, values)"
    )
    hours = hours.selectExpr(
        "*", f"values.solar AS {SOLAR.column}", f"values.wind AS {WIND.column}"
    ).drop("values")
    publish(hours, f"{output_dir}/typical_hours")
    return assignments.drop("hours")


def _assign_days(days: pa.Table, k: int) -> pa.Table:
    days = days.sort_by("day_no")
    solar, wind = (
        days[name].combine_chunks().flatten().to_numpy().reshape(-1, 24)
        for name in ("solar", "wind")
    )
    vectors = np.hstack([solar, WIND_WEIGHT * wind])
    medoids, labels = k_medoids(vectors, k)
    return (
        days.append_column("chosen", [days["day_no"].to_numpy()[medoids[labels]]])
        .append_column(
            "distance", [np.linalg.norm(vectors - vectors[medoids[labels]], axis=1)]
        )
        .append_column("weight", [np.bincount(labels)[labels]])
    )


def k_medoids(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of up to `k` distinct medoids and each row's cluster label (its nearest medoid).

    Medoids are initialized greedily, then updated to the most central member of their cluster until convergence.
    """
    medoids = []
    min_distances = np.full(len(vectors), np.inf)
    while len(medoids) < k and len(candidates := np.flatnonzero(min_distances > 0)):
        medoids.append(
            candidates[
                _summed_distances(vectors[candidates], vectors, min_distances).argmin()
            ]
        )
        min_distances = np.minimum(
            min_distances, np.linalg.norm(vectors - vectors[medoids[-1]], axis=1)
        )

    medoids, changed = np.array(medoids), True
    while changed:
        labels = np.linalg.norm(vectors[:, None] - vectors[medoids], axis=2).argmin(
            axis=1
        )
        changed = False
        for label, medoid in enumerate(medoids):
            members = np.flatnonzero(labels == label)
            if len(members) > 2:
                costs = _summed_distances(vectors[members], vectors[members])
                if costs.min() < costs[members == medoid][0] * (1 - 1e-13):
                    medoids[label], changed = members[costs.argmin()], True
    return medoids, labels


def _summed_distances(
    candidates: np.ndarray,
    members: np.ndarray,
    max_distance: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Sum each candidate's distances to the members, capping each distance at `max_distance`."""
    chunk_size = max(_DISTANCES_AT_ONCE // len(members), 1)
    chunks = (
        _distances(candidates[start : start + chunk_size], members)
        for start in range(0, len(candidates), chunk_size)
    )
    return np.concatenate(
        [np.minimum(distances, max_distance).sum(axis=1) for distances in chunks]
    )


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances with one matrix product, recomputing close pairs to avoid cancellation."""
    squared_norm_sums = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum(
        "ij,ij->i", b, b
    )
    squared_distances = squared_norm_sums - 2 * a @ b.T
    rows, columns = np.nonzero(squared_distances < 1e-4 * squared_norm_sums)
    squared_distances[rows, columns] = np.square(a[rows] - b[columns]).sum(axis=1)
    return np.sqrt(squared_distances)
