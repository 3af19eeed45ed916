"""Maximum-likelihood fit of the two-parameter Weibull distribution to each location's wind speeds."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliovane.functions import alias_exprs
from heliovane.functions.measures import WIND
from heliovane.operators.keys import anti_join
from heliovane.session import stage

MIN_VALUES = 24
# Locations with more values than this are fitted with distributed aggregations instead of within a single task.
VALUES_PER_TASK = 1_000_000

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 200
_FIT_SCHEMA = "location_id long, n_values long, shape double, scale double"

# Maps each location's shape k to its sums of w, w*d and w*d^2, where d = ln(speed / max_speed) and w = exp(k*d).
Moments = Callable[[np.ndarray], list[np.ndarray]]


def fit_weibull(
    readings: DataFrame, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Fit `shape` and `scale` for each location with enough positive, plausible wind speeds that are not all equal."""
    speeds = readings.filter(f"{WIND.column} > 0 AND {WIND.is_plausible}")
    counts = speeds.groupBy("location_id", *alias_exprs(speed=WIND.column)).agg(
        *alias_exprs(n="count(*)")
    )
    large_locations = speeds.groupBy("location_id").agg(
        *alias_exprs(n_values="count(*)", top=f"max({WIND.column})")
    )
    large_locations = large_locations.filter(
        f"n_values > {max(values_per_task, MIN_VALUES)}"
    )
    if large_locations.isEmpty():
        return _fit_within_tasks(counts)
    single_task_fits = _fit_within_tasks(
        anti_join(counts, large_locations, ["location_id"])
    )
    return single_task_fits.union(
        _fit_across_tasks(stage(counts.join(large_locations, "location_id")))
    )


def _solve_mle(
    compute_moments: Moments, max_speed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate shapes and scales with Newton's method on the profile likelihood, bracketing the score's unique root."""
    n, log_sum, _ = compute_moments(np.zeros(len(max_speed)))
    mean_log = log_sum / n
    low = -1 / mean_log
    high = np.full(len(max_speed), np.inf)
    shape = 2 * low
    for _ in range(_MAX_ITERATIONS):
        weight_sum, first_moment, second_moment = compute_moments(shape)
        score = first_moment / weight_sum - mean_log - 1 / shape
        step = score / (
            second_moment / weight_sum - (first_moment / weight_sum) ** 2 + shape**-2
        )
        converged = np.abs(step) <= _TOLERANCE * shape
        if converged.all():
            break
        low = np.where(score < 0, shape, low)
        high = np.where(score > 0, shape, high)
        in_bracket = (shape - step > low) & (shape - step < high)
        shape = np.where(
            converged, shape, np.where(in_bracket, shape - step, np.sqrt(low * high))
        )
    return shape, max_speed * (weight_sum / n) ** (1 / shape)


def _fit_within_tasks(counts: DataFrame) -> DataFrame:
    histograms = counts.groupBy("location_id").agg(
        *alias_exprs(
            n_values="sum(n)", speeds="collect_list(speed)", counts="collect_list(n)"
        )
    )
    return histograms.filter(
        f"n_values >= {MIN_VALUES} AND size(speeds) > 1"
    ).mapInArrow(_fit_batches, _FIT_SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_fit_batch(batch) for batch in batches if batch.num_rows)


def _fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Run a vectorized fit over all locations in a batch."""
    lengths = batch["speeds"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    speeds = batch["speeds"].flatten().to_numpy()
    counts = batch["counts"].flatten().to_numpy()
    max_speed = np.maximum.reduceat(speeds, offsets)
    log_ratios = np.log(speeds / np.repeat(max_speed, lengths))

    def compute_moments(shape: np.ndarray) -> list[np.ndarray]:
        weights = counts * np.exp(np.repeat(shape, lengths) * log_ratios)
        return [
            np.add.reduceat(weights * log_ratios**power, offsets) for power in range(3)
        ]

    shape, scale = _solve_mle(compute_moments, max_speed)
    return pa.record_batch(
        dict(
            location_id=batch["location_id"],
            n_values=batch["n_values"],
            shape=shape,
            scale=scale,
        )
    )


def _fit_across_tasks(counts: DataFrame) -> DataFrame:
    """Fit the few locations too large for one task, using a distributed aggregation for each iteration's moments."""
    spark = counts.sparkSession
    locations = (
        counts.filter("speed < top")
        .selectExpr("location_id", "n_values", "top")
        .distinct()
        .toArrow()
    )
    locations = locations.sort_by("location_id")
    if not locations.num_rows:
        return spark.createDataFrame([], _FIT_SCHEMA)
    log_ratios = counts.selectExpr("location_id", "n", "ln(speed / top) AS d")
    moment_exprs = {
        f"moment_{power}": f"sum(n * exp(shape * d) * pow(d, {power}))"
        for power in range(3)
    }

    def compute_moments(shape: np.ndarray) -> list[np.ndarray]:
        shapes_df = spark.createDataFrame(
            pa.table(dict(location_id=locations["location_id"], shape=shape))
        )
        sums = (
            log_ratios.join(shapes_df, "location_id")
            .groupBy("location_id")
            .agg(*alias_exprs(**moment_exprs))
            .toArrow()
        )
        return [sums.sort_by("location_id")[name].to_numpy() for name in moment_exprs]

    shape, scale = _solve_mle(compute_moments, locations["top"].to_numpy())
    return spark.createDataFrame(
        locations.drop("top")
        .append_column("shape", [shape])
        .append_column("scale", [scale])
    )
