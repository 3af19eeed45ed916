"""Dominant modes of joint variability in solar and wind anomalies across locations.

The modes are empirical orthogonal functions (EOFs) with one variable per location and resource. Each series is
normalized to unit norm, so long and short series carry equal weight. The modes are computed by subspace iteration:
the series stay on the executors, and only a few values per calendar day are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliovane.functions import round_for_comparison, alias_exprs, over, times
from heliovane.functions.measures import RESOURCES, unpivot_measures
from heliovane.operators.keys import semi_join
from heliovane.operators.series import filter_on_the_hour
from heliovane.session import materialize
from heliovane.sources.table import publish

DEFAULT_NUM_MODES = 5
# The baseline is a centered rolling mean per location and hour of day, extending this many days in each direction.
SEASON_DAYS = 15

# Oversample the subspace so that the leading modes converge in few iterations.
_SPARE_DIRECTIONS, _TOLERANCE = 45, 1e-4
_RECORDS_PER_BATCH = 512


def compute_daily_anomalies(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the `days` with a plausible value and their unit-norm `anomalies`, per known location and `measure`.

    A daily anomaly is the sum of the available hours' deviations from the baseline, so a missing hour neither
    introduces a false anomaly nor causes the day to be dropped.
    """
    plausible_exprs = (
        f"IF({m.is_plausible}, {m.column}, NULL) AS {m.label}" for m in RESOURCES
    )
    hourly = filter_on_the_hour(readings).selectExpr(
        "location_id",
        f"{times.EPOCH_DAY} AS day_no",
        f"{times.HOUR_OF_DAY} AS hour",
        *plausible_exprs,
    )
    frame = f"RANGE BETWEEN {SEASON_DAYS} PRECEDING AND {SEASON_DAYS} FOLLOWING"
    window = over(["location_id", "hour"], "day_no", frame)
    anomaly_exprs = (
        f"{round_for_comparison(f'{m.label} - avg({m.label}) {window}')} AS {m.label}"
        for m in RESOURCES
    )
    daily = hourly.selectExpr("location_id", "day_no", *anomaly_exprs).groupBy(
        "location_id", "day_no"
    )
    daily = daily.agg(
        *alias_exprs(
            **{m.label: round_for_comparison(f"sum({m.label})") for m in RESOURCES}
        )
    )

    unpivoted = daily.selectExpr(
        "location_id", "day_no", unpivot_measures(RESOURCES, value=lambda m: m.label)
    )
    series = unpivoted.filter("value IS NOT NULL").groupBy("location_id", "measure")
    series = series.agg(
        *alias_exprs(
            entries="collect_list(struct(day_no, value))",
            size="sqrt(sum(value * value))",
        )
    )
    valid_series = semi_join(
        series.filter("size > 0"),
        locations.selectExpr("id AS location_id"),
        ["location_id"],
    )
    normalized_expr = "transform(entries, entry -> entry.value / size) AS anomalies"
    return valid_series.selectExpr(
        "location_id", "measure", "entries.day_no AS days", normalized_expr
    )


def compute_weather_modes(
    locations: DataFrame,
    readings: DataFrame,
    output_dir: str,
    k: int = DEFAULT_NUM_MODES,
) -> DataFrame:
    """Compute `solar_loading`, `wind_loading` and the mode's explained variance ratio, per `mode` and location.

    A loading is the correlation between a series and the mode over the series' observed days, shrunk toward zero if
    the mode is weak on those days. Locations whose loadings have the same sign have simultaneous shortfalls.
    Publishes the result as `mode_patterns` and each mode's daily amplitude as `mode_amplitudes`.
    """
    series = materialize(compute_daily_anomalies(locations, readings))
    calendar = np.sort(
        series.selectExpr("explode(days)").distinct().toArrow().column(0).to_numpy()
    )
    variances, amplitudes = _compute_principal_components(series, calendar, k)

    day_idx, mode_idx = np.indices(amplitudes.shape, np.int32).reshape(2, -1)
    amplitude_cols = dict(
        mode=mode_idx + 1,
        day=pa.array(calendar[day_idx], pa.date32()),
        amplitude=amplitudes.ravel(),
    )
    publish(
        readings.sparkSession.createDataFrame(pa.table(amplitude_cols)),
        f"{output_dir}/mode_amplitudes",
    )

    loadings_fn = partial(
        _compute_loadings, calendar, amplitudes, variances / max(series.count(), 1)
    )
    schema = "location_id long, measure string, n_days long, mode int, explained_share double, loading double"
    pivot_exprs = {
        f"{m.label}_loading": f"max(loading) FILTER (WHERE measure = '{m.label}')"
        for m in RESOURCES
    }
    patterns = series.mapInArrow(loadings_fn, schema).groupBy(
        "mode", "explained_share", "location_id"
    )
    patterns = patterns.agg(*alias_exprs(n_days="max(n_days)", **pivot_exprs))
    with_coords = patterns.join(
        locations.selectExpr("id AS location_id", "latitude", "longitude"),
        "location_id",
    )
    return publish(
        with_coords.select(*patterns.columns, "latitude", "longitude"),
        f"{output_dir}/mode_patterns",
    )


def _compute_principal_components(
    series: DataFrame, calendar: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances and daily amplitudes (as columns) of up to `k` modes, signed so each peak is positive."""
    if not len(calendar):
        return np.zeros(0), np.zeros((0, 0))
    product = np.random.default_rng(0).normal(
        size=(len(calendar), k + _SPARE_DIRECTIONS)
    )
    prev_variance = 0.0
    while True:
        basis = np.linalg.qr(product).Q
        partial_sums = series.select("days", "anomalies").mapInArrow(
            partial(_partial_covariance_product, calendar, basis), "at long, sum double"
        )
        product = (
            partial_sums.groupBy("at")
            .sum("sum")
            .toArrow()
            .sort_by("at")
            .column(1)
            .to_numpy()
            .reshape(basis.shape)
        )
        variances, eigenvectors = np.linalg.eigh(basis.T @ product)
        variances = variances[::-1][:k]
        eigenvectors = eigenvectors[:, ::-1][:, :k]
        # The captured variance increases monotonically toward a limit.
        if variances.sum() - prev_variance < _TOLERANCE * variances.sum():
            break
        prev_variance = variances.sum()
    is_nonzero = variances > 1e-9 * variances[0]
    amplitudes = basis @ eigenvectors[:, is_nonzero]
    peaks = np.take_along_axis(
        amplitudes, np.abs(amplitudes).argmax(axis=0, keepdims=True), axis=0
    )
    return variances[is_nonzero], amplitudes * np.sign(peaks)


def _iter_anomaly_matrices(
    calendar: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of records with their anomalies as a dense record-by-day matrix, using NaN for missing days."""
    for batch in batches:
        for chunk in (
            batch[start : start + _RECORDS_PER_BATCH]
            for start in range(0, len(batch), _RECORDS_PER_BATCH)
        ):
            matrix = np.full((len(chunk), len(calendar)), np.nan)
            row_idx = np.repeat(np.arange(len(chunk)), chunk["days"].value_lengths())
            matrix[row_idx, np.searchsorted(calendar, chunk["days"].flatten())] = chunk[
                "anomalies"
            ].flatten()
            yield chunk, matrix


def _partial_covariance_product(
    calendar: np.ndarray, basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's contribution to the product of the day-by-day covariance matrix and `basis`."""
    total = np.zeros(basis.shape)
    for _, matrix in _iter_anomaly_matrices(calendar, batches):
        matrix = np.nan_to_num(matrix)
        total += matrix.T @ (matrix @ basis)
    yield pa.record_batch({"at": np.arange(total.size), "sum": total.ravel()})


def _compute_loadings(
    calendar: np.ndarray,
    amplitudes: np.ndarray,
    shares: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk, matrix in _iter_anomaly_matrices(calendar, batches):
        is_observed = ~np.isnan(matrix)
        squared_norms = np.maximum(
            is_observed @ np.square(amplitudes), is_observed.mean(axis=1, keepdims=True)
        )
        loadings = np.nan_to_num(matrix) @ amplitudes / np.sqrt(squared_norms)
        row_idx, mode_idx = np.indices(loadings.shape, np.int32).reshape(2, -1)
        keys = {name: chunk[name].take(row_idx) for name in ("location_id", "measure")}
        metrics = dict(
            mode=mode_idx + 1,
            explained_share=shares[mode_idx],
            loading=loadings.ravel(),
        )
        yield pa.record_batch(
            dict(**keys, n_days=is_observed.sum(axis=1)[row_idx], **metrics)
        )
