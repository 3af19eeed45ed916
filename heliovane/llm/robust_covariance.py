"""Distributed minimum covariance determinant (MCD) estimation for cohorts of any number and size, without sampling.

The MCD estimate is the mean and covariance of the subset of a cohort whose covariance has the smallest determinant.
It is computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen: select the rows closest to the
current estimate, then re-estimate. Each step is a single aggregation. Moments are aggregated into narrow Mahalanobis
distance bins (shells) and the closest subset is selected from those bins, so a cohort is never sorted or moved to a
single task, and no model is collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from heliovane.functions import alias_exprs
from heliovane.operators.keys import join_salted
from heliovane.session import stage

# Each shell spans about 3% of the squared distance. The shell at the cutoff gets a fractional weight.
_SHELLS_PER_DOUBLING = 24
# A run has converged when a step reduces the log-determinant by less than this.
_TOLERANCE = 0.02
_REWEIGHTING_LEVEL = 0.975
_NORMAL_IQR = 1.349

_MODEL_SCHEMA = pa.schema(
    dict(
        cohort=pa.int64(),
        run=pa.int32(),
        centre=pa.list_(pa.float64()),
        precision=pa.list_(pa.float64()),
    )
    | dict(log_determinant=pa.float64(), settled=pa.bool_())
)


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the lower incomplete gamma function."""
    half, shape = value / 2, dof / 2
    terms = range(int(value) + 100) if value > 0 else ()
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_squared_quantile(level: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_squared_cdf(mid, dof) < level else (low, mid)
    return high


class RobustCovariance:
    """MCD estimator for the finite double columns `features`, treating a `support` fraction of each cohort as inliers.

    The square of each feature's `resolution` is added to its variance as a ridge term. This keeps a near-constant
    feature, such as a count that is usually 0, from making the covariance singular or turning small differences
    into outliers.
    """

    def __init__(
        self,
        features: Sequence[str],
        resolution: Sequence[float],
        support: float = 0.75,
    ):
        if not 0.5 <= support < 1:
            raise ValueError(
                "The support must be at least half of the rows, and not all of them."
            )
        self.features = tuple(features)
        self.support = support
        self._ridge = np.square(resolution)
        self._pairs = list(combinations_with_replacement(range(len(features)), 2))
        # Consistency correction: trimming shrinks the covariance of normally distributed data by a known factor.
        self._limits = {
            level: chi_squared_quantile(level, len(features))
            for level in (support, _REWEIGHTING_LEVEL)
        }
        self._widening = {
            level: level / chi_squared_cdf(q, len(features) + 2)
            for level, q in self._limits.items()
        }

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate `centre` and `precision` for each `cohort`, scanning `points` once per step.

        One run is initialised from the mean and covariance, and another from the medians and quartiles. Each step
        reduces a run's determinant, which the resolution bounds from below, so all runs converge. The run with the
        lower determinant is selected, with ties going to the first. A final reweighting step re-estimates from all
        rows that the selected run does not flag as outliers.
        """
        models = stage(self._starts(points))
        while (unconverged := models.where("NOT settled")).count():
            models = stage(
                self._step(points, unconverged, reweight=False).union(
                    models.where("settled")
                )
            )
        best = models.groupBy("cohort").agg(
            *alias_exprs(
                best="min_by(struct(*), struct(round(log_determinant, 6), run))"
            )
        )
        return stage(self._step(points, best.select("best.*"), reweight=True))

    def with_distance(
        self, points: DataFrame, models: DataFrame, how: str = "inner", salt: str = ""
    ) -> DataFrame:
        """Join points to models on `cohort` and add the squared Mahalanobis distance as `squared_distance`."""
        deviations = [
            f"({feature} - centre[{index}])"
            for index, feature in enumerate(self.features)
        ]
        terms = [
            f"precision[{n}] * {deviations[i]} * {deviations[j]}"
            for n, (i, j) in enumerate(self._pairs)
        ]
        joined = join_salted(
            points, models, ["cohort"], salt or ", ".join(points.columns), how
        )
        return joined.selectExpr("*", f"abs({' + '.join(terms)}) AS squared_distance")

    def _moments(self) -> str:
        """Build the SQL aggregate for the row count, feature sums and sums of pairwise products."""
        products = [f"{self.features[i]} * {self.features[j]}" for i, j in self._pairs]
        return f"array({', '.join(f'sum({term})' for term in ['1D', *self.features, *products])})"

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build the initial models. Quartiles come from histograms, which unlike sketches don't depend on row order."""

        def init_models(summary: pa.Table, histograms: pa.Table) -> pa.Table:
            (cohort,), histograms = summary.to_pylist(), histograms.sort_by("bin")
            feature, bins, counts = (
                histograms[name].to_numpy() for name in ("feature", "bin", "count")
            )
            quartiles = [
                np.quantile(
                    bins[feature == n],
                    [0.25, 0.5, 0.75],
                    weights=counts[feature == n],
                    method="inverted_cdf",
                )
                for n in range(len(self.features))
            ]
            q1, median, q3 = np.transpose(quartiles) * bin_widths
            iqr_covariance = np.diag(np.square((q3 - q1) / _NORMAL_IQR))
            estimates = self._mean_and_covariance(np.array(cohort["moments"])), (
                median,
                iqr_covariance,
            )
            return pa.concat_tables(
                self._model(cohort["cohort"], run, *params)
                for run, params in enumerate(estimates)
            )

        bin_widths = np.sqrt(self._ridge) / 2
        bin_exprs = ", ".join(
            f"rint({name} / {width}D)" for name, width in zip(self.features, bin_widths)
        )
        binned = points.selectExpr(
            "cohort", f"posexplode(array({bin_exprs})) AS (feature, bin)"
        )
        summaries = (
            points.groupBy("cohort")
            .agg(*alias_exprs(moments=self._moments()))
            .groupBy("cohort")
        )
        cogrouped = summaries.cogroup(
            binned.groupBy(*binned.columns).count().groupBy("cohort")
        )
        return cogrouped.applyInArrow(init_models, from_arrow_schema(_MODEL_SCHEMA))

    def _step(self, points: DataFrame, models: DataFrame, reweight: bool) -> DataFrame:
        level = _REWEIGHTING_LEVEL if reweight else self.support
        max_shell = math.log2(1 + self._limits[level]) * _SHELLS_PER_DOUBLING

        def update_model(shells: pa.Table) -> pa.Table:
            shells = shells.sort_by("shell")
            moments = (
                shells["moments"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(shells), -1)
            )
            counts, (run,) = moments[:, 0], shells[:1].to_pylist()
            weights = np.clip(
                (self.support * counts.sum() - (np.cumsum(counts) - counts)) / counts,
                0,
                1,
            )
            if reweight:
                weights[shells["shell"].to_numpy() <= max_shell] = 1
            centre, covariance = self._mean_and_covariance(weights @ moments)
            covariance *= self._widening[level]
            return self._model(
                run["cohort"], run["run"], centre, covariance, run["log_determinant"]
            )

        shell_expr = dict(
            shell=f"floor(log2(1 + squared_distance) * {_SHELLS_PER_DOUBLING})"
        )
        by_shell = self.with_distance(points, models).groupBy(
            "cohort", "run", "log_determinant", *alias_exprs(**shell_expr)
        )
        shell_moments = by_shell.agg(*alias_exprs(moments=self._moments()))
        return shell_moments.groupBy("cohort", "run").applyInArrow(
            update_model, from_arrow_schema(_MODEL_SCHEMA)
        )

    def _mean_and_covariance(
        self, moments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_features, (rows, columns) = len(self.features), np.transpose(self._pairs)
        mean = moments[1 : n_features + 1] / moments[0]
        products = np.zeros((n_features, n_features))
        products[rows, columns] = products[columns, rows] = (
            moments[n_features + 1 :] / moments[0]
        )
        return mean, products - np.outer(mean, mean)

    def _model(
        self,
        cohort: int,
        run: int,
        centre: np.ndarray,
        covariance: np.ndarray,
        prev_log_det: float = math.inf,
    ) -> pa.Table:
        """Build a model row. `precision` is the upper triangle of the inverse covariance, with off-diagonals doubled."""
        covariance, (rows, columns) = covariance + np.diag(self._ridge), np.transpose(
            self._pairs
        )
        precision = np.linalg.inv(covariance)[rows, columns] * np.where(
            rows == columns, 1, 2
        )
        log_det = float(np.linalg.slogdet(covariance)[1])
        values = (
            cohort,
            run,
            centre,
            precision,
            log_det,
            prev_log_det - log_det < _TOLERANCE,
        )
        return pa.Table.from_pylist(
            [dict(zip(_MODEL_SCHEMA.names, values))], _MODEL_SCHEMA
        )
