"""Day-ahead forecasts of a measure, using one linear model for all locations to correct the persistence forecast.

Persistence predicts the value from 24 hours earlier. The model adjusts it towards the location's recent behaviour,
using only readings at least 24 hours older than the target hour. Every feature covers a fixed lookback window, so
a forecast does not depend on which other hours are in the same batch.
"""

from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from heliovane.functions import clamp, alias_exprs, over, times
from heliovane.functions.measures import Measure
from heliovane.operators.series import (
    BLOCK_KEY,
    BLOCK_HOURS,
    to_hourly_series,
    assign_overlapping_blocks,
)
from heliovane.session import run_concurrently
from heliovane.sources.table import publish

TEST_START_DATE = date(2024, 10, 1)
# The long-term means cover this many days before the target hour.
LOOKBACK_DAYS = 21
# Time constants of the exponentially weighted moving averages (EWMA): weights decay by a factor of e in this many hours.
SHORT_MEMORY_HOURS, LONG_MEMORY_HOURS = 18, 240

# `recent` is the short-term EWMA of the last 24 known hours. `usual` is the long-term EWMA at the same hour of day
# over `n_days` days, and `level` is the long-term EWMA of the 24-hour means ending at each of those hours.
FEATURES = {
    "persistence": "persistence",
    "usual": "usual",
    "well_founded_usual": "(usual - persistence) * n_days / (n_days + 2)",
    "recent": "recent",
    "level": "level",
    "level_for_short_history": "(level - persistence) / n_days",
    "usual_in_recent_weather": "usual * coalesce(least(try_divide(recent, level), 3), 1)",
    "constant": "1D",
}
# Light L2 regularization keeps the weights stable when features are collinear.
_RIDGE_PENALTY = 1e-4


class ForecastModel(NamedTuple):
    """Linear correction to the persistence forecast, with one weight for each of the `FEATURES`."""

    measure: Measure
    weights: dict[str, float]

    def save(self, spark: SparkSession, path: str) -> None:
        weights = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        publish(spark.createDataFrame(weights), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, measure: Measure) -> "ForecastModel":
        return cls(measure, dict(spark.read.parquet(str(path)).collect()))

    def predict(
        self, readings: DataFrame, start: date, block_hours: int = BLOCK_HOURS
    ) -> DataFrame:
        """Return actual, persistence and forecast values for each hour from `start` that has a value a day earlier."""
        # No feature looks back further than this.
        history = readings.filter(
            f"timestamp_utc >= '{start - timedelta(LOOKBACK_DAYS + 1)}'"
        )
        examples = build_examples(history, self.measure, block_hours).filter(
            f"hour_no >= unix_date(DATE'{start}') * 24"
        )
        correction = " + ".join(
            f"{weight!r}D * ({FEATURES[name]})" for name, weight in self.weights.items()
        )
        unit = self.measure.unit
        return examples.selectExpr(
            "*", f"persistence + {correction} AS forecast"
        ).selectExpr(
            "location_id",
            f"{times.format_epoch_hour('hour_no')} AS timestamp_utc",
            f"actual AS actual_{unit}",
            f"persistence AS persistence_{unit}",
            f"{clamp('forecast', self.measure.lowest, self.measure.highest)} AS forecast_{unit}",
        )


def build_examples(
    readings: DataFrame, measure: Measure, block_hours: int = BLOCK_HOURS
) -> DataFrame:
    """Pair each plausible value (`actual`) with its features as of 24 hours earlier, if that hour also has a value."""
    series = to_hourly_series(
        readings.filter(measure.is_plausible), f"{measure.column} AS actual"
    )
    series = assign_overlapping_blocks(
        series, look_back=24 * (LOOKBACK_DAYS + 1), hours=block_hours
    )
    day_window = over(
        BLOCK_KEY, "hour_no", "RANGE BETWEEN 23 PRECEDING AND CURRENT ROW"
    )
    same_hour_key = [*BLOCK_KEY, "pmod(hour_no, 24)"]
    lookback_window = over(
        same_hour_key,
        "hour_no",
        f"RANGE BETWEEN {24 * LOOKBACK_DAYS} PRECEDING AND 24 PRECEDING",
    )

    def weighted_mean_expr(value: str, weight: str, window: str) -> str:
        return f"sum({value} * {weight}) {window} / sum({weight}) {window}"

    # Only the ratios of the weights matter, so they can grow with time. Blocks are short enough to avoid overflow.
    decay_hours = {"short_weight": SHORT_MEMORY_HOURS, "long_weight": LONG_MEMORY_HOURS}
    weights = (
        f"exp((hour_no - block * {block_hours}) / {hours}) AS {name}"
        for name, hours in decay_hours.items()
    )
    rolling_means = series.selectExpr("*", *weights).selectExpr(
        "*",
        f"{weighted_mean_expr('actual', 'short_weight', day_window)} AS recent",
        f"avg(actual) {day_window} AS of_day",
    )
    lag_columns = {"known_at": "hour_no", "persistence": "actual", "recent": "recent"}
    examples = rolling_means.selectExpr(
        *BLOCK_KEY,
        "hour_no",
        "actual",
        *(
            f"lag({column}) {over(same_hour_key, 'hour_no')} AS {name}"
            for name, column in lag_columns.items()
        ),
        f"{weighted_mean_expr('actual', 'long_weight', lookback_window)} AS usual",
        f"{weighted_mean_expr('of_day', 'long_weight', lookback_window)} AS level",
        f"count(*) {lookback_window} AS n_days",
    )
    return examples.filter(
        f"known_at = hour_no - 24 AND block = floor(hour_no / {block_hours})"
    )


def fit_forecast(
    readings: DataFrame, measure: Measure, cutoff_date: date
) -> ForecastModel:
    """Fit a ridge regression on the readings before `cutoff_date`, building the normal equations in one aggregation.

    With no training examples, all weights are zero and the model falls back to persistence.
    """
    examples = build_examples(
        readings.filter(f"timestamp_utc < '{cutoff_date}'"), measure
    )
    terms = [*FEATURES.values(), "actual - persistence"]
    terms_df = examples.selectExpr(
        *(f"{term} AS term_{index}" for index, term in enumerate(terms))
    )
    upper = np.triu_indices(len(terms))
    products = np.zeros((len(terms), len(terms)))
    products[upper] = terms_df.selectExpr(
        *(f"coalesce(sum(term_{i} * term_{j}), 0)" for i, j in zip(*upper))
    ).first()
    products += np.triu(products, 1).T

    gram, rhs = products[:-1, :-1], products[:-1, -1]
    weights = np.linalg.lstsq(
        gram + _RIDGE_PENALTY * np.diag(gram.diagonal()), rhs, rcond=None
    )[0]
    return ForecastModel(measure, dict(zip(FEATURES, weights.tolist())))


def compute_forecast_rmse(forecasts: DataFrame, measure: Measure) -> DataFrame:
    """Return one row with the root mean squared error of the model and of the persistence baseline."""
    rmse_exprs = {
        f"{method}_rmse": f"sqrt(avg(pow({method}_{measure.unit} - actual_{measure.unit}, 2)))"
        for method in ("forecast", "persistence")
    }
    return forecasts.agg(*alias_exprs(n_hours="count(*)", **rmse_exprs))


def backtest_forecast(
    readings: DataFrame,
    measure: Measure,
    output_dir: str,
    test_start: date = TEST_START_DATE,
) -> DataFrame:
    """Train on the readings before `test_start` and return the forecasts from that date on.

    Publishes `model`, `forecasts` and `errors` under `output_dir`.
    """
    spark = readings.sparkSession
    model = fit_forecast(readings, measure, test_start)
    forecasts, _ = run_concurrently(
        spark,
        lambda: publish(model.predict(readings, test_start), f"{output_dir}/forecasts"),
        lambda: model.save(spark, f"{output_dir}/model"),
    )
    publish(compute_forecast_rmse(forecasts, measure), f"{output_dir}/errors")
    return forecasts
