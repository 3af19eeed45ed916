"""Tests that check model outputs against brute-force results, mathematical invariants or held-out data."""

import math
import random
from datetime import date

import numpy as np
import pytest

from heliovane import schemas
from heliovane.functions.measures import SOLAR, WIND
from heliovane.models import imputation, typical_days
from heliovane.models.clusters import cluster_wind_shapes
from heliovane.models.forecast import (
    FEATURES,
    TEST_START_DATE,
    ForecastModel,
    backtest_forecast,
    fit_forecast,
)
from heliovane.models.modes import compute_daily_anomalies, compute_weather_modes
from heliovane.models.weibull import fit_weibull
from heliovane.plans import load_equivalent_sql, learning
from heliovane.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    make_df,
    hour,
    query,
    read_with_plain_spark,
    make_readings_df,
    collect_rows,
    sample_folder,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return sample_folder("sf0.01") if request.param == "sample" else odd_folder


def load_hourly_readings(folder):
    return query(load_equivalent_sql("parts/hourly"), folder).to_pandas()


def fit_weibull_mle(speeds):
    """Estimate the Weibull shape and scale by ternary search on the profile log-likelihood."""
    normalized = np.array(speeds) / max(speeds)

    def log_likelihood(shape):
        return (
            math.log(shape)
            - math.log(np.mean(normalized**shape))
            + (shape - 1) * np.log(normalized).mean()
        )

    low, high = -8.0, 20.0
    for _ in range(100):
        a, b = (2 * low + high) / 3, (low + 2 * high) / 3
        low, high = (
            (a, high)
            if log_likelihood(math.exp(a)) < log_likelihood(math.exp(b))
            else (low, b)
        )
    shape = math.exp(low)
    return shape, max(speeds) * np.mean(normalized**shape) ** (1 / shape)


@pytest.mark.parametrize("values_per_task", [1000, 50])
def test_weibull_fit_maximizes_the_likelihood(spark, values_per_task):
    rng = random.Random(2)
    fitted = {
        1: [round(rng.weibullvariate(8, 2), 1) + 0.1 for _ in range(300)],
        2: [5.0] * 23 + [5.0001],
        3: [1e-9] * 12 + [75.0] * 12,
        4: [75.0] * 99 + [0.1],
    }
    skipped = {5: [5.0] * 60, 6: [float(speed) for speed in range(1, 24)]}
    speeds = {
        id: [*values, None, 0.0, -1.0, 75.1]
        for id, values in (fitted | skipped).items()
    }
    rows = [
        (id, f"unchecked {n}", None, speed, None)
        for id in speeds
        for n, speed in enumerate(speeds[id])
    ]
    expected = [
        (id, len(values), *fit_weibull_mle(values)) for id, values in fitted.items()
    ]
    assert np.allclose(
        sorted(
            collect_rows(fit_weibull(make_readings_df(spark, rows), values_per_task))
        ),
        expected,
        rtol=1e-5,
    )


def test_locations_are_assigned_to_nearest_centroid(spark, folder, tmp_path):
    winds = load_hourly_readings(folder).query("0 <= wind_speed_ms <= 75")
    means = winds.pivot_table("wind_speed_ms", "location_id", winds.t.dt.hour).dropna()
    profiles = means.div(means.mean(axis=1), axis=0).dropna()
    result = (
        learning.wind_profile_clusters(spark, folder, tmp_path)
        .toPandas()
        .set_index("location_id")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index) and set(result.cluster) == set(
        range(5)
    )

    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(profiles)), result.cluster], result.distance, atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    published = (
        read_with_plain_spark(spark, tmp_path / "cluster_shapes")
        .sort("cluster")
        .collect()
    )
    assert np.allclose([row.shape for row in published], centroids)


@pytest.mark.parametrize("alike", [1, 40])
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, alike):
    peaks = [3] * alike + [9, 15]
    rows = [
        (id, hour(h), None, (1 + id % 3) * (1.1 + (h == peak)), None)
        for id, peak in enumerate(peaks)
        for h in range(24)
    ]
    clusters = (
        cluster_wind_shapes(make_readings_df(spark, rows), tmp_path)
        .groupBy("cluster")
        .count()
    )
    assert sorted(size for _, size in collect_rows(clusters)) == [1, 1, alike]


def test_typical_days_are_cluster_medoids(spark, folder, tmp_path):
    readings = (
        load_hourly_readings(folder)
        .dropna(subset=["solar_rad_wm2", "wind_speed_ms"])
        .sort_values("t")
    )
    vectors = {
        key: np.concatenate([day.solar_rad_wm2, 100 * day.wind_speed_ms])
        for key, day in readings.groupby(["location_id", readings.t.dt.date])
        if len(day) == 24
    }
    result = learning.representative_days(spark, folder, tmp_path).toPandas()
    assert sorted(zip(result.location_id, result.day)) == sorted(vectors)

    for id, days in result.groupby("location_id"):
        points = np.array([vectors[id, day] for day in days.day])
        distances = np.linalg.norm(points[:, None] - points, axis=2)
        assignments = np.array(
            [list(days.day).index(day) for day in days.representative_day]
        )
        assert (
            len(np.unique(points[assignments], axis=0))
            == len(set(assignments))
            == min(4, len(np.unique(points, axis=0)))
        )
        assert np.allclose(days.distance, distances[np.arange(len(days)), assignments])
        assert np.allclose(days.distance, distances[:, assignments].min(axis=1))
        assert list(days.weight) == [
            (assignments == assigned).sum() for assigned in assignments
        ]
        for medoid in set(assignments):
            costs = distances[:, assignments == medoid].sum(axis=1)
            assert (
                assignments[medoid] == medoid
                and costs[medoid] <= costs[assignments == medoid].min() + 1e-6
            )
    assert read_with_plain_spark(spark, tmp_path / "typical_hours").selectExpr(
        "sum(weight)"
    ).first()[0] == 24 * len(vectors)


def test_medoids_are_independent_of_distance_chunk_size(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(60, 48))
    unchunked, _ = typical_days.k_medoids(vectors, 4)
    monkeypatch.setattr(typical_days, "_DISTANCES_AT_ONCE", 100)
    assert list(typical_days.k_medoids(vectors, 4)[0]) == list(unchunked)


@pytest.mark.parametrize(
    "measure, gain", [(WIND, 0.05), (SOLAR, 0.03)], ids=["wind", "solar"]
)
def test_forecast_beats_persistence_baseline_on_held_out_quarter(
    spark, tmp_path, measure, gain
):
    folder = sample_folder("sf0.01")
    forecasts = backtest_forecast(Inputs(spark, folder).readings, measure, tmp_path)
    pairs_sql = f"""WITH v AS (FROM ({load_equivalent_sql("parts/hourly")}) WHERE {measure.is_plausible})
                SELECT a.location_id, a.timestamp_utc, a.{measure.column} AS actual, b.{measure.column} AS earlier
                FROM v a JOIN v b ON a.location_id = b.location_id AND a.h = b.h + 24 WHERE a.t >= '{TEST_START_DATE}'"""
    assert_same_rows(forecasts.select(forecasts.columns[:4]), query(pairs_sql, folder))

    actual, persistence, forecast = forecasts.toPandas().iloc[:, 2:].to_numpy().T
    errors = [
        np.sqrt(np.mean((predicted - actual) ** 2))
        for predicted in (forecast, persistence)
    ]
    assert errors[0] <= (1 - gain) * errors[1]
    assert measure.lowest <= forecast.min() and forecast.max() <= measure.highest
    assert read_with_plain_spark(spark, tmp_path / "errors").first() == pytest.approx(
        (len(actual), *errors)
    )
    loaded_model = ForecastModel.load(spark, tmp_path / "model", measure)
    assert_same_rows(
        loaded_model.predict(Inputs(spark, folder).readings, TEST_START_DATE), forecasts
    )


def test_forecast_has_no_data_leakage_from_last_24_hours(spark):
    rng = random.Random(4)
    start = date(2024, 1, 21)
    target = 24 * 25 + 7
    history = [(1, hour(h), None, rng.uniform(0, 20), None) for h in range(target - 23)]

    def predict_target(extra_hours):
        readings = make_readings_df(
            spark,
            history
            + [(1, hour(h), None, rng.uniform(40, 70), None) for h in extra_hours],
        )
        predictions = fit_forecast(readings, WIND, start).predict(readings, start)
        return (
            predictions.where(f"timestamp_utc = '{hour(target)}'").first().forecast_ms
        )

    assert predict_target(range(target - 23, target + 30)) == pytest.approx(
        predict_target([target]), rel=1e-9
    )


def test_forecast_falls_back_to_persistence_without_training_data(spark):
    readings = make_readings_df(
        spark,
        [
            (1, hour(h), None, wind, None)
            for h, wind in [(0, 4.0), (24, 9.0), (48, -1.0)]
        ],
    )
    forecasts = fit_forecast(readings, WIND, date(2024, 1, 1)).predict(
        readings, date(2024, 1, 1)
    )
    assert collect_rows(forecasts) == [(1, hour(24), 9.0, 4.0, 4.0)]


def test_imputation_fills_exactly_the_long_gaps(spark, odd_folder):
    gaps_sql = f"""WITH v AS (FROM ({load_equivalent_sql("parts/hourly_values")})
                           WHERE value BETWEEN if(measure = 'temperature', -90, 0)
                                 AND CASE measure WHEN 'temperature' THEN 60 WHEN 'wind' THEN 75 ELSE 1500 END)
                SELECT location_id, measure, gap, sum(gap)::BIGINT
                FROM (SELECT *, h - lag(h) OVER (PARTITION BY location_id, measure ORDER BY h) - 1 AS gap FROM v)
                WHERE gap > 6 GROUP BY ALL"""
    imputed = learning.long_gap_imputation(spark, odd_folder).where(
        "value BETWEEN -90 AND 1500"
    )
    assert (
        imputed.select("location_id", "measure", "timestamp_utc").distinct().count()
        == imputed.count()
    )
    assert_same_rows(
        imputed.groupBy("location_id", "measure", "gap_hours").count(),
        query(gaps_sql, odd_folder),
    )


def test_neighbours_reduce_imputation_error_on_held_out_days(spark, tmp_path):
    tables = Inputs(spark, sample_folder("sf0.01"))
    errors = imputation.backtest_imputation(
        tables.locations, tables.readings, tmp_path
    ).collect()
    assert len(errors) == 3
    for row in errors:
        assert row.n_hidden > 5000 and row.estimate_rmse < 0.9 * row.normal_rmse, row


def test_first_mode_recovers_dipole_in_short_series_despite_long_noisy_series(
    spark, tmp_path
):
    rng = random.Random(6)
    signs = {1: 1, 2: 1, 3: -1, 4: -1, 5: 0}
    signal = {day: rng.gauss(0, 1) for day in range(100, 135)}
    daily_wind = {
        (id, day): 10 + rng.gauss(0, 3) for id in range(6, 12) for day in range(360)
    }
    for id, sign in signs.items():
        daily_wind |= {
            (id, day): 10 + sign * signal[day] + rng.gauss(0, 0.1)
            for day in range(100 + id, 130 + id)
        }
    # Most hours of each day are missing, and the missing hours vary by day.
    rows = [
        (id, hour(24 * day + h), None, wind + h, None)
        for (id, day), wind in daily_wind.items()
        for h in range(5)
    ]
    readings = make_readings_df(
        spark,
        [*(row for n, row in enumerate(rows) if n % 7), (1, "junk", None, 70.0, 5.0)],
    )
    locations = make_df(
        spark,
        [(id, "Made up", 41 + id / 5, -105.0, "UTC") for id in range(1, 12)],
        schemas.LOCATIONS,
    )

    modes = (
        compute_weather_modes(locations, readings, tmp_path)
        .sort("mode", "location_id")
        .toPandas()
    )
    first_mode = modes[modes["mode"] == 1]
    loadings = first_mode.wind_loading.to_numpy() * np.sign(first_mode.wind_loading[0])
    assert (
        np.allclose(loadings[:4], [1, 1, -1, -1], atol=0.15)
        and np.abs(loadings[4:]).max() < 0.5
    )
    assert (
        first_mode.explained_share[0] == pytest.approx(4 / 11, abs=0.04)
        and first_mode.solar_loading.isna().all()
    )
    amplitudes = (
        read_with_plain_spark(spark, tmp_path / "mode_amplitudes")
        .sort("mode", "day")
        .toPandas()
        .amplitude
    )
    amplitudes = amplitudes.to_numpy().reshape(5, 360)
    assert abs(np.corrcoef(amplitudes[0, 100:135], list(signal.values()))[0, 1]) > 0.85
    assert (
        np.allclose(amplitudes @ amplitudes.T, np.eye(5))
        and modes.explained_share.is_monotonic_decreasing
    )


def test_iterative_explained_variance_matches_full_svd(spark, tmp_path):
    tables = Inputs(spark, sample_folder("sf0.01"))
    records = compute_daily_anomalies(tables.locations, tables.readings).collect()
    anomaly_matrix = np.zeros((len(records), 400))
    for row, record in zip(anomaly_matrix, records):
        row[np.array(record.days) % 400] = record.anomalies
    shares = (
        compute_weather_modes(tables.locations, tables.readings, tmp_path)
        .select("explained_share")
        .distinct()
    )
    expected = np.linalg.svd(anomaly_matrix, compute_uv=False)[:5] ** 2 / len(records)
    assert sorted(
        (share for (share,) in shares.collect()), reverse=True
    ) == pytest.approx(expected, rel=1e-3)


def test_imputation_fills_gap_longer_than_a_year(spark, tmp_path):
    readings = make_readings_df(
        spark, [(1, hour(h), 1.0, 2.0, 3.0) for h in [*range(48), *range(8833, 8881)]]
    )
    imputed = imputation.impute_outages(
        make_df(spark, [], schemas.LOCATIONS), readings, tmp_path
    )
    expected = [(8785, value, 8785) for value in (1.0, 2.0, 3.0)]
    assert_same_rows(imputed.distinct().groupBy("gap_hours", "value").count(), expected)


def test_forecasts_are_independent_of_start_date_and_block_size(spark):
    rng = random.Random(8)
    readings = make_readings_df(
        spark,
        [(1, hour(h), None, rng.uniform(0, 20), None) for h in range(2000) if h % 17],
    )
    model = ForecastModel(WIND, dict.fromkeys(FEATURES, 0.1))
    late_start = date(2024, 3, 1)
    early_start_forecasts = model.predict(
        readings, date(2024, 1, 1), block_hours=100
    ).where(f"timestamp_utc >= '{late_start}'")
    assert_same_rows(early_start_forecasts, model.predict(readings, late_start))
