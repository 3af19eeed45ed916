"""Tests that sketch-based and sample-based estimates stay within their error bounds."""

import numpy as np
import pytest

from heliovane.analytics.distributions import sample_per_name
from heliovane.analytics.feed import compute_feed_coverage
from heliovane.plans import load_equivalent_sql, reports
from heliovane.sources.inputs import Inputs, read_stored_tables
from tests.support import (
    assert_same_rows,
    query,
    read_with_plain_spark,
    collect_rows,
    sample_folder,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return sample_folder("sf0.01") if request.param == "sample" else odd_folder


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    hourly = query(load_equivalent_sql("parts/hourly"), folder).to_pandas()
    hourly = hourly.rename(columns={"solar_rad_wm2": "solar", "wind_speed_ms": "wind"})
    hourly["month"] = hourly.t.dt.year * 100 + hourly.t.dt.month
    groups = dict(
        list(
            hourly.melt("month", ["solar", "wind"])
            .dropna()
            .groupby(["month", "variable"])
            .value
        )
    )
    result = collect_rows(reports.approx_resource_quantiles(spark, folder))
    assert sorted(row[:3] for row in result) == [
        (*key, p) for key in sorted(groups) for p in (10, 50, 90, 99)
    ]
    for month, measure, percentile, n, value in result:
        values = groups[month, measure]
        assert n == len(values) and (values == value).any()
        assert (values < value).sum() <= (percentile + 0.5) / 100 * n + 1
        assert (values <= value).sum() >= (percentile - 0.5) / 100 * n - 1


def test_feed_coverage_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, folder
):
    exact_sql = f"""SELECT coalesce(month, 0), count(*), count(DISTINCT location_id),
                       count(DISTINCT (location_id, timestamp_utc))
                FROM (SELECT *, replace(left(timestamp_utc, 7), '-', '')::INT AS month
                      FROM ({load_equivalent_sql("parts/usable")}))
                GROUP BY ROLLUP (month) ORDER BY 1"""
    raw_readings = Inputs(spark, folder).offers
    expected = np.array(collect_rows(query(exact_sql, folder)))
    actual = np.array(sorted(collect_rows(compute_feed_coverage(raw_readings))))
    assert (actual[:, :2] == expected[:, :2]).all()
    assert np.allclose(actual[:, 2:], expected[:, 2:], rtol=0.03)
    coverage_with_duplicates = compute_feed_coverage(
        raw_readings.union(raw_readings).repartition(5)
    )
    assert (
        np.array(sorted(collect_rows(coverage_with_duplicates)))
        == actual * [1, 2, 1, 1]
    ).all()


def test_sample_is_deterministic_and_estimates_renewable_index(spark, folder, tmp_path):
    exact_sql = """SELECT name, count(*), avg(score), stddev_pop(score)
               FROM (SELECT location_id AS id, solar_rad_wm2 + 100 * wind_speed_ms AS score FROM weather_hourly)
               JOIN locations USING (id) WHERE score IS NOT NULL GROUP BY 1"""
    estimates = sorted(
        collect_rows(reports.sampled_renewable_index(spark, folder, tmp_path))
    )
    exact_stats = sorted(collect_rows(query(exact_sql, folder)))
    for (*name_and_counts, estimate), (name, n, mean, stddev) in zip(
        estimates, exact_stats, strict=True
    ):
        assert name_and_counts == [name, n, min(n, 200)]
        assert abs(estimate - mean) <= 1e-6 + (n > 200) * 4 * stddev / 200**0.5

    locations, readings = read_stored_tables(spark, folder)
    shuffled = readings.repartition(5, "temperature_c")
    assert_same_rows(
        sample_per_name(locations, shuffled),
        read_with_plain_spark(spark, tmp_path / "sample"),
    )
