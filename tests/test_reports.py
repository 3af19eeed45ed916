"""Test the standard reports against hand-computed results on a small dataset."""

import pytest

from heliovane import schemas
from heliovane.analytics import distributions, profiles, rankings
from heliovane.analytics.reports import Reports, ReportSuite
from heliovane.functions.measures import SOLAR, WIND
from heliovane.sources.inputs import read_stored_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_df,
    read_with_plain_spark,
    make_readings_df,
    collect_rows,
)

NAMES = ["Alpha", "Beta", "Beta", "Gamma", "Delta"]
READINGS = [
    (1, "2024-01-01T00:00", -1.0, 2.0, 0.0),
    (1, "2024-01-01T19:00", 5.0, 4.0, 400.0),
    (1, "2024-01-02T19:00", 6.0, None, 800.0),
    (1, "2024-01-03T00:00", None, 9.0, None),
    (2, "2024-01-01T19:00", 4.0, 1.0, 400.0),
    (2, "2024-02-29T00:00", None, None, None),
    (3, "2024-01-01T19:00", 3.0, 9.0, 200.0),
    (3, "2024-03-10T02:00", 0.0, 2.0, 0.0),
    (5, "2024-01-01T19:00", 2.0, None, 100.0),
    (99, "2024-01-01T19:00", 2.0, 70.0, 1400.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    locations = [
        (i, name, 9.0 + i, 19.0 + i, "UTC") for i, name in enumerate(NAMES, start=1)
    ]
    return make_df(spark, locations, schemas.LOCATIONS), make_readings_df(
        spark, READINGS
    )


def test_counts_separate_same_name_locations_and_include_empty_ones(tables):
    expected = [("Alpha", 4), ("Beta", 2), ("Beta", 2), ("Gamma", 0), ("Delta", 1)]
    assert_same_rows(Reports(*tables).observation_counts(), expected)


def test_means_group_by_name_and_omit_names_without_values(tables):
    assert collect_rows(Reports(*tables).mean(SOLAR)) == [
        ("Alpha", 400),
        ("Beta", 200),
        ("Delta", 100),
    ]
    assert collect_rows(Reports(*tables).mean(WIND)) == [("Alpha", 5), ("Beta", 4)]


def test_top_hours_break_ties_by_name_before_time(tables):
    solar, wind = (
        collect_rows(Reports(*tables).top_hours(measure, k=2))
        for measure in (SOLAR, WIND)
    )
    assert solar == [
        ("Alpha", "2024-01-02T19:00", 800),
        ("Alpha", "2024-01-01T19:00", 400),
    ]
    assert wind == [("Alpha", "2024-01-03T00:00", 9), ("Beta", "2024-01-01T19:00", 9)]


def test_top_hours_returns_all_rows_when_fewer_than_k(tables):
    assert Reports(*tables).top_hours(SOLAR).count() == 7


def test_diurnal_profiles_use_utc_and_are_sorted(tables):
    solar, wind = (
        collect_rows(Reports(*tables).diurnal_profile(measure))
        for measure in (SOLAR, WIND)
    )
    assert solar == [
        ("Alpha", 0, 0),
        ("Alpha", 19, 600),
        ("Beta", 2, 0),
        ("Beta", 19, 300),
        ("Delta", 19, 100),
    ]
    assert wind == [
        ("Alpha", 0, 5.5),
        ("Alpha", 19, 4),
        ("Beta", 2, 2),
        ("Beta", 19, 5),
    ]


def test_index_uses_only_readings_with_both_resources(tables):
    assert collect_rows(Reports(*tables).renewable_index()) == [
        ("Beta", 200, 4, 600),
        ("Alpha", 200, 3, 500),
    ]
    reweighted_df = Reports(*tables).renewable_index(wind_weight=0.5)
    assert collect_rows(reweighted_df) == [
        ("Beta", 200, 4, 202),
        ("Alpha", 200, 3, 201.5),
    ]
    assert_same_rows(
        rankings.rank_by_renewable_index(*tables).select("rank", "name"),
        [(1, "Beta"), (2, "Alpha")],
    )


def test_peak_hour_has_highest_hourly_mean(tables):
    expected = [("Alpha", 19, 600.0), ("Beta", 19, 300.0), ("Delta", 19, 100.0)]
    assert_same_rows(profiles.find_peak_hour(*tables, SOLAR), expected)


def test_compare_profiles_returns_null_for_missing_hours(tables):
    comparison_df = profiles.compare_profiles(
        *tables, WIND, names=["Beta", "Alpha"]
    ).select("hour", "wind_1", "wind_2")
    assert collect_rows(comparison_df) == [(0, None, 5.5), (2, 2, None), (19, 5, 4)]
    assert profiles.compare_profiles(*tables, WIND).first()[1::2] == (
        "Alpha",
        "Beta",
        None,
    )


def test_report_suite_rerun_overwrites_previous_output(spark, tables, tmp_path):
    locations, readings = tables
    ReportSuite(locations, readings).publish(tmp_path)
    reports = ReportSuite(locations, readings.filter("location_id = 5")).publish(
        tmp_path
    )
    assert len(reports) == 8
    assert collect_rows(read_with_plain_spark(spark, tmp_path / "solar_mean")) == [
        ("Delta", 100)
    ]
    assert read_with_plain_spark(spark, tmp_path / "wind_mean").columns == [
        "name",
        "avg_wind_ms",
    ]


def test_percentiles_are_exact_when_large_groups_are_split(spark, odd_folder):
    percentiles_df = distributions.compute_exact_percentiles(
        *read_stored_tables(spark, odd_folder), values_per_task=50
    )
    assert_matches_reference_sql(percentiles_df, "resource_percentiles", odd_folder)
