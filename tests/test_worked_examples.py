"""Test plans against hand-computed results on small tables."""

from datetime import date

import pytest

from heliovane.plans.catalog import PLANS
from tests.support import (
    assert_same_rows,
    hour,
    collect_rows,
    started_ahead,
    write_tables,
)

LOCATIONS = [
    (1, "Ridge", 40.0, -105.0, "America/Denver"),
    (2, "Plain", 27.0, 85.0, "Asia/Kathmandu"),
    (3, "Bay", 0.0, 0.0, "no zone"),
    (4, "Bay", 1.0, 1.0, "UTC"),
]
# Daylight saving time starts in Denver between the first two readings.
READINGS = [
    (1, "2024-03-10T08:00", 10.0, 12.0, 0.0),
    (1, "2024-03-10T09:00", 14.0, 6.0, 300.0),
    (1, "2024-03-10T10:00", -999.0, 25.0, None),
    (1, "2024-03-11T08:00", 20.0, 3.0, 600.0),
    (2, "2024-06-01T00:00", 30.0, 2.0, 1200.0),
    (3, "2024-06-01T05:00", None, 1.0, 100.0),
    (3, "2024-06-01T07:00", None, 3.0, 300.0),
]

EXPECTED_RESULTS = {
    "site_scorecard": [
        ("Ridge", 1, 300.0, 600.0, 2, 3, 11.5, 25.0, 1, 4),
        ("Plain", 1, 1200.0, 1200.0, 1, 1, 2.0, 2.0, 2, 1),
        ("Bay", 2, 200.0, 300.0, 3, 2, 2.0, 3.0, 2, 2),
    ],
    "pareto_sites": [("Ridge", 3, 300.0, 7.0), ("Plain", 1, 1200.0, 2.0)],
    "local_time_profile": [
        (1, 1, 1, 0.0, 12.0),
        (1, 3, 1, 300.0, 6.0),
        (1, 4, 1, None, 25.0),
        (1, 2, 1, 600.0, 3.0),
        (2, 5, 1, 1200.0, 2.0),
        (3, 5, 1, 100.0, 1.0),
        (3, 7, 1, 300.0, 3.0),
    ],
    "capacity_factors": [
        (1, 4, (1 + 1 / 9) / 4, 3, 0.3),
        (2, 1, 0.0, 1, 1.0),
        (3, 2, 0.0, 2, 0.2),
    ],
    "degree_days": [(1, 202403, 2, 6.0, 2.0), (2, 202406, 1, 0.0, 12.0)],
    "ramp_statistics": [
        (1, "wind", 2, 19.0, -6.0, 12.5),
        (1, "solar", 1, 300.0, 300.0, 300.0),
    ],
    "rolling_renewable_index": [
        (1, "2024-03-10T08:00", 1, 0.0, 12.0, 1200.0),
        (1, "2024-03-10T09:00", 2, 150.0, 9.0, 1050.0),
        (1, "2024-03-10T10:00", 2, 150.0, 9.0, 1050.0),
        (1, "2024-03-11T08:00", 2, 450.0, 4.5, 900.0),
        (2, "2024-06-01T00:00", 1, 1200.0, 2.0, 1400.0),
        (3, "2024-06-01T05:00", 1, 100.0, 1.0, 200.0),
        (3, "2024-06-01T07:00", 2, 200.0, 2.0, 400.0),
    ],
}
EXPECTED_ORDERED_RESULTS = {
    "longest_records": [("Ridge", 4), ("Bay", 2), ("Plain", 1), ("Bay", 0)],
    "profile_support": [
        ("Bay", 5, 1, 1),
        ("Bay", 7, 1, 1),
        ("Plain", 0, 1, 1),
        ("Ridge", 8, 2, 2),
        ("Ridge", 9, 1, 1),
        ("Ridge", 10, 0, 1),
    ],
}


def add_row_ids(readings):
    return [(id, *row) for id, row in enumerate(readings)]


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("worked"),
        locations=LOCATIONS,
        weather_hourly=add_row_ids(READINGS),
    )
    with started_ahead(
        request, lambda plan: collect_rows(PLANS[plan](spark, folder))
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("plan", EXPECTED_RESULTS)
def test_plan_returns_expected_rows(result_of, plan):
    assert_same_rows(result_of(plan=plan), EXPECTED_RESULTS[plan])


@pytest.mark.parametrize("plan", EXPECTED_ORDERED_RESULTS)
def test_plan_returns_rows_in_expected_order(result_of, plan):
    assert result_of(plan=plan) == EXPECTED_ORDERED_RESULTS[plan]


def test_backfill_skips_only_complete_days(spark, tmp_path):
    readings = add_row_ids((1, hour(h), None, None, None) for h in range(25, 72))
    folder = write_tables(tmp_path, locations=LOCATIONS[:2], weather_hourly=readings)
    requests_df = PLANS["backfill_requests"](spark, folder)
    expected = [
        (1, date(2024, 1, 1), date(2024, 1, 2), 25),
        (1, date(2024, 1, 4), date(2025, 1, 1), 364 * 24),
        (2, date(2024, 1, 1), date(2025, 1, 1), 8808),
    ]
    assert_same_rows(requests_df.drop("latitude", "longitude"), expected)
