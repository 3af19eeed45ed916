"""Tests that synthetic series recorded in local time or in km/h are flagged among normal neighbouring locations."""

import math

import pytest

from heliovane import schemas
from heliovane.analytics.conventions import check_solar_noon_offset, check_wind_units
from tests.support import assert_same_rows, make_df, hour, make_readings_df

IN_LOCAL_TIME, IN_KMH, IN_POLAR_NIGHT = 1, 2, 3


@pytest.fixture(scope="module")
def tables(spark):
    def make_reading(location_id, offset):
        noon = 12 if location_id == IN_LOCAL_TIME else 19
        solar = (
            0.0
            if location_id == IN_POLAR_NIGHT
            else max(800 * math.cos((offset - noon) * math.pi / 12), 0.0)
        )
        return (
            location_id,
            hour(offset),
            None,
            (3.6 if location_id == IN_KMH else 1.0) * (2 + offset % 7),
            solar,
        )

    locations = make_df(
        spark,
        [(id, "Made up", 41.0, -105.0, "UTC") for id in range(5)],
        schemas.LOCATIONS,
    )
    return locations, make_readings_df(
        spark, [make_reading(id, offset) for id in range(5) for offset in range(72)]
    )


def test_solar_noon_check_detects_local_time_offset(tables):
    expected = [
        (0, 0.0, False),
        (IN_LOCAL_TIME, -7.0, True),
        (IN_KMH, 0.0, False),
        (4, 0.0, False),
    ]
    assert_same_rows(check_solar_noon_offset(*tables), expected)


def test_wind_unit_check_detects_kmh_factor(tables):
    assert_same_rows(
        check_wind_units(*tables).filter("is_suspect"), [(IN_KMH, 3, 3.6, True)]
    )


@pytest.mark.parametrize("spike", [999.0, 270.0])
def test_single_outlier_does_not_flag_any_location(spark, tables, spike):
    wind_speeds = {(id, offset): 1.0 for id in range(3) for offset in range(72)} | {
        (0, 30): spike
    }
    readings = make_readings_df(
        spark,
        [
            (id, hour(offset), None, wind, None)
            for (id, offset), wind in wind_speeds.items()
        ],
    )
    assert_same_rows(
        check_wind_units(tables[0], readings), [(id, 3, 1.0, False) for id in range(3)]
    )
