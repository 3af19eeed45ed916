"""Test battery dispatch against a sequential hourly simulation, and check capacity plans for optimality."""

import random

import numpy as np
import pytest

from heliovane import schemas
from heliovane.analytics.dispatch import publish_dispatch
from heliovane.models.supply_mix import plan_supply_mix
from tests.support import (
    assert_same_rows,
    make_df,
    hour,
    read_with_plain_spark,
    make_readings_df,
)


def capacity_factor(measure, value):
    return min(
        max(
            (
                value / 1000
                if measure == "solar"
                else (value**3 - 27) / 1701 * (value < 25)
            ),
            0.0,
        ),
        1.0,
    )


def test_dispatch_matches_sequential_simulation(spark, tmp_path):
    rng = random.Random(1)
    readings = [(1, "junk", None, 12.0, 0.0), (1, hour(0.5), None, 12.0, 0.0)]
    expected = []
    for id, hours in {
        1: range(4000),
        2: sorted(rng.sample(range(-(10**6), 10**5), 300)),
        3: [5],
    }.items():
        charge = 0.0
        for h in hours:
            wind = rng.choice([None, -999.0, 25.0, 14.0, *[5 + 2 * np.sin(h / 99)] * 9])
            solar = rng.gauss(0, 300)
            readings.append((id, hour(h), None, wind, solar))
            if wind is not None:
                supply = capacity_factor("wind", wind) + capacity_factor("solar", solar)
                balance = charge + supply - 0.3
                charge = min(max(balance, 0.0), 4.0)
                expected.append(
                    (
                        id,
                        hour(h),
                        supply,
                        charge,
                        max(balance - 4, 0.0),
                        max(-balance, 0.0),
                    )
                )

    assert_same_rows(
        publish_dispatch(make_readings_df(spark, readings), tmp_path), expected
    )
    totals_df = (
        read_with_plain_spark(spark, tmp_path / "dispatch_totals")
        .groupBy()
        .sum("demand", "curtailed", "unserved")
    )
    expected_totals = [sum(row[column] for row in expected) for column in (4, 5)]
    assert min(expected_totals) > 0 and totals_df.first() == pytest.approx(
        (0.3 * len(expected), *expected_totals)
    )


@pytest.mark.parametrize("newcomers", [8, 1000])
def test_supply_mix_minimizes_squared_error_for_constant_demand(
    spark, tmp_path, newcomers
):
    rng = np.random.default_rng(2)
    values = {
        "wind": rng.uniform(0, 14, (12, 100)),
        "solar": rng.uniform(-500, 1100, (12, 100)),
    }
    values["wind"][1], values["wind"][2], values["solar"][3] = (
        values["wind"][0],
        2.0,
        values["solar"][4] / 2,
    )
    values["wind"][5, :10] = values["wind"][6, :11] = np.nan
    wind_speeds = np.where(np.isnan(values["wind"]), None, values["wind"])
    readings = [
        (id, hour(h), None, wind_speeds[id, h], values["solar"][id, h])
        for id in range(12)
        for h in range(100)
    ]
    readings += [
        (20, hour(0), None, 12.0, 0.0),
        (20, hour(1), None, 0.0, 500.0),
        (99, hour(0), None, 9.0, 9.0),
    ]
    locations = [(id, "Made up", 40.5, -0.5, "UTC") for id in range(12)] + [
        (20, "Made up", 95.0, 1.0, "UTC")
    ]
    tables = make_df(spark, locations, schemas.LOCATIONS), make_readings_df(
        spark, readings
    )
    plan = plan_supply_mix(*tables, tmp_path, newcomers)
    assert_same_rows(
        plan.where("cell_lat > 40"),
        [(20, "wind", 95, 1, 2, 1.0, 0.0), (20, "solar", 95, 1, 2, 2.0, 0.0)],
    )

    plan = plan.where("cell_lat = 40 AND cell_lon = -1 AND n_hours = 100").toPandas()
    sources = list(zip(plan.location_id, plan.measure))
    assert set(sources) == {(id, measure) for id in range(12) for measure in values} - {
        (2, "wind"),
        (6, "wind"),
    }
    outputs = np.array(
        [
            [capacity_factor(measure, value) for value in values[measure][id]]
            for id, measure in sources
        ]
    )
    means = np.nanmean(outputs, axis=1, keepdims=True)
    outputs = np.where(np.isnan(outputs), means, outputs)
    residuals = 1 - plan.capacity.to_numpy() @ outputs
    assert plan.capacity.min() >= 0 and np.allclose(
        plan.mismatch, np.mean(residuals**2)
    )

    reference_capacities = np.zeros(len(outputs))
    for i in list(range(len(outputs))) * 500:
        step = (
            outputs[i]
            @ (1 - reference_capacities @ outputs)
            / (outputs[i] @ outputs[i])
        )
        reference_capacities[i] = max(reference_capacities[i] + step, 0)
    assert np.mean(residuals**2) <= 1.001 * np.mean(
        (1 - reference_capacities @ outputs) ** 2
    )
