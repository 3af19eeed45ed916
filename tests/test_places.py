"""Test spatial jobs against brute-force references, on data with dense clusters, duplicates and very long chains."""

import random

import numpy as np
import pytest

from heliovane.operators import components, keys, proximity, spacing
from heliovane.plans import places
from heliovane.plans.catalog import PLANS
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    hour,
    query,
    collect_rows,
    sample_folder,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    rng = random.Random(5)

    def make_cluster(lat, lon, spread, n):
        return [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(n)
        ]

    points = (
        [(40.0, -105.0)] * 150
        + make_cluster(40, -105, 0.0002, 200)
        + make_cluster(40.0013, -105, 0.0002, 100)
    )
    points += (
        make_cluster(40.225, -105, 0.001, 100)
        + make_cluster(40.45, -105, 0.002, 100)
        + make_cluster(-20, 30, 0.5, 400)
    )
    points += [(89.9 + rng.random() / 10, rng.uniform(-180, 180)) for _ in range(60)]
    chain = [(5.0, (150 + 0.2 * step + 180) % 360 - 180) for step in range(500)]
    solar_values = [
        rng.choice([550.0, 700.0, rng.uniform(500, 900)]) for _ in points
    ] + [1200.0 - n for n in range(500)]
    points += chain

    ids = rng.sample(range(10**12), len(points))
    readings = [
        (id, hour(h), None, rng.choice([0.0, 0.001]) * (len(points) - i > 500), solar)
        for i, (id, solar) in enumerate(zip(ids, solar_values))
        for h in range(rng.randrange(24, 30))
    ]
    sites = (
        rng.sample(points, 300)
        + make_cluster(40.01, -105, 0.001, 60)
        + make_cluster(-20, 30, 1, 100)
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        locations=[(id, "Unnamed", *point, "UTC") for id, point in zip(ids, points)],
        weather_hourly=[(row_id, *row) for row_id, row in enumerate(readings)],
        sites=[(site_id, None, *point) for site_id, point in enumerate(sites)],
    )


@pytest.mark.parametrize(
    "plan",
    [
        "nearest_locations",
        "candidate_site_estimate",
        "merge_duplicate_locations",
        "long_term_wind_estimate",
    ],
)
def test_dense_clusters_match_reference_sql(spark, crowded_folder, plan):
    assert_matches_reference_sql(
        PLANS[plan](spark, crowded_folder), plan, crowded_folder
    )


@pytest.mark.parametrize(
    "plan", ["candidate_site_estimate", "neighbour_wind_correlation"]
)
def test_splitting_cells_into_blocks_does_not_drop_or_duplicate_pairs(
    spark, crowded_folder, monkeypatch, plan
):
    monkeypatch.setattr(keys, "BLOCK_SIDE", 40)
    assert_matches_reference_sql(
        PLANS[plan](spark, crowded_folder), plan, crowded_folder
    )


def test_multilevel_nearest_neighbour_search_is_exact(
    spark, crowded_folder, monkeypatch
):
    monkeypatch.setattr(proximity, "CROWD", 4)
    assert_matches_reference_sql(
        places.nearest_locations(spark, crowded_folder),
        "nearest_locations",
        crowded_folder,
    )


def test_resource_zones_stay_connected_across_tiles_and_tasks(
    spark, crowded_folder, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 1)
    assert_matches_reference_sql(
        places.resource_zones(spark, crowded_folder), "resource_zones", crowded_folder
    )


def reference_greedy_selection(folder):
    """Yield (location_id, selected, blocked_by), where blocked_by is the first prior selection within 25 km, or None."""
    ranking_sql = """SELECT l.id, latitude, longitude FROM locations l JOIN weather_hourly ON l.id = location_id
               WHERE solar_rad_wm2 + wind_speed_ms IS NOT NULL GROUP BY 1, 2, 3
               ORDER BY round(avg(solar_rad_wm2) + 100 * avg(wind_speed_ms), 6) DESC, l.id"""
    selected_ids = []
    selected_coords = np.empty((0, 2))
    for id, *coords in collect_rows(query(ranking_sql, folder)):
        (lat, lon), (lats, lons) = np.radians(coords), selected_coords.T
        haversine = (
            np.sin((lats - lat) / 2) ** 2
            + np.cos(lats) * np.cos(lat) * np.sin((lons - lon) / 2) ** 2
        )
        nearby_indices = np.flatnonzero(
            np.round(2 * 6_371_000 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1))))
            <= 25_000
        )
        has_valid_coords = abs(coords[0]) <= 90 and abs(coords[1]) <= 180
        blocked_by = (
            selected_ids[nearby_indices[0]]
            if has_valid_coords and len(nearby_indices)
            else None
        )
        yield id, blocked_by is None, blocked_by
        if has_valid_coords and blocked_by is None:
            selected_ids.append(id)
            selected_coords = np.vstack([selected_coords, [lat, lon]])


@pytest.mark.parametrize("tables", ["sample", "odd_folder", "crowded_folder"])
def test_spaced_selection_matches_sequential_greedy_reference(
    request, spark, monkeypatch, tables
):
    monkeypatch.setattr(spacing, "TURNS_PER_TILE", 350)
    folder = (
        sample_folder("sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    selection_df = places.spaced_site_selection(spark, folder).select(
        "location_id", "selected", "blocked_by"
    )
    assert_same_rows(selection_df, reference_greedy_selection(folder))
