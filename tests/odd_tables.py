"""Small input tables covering edge cases. All names, responses and values are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

LARGE_ID = 2**53
NAN = math.nan
# The time series cross a daylight saving transition on 10 March and a time block boundary on the 15th.
START = datetime(2024, 3, 9)
BLOCK_EDGE = 152
HOURS = 216

MALFORMED_TIMES = [
    "",
    "junk",
    "2024-03-09",
    "2024-02-30T01:00",
    "2024-03-09T24:00",
    "2024-03-09T7:00",
    "2024-03-09T-5:00",
    "2024-03-09T 5:00",
    "2024-03-09t05:00",
    "2024-03-09 05:00",
    " 2024-03-09T05:00",
    "2024-03-09T05:00\n",
    "2024-03-09T05:00Z",
    "2024-03-09T05:00:00",
    "２０２４-０３-０９T０５:００",
]

LOCATIONS = [
    (-4, "Twin", 40.0, -105.0, "America/Denver"),
    (1, "Twin", 40.0, -105.0, "UTC"),
    (2, "twin ", 40.0005, -105.0, "utc"),
    (3, "Chain, 'linked'\n", 40.0012, -105.0, "EST"),
    (5, "", 40.15, -105.0, "PST"),
    (6, "～", -0.5, 179.9999, "Asia/Kathmandu"),
    (7, "\U0001f31e", -0.5, -179.9999, "+01:00"),
    (8, "Pole", 90.0, 10.0, ""),
    (9, "Pole", 89.9999, -170.0, "Australia/Lord_Howe"),
    (10, "Off the globe", 95.0, 10.0, "GMT"),
    (11, "Off the globe", 95.0, 10.0, " UTC"),
    (12, "Becalmed", 40.3, -105.0, "UTC"),
    (13, "No readings", 40.1, -105.0, "UTC"),
    (LARGE_ID + 1, "No wind", -0.0, 0.0, "Europe/London"),
]
ORPHAN_ID = LARGE_ID + 7


def _format_hour(offset: float) -> str:
    return (START + timedelta(hours=offset)).isoformat(timespec="minutes")


def _values(rng: random.Random, location_id: int, offset: float) -> tuple:
    def choose_or_null(*values: float) -> float | None:
        return None if rng.random() < 0.1 else rng.choice(values)

    if location_id == 12:
        return 18.0, 2.0, 0.0
    if location_id == 3 and abs(offset - BLOCK_EDGE) <= 3:
        return 1.0, 7.5, 10.0
    wind = (
        None
        if location_id == LARGE_ID + 1
        else choose_or_null(
            -1.0, 0.0, 2.5, 3.0, 7.25, 12.0, 15.0, 24.5, 25.0, 75.0, 80.0
        )
    )
    return (
        choose_or_null(-999.0, -5.5, 17.0, 31.25, 60.0),
        wind,
        choose_or_null(-4.0, 0.0, 99.0, 512.5, 1000.0, 1600.0),
    )


def _readings(rng: random.Random) -> list[tuple]:
    rows = []
    for location_id in [row[0] for row in LOCATIONS if row[0] != 13] + [ORPHAN_ID]:
        gaps = {
            1: range(BLOCK_EDGE - 3, BLOCK_EDGE + 3),
            2: range(BLOCK_EDGE - 7, BLOCK_EDGE),
            5: range(20, 80),
        }
        offsets = [n for n in range(HOURS) if n not in gaps.get(location_id, ())]
        if location_id > 5 and location_id != 12:
            offsets = [n for n in offsets if rng.random() < 0.9]
        rows += [
            (location_id, _format_hour(n), *_values(rng, location_id, n))
            for n in [*offsets, 0.5, -2000, 7200]
        ]
        rows += [
            (location_id, timestamp, *_values(rng, location_id, 0))
            for timestamp in rng.sample(MALFORMED_TIMES, 5)
        ]
    rng.shuffle(rows)
    return [(LARGE_ID + 3 * index, *row) for index, row in enumerate(rows)]


def _generate_offers(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in [*range(-70, 500), *range(LARGE_ID, LARGE_ID + 400)]:
        location_id = rng.choice([1, 1, 1, 5, 6, 7, 13, 99, None])
        offset = rng.choice(
            [*range(BLOCK_EDGE - 12, BLOCK_EDGE + 12), 26, 26.5, 600, 603, 606.25]
        )
        timestamp = (
            rng.choice([*MALFORMED_TIMES, None])
            if rng.random() < 0.1
            else _format_hour(offset)
        )
        received_at = START + timedelta(
            hours=offset + rng.choice([-2, 1, 168]), microseconds=rng.choice([0, 1])
        )
        values = [
            NAN if rng.random() < 0.1 else value for value in _values(rng, 1, offset)
        ]
        rows += [
            (seq, seq % 7, received_at, location_id, timestamp, *values)
        ] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _sites() -> list[tuple]:
    sites = [(name, lat, lon) for _, name, lat, lon, _ in LOCATIONS[::2]]
    sites += [
        ("New", 40.00001, -105.0),
        ("Far", -60.0, 30.0),
        ("New", 40.00001, -105.0),
        ("No wind", 0.0, 0.0),
    ]
    sites += [
        (None, 1.0, 1.0),
        ("No place", NAN, 1.0),
        ("No place", 1.0, None),
        ("Edge", -90.0, 180.0),
    ]
    return [(LARGE_ID - 2 * index, *site) for index, site in enumerate(sites)] + [
        (3, "Never asked for", 1.0, 1.0)
    ]


def _generate_response_body(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        malformed = [
            '{"hourly": []}',
            '{"hourly": {"wind_speed_10m": ["2.5"]}}',
            '{"hourly": {"time": 3}}',
            '{"hour',
        ]
        non_objects = [None, "", "[]", "null", "{} trailing", "<html>Closed</html>"]
        return rng.choice(["{}", '{"hourly": null}', *malformed, *non_objects])
    offsets = [
        rng.choice([*range(HOURS - 6, HOURS + 6), 700, 1500])
        for _ in range(rng.randrange(12))
    ]
    hourly = {
        "time": [
            (
                rng.choice([*MALFORMED_TIMES, None])
                if rng.random() < 0.1
                else _format_hour(n)
            )
            for n in offsets
        ]
    }
    for variable in ("temperature_2m", "wind_speed_10m", "shortwave_radiation"):
        length = len(offsets) + rng.choice([-1, 0, 0, 0, 2])
        hourly[variable] = [
            rng.choice([None, NAN, 0, 3, 4.5, 250.25]) for _ in range(length)
        ]
    tz_field = rng.choice(
        [
            {},
            {"timezone": None},
            {"timezone": "GMT"},
            {"timezone": 'NaN, "NaN"'},
            {"Timezone": "GMT"},
        ]
    )
    return json.dumps(
        {"latitude": 1, **tz_field, "hourly": hourly}, indent=rng.choice([None, 1])
    )


def _generate_responses(rng: random.Random, sites: list[tuple]) -> list[tuple]:
    rows = []
    for index in range(150):
        site_seq = rng.choice([site[0] for site in sites[:-1]] + [77])
        start_date = date(2024, 3, rng.randrange(1, 4))
        fetched_at = START + timedelta(hours=rng.randrange(72))
        status = rng.choice([200, 200, 200, 200, 304, 400, 429, 503, None])
        rows.append(
            (
                LARGE_ID + index,
                site_seq,
                start_date,
                date(2024, 3, 20),
                fetched_at,
                status,
                _generate_response_body(rng),
                None,
            )
        )
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng, sites = random.Random(seed), _sites()
    return write_tables(
        folder,
        sites=sites,
        archive_responses=_generate_responses(rng, sites),
        raw_readings=_generate_offers(rng),
        locations=LOCATIONS,
        weather_hourly=_readings(rng),
    )
