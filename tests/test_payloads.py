"""Tests for decoding response payloads. All bodies, including the malformed ones, are synthetic."""

from datetime import date, datetime

from heliovane import schemas
from heliovane.loading.payloads import decode, flatten, inspect_responses
from tests.support import assert_same_rows, make_df, read_with_plain_spark, collect_rows

VALID_PAYLOADS = [
    "{}",
    ' {"hourly": null}\n',
    '{"hourly": {"time": null, "other": 3}}',
    '{"Hourly": 3}',
    '{"elevation": NaN}',
]
INVALID_NUMBERS = ['"2.5"', '"NaN"', '""', "true", "[1]", "Infinity"]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "3",
    "[]",
    "[{}]",
    "{},{}",
    "{}]",
    "{} trailing",
    '{}],"x":[1',
    '{}],"closed":true} junk',
    "{},{}]} junk",
    "{'timezone': 'UTC'}",
    '{"hourly": {"time": ["2024-01-01T00:00"',
    '{"hourly": []}',
    '{"hourly": ""}',
    '{"hourly": {"time": "2024-01-01T00:00"}}',
    *(
        f'{{"hourly": {{"wind_speed_10m": [1, {element}]}}}}'
        for element in INVALID_NUMBERS
    ),
]


def responses(spark, bodies):
    day = date(2024, 1, 1)
    rows = [
        (response_id, 1, day, day, datetime(2024, 1, 2), 200, body, None)
        for response_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, schemas.RESPONSES)


def test_invalid_bodies_are_detected_and_quarantined_unchanged(spark, tmp_path):
    statuses = inspect_responses(
        responses(spark, VALID_PAYLOADS + INVALID_PAYLOADS), tmp_path / "bad"
    ).select("response_id", "status")
    assert_same_rows(
        statuses,
        enumerate(["ok"] * len(VALID_PAYLOADS) + ["bad_body"] * len(INVALID_PAYLOADS)),
    )
    assert_same_rows(
        read_with_plain_spark(spark, tmp_path / "bad").select("body"),
        zip(INVALID_PAYLOADS),
    )


def test_nan_becomes_null_without_shifting_values_or_altering_strings(spark):
    body = r"""{"timezone": "a \" NaN", "hourly": {"time": ["NaN", null, "c", "d"], "temperature_2m": [NaN, 1, 2],
               "wind_speed_10m": [3, NaN, 4.5, 5], "shortwave_radiation": [null, NaN, NaN]}}"""
    readings = flatten(decode(responses(spark, [body])), "timezone").drop("response_id")
    assert readings.first().timezone == 'a " NaN'
    expected = [
        (0, "NaN", None, 3, None),
        (1, None, 1, None, None),
        (2, "c", 2, 4.5, None),
    ]
    assert collect_rows(readings.drop("timezone")) == expected


def test_large_body_is_decoded_without_truncation(spark):
    n = 100_000
    numbers = "[" + "1.5," * (n - 1) + "NaN]"
    arrays = ", ".join(
        f'"{name}": {numbers}'
        for name in ("temperature_2m", "wind_speed_10m", "shortwave_radiation")
    )
    body = (
        '{"hourly": {"time": ['
        + ",".join(['"2024-01-01T00:00"'] * n)
        + "], "
        + arrays
        + "}}"
    )
    readings = flatten(decode(responses(spark, [body])))
    assert readings.selectExpr("count(*)", "count(wind_speed_ms)").first() == (n, n - 1)


def test_double_overflow_becomes_null(spark):
    arrays = '"time": ["a"], "temperature_2m": [-1e999], "wind_speed_10m": [1e999], "shortwave_radiation": [1e308]'
    assert flatten(decode(responses(spark, ['{"hourly": {' + arrays + "}}"]))).first()[
        -3:
    ] == (None, None, 1e308)
