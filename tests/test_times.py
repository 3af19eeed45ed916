import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from heliovane.functions import times
from heliovane.schemas import build_schema
from tests.odd_tables import MALFORMED_TIMES
from tests.support import make_df, collect_rows

TEXTS = build_schema(timestamp_utc="string")
EPOCH = datetime(1970, 1, 1)


def parse_timestamp(text):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"(?a)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d", text)
            else None
        )
    except ValueError:
        return None


def generate_mutated_timestamps():
    """Yield mutations of valid timestamps: one character replaced, or one deleted and another inserted anywhere."""
    chars = "0369-:T t+Z.\t\n\x7f５"
    for text in ("2024-02-29T23:00", "2023-01-09T05:07"):
        for deleted_index in range(len(text)):
            remaining = text[:deleted_index] + text[deleted_index + 1 :]
            yield from (
                remaining[:i] + char + remaining[i:]
                for i in range(len(text))
                for char in chars
            )


def test_strict_parsing_accepts_only_valid_timestamps(spark):
    texts = sorted({*generate_mutated_timestamps(), *MALFORMED_TIMES})
    exprs = times.IS_VALID_TIMESTAMP, times.IS_WHOLE_HOUR, times.PARSED_TIMESTAMP
    for text, is_valid, is_whole_hour, parsed in collect_rows(
        make_df(spark, zip(texts), TEXTS).selectExpr("*", *exprs)
    ):
        expected = parse_timestamp(text)
        assert (is_valid, is_whole_hour, parsed) == (
            expected is not None,
            expected is not None and not expected.minute,
            expected,
        ), repr(text)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=30))
def test_epoch_and_string_conversions_round_trip(spark, timestamps):
    timestamps = [
        ts.replace(second=0, microsecond=0)
        for ts in [*timestamps, datetime(2024, 3, 10, 2, 30)]
    ]
    texts = [ts.isoformat(timespec="minutes") for ts in timestamps]
    converted_df = make_df(spark, zip(texts), TEXTS).selectExpr(
        times.EPOCH_MINUTE,
        times.format_epoch_minute(times.EPOCH_MINUTE),
        times.format_epoch_hour(times.EPOCH_HOUR),
    )
    epoch_minutes = [(ts - EPOCH) // timedelta(minutes=1) for ts in timestamps]
    assert collect_rows(converted_df) == [
        (minute, text, text[:-2] + "00") for minute, text in zip(epoch_minutes, texts)
    ]


def test_lenient_hour_parses_leading_integer(spark):
    expected_hours = {
        "07": 7,
        "7:": 7,
        " 5": 5,
        "-5": -5,
        "+5": 5,
        "24": 24,
        "x5": 0,
        ".5": 0,
        "5.": 5,
        "- ": 0,
        "０５": 0,
        "": 0,
    }
    df = make_df(spark, [(f"2024-01-01T{text}",) for text in expected_hours], TEXTS)
    assert collect_rows(df.selectExpr(times.LENIENT_HOUR)) == list(
        zip(expected_hours.values())
    )
