"""Tests that compare the generic operators with plain Python on data with skewed keys and values."""

import random
from itertools import accumulate, groupby

import pytest

from heliovane.operators.keys import deduplicate_by_key
from heliovane.operators.ordering import (
    top_per_group,
    with_ids,
    with_rank,
    with_running,
)
from heliovane.operators.series import find_runs
from heliovane.schemas import build_schema
from tests.support import assert_same_rows, make_df

SCORES = build_schema(id="long", team="long", score="double")


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(3)
    samplers = (
        lambda: 500 + rng.uniform(-1e-8, 1e-8),
        lambda: rng.choice([0.0, -0.0]),
        lambda: rng.gauss(0, 1e3),
    )
    return [
        (row_id, rng.choice([0, 0, 0, 1]), rng.choice(samplers)())
        for row_id in range(2000)
    ]


def test_rank_is_equal_for_ties_and_leaves_gaps(spark, scores):
    rounded = [(team, round(score, 6)) for _, team, score in scores]
    expected = [
        (1 + sum(t == team and s > score for t, s in rounded), n)
        for n, (team, score) in enumerate(rounded)
    ]
    assert_same_rows(
        with_rank(make_df(spark, scores, SCORES), "score", by=["team"]).select(
            "rank", "id"
        ),
        expected,
    )


def test_ids_preserve_order_of_integers_beyond_double_precision(spark):
    sort_keys = [-(2**63), -5, 0, *range(2**62, 2**62 + 300), 2**63 - 1]
    numbered = with_ids(
        make_df(spark, zip(reversed(sort_keys)), build_schema(seq="long")),
        "seq",
        after=2**40,
    )
    assert_same_rows(numbered, enumerate(sort_keys, start=2**40 + 1))


def test_running_maximum_spans_range_partitions(spark, scores):
    running = with_running(make_df(spark, scores, SCORES), "max", "score", order="id")
    *preceding_maxima, global_max = [None, *accumulate((row[2] for row in scores), max)]
    assert_same_rows(
        running.select("id", "earlier", "overall"),
        [(*row, global_max) for row in enumerate(preceding_maxima)],
    )


@pytest.mark.parametrize("k", [3, 1100])
def test_top_per_group(spark, scores, k):
    groups = groupby(
        sorted(scores, key=lambda row: (row[1], -row[2], row[0])),
        key=lambda row: row[1],
    )
    expected = [
        (row[0], rank)
        for _, rows in groups
        for rank, row in enumerate(rows, start=1)
        if rank <= k
    ]
    top_k = top_per_group(make_df(spark, scores, SCORES), ["team"], "score DESC, id", k)
    assert_same_rows(top_k.select("id", "position"), expected)


@pytest.mark.parametrize("order", [["id"], ["id", "score"]])
def test_deduplication_keeps_entire_first_row_including_nulls(spark, order):
    df = make_df(
        spark,
        [(2, 1, 5.0), (1, 1, None), (1, 1, None), (3, 2, 7.0), (4, 2, None)],
        SCORES,
    )
    assert_same_rows(
        deduplicate_by_key(df, ["team"], order), [(1, 1, None), (2, 3, 7.0)]
    )


@pytest.mark.parametrize("reach", [1, 3, 12])
def test_runs_are_merged_across_block_boundaries(spark, reach):
    times = sorted(
        {*random.Random(reach).sample(range(-300, 300), 150), *range(40, 95)}
    )
    starts = [0] + [i for i in range(1, len(times)) if times[i] - times[i - 1] > reach]
    expected = [
        (1, times[a], times[b - 1], b - a)
        for a, b in zip(starts, [*starts[1:], len(times)])
    ]
    points = make_df(
        spark,
        [(1, time, 1) for time in times],
        build_schema(location_id="long", time="long", n="long"),
    )
    assert_same_rows(find_runs(points, "time", reach, {"n": "sum"}, block=10), expected)
