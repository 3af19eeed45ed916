import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliovane.llm import queries
from heliovane.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    text_counts,
)
from heliovane.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    DOCUMENTS,
    make_documents_df,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, sample_folder

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["a b c d ", "a a a ", "é#", "\n", "\r", " ", "\x1c", " ", "🌞|"]
        )
    ).map("".join)
)
def test_text_counts_match_reference(text):
    counts = dict(zip(COUNT_COLUMNS, text_counts(text.encode())))
    assert tuple(counts[name] for name in BASE_COUNTS) == reference_counts(text)


def test_chi_squared_quantiles_match_tabulated_values():
    assert [round(chi_squared_quantile(0.975, dof), 3) for dof in (1, 2, 7)] == [
        5.024,
        7.378,
        16.013,
    ]


def test_cohort_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4000)
    outliers = rng.normal([1.6, -1.6], 0.1, (1000, 2))
    points = np.concatenate([inliers, outliers])
    # The outliers are within the typical range on each axis and bias the non-robust estimate enough to go undetected.
    offsets = outliers - points.mean(axis=0)
    assert (
        np.einsum("ni,ij,nj->n", offsets, np.linalg.inv(np.cov(points.T)), offsets)
        < 7.4
    ).all()

    x, y = np.concatenate([points, 3 * points + 50]).T
    table = pa.table(
        dict(
            cohort=np.repeat([1, 2], 5000),
            is_odd=np.tile(np.arange(5000) >= 4000, 2),
            x=x,
            y=y,
        )
    )
    estimator = RobustCovariance(["x", "y"], [1e-3, 1e-3])
    points_df = spark.createDataFrame(table)
    models = estimator.fit(points_df)
    for model, centre, scale in zip(models.sort("cohort").collect(), [0, 50], [1, 3]):
        xx, xy, yy = model.precision
        assert np.allclose(model.centre, centre, atol=0.1 * scale)
        assert np.allclose(
            np.linalg.inv([[xx, xy / 2], [xy / 2, yy]]), covariance * scale**2, rtol=0.2
        )
    scored_df = estimator.with_distance(points_df, models)
    assert scored_df.filter("is_odd != (squared_distance > 25)").count() == 0


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["awkward", "empty"])
def test_falls_back_to_base_rules_with_too_few_documents(spark, tmp_path, rows):
    def expected_row(id, text):
        counts = reference_counts(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        return id, *counts, failed, not failed, None

    assert_same_rows(
        queries.quality_verdicts(spark, write_corpus(tmp_path, rows)),
        itertools.starmap(expected_row, rows),
    )


def test_outliers_are_detected_per_language_and_source(spark):
    def make_pipe_delimited_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    inliers = [(id, generate_text(id, 100), None, None) for id in range(60)] + [
        (None, generate_text(1, 200_000), None, None)
    ]
    inliers += [(100, make_pipe_delimited_text(1), None, "tables")] * 60
    inliers += [
        (id, generate_text(id, 100), "de", f"small {id}") for id in range(200, 260)
    ]
    outliers = [
        (1, make_pipe_delimited_text(2), None, None),
        (301, generate_text(3, 100), None, "tables"),
        (302, make_pipe_delimited_text(4), "de", "small 0"),
    ]
    filtered_df = drop_low_quality(
        make_documents_df(spark, inliers + outliers + [(303, None, "de", None)])
    )
    assert filtered_df.columns == DOCUMENTS.names
    assert_same_rows(filtered_df, make_documents_df(spark, inliers))


def test_rare_sources_fall_back_to_language_and_rare_languages_to_corpus(spark):
    # The synthetic low-quality text is pipe-delimited prose, which is typical of only one language.
    def make_pipe_delimited_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    large_cohort_rows = [
        (id, generate_text(id, 100), "en", "large") for id in range(1000, 1500)
    ]
    large_cohort_rows += [
        (id, make_pipe_delimited_text(id), "barred", "large") for id in range(300, 350)
    ]
    inliers = [
        (400, generate_text(400, 100), "en", "rare"),
        (401, make_pipe_delimited_text(401), "barred", "rare"),
    ]
    inliers += [
        (402, generate_text(402, 100), "fr", "large"),
        (403, generate_text(403, 100), None, None),
    ]
    outliers = [
        (500, generate_text(500, 100), "barred", "rare"),
        (501, make_pipe_delimited_text(501), "fr", "large"),
    ]
    outliers += [(502, make_pipe_delimited_text(502), None, None)]
    # If pooled, these sources would be large enough to form a cohort in which their low-quality text looks typical.
    outliers += [
        (id, make_pipe_delimited_text(id), "en", f"junk {id % 2}")
        for id in range(600, 650)
    ]

    results = evaluate_quality(
        make_documents_df(spark, large_cohort_rows + inliers + outliers)
    ).collect()
    assert len(results) == len(large_cohort_rows + inliers + outliers) and all(
        row.distance is not None for row in results
    )
    assert {row.doc_id for row in results if not row.kept} == {
        row[0] for row in outliers
    }


def test_quality_verdicts_match_held_out_labels(spark):
    sf_dir = sample_folder("sf0.01")
    labelled_df = queries.quality_verdicts(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    verdicts_by_label = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg({"kept": "collect_list"})
        .collect()
    )
    retention_rates = {
        quality: np.mean(verdicts) for quality, verdicts in verdicts_by_label
    }
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
