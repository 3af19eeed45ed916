"""Document quality filtering using two fixed rules and outlier detection per language and source."""

import string
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions import alias_exprs
from heliovane.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from heliovane.llm.texts import cast_to_long, apply_text_udf, iter_windows
from heliovane.operators.keys import join_salted
from heliovane.session import spread, stage

REPEAT_WINDOW = 8
FAILS_BASE_RULES = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Counts computed directly from a text's bytes. In UTF-8, every code point has one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_IS_COUNTED = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _COUNTED_BYTES.values()
    ],
    np.int64,
)
COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_BYTES,
)

# Each feature's variance-stabilised expression and its resolution, below which differences are treated as noise.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.07),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.04),
    "punctuation": ("sqrt(n_punctuation / word_chars)", 0.04),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
    "variety": ("ln(n_distinct_words) / ln(n_words)", 0.03),
}

# Id of the corpus-wide cohort. All other cohort ids are hashes.
_CORPUS_COHORT = "0L"


def evaluate_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return each row's `doc_id`, `COUNT_COLUMNS`, `base_failed`, Mahalanobis `distance` and `kept` flag.

    A document fails the base rules if it has under 20 words, which includes null or empty text, or if over 30% of
    its words are in repeated 8-grams. The remaining documents are used to fit a minimum covariance determinant
    estimate of the `FEATURES` per `lang` and `source`. Null is treated as its own grouping value, and duplicate rows
    each count. The options are:

    - `support` (0.75): the fraction of a cohort assumed to be inliers.
    - `level` (0.999999): the chi-squared quantile of the squared distance above which a document is rejected.
    - `min_cohort` (50): the minimum cohort size. A source with fewer documents in a language falls back to the
      estimate for that language, and a language with fewer to the corpus-wide estimate. If the corpus itself has
      fewer, no estimate is fitted: every `distance` is null and only the base rules apply.
    """
    stats_df = stage(_compute_text_stats(docs))
    return (
        _QualityModel(stats_df, **options)
        .verdicts(stats_df)
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept")
    )


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all their columns.

    Statistics are recomputed after fitting to avoid shuffling the text in a join with the results.
    """
    model = _QualityModel(stage(_compute_text_stats(docs)), **options)
    return (
        model.verdicts(_compute_text_stats(docs, F.struct("*").alias("row")))
        .filter("kept")
        .select("row.*")
    )


def text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the `COUNT_COLUMNS` of a UTF-8 text. Words are split on ASCII whitespace; blank lines are ignored."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _IS_COUNTED @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(set(words)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        *class_counts.tolist(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by windows that occur more than once."""
    # Fast path: in most texts, no two windows share the same first, middle and last word, which is cheaper to check.
    if (
        len(set(zip(words, words[REPEAT_WINDOW // 2 :], words[REPEAT_WINDOW - 1 :])))
        > len(words) - REPEAT_WINDOW
    ):
        return 0
    window_counts = Counter(iter_windows(words, REPEAT_WINDOW))
    starts = np.flatnonzero(
        [window_counts[window] > 1 for window in iter_windows(words, REPEAT_WINDOW)]
    )
    return int(np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW).sum())


def _compute_text_stats(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Compute each row's `COUNT_COLUMNS` and `FEATURES`.

    Also adds hashes of its language (`pool`), its language and source (`origin`), and its id and text (`salt`).
    """
    counts = f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>"
    counts = apply_text_udf(
        lambda texts: list(map(text_counts, texts.to_pylist())), counts
    )
    hash_exprs = dict(
        pool="xxhash64(lang)",
        origin="xxhash64(lang IS NULL, lang, source IS NULL, source)",
    )
    texts_df = spread(
        docs.select(
            cast_to_long(),
            *alias_exprs(**hash_exprs, salt="hash(doc_id, text)"),
            *passthrough_cols,
            "text",
        )
    )
    # Wrapping the counts in a generator blocks predicate pushdown, which would evaluate the UDF again.
    counts_df = (
        texts_df.select("*", F.inline(F.array(counts)))
        .drop("text")
        .withColumn("base_failed", F.expr(FAILS_BASE_RULES))
    )
    feature_exprs = {
        name: f"IF(base_failed OR word_chars = 0, NULL, {expr})"
        for name, (expr, _) in FEATURES.items()
    }
    return counts_df.select("*", *alias_exprs(**feature_exprs))


class _QualityModel:
    """Robust covariance estimates for a corpus, keyed by `origin`."""

    def __init__(
        self,
        stats_df: DataFrame,
        support: float = 0.75,
        level: float = 0.999999,
        min_cohort: int = 50,
    ):
        self._estimator = RobustCovariance(
            FEATURES, [resolution for _, resolution in FEATURES.values()], support
        )
        self._limit = chi_squared_quantile(level, len(FEATURES))
        valid_df = stats_df.dropna(subset=list(FEATURES))
        cohorts_df = stage(_assign_cohorts(valid_df, min_cohort))
        # A document contributes to its source, language and corpus cohorts, but only cohorts in use are fitted.
        members_df = valid_df.selectExpr(
            "salt",
            f"explode(array(origin, pool, {_CORPUS_COHORT})) AS cohort",
            *FEATURES,
        )
        used_cohorts_df = stage(cohorts_df.select("cohort").distinct())
        points_df = stage(
            join_salted(members_df, used_cohorts_df, ["cohort"], "salt").select(
                "salt", "cohort", *FEATURES
            )
        )
        models_df = join_salted(
            cohorts_df, self._estimator.fit(points_df), ["cohort"], salt="origin"
        )
        self._models = stage(
            models_df.drop("cohort").withColumnRenamed("origin", "cohort")
        )

    def verdicts(self, stats_df: DataFrame) -> DataFrame:
        points_df = stats_df.withColumnRenamed("origin", "cohort")
        is_inlier = f"coalesce(squared_distance <= {self._limit}D, true)"
        result_cols = alias_exprs(
            distance="round(sqrt(squared_distance), 3)",
            kept=f"NOT base_failed AND {is_inlier}",
        )
        return self._estimator.with_distance(
            points_df, self._models, "left", salt="salt"
        ).select("*", *result_cols)


def _assign_cohorts(stats_df: DataFrame, min_cohort: int) -> DataFrame:
    """Map each `origin` to the first `cohort` with at least `min_cohort` rows: itself, its language or the corpus."""
    origin_counts_df = stage(
        stats_df.groupBy("origin", "pool").agg(*alias_exprs(in_origin="count(*)"))
    )
    lang_counts_df = origin_counts_df.groupBy("pool").agg(
        *alias_exprs(in_pool="sum(in_origin)")
    )
    corpus_count_df = origin_counts_df.agg(*alias_exprs(in_corpus="sum(in_origin)"))
    sizes_df = join_salted(
        origin_counts_df, lang_counts_df, ["pool"], salt="origin"
    ).crossJoin(F.broadcast(corpus_count_df))
    cohort_expr = f"IF(in_origin >= {min_cohort}, origin, IF(in_pool >= {min_cohort}, pool, {_CORPUS_COHORT}))"
    return sizes_df.filter(f"in_corpus >= {min_cohort}").select(
        "origin", *alias_exprs(cohort=cohort_expr)
    )
