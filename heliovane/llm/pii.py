"""PII detection and masking using regex patterns and a skip-chain conditional random field (CRF).

The model is trained on a bounded sample and then applied to each full text without a shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.pii_examples import generate_synthetic_examples
from heliovane.llm.pii_patterns import Span, find_pattern_spans
from heliovane.llm.pii_tagger import Tagger
from heliovane.llm.texts import (
    bounded_sample,
    decode_texts,
    cast_to_long,
    apply_text_udf,
    to_utf8,
)
from heliovane.session import spread

# Maximum number of training texts, and maximum characters per text.
TRAINING_TEXTS, TRAINING_TEXT_CHARS = 400, 100_000
_PASSAGE_CHARS = 1000

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


def train_tagger(
    docs: DataFrame,
    max_texts: int = TRAINING_TEXTS,
    max_chars: int = TRAINING_TEXT_CHARS,
) -> Tagger:
    """Train a tagger on an unlabelled corpus by injecting synthetic PII into sampled passages."""
    sample_df = bounded_sample(docs.select("text"), max_texts).filter(
        F.length("text") <= max_chars
    )
    texts = decode_texts(sample_df.select(to_utf8("text")).toArrow().column(0))
    passages = [
        text[start : start + _PASSAGE_CHARS]
        for text in texts
        for start in range(0, len(text), _PASSAGE_CHARS)
    ]
    return Tagger(
        *generate_synthetic_examples(
            passages[:: len(passages) // max_texts + 1], max_texts
        )
    )


def train_on_labels(
    labelled_df: DataFrame, max_texts: int = 2000, max_chars: int = 10_000
) -> Tagger:
    """Train a tagger on up to `max_texts` rows of `text` (at most `max_chars` long) and `spans` (kind, start, end)."""
    valid_df = (
        labelled_df.select("text", "spans")
        .dropna()
        .filter(F.length("text") <= max_chars)
    )
    sample = bounded_sample(valid_df, max_texts).collect()
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans] for row in sample
    ]
    return Tagger([row.text for row in sample], spans)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return the `doc_id` and PII `spans` of every row, including duplicates and rows with a null id.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `by_pattern` flag. All pattern
    matches are included, along with any tagger spans that do not overlap them. Spans are sorted by start and then
    in `PATTERN_KINDS` order. Null or empty text has no spans.
    """
    spans = apply_text_udf(
        lambda texts: detect_spans(decode_texts(texts), tagger), _SPANS_TYPE
    )
    return spread(docs.select(cast_to_long(), "text")).select(
        "doc_id", spans.alias("spans")
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL], preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text and text without PII are unchanged.
    """

    def mask_batch(encoded: pa.Array) -> list[str | None]:
        texts = decode_texts(encoded)
        return [
            _mask_spans(text, spans) if spans else None
            for text, spans in zip(texts, detect_spans(texts, tagger))
        ]

    return spread(docs).withColumn(
        "text", F.coalesce(apply_text_udf(mask_batch, "string"), "text")
    )


def detect_spans(texts: Sequence[str], tagger: Tagger) -> list[list[Span]]:
    spans_per_text = []
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        pattern_spans, is_matched = find_pattern_spans(text), bytearray(len(text))
        for span in pattern_spans:
            is_matched[span.start : span.end] = b"\1" * (span.end - span.start)
        extra_spans = [
            span for span in tagger_spans if not any(is_matched[span.start : span.end])
        ]
        spans_per_text.append(
            sorted(pattern_spans + extra_spans, key=lambda span: span.start)
        )
    return spans_per_text


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
