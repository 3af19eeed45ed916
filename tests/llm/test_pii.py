"""Tests for PII detection and masking. All names, addresses, numbers and passwords are synthetic."""

import copy
import hashlib
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliovane.llm import queries
from heliovane.llm.crf import Graph, RandomField
from heliovane.llm.pii import mask_pii, train_on_labels
from heliovane.llm.pii_examples import generate_synthetic_examples
from heliovane.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from heliovane.llm.pii_tagger import Tagger
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    DOCUMENTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, sample_folder

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@._+- (10٣",
    "a@b.c",
    "255.",
    "256.",
    "1.2.3",
    "4111 1111 ",
    "11111111",
]
NER_SAMPLE_TEXT = "We met Dr. Ingrid Vance in Boston. The talk was long.\nMuch later Vance said that Boston was cold."


def reference_spans(text):
    def is_valid(kind, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn_sum = sum(
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        return dict(
            email=True,
            card=14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            phone=10 <= len(digits) <= 15,
        )[kind]

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def sample_texts():
    texts = pq.read_table(f"{sample_folder('sf0.01')}/documents.parquet")[
        "text"
    ].to_pylist()
    return [text for text in texts if len(text) < 1500 and not re.search("[0-9]", text)]


@pytest.fixture(scope="module")
def tagger(sample_texts):
    return Tagger(*generate_synthetic_examples(sample_texts[:200], 400))


def extract_entities(tagger, text):
    return [text[span.start : span.end] for span in tagger.spans([text])[0]]


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_patterns_handle_long_repetitive_input():
    text = f"{'a' * 500_000} @ {'1' * 500_000} x {'1 ' * 200_000} x {'0' * 9000}7.0.0.1"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


@pytest.mark.parametrize(
    "skips, tolerance", [([], 1e-5), ([(0, 3), (1, 4)], 0.02)], ids=["chain", "loops"]
)
def test_message_passing_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(3)
    chain = [(0, 1), (1, 2), (2, 3), (3, 4)]
    crf = RandomField(np.arange(5, dtype=np.uint64), n_labels=3, n_edge_types=2)
    crf.weights[:, :5], crf.couplings[:] = rng.normal(size=(3, 5)), rng.normal(
        0, 0.6, (2, 3, 3)
    )
    exact = np.zeros((3, 5))
    edges_by_type = [chain, skips]
    for labels in itertools.product(range(3), repeat=5):
        pairwise_scores = [
            crf.couplings[edge_type, labels[a], labels[b]]
            for edge_type, edges in enumerate(edges_by_type)
            for a, b in edges
        ]
        exact[labels, range(5)] += np.exp(
            crf.weights[labels, range(5)].sum() + sum(pairwise_scores)
        )
    graph = Graph(
        np.arange(5, dtype=np.uint64)[None],
        [np.array(edges, int).reshape(-1, 2).T for edges in edges_by_type],
    )
    assert np.abs(crf.marginals(graph) - exact / exact.sum(axis=0)).max() < tolerance


def test_skip_edges_propagate_labels_to_distant_mentions_within_document(tagger):
    assert extract_entities(tagger, NER_SAMPLE_TEXT) == ["Ingrid Vance", "Vance"]
    assert (
        extract_entities(
            tagger, f"{NER_SAMPLE_TEXT} {generate_text(1, 5000)} and so VÁNCE left"
        )[-1]
        == "VÁNCE"
    )
    assert tagger.spans(["ask Dr.", "Vance said so", NER_SAMPLE_TEXT])[:2] == [[], []]

    chain_only_tagger = copy.deepcopy(tagger)
    chain_only_tagger.field.couplings[-1] = 0
    assert extract_entities(chain_only_tagger, NER_SAMPLE_TEXT) == ["Ingrid Vance"]


def test_detects_repeat_mention_of_two_letter_name(tagger):
    assert extract_entities(
        tagger, NER_SAMPLE_TEXT.replace("Ingrid ", "").replace("Vance", "Wu")
    ) == ["Wu", "Wu"]
    assert extract_entities(tagger, "Much later Wu said that Boston was cold.") == []


def test_detects_lowercase_pii(tagger):
    assert extract_entities(
        tagger, NER_SAMPLE_TEXT.replace("later Vance", "later vance")
    ) == ["Ingrid Vance", "vance"]
    assert (
        extract_entities(
            tagger, "log in with password: swordfish and then type swordfish again"
        )
        == ["swordfish"] * 2
    )
    assert (
        extract_entities(tagger, "much later vance said that the swordfish was cold")
        == []
    )


def test_detects_names_matching_email_address(tagger):
    letter = "Dear Maria Lopez, thanks. We heard from maria.lopez@mail.example that Lopez is away."
    assert extract_entities(tagger, letter) == ["Maria Lopez", "Lopez"]
    note = "we asked John Smith in Boston, and Smith agreed"
    assert extract_entities(tagger, note) == []
    assert extract_entities(
        tagger, f"{note} {generate_text(1, 500)} john.smith@mail.example"
    ) == ["John Smith", "Smith"]
    assert extract_entities(tagger, "write to contact@mail.example. Contact us") == []
    assert (
        extract_entities(
            tagger, "our sales are up, says sales.team@mail.example. Sales will grow"
        )
        == []
    )


def test_detects_held_out_mentions_with_few_false_positives(tagger, sample_texts):
    texts, expected_spans = generate_synthetic_examples(sample_texts[200:], 150, seed=1)
    predicted_spans = tagger.spans(texts)
    n_true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, expected_spans)
    )
    assert n_true_positives > 0.9 * sum(
        map(len, predicted_spans)
    ) and n_true_positives > 0.85 * sum(map(len, expected_spans))
    assert sum(map(bool, tagger.spans(sample_texts[200:]))) <= 1


def test_tagger_learns_from_labelled_rows(spark):
    rows = [
        (f"the witness {word.title()} saw Rome", [("name", 12, 12 + len(word))])
        for word in generate_text(1, 80).split()
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = train_on_labels(spark.createDataFrame([*rows, (None, None)], schema))
    assert extract_entities(tagger, "then the witness Orlo saw Rome") == ["Orlo"]


def test_tagger_learns_lowercase_entities_from_arbitrary_context():
    words = generate_text(1, 80).split()
    spans = [[Span("name", 12, 12 + len(word))] for word in words]
    tagger = Tagger([f"the witness {word} saw rome" for word in words], spans)
    assert extract_entities(tagger, "then the witness orlo saw rome") == ["orlo"]


def test_masking_changes_only_pii_spans(spark, tagger):
    masked_by_original = {
        "🌞 a.b@mail.example, 10.0.0.256 or 10.0.0.25": "🌞 [EMAIL], 10.0.0.256 or [IP]",
        "+378282246310005 and 4111-1111-1111-1112": "[PHONE] and 4111-1111-1111-1112",
        NER_SAMPLE_TEXT: NER_SAMPLE_TEXT.replace("Ingrid Vance", "[NAME]").replace(
            "Vance", "[NAME]"
        ),
    }
    result = mask_pii(
        make_documents_df(spark, [*EDGE_CASE_DOCS, *enumerate(masked_by_original, 50)]),
        tagger,
    )
    assert result.columns == DOCUMENTS.names
    assert_same_rows(
        result.select("doc_id", "text"),
        [*EDGE_CASE_DOCS, *enumerate(masked_by_original.values(), 50)],
    )


def test_query_combines_pattern_and_model_spans(spark, tmp_path):
    mixed_pii_text = "🌞 1.2.3.4@x.example +1 (555) 010-0199, 4111 1111 1111 1111 password: hunter2x9 end"
    rows = [(id, text) for id, text in EDGE_CASE_DOCS if id != 8] + [
        (50, mixed_pii_text),
        (51, generate_text(1, 200_000) + " 9.9.9.9"),
    ]

    def expected_row(id, text):
        spans = reference_spans(text)
        pattern_spans_str = ",".join(":".join(map(str, span)) for span in spans)
        model_spans_str = (
            f",secret:{text.index('hunter')}:{len(text) - 4}"
            if text == mixed_pii_text
            else ""
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        return (
            id,
            *counts,
            hashlib.sha256(pattern_spans_str.encode()).hexdigest(),
            pattern_spans_str + model_spans_str,
        )

    assert_same_rows(
        queries.personal_data_spans(spark, write_corpus(tmp_path, rows)),
        [expected_row(*row) for row in rows],
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.personal_data_spans(spark, write_corpus(tmp_path)).collect() == []
