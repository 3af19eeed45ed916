"""Tests for benchmark contamination detection. The benchmark items are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from heliovane.llm import queries
from heliovane.llm.decontamination import (
    MatchCriteria,
    build_contamination_report,
    drop_contaminated,
)
from heliovane.llm.hamming_blocks import BlockIndex
from heliovane.llm.window_simhash import window_simhashes
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    BENCHMARK,
    DOCUMENTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows, sample_folder

BENCHMARK_ITEMS = [
    (1, generate_text(101, 20)),
    (1, generate_text(101, 20)),
    (2, generate_text(102, 300)),
    (None, generate_text(103, 5)),
]
UNUSABLE_ITEMS = [(4, None), (5, ""), (6, "one"), (7, "?!")]
CONTAMINATED_DOCS = [
    (
        30,
        f"{generate_text(30, 65_530)} {generate_text(101, 20)} {generate_text(31, 9)}",
    ),
    (31, "«" + generate_text(101, 20).upper().replace(" ", ",\n") + "»!"),
    (
        32,
        generate_text(102, 150)
        + " edited "
        + generate_text(102, 300).split(" ", 151)[-1]
        + " "
        + generate_text(103, 5),
    ),
]
NEAR_MISSES = [
    (40, " ".join(reversed(generate_text(101, 20).split()))),
    (41, generate_text(101, 10)),
    (42, generate_text(101, 20).split(" ", 10)[-1] + " " + generate_text(42, 30)),
]


def test_window_fingerprints_match_bitwise_majority_vote():
    hashes = np.random.default_rng(1).integers(0, 2**64, 330, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    fingerprints_by_size = dict(
        window_simhashes(hashes, [1, 2, 3, 14, 15, 16, 17, 63, 300, 330, 331])
    )
    assert len(fingerprints_by_size) == 10
    for size, fingerprints in fingerprints_by_size.items():
        votes = np.array(
            [bits[start : start + size].sum(axis=0) for start in range(331 - size)]
        )
        assert list(fingerprints) == list(np.packbits(2 * votes > size).view(np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 9, 12])
def test_block_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 30, np.uint64).repeat(2)
    indexed[-1] = 2**64 - 1
    probes = rng.choice(indexed, 4000) ^ np.packbits(
        rng.random((4000, 64)) < (radius + 1) / 64
    ).view(np.uint64)
    distances = np.bitwise_count(probes[:, None] ^ indexed)
    expected = [
        (probe, entry, distances[probe, entry])
        for probe, entry in np.argwhere(distances <= radius)
    ]
    assert (
        len(expected) > 1000 and BlockIndex(indexed, radius).search(probes) == expected
    )


@pytest.mark.parametrize(
    "block_bytes", [5000, 10**6], ids=["several blocks", "one block"]
)
def test_reports_match_positions_without_false_positives(spark, block_bytes):
    docs = make_documents_df(spark, EDGE_CASE_DOCS + CONTAMINATED_DOCS + NEAR_MISSES)
    benchmark = make_df(spark, BENCHMARK_ITEMS + UNUSABLE_ITEMS, BENCHMARK)
    report = build_contamination_report(
        docs, benchmark, block_bytes=block_bytes
    ).collect()
    assert_same_rows(
        [row[:2] for row in report],
        [
            (row[0], row in CONTAMINATED_DOCS)
            for row in {*EDGE_CASE_DOCS, *CONTAMINATED_DOCS, *NEAR_MISSES}
        ],
    )
    matches = [
        (row.doc_id, match.item_id, match.start_word, match.similarity)
        for row in report
        for match in row.matches
    ]
    assert_same_rows(
        matches,
        [
            (30, 1, 65_530, 1.0),
            (31, 1, 0, 1.0),
            (32, 2, 0, 291 / 296),
            (32, None, 300, 1.0),
        ],
    )


def test_detects_copies_with_one_word_changed(spark):
    items = [(id, generate_text(id, 30 + id % 30)) for id in range(300)]

    def make_edited_doc(id, text):
        words = text.split()
        words[id % 29] = "edited"
        return (
            id,
            f"{generate_text(-id - 1000, 20)} {' '.join(words)} {generate_text(id + 2000, 20)}",
        )

    report = build_contamination_report(
        make_documents_df(spark, [make_edited_doc(*item) for item in items]),
        make_df(spark, items, BENCHMARK),
    )
    matches = [
        (row.doc_id, match.item_id) for row in report.collect() for match in row.matches
    ]
    assert len(matches) >= 0.99 * len(items) and all(
        doc_id == item_id for doc_id, item_id in matches
    )


def test_document_shorter_than_item_is_compared_in_full(spark):
    items = [(id, generate_text(id, 50)) for id in range(50)]
    contaminated_rows = [
        (id, " ".join(word for i, word in enumerate(text.split()) if i != id))
        for id, text in items
    ]
    clean_rows = [
        (100, generate_text(0, 40)),
        (101, generate_text(101, 49)),
        (102, ""),
        (103, None),
    ]
    docs = make_documents_df(spark, contaminated_rows + clean_rows)
    benchmark = make_df(spark, items, BENCHMARK)

    def expected_similarity(id):
        return pytest.approx(1 - min(id + 1, 50 - id, 5) / 46)

    report = build_contamination_report(docs, benchmark).sort("doc_id").collect()
    matches = [
        (row.doc_id, m.item_id, m.start_word, m.n_words, m.similarity)
        for row in report
        for m in row.matches
    ]
    assert matches == [(id, id, 0, 49, expected_similarity(id)) for id in range(50)]
    assert_same_rows(
        drop_contaminated(docs, benchmark), make_documents_df(spark, clean_rows)
    )


def test_minimum_match_length_depends_on_shingle_weights(spark):
    benchmark = make_df(
        spark,
        [(n, f"{generate_text(200, 14)} {generate_text(n, 26)}") for n in range(30)],
        BENCHMARK,
    )
    docs = make_documents_df(
        spark,
        [(1, f"{generate_text(200, 14).split(' ', 10)[-1]} {generate_text(7, 26)}")],
    )
    (row,) = build_contamination_report(
        docs, benchmark, criteria=MatchCriteria(radius=27)
    ).collect()
    assert [(match.item_id, match.n_words) for match in row.matches] == [(7, 30)]


def test_shingles_shared_by_all_items_are_downweighted(spark):
    preamble = generate_text(200, 24)
    benchmark = make_df(
        spark, [(n, f"{preamble} answer{n} is number{n}") for n in range(30)], BENCHMARK
    )
    docs = make_documents_df(spark, [(1, f"{preamble} something else entirely")])
    (row,) = build_contamination_report(
        docs, benchmark, criteria=MatchCriteria(radius=27, min_similarity=0.1)
    ).collect()
    expected = 20 * math.log(2) / (20 * math.log(2) + 3 * math.log(31))
    assert [match.similarity for match in row.matches] == pytest.approx(
        [expected] * 30
    ) and expected < 0.6


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            (12, generate_text(101, 20)),
            (None, generate_text(102, 300)),
        ],
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, BENCHMARK_ITEMS, BENCHMARK), block_bytes=5000
    )
    assert clean_df.columns == DOCUMENTS.names
    assert_same_rows(clean_df, make_documents_df(spark, EDGE_CASE_DOCS))


def test_query_flags_documents_containing_benchmark_items(spark):
    sf_dir = sample_folder("sf0.01")
    items = [
        text.casefold()
        for text in pq.read_table(f"{sf_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    rows = collect_rows(
        pq.read_table(f"{sf_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (id, any(map(text.casefold().__contains__, items))) for id, text in rows
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, sf_dir).drop("matches"), expected
    )


def test_query_handles_empty_documents_or_benchmark_table(spark, tmp_path):
    assert (
        queries.benchmark_contamination(
            spark, write_corpus(tmp_path / "a", benchmark=BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    empty_benchmark_dir = write_corpus(tmp_path / "b", CONTAMINATED_DOCS[1:2])
    assert collect_rows(
        queries.benchmark_contamination(spark, empty_benchmark_dir)
    ) == [(31, False, [])]
