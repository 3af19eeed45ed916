import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from heliovane.llm import queries
from heliovane.llm.substrings import WindowSearch, remove_repeated_windows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows, sample_folder

SHARED_SUBSTRING_DOCS = [
    (
        20,
        f"{generate_text(20, 30)} {generate_text(1, 35)} {generate_text(21, 5)} {generate_text(2, 34)}",
    ),
    (21, generate_text(1, 35).replace(" ", "\t\n") + f" {generate_text(2, 34)}"),
    (22, generate_text(1, 35).upper()),
    (23, f"{generate_text(3, 40)} between {generate_text(3, 40)}"),
]


def reference_substring_dedup(rows, window_size):
    tokenized_docs = [(id, split_words(text)) for id, text in rows]
    window_counts = Counter(
        " ".join(words[i : i + window_size])
        for _, words in tokenized_docs
        for i in range(len(words) - window_size + 1)
    )
    for id, words in tokenized_docs:
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if window_counts[" ".join(words[i : i + window_size])] > 1
        ]
        repeated_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield id, len(words), len(repeated_positions), " ".join(
            word for i, word in enumerate(words) if i not in repeated_positions
        )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCS + SHARED_SUBSTRING_DOCS, EDGE_CASE_DOCS[:2], [], None],
    ids=["awkward", "blank", "empty", "sample"],
)
def test_query_matches_brute_force(spark, tmp_path, rows):
    sf_dir = sample_folder("sf0.001") if rows is None else write_corpus(tmp_path, rows)
    rows = collect_rows(
        pq.read_table(f"{sf_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in reference_substring_dedup(rows, 35)
    ]
    assert_same_rows(queries.repeated_passages(spark, sf_dir), expected)


@pytest.mark.parametrize(
    "sizes",
    [dict(cells_per_byte=0.001), dict(depth=3, bucket_bytes=500)],
    ids=["full", "fine"],
)
def test_result_does_not_depend_on_sketch_size(spark, sizes):
    rows = [(id, generate_text(id % 70, 40)) for id in range(80)]
    deduplicated = remove_repeated_windows(
        make_documents_df(spark, rows), window=2, **sizes
    ).collect()
    assert_same_rows(
        [(*row[:3], row.text) for row in deduplicated],
        reference_substring_dedup(rows, 2),
    )
    assert all(
        sum(span.end - span.start for span in row.removed) == row.n_removed
        for row in deduplicated
    )


def test_sketch_prunes_candidates_and_frequent_passage_causes_no_skew(spark):
    rows = [(id, generate_text(id, 300)) for id in range(1, 100)] + [
        (id, generate_text(0, 35)) for id in range(100, 600)
    ]
    candidates = (
        WindowSearch(make_documents_df(spark, rows), window=35).candidates().collect()
    )
    # Only the last byte of a varint is below 128, so counting those bytes counts the positions.
    shard_counts = Counter(
        row.shard for row in candidates for byte in row.positions if byte < 128
    )
    assert (
        500 <= shard_counts.total() < 500 + 0.05 * 99 * 266
        and max(shard_counts.values()) < 500
    )
    digest_counts = Counter(
        bytes(row.digests[offset : offset + 16])
        for row in candidates
        for offset in range(0, len(row.digests), 16)
    )
    assert max(digest_counts.values()) <= len({row.bucket for row in candidates})


def test_text_is_shuffled_once(spark):
    result = queries.repeated_passages(spark, sample_folder("sf0.001"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
