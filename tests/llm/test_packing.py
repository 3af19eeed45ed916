import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliovane.llm import queries
from heliovane.llm.packing import (
    END_OF_TEXT_ID,
    batch_by_length,
    compute_bucket_bounds,
    pack_documents,
)
from heliovane.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    library_ids,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, n_buckets):
    def compute_padded_size(bounds):
        return sum(
            count * min(bound for bound in bounds if bound >= length)
            for length, count in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    candidates = itertools.combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    bounds = compute_bucket_bounds(lengths, counts, n_buckets)
    assert len(bounds) <= n_buckets and compute_padded_size(bounds) == min(
        compute_padded_size([*candidate, lengths[-1]]) for candidate in candidates
    )


def test_batches_fill_token_budget_and_preserve_all_tokens(spark):
    rows = EDGE_CASE_DOCS + [(100 + n, generate_text(n, n)) for n in range(120)]
    packed = pack_documents(
        make_documents_df(spark, rows),
        Tokenizer(),
        max_length=300,
        n_buckets=5,
        token_budget=1000,
    )
    packed = packed.toArrow()
    expected = [
        (id, start // 300, token_ids[start : start + 300].tobytes())
        for id, text in rows
        for token_ids in [np.array([*library_ids(text), END_OF_TEXT_ID], "<u2")]
        for start in range(0, len(token_ids), 300)
    ]
    assert_same_rows(packed.select(["doc_id", "piece", "token_ids"]), expected)

    packed = packed.to_pandas()
    bounds = compute_bucket_bounds(*np.unique(packed.n_tokens, return_counts=True), 5)
    assert list(packed.padded_length) == list(
        bounds[np.searchsorted(bounds, packed.n_tokens)]
    )
    assert sorted(set(packed.batch_id)) == list(range(packed.batch_id.max() + 1))
    last_batch_ids = set(packed.groupby("bucket").batch_id.max())
    for batch_id, batch in packed.groupby("batch_id"):
        (length,) = set(batch.padded_length)
        assert (
            sorted(batch.slot) == list(range(len(batch)))
            and len(batch) * length <= 1000
        )
        assert batch_id in last_batch_ids or len(batch) == 1000 // length


def test_batches_do_not_depend_on_partitioning(spark):
    def build_batches(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        sequences = session.range(0, 500, 1, n_partitions).selectExpr(
            "id AS doc_id", "0 AS piece", "id % 9 + 1 n_tokens"
        )
        return batch_by_length(sequences, n_buckets=3, token_budget=40)

    assert_same_rows(build_batches(2), build_batches(11))


def test_rejects_sequence_exceeding_token_budget(spark):
    with pytest.raises(ValueError, match="does not fit"):
        batch_by_length(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 50 AS n_tokens"),
            n_buckets=2,
            token_budget=49,
        )


def test_empty_table_returns_no_batches(spark, tmp_path):
    assert queries.length_bucket_batches(spark, write_corpus(tmp_path)).collect() == []
