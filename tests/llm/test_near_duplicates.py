import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from heliovane.llm import queries
from heliovane.llm.components import connected_components
from heliovane.llm.gray_index import GrayIndex, gray_rank
from heliovane.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    DOCUMENTS,
    components,
    make_documents_df,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def make_clustered_fingerprints():
    """Generate isolated fingerprints, small clusters, and one large cluster containing a third of the total."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = set(centres)
    for centre in centres[:150] * 6 + centres[5:6] * 900:
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return np.array(sorted(fingerprints), np.uint64)


def find_near_pairs(fingerprints, radius):
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
    )


def test_neighbours_in_gray_order_differ_in_one_bit():
    values = np.arange(256, dtype=np.uint64)
    ordered = values[np.argsort(gray_rank(values))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_gray_index_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints()
    fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
    pair_batches = GrayIndex(
        gray_rank(fingerprints), fingerprints, ~fingerprints
    ).search(fingerprints, radius, np.arange(len(fingerprints)) + 1)
    assert (
        sorted(np.concatenate(list(pair_batches)).tolist())
        == find_near_pairs(fingerprints, radius).tolist()
    )


@pytest.mark.parametrize("per_cell", [30, 10**6])
def test_edges_preserve_connectivity_across_cells(spark, per_cell):
    fingerprints = make_clustered_fingerprints()
    signed = fingerprints.view(np.int64)
    edges = collect_rows(
        find_near_duplicate_edges(
            spark.createDataFrame(pa.table({"fingerprint": signed})), 2, per_cell
        )
    )
    assert components(signed.tolist(), edges) == components(
        signed.tolist(), signed[find_near_pairs(fingerprints, 2)].tolist()
    )


def test_connected_components_resolves_chains_and_hubs_without_broadcast_joins(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled = random.Random(2).sample(range(100, 130), 30)
    edges = [
        *zip(range(20), range(1, 21)),
        *zip(shuffled, shuffled[1:]),
        *((999, n) for n in range(500, 900)),
        (7, 7),
    ]
    roots = connected_components(
        session.createDataFrame(
            pa.table(list(map(list, zip(*edges))), names=["a", "b"])
        )
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_query_matches_brute_force(spark, tmp_path):
    rows = EDGE_CASE_DOCS + [
        (100 + n, f"{generate_text(1, 2500)} {generate_text(n, n)}") for n in range(40)
    ]
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    component_ids = components(
        range(len(rows)), find_near_pairs(fingerprints, 2).tolist()
    )
    assert len(set(component_ids.values())) < len(set(fingerprints))

    def get_min_doc_id(row_index):
        return min(
            {
                id
                for i, (id, _) in enumerate(rows)
                if component_ids[i] == component_ids[row_index]
            }
            - {None},
            default=None,
        )

    expected = [
        (id, f"{fingerprints[row_index]:016x}", get_min_doc_id(row_index))
        for row_index, (id, _) in enumerate(rows)
    ]
    assert_same_rows(
        queries.simhash_components(spark, write_corpus(tmp_path, rows)), expected
    )


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_DOCS)
    ).toArrow()
    assert deduplicated.column_names == DOCUMENTS.names and set(
        deduplicated["key"].to_pylist()
    ) == {"key"}
    assert_same_rows(
        deduplicated.select(["doc_id"]),
        zip([1, 4, 5, 6, 7, 8, -9, 11, 12, 12, None, 15]),
    )


def test_empty_table_returns_no_components(spark, tmp_path):
    assert queries.simhash_components(spark, write_corpus(tmp_path)).collect() == []
