"""Tests for the tokenizer, the token count cache and compressed token files."""

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from heliovane.llm import queries
from heliovane.llm.huffman import HuffmanCode, compute_code_lengths
from heliovane.llm.token_counts import count_tokens
from heliovane.llm.token_files import read_token_files, write_token_files
from heliovane.llm.tokenizer import Tokenizer
from heliovane.schemas import build_schema
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    library_ids,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1f",
    "a",
    "à",
    "B1",
    "'s",
    "'",
    "…",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def encode_texts(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_other_vocabularies_match_reference_libraries():
    texts = ["", "Two  WORDS <s> and 🌞\n"]
    sp_processor = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    assert encode_texts(Tokenizer("piece_bpe_32k.model"), texts) == sp_processor.encode(
        texts
    )
    assert encode_texts(Tokenizer("word_bpe_49k.json"), texts) == [
        library_ids(text, "word_bpe_49k.json") for text in texts
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["awkward", "empty"])
def test_token_counts_match_reference_library(spark, tmp_path, rows):
    sizes = [
        (id, len((text or "").encode()), len(library_ids(text))) for id, text in rows
    ]
    counts = queries.cached_token_counts(spark, write_corpus(tmp_path, rows))
    assert_same_rows(counts, [(*row, row[2] > 512) for row in sizes])


def test_only_distinct_cache_misses_are_encoded_and_stored_per_tokenizer_version(
    spark, tmp_path
):
    def count_and_get_cache_size(texts, tokenizer_name="byte_bpe_50k.json"):
        counts = count_tokens(
            make_documents_df(spark, enumerate(texts)),
            Tokenizer(tokenizer_name),
            str(tmp_path),
        )
        assert_same_rows(
            counts.drop("n_bytes"),
            [
                (id, len(library_ids(text, tokenizer_name)))
                for id, text in enumerate(texts)
            ],
        )
        return spark.read.parquet(str(tmp_path)).count()

    assert count_and_get_cache_size(["copied text"] * 50 + [None, ""]) == 2
    assert count_and_get_cache_size(["copied text", "a new one", "a new one"]) == 3
    assert count_and_get_cache_size(["copied text"], "word_bpe_49k.json") == 4


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 3, 10, 100, 10_000]), min_size=1, max_size=8),
    st.integers(3, 5),
)
def test_length_limited_prefix_code_is_optimal(counts, max_length):
    lengths = compute_code_lengths(np.array(counts), max_length)
    nonzero_counts = sorted(filter(None, counts), reverse=True)
    candidates = itertools.combinations_with_replacement(
        range(1, max_length + 1), len(nonzero_counts)
    )
    min_cost = min(
        np.dot(candidate, nonzero_counts)
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    )
    assert np.dot(lengths, counts) == min_cost and lengths.max() <= max_length
    assert (
        list(lengths > 0) == [count > 0 for count in counts]
        and (0.5 ** lengths[lengths > 0]).sum() <= 1
    )


def test_codes_are_canonical():
    words, _ = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8)).encode(
        np.array([2, 4, 0, 3]), block_size=4
    )
    assert f"{words[0]:032b}".startswith("0" + "10" + "110" + "111" + "0")


def test_block_decodes_from_checkpoint_without_preceding_blocks():
    symbols = np.random.default_rng(0).zipf(1.3, 5000) % 3000
    code = HuffmanCode(compute_code_lengths(np.bincount(symbols), 11))
    words, checkpoints = code.encode(symbols, block_size=64)
    assert list(code.decode(words, checkpoints, 64).ravel()[:5000]) == list(symbols)
    words[: checkpoints[40] // 32] = 0
    assert list(code.decode(words, checkpoints[40:41], 64)[0]) == list(
        symbols[40 * 64 : 41 * 64]
    )


def test_rejects_code_length_limit_too_low_for_vocabulary():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCS, [(1, None)], []], ids=["awkward", "one symbol", "empty"]
)
def test_token_files_store_all_ids_in_document_order(spark, tmp_path, rows):
    encoded_docs = [(id, np.array([*library_ids(text), 2], "<u4")) for id, text in rows]
    encoded_docs.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].astype("<u2").tobytes(),
        )
    )
    offsets = itertools.accumulate(
        [len(tokens) for _, tokens in encoded_docs], initial=0
    )
    expected = [
        (id, offset, len(tokens), zlib.crc32(tokens))
        for (id, tokens), offset in zip(encoded_docs, offsets)
    ]
    assert_same_rows(
        queries.huffman_token_files(spark, write_corpus(tmp_path, rows)), expected
    )


def test_uint32_ids_round_trip_and_corruption_is_detected(spark, tmp_path):
    rows = [
        (id, np.arange(70_000, 70_000 + 40 * id, dtype="<u4").tobytes())
        for id in range(20)
    ]
    tokens = make_df(
        spark, [*rows, (99, None)], build_schema(doc_id="long", token_ids="binary")
    )
    write_token_files(tokens, str(tmp_path), np.dtype("<u4"), block_size=7)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "token_ids"),
        [*rows, (99, b"")],
    )
    with pytest.raises(FileExistsError):
        write_token_files(tokens, str(tmp_path), np.dtype("<u4"))

    # Simulate corruption by overwriting the end of one file.
    token_file = min(tmp_path.glob("*.huff"))
    token_file.write_bytes(token_file.read_bytes()[:-6] + b"damage")
    with pytest.raises(PySparkException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
