"""Queries that run the corpus operators on a directory of tables. Each takes `(spark, data_dir)`.

The directory contains `documents`, `pages` and `benchmark` as NAME.parquet. Queries that write files take an output
directory as a third argument, which defaults to a new directory under the session's `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from heliovane.llm import (
    decontamination,
    main_text,
    near_duplicates,
    packing,
    pii,
    quality,
    substrings,
    token_counts,
    token_files,
    warc,
)
from heliovane.llm.pii_patterns import PATTERN_KINDS
from heliovane.llm.tokenizer import Tokenizer, tokenize
from heliovane.session import resolve_work_folder

DOCUMENT_END_ID = 2
TOKEN_LIMIT = 512


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def huffman_token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read them back and return their offsets and checksums."""
    tokenizer = Tokenizer()
    work_dir = resolve_work_folder(spark, out_dir)
    tokens_df = tokenize(read_table(spark, data_dir), tokenizer, DOCUMENT_END_ID)
    token_files.write_token_files(tokens_df, work_dir, tokenizer.id_type)
    stored_df = token_files.read_token_files(spark, work_dir)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, and return the verified records."""
    work_dir = resolve_work_folder(spark, out_dir)
    warc.write_warc(read_table(spark, data_dir, "pages"), work_dir)
    digest_expr = "substring_index(payload_digest, ':', -1) AS payload_digest"
    return warc.read_warc(spark, work_dir).selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return decontamination.build_contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights trained on pages whose markup identifies the article."""
    pages_df = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(
        pages_df, main_text.fit_weights(main_text.label_by_markup(pages_df))
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups_df = near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token sequences of all documents, each with its length bucket, batch and slot."""
    return packing.pack_documents(read_table(spark, data_dir), Tokenizer())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows repeated in the corpus, and return word counts and a hash of each remaining text."""
    deduplicated_df = substrings.remove_repeated_windows(
        read_table(spark, data_dir), window=35
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def cached_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. Runs that share a `cache_dir` tokenize only new texts."""
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir), Tokenizer(), resolve_work_folder(spark, cache_dir)
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all pattern and model spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_table(spark, data_dir)
    spans_df = pii.find_pii(docs, pii.train_tagger(docs))
    pattern_spans = "filter(spans, span -> span.by_pattern)"
    count_exprs = [
        f"bigint(size(filter({pattern_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERN_KINDS
    ]
    summary_exprs = (
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
    return spans_df.selectExpr("doc_id", *count_exprs, *summary_exprs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its cohort's outlier check."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = quality.evaluate_quality(read_table(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")
