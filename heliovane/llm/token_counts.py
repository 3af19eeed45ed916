"""Cached token counts, so that each distinct text is tokenized only once across duplicates and reruns."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions import alias_exprs
from heliovane.llm.texts import cast_to_long, apply_text_udf, to_utf8
from heliovane.llm.tokenizer import Tokenizer
from heliovane.operators.keys import anti_join, join_salted
from heliovane.session import spread, stage
from heliovane.sources.files import Folder

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_folder: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, including duplicates and rows with a null id.

    The cache is a Parquet table of counts keyed by the SHA-256 `digest` of the content and partitioned by
    `tokenizer` version. Content is normalised only in ways that cannot change a count: null becomes empty text,
    which has no tokens, and text is treated as UTF-8. For each cache miss, one document with that digest is
    tokenized and its count is appended. An interrupted or concurrent run can at worst write a duplicate cache
    entry, which is harmless.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_folder}/tokenizer={tokenizer.version}"
    contents = spread(docs.select(cast_to_long(), to_utf8("text").alias("content")))
    contents = contents.selectExpr(
        "*", "unhex(sha2(content, 256)) AS digest", "xxhash64(doc_id) AS holder"
    )
    digests = stage(
        contents.selectExpr(
            "doc_id", "digest", "holder", "bigint(length(content)) AS n_bytes"
        )
    )

    distinct_digests = digests.groupBy("digest").agg(*alias_exprs(holder="min(holder)"))
    cache_misses = stage(
        anti_join(distinct_digests, _read_cache(spark, cache_path), ["digest"])
    )
    if not cache_misses.isEmpty():
        # Include `holder` (the doc id hash) in the join key so that duplicates of a text don't skew a single task.
        to_encode = contents.join(
            cache_misses, cache_misses.columns, "left_semi"
        ).dropDuplicates(cache_misses.columns)
        n_tokens = apply_text_udf(
            lambda texts: np.diff(tokenizer.encode(texts)[1]), "long", "content"
        )
        to_encode.select("digest", n_tokens.alias("n_tokens")).write.mode(
            "append"
        ).parquet(cache_path)

    counts = (
        _read_cache(spark, cache_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_salted(digests, counts, ["digest"], salt="holder").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if not Folder(spark, cache_path).names():
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
