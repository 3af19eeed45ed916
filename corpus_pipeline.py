"""Pipeline from raw documents to training batches: filter, deduplicate, decontaminate, mask PII and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns, and all of them accept an empty DataFrame. Usage:

    spark-submit corpus_pipeline.py TABLES_FOLDER OUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.llm import decontamination, near_duplicates, packing, pii, quality
from heliovane.llm.queries import read_table
from heliovane.llm.tokenizer import Tokenizer
from heliovane.session import build_session, resolve_work_folder
from heliovane.sources.files import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near duplicates, keeping one row with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null text stays null."""
    masked = pii.mask_pii(docs, pii.train_tagger(docs))
    return (
        masked.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and assign each to a batch. Null or empty text yields only the end token."""
    return packing.pack_documents(docs, Tokenizer())


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, checkpointing each to Parquet, and return the batches.

    Pass the `out_dir` of an interrupted run over the same tables to resume after its last completed stage.
    """
    docs = read_table(spark, sf_dir)
    work_dir = resolve_work_folder(spark, out_dir)
    for stage_name, transform in STAGES:
        stage_dir = Folder(spark, f"{work_dir}/{stage_name}")
        completed = [
            attempt
            for attempt in stage_dir.names()
            if "_SUCCESS" in stage_dir.names(attempt)
        ]
        path = f"{stage_dir.path}/{completed[0] if completed else f'attempt-{len(stage_dir.names())}'}"
        if not completed:
            transform(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training batches."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="folder for the result of each stage")
    arguments = parser.parse_args()
    print(f"{run(build_session(), arguments.tables, arguments.out).count()} sequences")
