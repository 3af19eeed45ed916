"""End-to-end tests of the pipeline from documents to batches. The documents and the email address are synthetic."""

import re

import numpy as np
import pytest

import corpus_pipeline
from heliovane.llm.packing import END_OF_TEXT_ID
from heliovane.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    DOCUMENTS,
    make_documents_df,
    library_ids,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, sample_folder

CLEAN_DOCS = [(id, generate_text(id, 120), "en", "web") for id in range(100, 170)]
LOW_QUALITY_DOC = (200, generate_text(200, 120).replace(" ", "### "), "en", "web")
DUPLICATE_DOC = (201, CLEAN_DOCS[0][1].replace(" ", "\n", 1), "en", "web")
CONTAMINATED_DOC = (
    202,
    f"{generate_text(202, 100)} {generate_text(1, 25)}",
    "en",
    "web",
)
PII_DOC = (203, f"{generate_text(203, 120)} someone@mail.example", "en", "web")


def test_pipeline_applies_each_stage_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    input_dir = write_corpus(
        tmp_path / "in",
        [
            *EDGE_CASE_DOCS,
            *CLEAN_DOCS,
            LOW_QUALITY_DOC,
            DUPLICATE_DOC,
            CONTAMINATED_DOC,
            PII_DOC,
        ],
        benchmark=[(1, generate_text(1, 25))],
    )
    stages = corpus_pipeline.STAGES
    output_dir = tmp_path / "out"

    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('stopped for the test')) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], ("pii", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:3]), *stages[3:]],
    )
    batches = corpus_pipeline.run(spark, input_dir, output_dir)

    def read_stage_output(stage):
        df = spark.read.parquet(str(max((output_dir / stage).iterdir())))
        assert df.columns == DOCUMENTS.names
        return df

    retained_ids = [7, -9, 11, 12, 12, None, *range(100, 170), 203]
    assert_same_rows(
        read_stage_output("quality").select("doc_id"),
        zip([*retained_ids, 2**62, 11, 201, 202]),
    )
    assert_same_rows(
        read_stage_output("near_dedup").select("doc_id"), zip([*retained_ids, 202])
    )
    assert_same_rows(
        read_stage_output("decontamination").select("doc_id"), zip(retained_ids)
    )
    masked_text = f"{generate_text(203, 120)} [EMAIL]"
    changed_df = read_stage_output("pii").exceptAll(
        read_stage_output("decontamination")
    )
    assert_same_rows(
        changed_df, make_documents_df(spark, [(203, masked_text, "en", "web")])
    )
    assert_same_rows(batches.filter("piece = 0").select("doc_id"), zip(retained_ids))
    token_ids = np.frombuffer(batches.filter("doc_id = 203").first().token_ids, "<u2")
    assert list(token_ids) == [*library_ids(masked_text), END_OF_TEXT_ID]


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name, n_shuffles",
    [("quality", 0), ("near_dedup", 1), ("decontamination", 0), ("pii", 0)],
)
def test_only_deduplication_shuffles_text(spark, monkeypatch, name, n_shuffles):
    for module in ("quality", "decontamination", "pii"):
        monkeypatch.setattr(f"heliovane.llm.{module}.spread", lambda df: df)
    sf_dir = sample_folder("sf0.001")
    result = dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, sf_dir), sf_dir
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:text|row)#", plan)) == n_shuffles
    assert (
        plan.count(") ArrowEvalPython") == plan.count("by_portion(") == 1 - n_shuffles
    )
