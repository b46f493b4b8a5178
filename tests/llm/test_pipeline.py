"""Tests for each corpus pipeline stage, using the test documents plus injected synthetic cases."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallymart.scaling.staging import materialize
from tests.llm.corpus import create_documents_df, junk, make_edge_case_rows, prose

PASSAGE, ORIGINAL = prose(60, 1), prose(300, 2)
INJECTED_DOCUMENTS = {
    9001: ORIGINAL,
    9002: ORIGINAL,
    9003: f"{ORIGINAL} One more.",
    9004: f"{prose(100, 3)}\n{PASSAGE}",
    9005: f"{PASSAGE}\n{prose(100, 4)}",
    9006: PASSAGE,
    9007: junk(200, 0),
    9008: prose(30, 9),
}


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    source_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    rows = [
        *zip(source_pdf.doc_id + 100, source_pdf.text),
        *make_edge_case_rows(),
        *INJECTED_DOCUMENTS.items(),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = {"input": docs_df.withColumn("n_words", F.lit("extra"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, list(results.values())[-1], small_dir))
    return results


def test_each_stage_removes_expected_documents(stages):
    ids_by_stage = [
        {row.doc_id for row in df.where("doc_id > 9000").collect()}
        for df in stages.values()
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{9007}, {9008}, {9002, 9003}, {9006}, set()]


def test_stages_preserve_schema_and_remove_only_repeated_text(stages):
    assert all(
        df.dtypes == stages["input"].dtypes
        for name, df in stages.items()
        if name != "packing"
    )
    deduplicated_rows = stages["substring_dedup"].where("doc_id > 9000").collect()
    assert {row.doc_id: row.text for row in deduplicated_rows} == {
        9001: ORIGINAL,
        9004: INJECTED_DOCUMENTS[9004],
        9005: prose(100, 4),
    }
    assert all(
        row.n_chars == len(row.text) and row.n_words == "extra"
        for row in deduplicated_rows
    )


def test_packs_all_remaining_documents_without_truncation(stages):
    pieces_pdf = stages["packing"].toPandas()
    first_pieces_pdf = pieces_pdf[pieces_pdf.start == 0]
    assert len(first_pieces_pdf) == stages["substring_dedup"].count()
    assert (
        first_pieces_pdf.doc_tokens.sum()
        == pieces_pdf.length.sum()
        == pieces_pdf.tokens.map(len).sum() / 4
    )


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
