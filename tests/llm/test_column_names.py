"""Every stage of the corpus pipeline takes documents whose other columns have any name."""

import pytest

import corpus_pipeline

NAMES = ["_key", "_position", "_hit", "_kept", "_row_key", "a.b", "document", "cleaned", "rank", "positions"]


@pytest.fixture(scope="module")
def named_docs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    return docs.selectExpr("*", *(f"concat('{n}', doc_id) as `{n}`" for n in NAMES))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_all_columns(spark, named_docs, name, stage):
    found = stage(spark, named_docs, "")
    assert found.columns == named_docs.columns
    rows = found.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)


def test_last_stage_encodes_them(spark, named_docs):
    assert corpus_pipeline.encode(spark, named_docs, "").count() == named_docs.count()
