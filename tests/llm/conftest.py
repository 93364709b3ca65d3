import pytest


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows."""
    def make(rows):
        return spark.createDataFrame([(*r, None)[:3] for r in rows], "doc_id long, text string, source string")
    return make
