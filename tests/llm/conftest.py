import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Documents with the columns of the documents table, from (id, text) pairs."""
    def build(rows, schema="doc_id long, text string, lang string, source string, n_chars long"):
        return spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}", None if t is None else len(t)) for i, t in rows], schema)
    return build
