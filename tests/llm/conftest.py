import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from (doc_id, text) rows; all texts are made up for tests."""
    def build(rows, **more):
        full = [(i, t, more.get("lang"), more.get("source", "s"), None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return build
