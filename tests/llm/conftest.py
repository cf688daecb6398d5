import pytest


@pytest.fixture
def documents(spark):
    """A documents table from (doc_id, text) pairs, with columns whose names the jobs use themselves."""

    def make(rows):
        full = [(i, t, "en", f"row{n}", n) for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, "doc_id BIGINT, text STRING, lang STRING, row_key STRING, fingerprint BIGINT")

    return make
