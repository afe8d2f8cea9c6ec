import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` pairs, with further columns whose names clash with common ones."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x", None, 1) for i, t in rows], "doc_id bigint, text string, id string, size bigint, words int"
        )

    return build
