import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Build a table of documents from (doc_id, text) pairs."""

    def build(rows, parts=2):
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        return frame.repartition(parts)

    return build
