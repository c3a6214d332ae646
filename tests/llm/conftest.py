import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A table of documents from a list of texts, ids from 0 on."""

    def build(values):
        rows = [(k, text) for k, text in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return build
