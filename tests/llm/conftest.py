"""Small corpora that the tests build."""

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table of (doc_id, text) rows, with a column named like an operator's result."""
    def make(*rows):
        return spark.createDataFrame([(i, text, "other") for i, text in rows], "doc_id long, text string, kept string")
    return make


@pytest.fixture(scope="session")
def sf01(sf001):
    """The larger sample tables, beside the ones most tests read."""
    return sf001.removesuffix("sf0.01") + "sf0.1"
