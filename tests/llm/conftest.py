import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (id, text) pairs. Its further columns have
    names that operators may use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "key", 1.0, 0) for i, t in rows],
                                     "doc_id long, text string, version string, score double, n_chars int")
    return make
