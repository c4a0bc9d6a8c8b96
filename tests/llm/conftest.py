import os

import pytest

TEXT_DDL = "doc_id BIGINT, text STRING"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small document table from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(rows, TEXT_DDL)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
