import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Builds (doc_id, text) rows."""
    return lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
