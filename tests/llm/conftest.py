import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Documents from a list of texts, numbered from zero, with columns whose
    names operators might use themselves."""

    def make(texts, first=0):
        rows = [(first + i, t, None, "s", None, "x", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS + ", digest string, node int")

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
