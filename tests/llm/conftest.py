import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars string, score string"


@pytest.fixture()
def table(spark):
    """Documents from (doc_id, text[, source]) rows, with columns whose names might clash."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", "x", "y") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
