import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Texts that jobs must take: missing, empty, without words, short, equal but for case, and very long."""
    return [None, "", " \n\t ", "One.", "ONE.", "one.", "Straße — 漢字 😀", "word " * 30_000, "a b c d e f g h " * 9, "<|endoftext|> it's"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Made-up documents with those texts, a null id, a repeated row, and columns named like ones that jobs add."""
    rows = [(k, t, "en", "x", 1) for k, t in enumerate(texts)] + [(None, "no id", None, None, None), (3, "One.", "en", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string, size int")
