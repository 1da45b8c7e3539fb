import os

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a documents table from texts; ids count from 0, sources alternate."""
    def build(rows, source=lambda i: f"site{i % 2}"):
        return spark.createDataFrame([(i, t, "en", source(i), len(t or "")) for i, t in enumerate(rows)],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
