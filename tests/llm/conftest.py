import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns whose names the operators use themselves."""
    def make(texts):
        rows = [(i, text, i, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n long, score string")
    return make
