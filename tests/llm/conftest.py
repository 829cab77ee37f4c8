import os

import pytest
from odd_texts import ODD

from tickflow.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="session")
def byte_tokenizer():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return read_tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, a row without id, and columns whose names the operators use themselves."""
    rows = [(i, t, i, "k", 0.5) for i, t in enumerate(ODD)]
    rows += [rows[6], (None, "no id", 0, "k", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, a long, packed string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def some_docs(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")

