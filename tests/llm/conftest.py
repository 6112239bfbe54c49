"""Fixtures for building small test corpora."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockpulse.llm.vocabulary import read_tokenizer
from tests.llm.texts import CONFLICTING_COLUMN_NAMES


@pytest.fixture
def corpus(frame):
    """Build multi-partition (doc_id, text) DataFrames with extra columns to catch name collisions."""

    def make_corpus(rows):
        docs_df = frame("doc_id LONG, text STRING", *rows).repartition(3)
        return docs_df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("in the way"))
        )

    return make_corpus


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def sample_texts(tiny_data):
    documents = pq.read_table(f"{tiny_data}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
