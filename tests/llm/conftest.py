"""Fixtures for the sample corpus and the reference tokenizer."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from radiotrace.llm.vocabulary import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def sample(corpus_dir):
    return lambda table_name: pq.read_table(
        f"{corpus_dir}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
