"""Fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
import tiktoken
from pyspark.sql import SparkSession

from lendrank.llm.batches import BATCH_BYTES_CONF_KEY
from lendrank.llm.vocabulary import SPLIT_PATTERN, Vocabulary, load_vocabulary
from tests.support import configured


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Reference tiktoken encoder built from the same merge ranks."""
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Lower the Arrow batch size so that even a small table spans many batches."""
    with configured(spark, {BATCH_BYTES_CONF_KEY: "1500"}):
        yield
