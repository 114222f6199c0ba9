"""Shared tokenizer and dataset fixtures for the corpus tests."""

import pytest

from starsift.llm.queries import BYTE_TOKENIZER
from starsift.llm.tokenization import load_encoder
from tests.llm.corpora import load_reference_encoder


@pytest.fixture(scope="session")
def encoder():
    return load_encoder(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of():
    return load_reference_encoder(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def sample_corpus(sample_shop):
    return sample_shop
