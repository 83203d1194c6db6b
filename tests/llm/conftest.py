"""Shared fixtures for the text operator tests."""

import os

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tillroll.llm.tokenizing import TOKENIZER_DIR_ENV_VAR, Tokenization


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def odd_rows(request):
    return request.param


@pytest.fixture
def odd_documents(spark, odd_rows):
    """Return ``odd_rows`` as a DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(documents(spark, odd_rows))


@pytest.fixture(scope="session")
def tokenization_named():
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(
            f"{TOKENIZER_DIR_ENV_VAR} doesn't name the folder with the tokenizers"
        )
    return Tokenization.named
