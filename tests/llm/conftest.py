"""Tokenizer fixture for the packing tests."""

import os

import pytest

from tillbook.llm.packing import get_default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return get_default_tokenizer_path()
