"""Fixture that loads the production tokenizer with the reference `tokenizers` library."""

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.settings import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())
