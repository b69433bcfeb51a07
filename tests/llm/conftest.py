"""Fixtures for the reference tokenizer that the compiled tokenizer is compared against."""

import os

import pytest
from tokenizers import Tokenizer

from quayside.llm.tokenizer_file import DEFAULT_FILE


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
