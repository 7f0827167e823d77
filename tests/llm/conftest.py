"""Shared tokenizer and vocabulary fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from farelake.llm.bpe_vocabulary import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_ranks_file(tokenizer_dir / "byte_bpe_50k.tiktoken")
