"""Fixtures for the rollbook vocabulary and the reference Hugging Face tokenizer."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rollbook.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
