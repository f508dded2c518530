"""Shared tokenizer and dataset fixtures for the training-data operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from presslake.llm.tokenizing import DEFAULT_TOKENIZER
from tests.llm import made_up


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a reference encoder that maps a whole text to token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(
        tmp_path_factory.mktemp("odd"), made_up.make_corpus(), made_up.vectors()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(tmp_path_factory.mktemp("nothing"), [], [])
