"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from tickloom.llm.frames import BROADCAST_IDS_SETTING
from tickloom.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder backed by the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(setting):
    """Disable broadcast joins to exercise the large-table join paths."""
    setting(BROADCAST_IDS_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
