import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shoptrail.llm.vocabulary import DEFAULT_TOKENIZER_FILE, Vocabulary
from shoptrail.operators import skew


@pytest.fixture(scope="session")
def tokenizer():
    """Reference tokenizer from the tokenizers library, whose output the operators must match."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture
def salted_joins(monkeypatch):
    """Force the large-table code paths by disabling broadcast joins and treating small groups as hot keys."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)
