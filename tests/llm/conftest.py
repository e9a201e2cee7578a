"""Fixtures shared by the corpus tests."""

from pathlib import Path

import pytest
import tiktoken

from signfold.llm.pretokens import SPLIT_PATTERN, parse_ranks
from signfold.llm.tables import BYTE_BPE_RANKS, vocabulary_path


@pytest.fixture(scope="session")
def ranks_path():
    return vocabulary_path(BYTE_BPE_RANKS)


@pytest.fixture(scope="session")
def ranks(ranks_path):
    return parse_ranks(Path(ranks_path).read_bytes())


@pytest.fixture(scope="session")
def library_encode(ranks):
    """Return a reference encoder that converts text to token ids using tiktoken."""
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
