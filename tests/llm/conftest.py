"""Fixtures for the text operator tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tests.llm.support import CORPORA
from tillhouse.llm.queries import END_ID, TRAINING_TOKENIZER, tokenizer_path


@pytest.fixture(params=CORPORA)
def rows(request) -> list[tuple]:
    """Return the rows of a test corpus, parametrized over ``CORPORA``."""
    return CORPORA[request.param]


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that runs ``tokenizers`` on the full text and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
