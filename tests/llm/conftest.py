"""Tokenizer fixtures built from public vocabularies."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelpace.llm.pieces import PIECE_MODEL
from parcelpace.llm.tokenizing import WORD_VOCABULARY, Vocabulary, get_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(get_vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(get_vocabulary_path(PIECE_MODEL)))
