"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.made_up_corpus import DOCS_SCHEMA, make_doc_rows


@pytest.fixture
def docs(frame):
    """Return a factory that builds a three-partition documents DataFrame with ids starting at 0."""
    return lambda texts: frame(DOCS_SCHEMA, make_doc_rows(texts)).repartition(3)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a whole text into reference token ids using ``tokenizers``."""
    tokenizer_cache = {}

    def encode(name: str, text: str | None) -> list[int]:
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(resolve_tokenizer_path(name))
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode
