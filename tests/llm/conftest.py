import pytest
from tokenizers import Tokenizer

from platewatch.llm.queries import TOKENIZER
from platewatch.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return tokenizer_file(TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)
