import os

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.vocabulary import (
    DEFAULT_TOKENIZER_FILE,
    Encoder,
    broadcast_vocabulary,
)


@pytest.fixture(scope="session")
def vocabulary(spark):
    return broadcast_vocabulary(spark)


@pytest.fixture(scope="session")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes text to token IDs with the reference `tokenizers` library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
