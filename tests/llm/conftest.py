import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from aeromart.llm.tokens import DEFAULT_TOKENIZER, TextEncoder


@pytest.fixture(scope="session")
def encoder(spark):
    return TextEncoder(spark)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
