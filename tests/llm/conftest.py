import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the published vocabularies",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
