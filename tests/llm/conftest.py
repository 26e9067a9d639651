import pytest
from tokenizers import Tokenizer

from tillwright.llm.queries import WORD_TOKENIZER
from tillwright.llm.tokenizing import read_vocabulary


@pytest.fixture(scope="session")
def definition(spark):
    return read_vocabulary(spark, WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(definition):
    """Return a reference encoder that maps a full text to token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
