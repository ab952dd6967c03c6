import pytest

from tradelake.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a function that gets reference token IDs by encoding the full text directly with the tokenizer."""
    tokenizer = Vocabulary().tokenizer
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
