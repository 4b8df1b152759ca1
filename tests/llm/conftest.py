import pytest
from tokenizers import Tokenizer

from tests.support import settings
from tillbook.llm.common.tokens import resolve_vocabulary_path


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use three shuffle partitions to cover partition boundaries but keep iterative jobs fast."""
    if "spark" not in request.fixturenames:
        yield
        return
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that passes the full text to the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(None))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
