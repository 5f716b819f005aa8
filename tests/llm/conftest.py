import pytest
from tokenizers import Tokenizer

from txnrisk.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from txnrisk.llm.queries import BYTE_BPE_FILE


@pytest.fixture(scope="session")
def byte_bpe():
    return ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def plain_tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))
