import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(table):
    """Build a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda *texts: table("doc_id bigint, text string", *enumerate(texts))
