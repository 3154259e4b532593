import os

import pyarrow.parquet as pq
import pytest
import tokenizers

from padron.llm.tokenizer import DEFAULT_TOKENIZER_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture(scope="session")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )


@pytest.fixture(scope="session")
def library_ids(library):
    """Return a reference encoder that passes the full text directly to `tokenizers`."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
