import pyarrow.parquet as pq
import pytest

from pagelake.llm.token_counts import WordPieceCounter


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_counter():
    """Return a counter that treats every byte of a word as a token."""
    vocab = [bytes([byte]) for byte in range(256)]
    return WordPieceCounter(vocab, vocab)
