import pytest

from tests.support import read_parquet_rows


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return a (doc_id, text) tuple for every document in the test data directory."""
    return [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(data_dir, "documents")
    ]
