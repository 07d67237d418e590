"""Sample document texts for the brute-force reference implementations of the operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def medium_texts(medium_data):
    rows = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
