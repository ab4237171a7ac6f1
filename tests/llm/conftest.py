import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the directory containing the sample tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
