from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample: str) -> list[tuple]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
