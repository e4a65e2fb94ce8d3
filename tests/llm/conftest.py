from pathlib import Path

import pytest
from pyspark.sql import GroupedData


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    """Return the directory of the 1,000-document sample dataset."""
    return data_root / "sf0.01"


@pytest.fixture
def block_counts(monkeypatch) -> list[int]:
    """Record the output row count of each `applyInArrow` call."""
    counts = []
    original_apply = GroupedData.applyInArrow

    def apply_spy(grouped_data, func, schema):
        blocks_df = original_apply(grouped_data, func, schema)
        counts.append(blocks_df.count())
        return blocks_df

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_spy)
    return counts
