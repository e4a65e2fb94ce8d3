import os
from pathlib import Path

import pytest

from scorebox.session import build_session
from tests import oddities


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample dataset with all edge-case rows added."""
    return oddities.write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )
