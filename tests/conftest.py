import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.operators.timeline import BLOCK_ROWS_SETTING
from footfall.session import build_session
from footfall.sinks.parquet import ParquetStore
from tests.odd_tables import generate_edge_case_events, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose any hidden dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_events())


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write all input tables with no scan events."""
    return write_tables(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the block size so that any key with more than a few rows is treated as a hot key."""
    spark.conf.set(BLOCK_ROWS_SETTING, "5")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)
