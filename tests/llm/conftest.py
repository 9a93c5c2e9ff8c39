from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from footfall.session import configured


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small test tables span multiple shuffle partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
