"""The lifecycle shared by all streaming jobs: start, catch up, stop, resume and finish."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import format_duration
from footfall.session import UNCOMPRESSED_CACHE_SETTINGS, cached, configured, is_local
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import WriteId

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# For state that grows with the number of visitors and must be kept off-heap.
LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
# For one row of state per area, which arrives pre-aggregated; more partitions would only add commit files.
SMALL_STATE_SETTINGS = {_SHUFFLE_PARTITIONS_SETTING: "4"}
# In update mode a no-data batch emits nothing, and the next batch evicts old state anyway.
SKIP_NO_DATA_BATCHES_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

# Jobs may be started from several threads, but must not see each other's settings.
_QUERY_START_LOCK = threading.Lock()


def _get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Cap shuffle partitions at the core count in local mode: more add no parallelism, and Spark never coalesces stateful ones."""
    if not is_local(spark):
        return {}
    return {
        _SHUFFLE_PARTITIONS_SETTING: str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
                spark.sparkContext.defaultParallelism,
            )
        )
    }


class StreamJob(ABC):
    """A streaming query with its checkpoint and working tables in `workspace`.

    A job recreated on the same workspace resumes where the previous one stopped.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, workspace: ParquetStore):
        self.workspace = workspace

    @abstractmethod
    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation."""

    @abstractmethod
    def write(self, batch: DataFrame, write_id: WriteId) -> None:
        """Write one micro-batch. After a failure it is retried with the same rows and write ID."""

    def finish(self, stream: DataFrame, history: DataFrame) -> None:
        """Flush output that is still waiting for later events. Call this after `catch_up`, while the input is idle.

        `history` is a table of all rows that `stream` has delivered. The job can be restarted afterwards.
        """

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`. If it is None, process the available data and stop."""
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": format_duration(every)}
        )
        writer = (
            self.plan(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.workspace.path}/checkpoint")
            .trigger(**trigger)
        )
        spark = stream.sparkSession
        with _QUERY_START_LOCK, configured(
            spark,
            {
                **UNCOMPRESSED_CACHE_SETTINGS,
                **_get_local_mode_settings(spark),
                **self.settings,
            },
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        self.start(stream).awaitTermination()

    def run_to_end(self, stream: DataFrame, history: DataFrame) -> None:
        self.catch_up(stream)
        self.finish(stream, history)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.write(batch, WriteId(query_id, batch_id))


class AggregationJob(StreamJob):
    """A streaming aggregation whose state is managed by Spark's state store."""

    @abstractmethod
    def publish(self, df: DataFrame, write_id: WriteId) -> None:
        """Write the rows emitted by the aggregation."""

    def write(self, batch: DataFrame, write_id: WriteId) -> None:
        # Spark 4.1 cannot cache a micro-batch that reports an output ordering; `coalesce` clears it.
        df = batch.coalesce(
            int(batch.sparkSession.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        )
        # Spark only commits state once the batch is fully evaluated, which a table that has already
        # seen the write ID would skip. Count to force evaluation, and cache to avoid recomputation.
        with cached(df):
            if df.count():
                self.publish(df, write_id)
