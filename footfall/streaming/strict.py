"""Jobs whose watermark advances after every row, as in a record-at-a-time stream processor.

Given input in arrival order, they drop the same rows regardless of batching. Dropped rows are kept in a side table.
"""

from abc import abstractmethod
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import MINUTE
from footfall.functions.scans import is_entry, is_exit, located
from footfall.operators.lateness import (
    WATERMARK_DELAY,
    is_behind_watermark,
    with_minute_closed,
    with_prior_max_event_time,
)
from footfall.operators.traffic import aggregate_per_period
from footfall.schemas import EVENT_COLUMNS, STAYS, TRAFFIC, Layout
from footfall.session import cached
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import WriteId, Table, merge_increments
from footfall.streaming.job import StreamJob
from footfall.streaming.ordered import OrderedJob
from footfall.streaming.rules import StayRule

DROPPED_EVENTS = Layout("dropped_events", EVENT_COLUMNS)
STRICT_TRAFFIC = Layout(
    "strict_traffic",
    {**TRAFFIC.columns, "dropped_rows": "bigint"},
    TRAFFIC.keys,
    TRAFFIC.split_by,
)
STRICT_STAYS = Layout(
    "strict_stays",
    {"entry_event_id": "bigint", **STAYS.columns},
    split_by=STAYS.split_by,
)


class LateDropJob(StreamJob):
    """Base job that flags late rows, processes the batch, and appends the late rows to the `dropped` table."""

    def __init__(self, workspace: ParquetStore, delay: timedelta):
        super().__init__(workspace)
        self._delay = delay
        self.dropped = workspace.table(DROPPED_EVENTS)

    @abstractmethod
    def flagged(
        self, batch: DataFrame, prior_max_time: datetime | None
    ) -> AbstractContextManager[DataFrame]:
        """Add the `is_dropped` flag to the batch. `prior_max_time` is the maximum event time of earlier batches."""

    @abstractmethod
    def consume(self, flagged_batch: DataFrame, write_id: WriteId) -> None:
        """Process a batch produced by `flagged`."""

    def plan(self, stream: DataFrame) -> DataFrame:
        return DROPPED_EVENTS.conform(located(stream))

    def write(self, batch: DataFrame, write_id: WriteId) -> None:
        if self.dropped.has(write_id):
            return
        batch_max_time = batch.agg(F.max("event_time")).collect()[0][0]
        if batch_max_time is None:
            return
        prior_max_iso = self.dropped.note().get("newest")
        prior_max_time = prior_max_iso and datetime.fromisoformat(prior_max_iso)
        with self.flagged(batch, prior_max_time) as flagged_batch:
            self.consume(flagged_batch, write_id)
            # Write this last, because its commit metadata advances the watermark for the next batch.
            progress = {
                "newest": max(
                    batch_max_time, prior_max_time or batch_max_time
                ).isoformat()
            }
            self.dropped.append(
                flagged_batch.filter("is_dropped"), write_id, note=progress
            )


class LateDropTrafficJob(LateDropJob):
    """Aggregates traffic per minute, closing each window once an event `delay` past its end has arrived."""

    def __init__(
        self, workspace: ParquetStore, table: Table, delay: timedelta = WATERMARK_DELAY
    ):
        super().__init__(workspace, delay)
        self._table = table

    def flagged(
        self, batch: DataFrame, prior_max_time: datetime | None
    ) -> AbstractContextManager[DataFrame]:
        flagged_batch = with_minute_closed(batch, self._delay, prior_max_time)
        return nullcontext(
            flagged_batch.withColumnRenamed("minute_closed", "is_dropped")
        )

    def consume(self, flagged_batch: DataFrame, write_id: WriteId) -> None:
        is_dropped = F.col("is_dropped")
        conditions = {
            "in_count": is_entry() & ~is_dropped,
            "out_count": is_exit() & ~is_dropped,
            "dropped_rows": is_dropped,
        }
        count_exprs = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        minute_counts = aggregate_per_period(
            flagged_batch, ["area_id"], MINUTE, *count_exprs
        )
        merge_increments(
            self._table,
            minute_counts,
            write_id,
            *(F.sum(name).alias(name) for name in conditions)
        )


class LateDropStayJob(LateDropJob):
    """Computes stays in event-time order from rows that arrive less than `delay` behind the maximum event time."""

    def __init__(
        self,
        workspace: ParquetStore,
        log_table: Table,
        delay: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(workspace, delay)
        self._stays = OrderedJob(workspace, StayRule(), log_table, delay)

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        self._stays.complete_interrupted_finish()
        return super().start(stream, every)

    def flagged(
        self, batch: DataFrame, prior_max_time: datetime | None
    ) -> AbstractContextManager[DataFrame]:
        is_dropped = is_behind_watermark(self._delay).alias("is_dropped")
        return cached(
            with_prior_max_event_time(batch, prior_max_time).select(
                *batch.columns, is_dropped
            )
        )

    def consume(self, flagged_batch: DataFrame, write_id: WriteId) -> None:
        self._stays.write(
            self._stays.plan(flagged_batch.filter(~F.col("is_dropped"))), write_id
        )

    def finish(self, stream: DataFrame, history: DataFrame) -> None:
        self._stays.release_waiting()
