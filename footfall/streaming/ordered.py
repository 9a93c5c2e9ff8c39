"""Jobs that must process events in order: stays, moves, deadlines and alert levels.

A keyed state operator would send all scans of an area or of a shared pass to one Python task.
These jobs instead apply the batch operators, which stay in the JVM and split hot keys, to each
micro-batch, and persist the small amount of cross-batch state in tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from copy import copy
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import reduce
from typing import NamedTuple, Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import MICROSECOND, date_before, time_literal, on_or_after
from footfall.functions.scans import filter_date_range
from footfall.operators.lateness import WATERMARK_DELAY
from footfall.schemas import EVENT_COLUMNS, Layout
from footfall.session import ScratchSpace, cached
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import WriteId, Table, replace_matching
from footfall.streaming.job import StreamJob
from footfall.streaming.memory import KeyedStateSnapshots, ThresholdHistory

BUFFERED_EVENTS = Layout("waiting_events", EVENT_COLUMNS)
LATE_EVENTS = replace(BUFFERED_EVENTS, name="late_events")


class RuleResult(NamedTuple):
    """The result of applying a `Rule` to a batch of events."""

    found: DataFrame
    """Rows to append to the output table."""
    closings: DataFrame
    """End-of-day state snapshots for each key and date (`as_of`) with a change. Rows marked `done` are tombstones."""
    shared: DataFrame | None = None
    """An intermediate DataFrame from which both are derived, if it is worth caching."""


class Rule(ABC):
    """The stateful processing logic that an `OrderedJob` applies."""

    carry: Layout
    """Table spec for the per-key state persisted between batches."""
    has_few_keys = False
    """Whether to load the full state, which for few keys is cheaper than finding the keys in a batch."""
    subject: str
    """A key column shared by the events, output and state. Each value is processed independently."""
    clock = "event_time"
    """The timestamp column used to order events."""
    patience: timedelta | None = None
    """State TTL: how long an event can affect later output. None means no limit."""
    thresholds: Callable[[], DataFrame] | None = None
    """Reads the current thresholds, if the rule uses any."""

    def judging_by(self, thresholds: DataFrame) -> Self:
        pinned_rule = copy(self)
        pinned_rule.thresholds = lambda: thresholds
        return pinned_rule

    @abstractmethod
    def usable(self, events: DataFrame) -> DataFrame:
        """Return the events this rule applies to."""

    @abstractmethod
    def advance(
        self,
        state: DataFrame,
        events: DataFrame,
        watermark: datetime,
        max_rows: int | None = None,
    ) -> RuleResult:
        """Apply the rule to `events`. `max_rows` is an upper bound on their row count, if known.

        The events follow all those reflected in `state`, and no event before `watermark` is still pending.
        """


class OrderedJob(StreamJob):
    """Buffers events for `lateness`, applies a `Rule` to them in order, and appends the results to `output_table`.

    Events that arrive behind the watermark are stored in `late`. `finish` reconciles them, so the output
    matches in-order processing regardless of how the input was batched. It backfills only from the
    date of the earliest late event, using the thresholds that were in effect at the time.

    Each step writes three tables in order: output, state, event buffer. Each is computed only from
    tables the step has not yet written, so a retry just completes the missing writes.
    """

    def __init__(
        self,
        workspace: ParquetStore,
        rule: Rule,
        output_table: Table,
        lateness: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(workspace)
        self._rule = rule
        self._log = output_table
        self._lateness = lateness
        self.carry = KeyedStateSnapshots(workspace, rule.carry)
        self._thresholds = ThresholdHistory(workspace)
        self._waiting = workspace.table(BUFFERED_EVENTS)
        self.late = workspace.table(LATE_EVENTS)

    def plan(self, stream: DataFrame) -> DataFrame:
        return BUFFERED_EVENTS.conform(self._rule.usable(stream))

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        self.complete_interrupted_finish()
        return super().start(stream, every)

    def write(self, batch: DataFrame, write_id: WriteId) -> None:
        if self._waiting.has(write_id):
            return
        watermark, max_time, _ = self._position()
        time_col = F.col(self._rule.clock)
        is_late = F.coalesce(time_col < time_literal(watermark), F.lit(False))
        flagged_events = batch.withColumn("is_late", is_late).union(
            self._waiting.read().withColumn("is_late", F.lit(False))
        )
        batch_max_time, late_count, total_count = flagged_events.agg(
            F.max(time_col), F.count_if("is_late"), F.count("*")
        ).collect()[0]
        if batch_max_time is None:
            return
        if late_count:
            self.late.append(batch.filter(is_late), write_id)
        max_time = max(batch_max_time, max_time or batch_max_time)
        watermark = max(max_time - self._lateness, watermark or datetime.min)
        self._step(
            flagged_events.filter(~F.col("is_late")).drop("is_late"),
            watermark,
            max_time,
            write_id,
            total_count,
        )

    def finish(self, stream: DataFrame, history: DataFrame) -> None:
        self.release_waiting()
        late_events = self.late.read()
        if not late_events.isEmpty():
            self._fold_in_late(
                history, late_events.agg(F.min(self._rule.clock)).collect()[0][0].date()
            )

    def release_waiting(self) -> None:
        """Flush the buffered events by advancing the watermark past the latest event."""
        watermark, max_time, write_id = self._position()
        if max_time is not None and watermark <= max_time:
            self._step(
                self._waiting.read(),
                max_time + MICROSECOND,
                max_time,
                _get_flush_write_id(write_id),
            )

    def complete_interrupted_finish(self) -> None:
        """Complete the flush of a failed `finish` so that the next batch does not duplicate its output."""
        if (write_id := self._position()[2]) and self._log.has(
            _get_flush_write_id(write_id)
        ):
            self.release_waiting()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Persist the batch: a step uses it many times, and each use would re-read all columns from the source.
        # Use disk only, because a backlog can be arbitrarily large and the sorts need the memory.
        try:
            super()._on_batch(batch.persist(StorageLevel.DISK_ONLY), batch_id)
        finally:
            batch.unpersist()

    def _position(self) -> tuple[datetime | None, datetime | None, WriteId | None]:
        """Return the watermark, maximum timestamp seen and write ID as of the last completed step."""
        metadata = self._waiting.note()
        if not metadata:
            return None, None, None
        return (
            datetime.fromisoformat(metadata["watermark"]),
            datetime.fromisoformat(metadata["newest"]),
            WriteId(*metadata["label"]),
        )

    def _step(
        self,
        events: DataFrame,
        watermark: datetime,
        max_time: datetime,
        write_id: WriteId,
        max_rows: int | None = None,
    ) -> None:
        rule = self._rule
        is_ready = F.col(self._rule.clock) < time_literal(watermark)
        previous_watermark = self._position()[0]
        if previous_watermark and previous_watermark.date() < watermark.date():
            self.carry.settle()
        if rule.thresholds:
            rule = rule.judging_by(
                self._thresholds.record(
                    rule.thresholds(), previous_watermark or datetime.min
                )
            )
        # With a TTL, a key can expire without new events, so load the full state. The TTL also bounds its size.
        state = self.carry.current(
            None if rule.patience or rule.has_few_keys else events.filter(is_ready)
        )
        result = rule.advance(
            state, events.filter(is_ready), min(watermark, max_time), max_rows
        )
        with _cache_shared_rows(result):
            self._log.append(result.found, write_id)
            self.carry.update(result.closings, write_id)
        progress = {
            "watermark": watermark.isoformat(),
            "newest": max_time.isoformat(),
            "label": write_id,
        }
        self._waiting.replace(events.filter(~is_ready), write_id, note=progress)

    def _fold_in_late(self, history: DataFrame, since: date) -> None:
        """Reprocess the visitors or areas that had late events, and replace their output from `since` onward."""
        rule, max_time = self._rule, self._position()[1]
        start_date = date_before(
            datetime.combine(since, time.min), rule.patience or timedelta(0)
        )
        uses_event_time = rule.clock == "event_time"
        history = (
            filter_date_range(history, start_date)
            if uses_event_time
            else history.filter(on_or_after(rule.clock, start_date))
        )
        with ScratchSpace(self.workspace.spark) as scratch:
            affected_keys = scratch.keep(
                self.late.read().select(rule.subject).distinct()
            )
            events = scratch.keep(
                self.plan(history).join(affected_keys, rule.subject, "left_semi")
            )
            snapshots, outputs = (
                scratch.keep(self.carry.closings_before(start_date, affected_keys)),
                [],
            )
            for period_rule, period_events in self._periods(events, start_date):
                result = period_rule.advance(
                    self.carry.latest(snapshots), period_events, max_time
                )
                with _cache_shared_rows(result):
                    outputs.append(scratch.keep(self._log.layout.conform(result.found)))
                    snapshots = scratch.keep(
                        self.carry.extended(snapshots, result.closings)
                    )
            replace_matching(
                self._log, reduce(DataFrame.union, outputs), affected_keys, since
            )
            self.carry.update(snapshots)
        self.late.replace(LATE_EVENTS.empty(self.workspace.spark))

    def _periods(
        self, events: DataFrame, start_date: date
    ) -> Iterator[tuple[Rule, DataFrame]]:
        """Split `events` at each threshold change, pairing each period with a rule pinned to its thresholds."""
        if not self._rule.thresholds:
            yield self._rule, events
            return
        time_col = F.col(self._rule.clock)
        for start, end, thresholds in self._thresholds.periods(start_date):
            yield self._rule.judging_by(thresholds), events.filter(
                (time_col >= time_literal(start)) & (time_col < time_literal(end))
            )


def _get_flush_write_id(write_id: WriteId) -> WriteId:
    """Return the write ID of the step that flushes the buffered events after the batch with `write_id`."""
    return WriteId(f"{write_id.writer}-finish", write_id.number)


def _cache_shared_rows(result: RuleResult) -> AbstractContextManager:
    return nullcontext() if result.shared is None else cached(result.shared)
