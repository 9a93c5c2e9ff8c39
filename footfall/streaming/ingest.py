"""Ingest the topic into the event archive, which all downstream jobs stream from."""

from collections.abc import Callable
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import time_literal
from footfall.functions.scans import SCAN_DEDUP_KEYS, located
from footfall.operators.decoding import (
    get_valid_events,
    decode,
    get_rejected_messages,
    with_repaired_times,
)
from footfall.operators.quality import first_copies
from footfall.schemas import EVENTS, MESSAGES, QUARANTINE
from footfall.session import cached
from footfall.sinks.archive import Archive
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import WriteId
from footfall.streaming.job import StreamJob


class BadMessagePolicy(StrEnum):
    FAIL = "fail"
    DROP = "drop"
    QUARANTINE = "quarantine"


class BadMessageError(ValueError):
    """Raised when a message cannot be decoded and the policy is `BadMessagePolicy.FAIL`."""


class IngestJob(StreamJob):
    """Decodes each message once. Valid events go to `archive`, rejected messages to `quarantine` with a reason."""

    def __init__(
        self,
        workspace: ParquetStore,
        on_bad_message: BadMessagePolicy = BadMessagePolicy.QUARANTINE,
    ):
        super().__init__(workspace)
        self._on_bad_message = BadMessagePolicy(on_bad_message)
        self.archive = Archive(
            workspace.spark, f"{workspace.path}/{EVENTS.name}", EVENTS
        )
        self.quarantine = Archive(
            workspace.spark, f"{workspace.path}/{QUARANTINE.name}", QUARANTINE
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return MESSAGES.conform(stream)

    def write(self, batch: DataFrame, write_id: WriteId) -> None:
        # Duplicates are identical rows, so `distinct` collapses any number of them before the shuffle.
        decoded = decode(batch.distinct()).withColumn(
            "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
        )
        with cached(decoded):
            if self._on_bad_message is BadMessagePolicy.FAIL and (
                bad_message := get_rejected_messages(decoded).first()
            ):
                raise BadMessageError(
                    f"message {bad_message.message_id}: {bad_message.reason}"
                )
            self.archive.add(get_valid_events(decoded))
            if self._on_bad_message is BadMessagePolicy.QUARANTINE:
                self.quarantine.add(get_rejected_messages(decoded))

    def replay(
        self,
        repair: Callable[[DataFrame], DataFrame] = with_repaired_times,
        arriving_at: datetime | None = None,
    ) -> None:
        """Archive the quarantined messages that are valid after `repair`. Run this while the job is stopped.

        Streaming jobs treat them as late scans. Nightly jobs select by arrival time, so pass the current time as
        `arriving_at` to include them there too. The originals stay in quarantine, and replaying is idempotent.
        """
        messages = self.quarantine.read().withColumn(
            "arrived_at", F.greatest("arrived_at", time_literal(arriving_at))
        )
        with cached(get_valid_events(decode(repair(messages)))) as recovered:
            self.archive.add(recovered)


class DeduplicationJob(StreamJob):
    """Deduplicates scans into `cleaned`, keeping the first occurrence of each.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. Each batch is
    instead checked against the cleaned table, reading only the dates present in the batch.
    """

    def __init__(self, workspace: ParquetStore):
        super().__init__(workspace)
        self.cleaned = Archive(
            workspace.spark,
            f"{workspace.path}/cleaned_events",
            EVENTS,
            identity=SCAN_DEDUP_KEYS,
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return EVENTS.conform(located(stream))

    def write(self, batch: DataFrame, write_id: WriteId) -> None:
        self.cleaned.add(first_copies(batch))
