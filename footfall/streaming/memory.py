"""State that ordered jobs persist between batches, versioned so it can be restored to the start of any date."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date, datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.ranking import last_row_per_key
from footfall.schemas import AREA_THRESHOLDS, Layout
from footfall.session import ScratchSpace
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import WriteId


class KeyedStateSnapshots:
    """Per-key state, stored as an end-of-day snapshot for each date (`as_of`) on which the key had events.

    A snapshot marked `done` is a tombstone. A batch rewrites only the recent snapshots, which are compacted
    about once a day. Each key's latest snapshot moves to a hash-bucketed table, so a batch reads only the
    buckets containing its keys. Older snapshots are partitioned by the date on which they were superseded.
    """

    def __init__(self, workspace: ParquetStore, layout: Layout):
        self._spark = workspace.spark
        self._layout = layout
        self._keys = list(layout.keys)
        columns = {**layout.columns, "as_of": "date"}
        self._settled = workspace.table(replace(layout, columns=columns))
        self._recent = workspace.table(
            Layout(
                f"{layout.name}_recent",
                {**columns, "done": "boolean"},
                (*layout.keys, "as_of"),
            )
        )
        self._superseded = workspace.table(
            Layout(
                f"{layout.name}_superseded",
                {**columns, "until": "date"},
                (*layout.keys, "until"),
                "until",
            )
        )

    def current(self, events: DataFrame | None = None) -> DataFrame:
        """Return the current state of the keys in `events`, or of all keys if it is None."""
        if events is None:
            return self.latest(self._ranked(self._recent.read(), self._settled.read()))
        keys = events.select(self._keys).distinct()
        unmatched_keys = keys.join(self._recent.read(), self._keys, "left_anti")
        return self.latest(
            self._ranked(
                self._recent.matching(keys), self._settled.matching(unmatched_keys)
            )
        )

    def closings_before(self, cutoff_date: date, filter_keys: DataFrame) -> DataFrame:
        """Return the latest snapshot before `cutoff_date` for each key that matches a row of `filter_keys`."""
        older = self._settled.matching(filter_keys).union(
            self._superseded.read(since=cutoff_date).drop("until")
        )
        snapshots = self._ranked(self._recent.read(), older).join(
            filter_keys, filter_keys.columns, "left_semi"
        )
        return last_row_per_key(
            snapshots.filter(F.col("as_of") < cutoff_date.isoformat()),
            self._keys,
            ["as_of", "rank"],
        )

    def latest(self, snapshots: DataFrame) -> DataFrame:
        """Return the latest state per key, excluding tombstoned keys. The higher `rank` breaks ties on date."""
        return self._layout.conform(
            last_row_per_key(snapshots, self._keys, ["as_of", "rank"]).filter(
                ~F.col("done")
            )
        )

    def extended(self, snapshots: DataFrame, newer: DataFrame) -> DataFrame:
        """Merge `newer` into `snapshots`, returning one row per key and date, ranked for `latest`."""
        return last_row_per_key(
            self._ranked(self._recent.layout.conform(newer), snapshots),
            [*self._keys, "as_of"],
            ["rank"],
        )

    def update(self, snapshots: DataFrame, write_id: WriteId | None = None) -> None:
        self._recent.upsert(snapshots, write_id)

    def settle(self) -> None:
        """Compact the recent snapshots. The logical state is unchanged, so this is safe to interrupt and retry."""
        recent = self._recent.read()
        valid_until = F.lead("as_of").over(
            Window.partitionBy(self._keys).orderBy("as_of", "rank")
        )
        with ScratchSpace(self._spark) as scratch:
            snapshots = self._ranked(
                recent, self._settled.matching(recent.select(self._keys))
            )
            snapshots = scratch.keep(snapshots.withColumn("until", valid_until))
            self._superseded.upsert(
                snapshots.filter("until > as_of"), delete=F.col("done")
            )
            self._settled.upsert(
                snapshots.filter("until IS NULL"), delete=F.col("done")
            )
        self._recent.replace(self._recent.layout.empty(self._spark))

    @staticmethod
    def _ranked(newer: DataFrame, older: DataFrame) -> DataFrame:
        older = (
            older if "done" in older.columns else older.withColumn("done", F.lit(False))
        )
        return newer.withColumn("rank", F.lit(1)).unionByName(
            older.withColumn("rank", F.lit(0))
        )


class ThresholdHistory:
    """Tracks the threshold versions a job has applied and the time each took effect."""

    def __init__(self, workspace: ParquetStore):
        layout = Layout(
            "thresholds_in_force",
            {**AREA_THRESHOLDS.columns, "version": "int"},
            split_by="version",
        )
        self._table = workspace.table(layout)

    def record(self, thresholds: DataFrame, effective_from: datetime) -> DataFrame:
        """Store `thresholds` as a new version starting at `effective_from` if they changed, and return the stored copy."""
        metadata = self._table.note()
        start_times = metadata.get("starts", [])
        digest = thresholds.agg(
            F.bit_xor(F.xxhash64(F.to_json(F.struct(*AREA_THRESHOLDS.columns))))
        ).collect()[0][0]
        if not metadata or digest != metadata["digest"]:
            new_version = thresholds.withColumn("version", F.lit(len(start_times)))
            start_times = [*start_times, effective_from.isoformat()]
            self._table.append(
                new_version, note={"digest": digest, "starts": start_times}
            )
        return self._version(len(start_times) - 1)

    def periods(self, since: date) -> Iterator[tuple[datetime, datetime, DataFrame]]:
        """Yield the start, end and thresholds of each version in effect on or after `since`."""
        start_times = [
            *map(datetime.fromisoformat, self._table.note()["starts"]),
            datetime.max,
        ]
        for version, (start, end) in enumerate(pairwise(start_times)):
            if end > max(start, datetime.combine(since, time.min)):
                yield start, end, self._version(version)

    def _version(self, version: int) -> DataFrame:
        return self._table.read().filter(F.col("version") == version)
