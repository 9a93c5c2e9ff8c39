"""A console sink that prints writes as a changelog, for trying out jobs on a feed.

Each line contains the change type, the table name and the row as JSON:

    new area_realtime_stats {"area_id":"lake","current_visitors":7}
    withdrawn area_realtime_stats {"area_id":"lake","current_visitors":7}
    corrected area_realtime_stats {"area_id":"lake","current_visitors":9}

Executors write the lines to text files, so the output is never truncated, regardless of its size.
"""

import uuid
from collections.abc import Callable
from datetime import date
from typing import TextIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.schemas import TIMESTAMP_TYPE, Layout
from footfall.session import cached
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import DELETE_FLAG_COLUMN, WriteId, to_change_rows

NEW = "new"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"


class ConsoleStore:
    """A `Store` that writes changelog files under `backing_store` and echoes each line to `output_stream`, if given."""

    def __init__(
        self, backing_store: ParquetStore, output_stream: TextIO | None = None
    ):
        self._workspace = backing_store
        self._terminal = output_stream

    def table(self, layout: Layout) -> "PrintedTable":
        return PrintedTable(self._workspace, layout, self._terminal)


class PrintedTable:
    """A `Table` that maintains a snapshot of its current rows and prints each write as a diff against it."""

    def __init__(
        self, backing_store: ParquetStore, layout: Layout, output_stream: TextIO | None
    ):
        self.layout = layout
        self._spark = backing_store.spark
        self._terminal = output_stream
        self._pages = f"{backing_store.path}/printed"
        self._standing = backing_store.table(layout)

    def create(self) -> None:
        self._standing.create()

    def has(self, write_id: WriteId) -> bool:
        return self._standing.has(write_id)

    def read(self, since: date | None = None) -> DataFrame:
        return self._standing.read(since)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        return self._standing.matching(keys_df)

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        with cached(self.layout.conform(df)) as new_df:
            self._print(
                new_df.withColumn("mark", F.lit(NEW)),
                write_id,
                lambda metadata: self._standing.append(new_df, write_id, metadata),
            )

    def upsert(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        delete: Column | None = None,
    ) -> None:
        keys = self.layout.keys
        is_deleted = F.col(DELETE_FLAG_COLUMN)
        is_insert = (F.col("mark") == CORRECTED) & (
            F.count("*").over(Window.partitionBy(*keys)) == 1
        )
        with cached(to_change_rows(self.layout, df, delete)) as changes_df:
            changelog_df = self._difference(
                self.matching(changes_df.select(*keys)),
                changes_df.filter(~is_deleted).drop(DELETE_FLAG_COLUMN),
            )
            changelog_df = changelog_df.withColumn(
                "mark", F.when(is_insert, NEW).otherwise(F.col("mark"))
            )
            self._print(
                changelog_df,
                write_id,
                lambda metadata: self._standing.upsert(
                    changes_df, write_id, is_deleted, metadata
                ),
            )

    def replace(
        self, df: DataFrame, write_id: WriteId | None = None, since: date | None = None
    ) -> None:
        with cached(self.layout.conform(df)) as new_df:
            changelog_df = self._difference(self.read(since), new_df)
            self._print(
                changelog_df,
                write_id,
                lambda metadata: self._standing.replace(
                    new_df, write_id, since, metadata
                ),
            )

    def printed(self) -> DataFrame:
        """Reconstruct the current rows from the printed changelog alone, applying all updates and retractions."""
        log_paths = [
            f"{self._pages}/{name}" for name in self._standing.note().get("pages", [])
        ]
        if not log_paths:
            return self.layout.empty(self._spark)
        parts = F.split("value", " ", 3)
        row = F.from_json(
            parts[2], self.layout.ddl.replace(TIMESTAMP_TYPE, "string")
        ).alias("row")
        parsed_df = self._spark.read.text(log_paths).select(
            row, F.when(parts[0] == WITHDRAWN, -1).otherwise(1).alias("sign")
        )
        return self.layout.conform(self._netted(parsed_df.select("row.*", "sign")))

    def _netted(self, signed_df: DataFrame) -> DataFrame:
        """Sum `sign` into `net` for each distinct row, and return `abs(net)` copies of that row."""
        net_counts_df = (
            signed_df.groupBy(*self.layout.columns)
            .agg(F.sum("sign").alias("net"))
            .filter("net != 0")
        )
        return net_counts_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.abs("net")))
        )

    def _difference(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        diff_df = self._netted(
            before_df.withColumn("sign", F.lit(-1)).union(
                after_df.withColumn("sign", F.lit(1))
            )
        )
        return diff_df.withColumn(
            "mark", F.when(F.col("net") < 0, WITHDRAWN).otherwise(CORRECTED)
        )

    def _print(
        self,
        changelog_df: DataFrame,
        write_id: WriteId | None,
        commit: Callable[[dict], None],
    ) -> None:
        """Write a changelog segment. It is only visible once `commit` records it, so retries are not printed twice."""
        if write_id and self.has(write_id):
            return
        columns = self.layout.columns.items()
        fields = (
            F.col(name).cast("string").alias(name) if dtype == TIMESTAMP_TYPE else name
            for name, dtype in columns
        )
        line = F.concat_ws(
            " ", "mark", F.lit(self.layout.name), F.to_json(F.struct(*fields))
        )
        segment_id = uuid.uuid4().hex
        changelog_df.sortWithinPartitions(*self.layout.keys, F.desc("mark")).select(
            line
        ).write.text(f"{self._pages}/{segment_id}")
        commit({"pages": [*self._standing.note().get("pages", []), segment_id]})
        if self._terminal:
            for (text,) in self._spark.read.text(
                f"{self._pages}/{segment_id}"
            ).toLocalIterator():
                self._terminal.write(f"{text}\n")
            self._terminal.flush()
