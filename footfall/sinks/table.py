"""Storage-agnostic interfaces and helpers for output tables."""

from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import on_or_after
from footfall.schemas import Layout

DELETE_FLAG_COLUMN = "is_deleted"


class WriteId(NamedTuple):
    """Identifies a write by its writer, such as a streaming query ID, and that writer's increasing sequence number."""

    writer: str
    number: int


class Table(Protocol):
    """A single-writer table with atomic writes.

    Writes accept an optional `write_id`. The table tracks each writer's last committed sequence number and skips
    writes at or below it, which turns Spark's at-least-once `foreachBatch` into exactly-once results.
    """

    layout: Layout

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""

    def has(self, write_id: WriteId) -> bool:
        """Return whether the write with this ID has been committed."""

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current rows. For a date-partitioned table, `since` restricts the read to that date and later."""

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on all of its columns, which must include the table's `split_by` column."""

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Append rows to a table that has no primary key."""

    def upsert(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        delete: Column | None = None,
    ) -> None:
        """Insert or update rows by primary key, one row per key. Where `delete` is true, delete the key instead."""

    def replace(
        self, df: DataFrame, write_id: WriteId | None = None, since: date | None = None
    ) -> None:
        """Overwrite the table with `df`. For a date-partitioned table, `since` limits the overwrite to that date and later."""


class Store(Protocol):
    """A storage backend for output tables."""

    def table(self, layout: Layout) -> Table:
        """Return the table named by `layout`."""


def to_change_rows(layout: Layout, df: DataFrame, delete: Column | None) -> DataFrame:
    """Conform `df` to the table schema and append the delete flag column."""
    is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
    return layout.conform(
        df.withColumn(DELETE_FLAG_COLUMN, is_deleted), DELETE_FLAG_COLUMN
    )


def merge_increments(
    table: Table, increments_df: DataFrame, write_id: WriteId, *aggregates: Column
) -> None:
    """Merge `increments_df` into a keyed table, using `aggregates` to combine each existing row with its increment."""
    keys = list(table.layout.keys)
    existing_df = table.matching(increments_df.select(keys))
    table.upsert(
        existing_df.unionByName(increments_df).groupBy(*keys).agg(*aggregates), write_id
    )


def replace_matching(
    table: Table, df: DataFrame, keys_df: DataFrame, since: date | None = None
) -> None:
    """Replace the rows that match `keys_df` on all of its columns with `df`. Rows dated before `since` are preserved."""
    df = table.layout.conform(df)
    if since:
        df = df.filter(on_or_after(table.layout.split_by, since))
    table.replace(
        table.read(since).join(keys_df, keys_df.columns, "left_anti").unionByName(df),
        since=since,
    )
