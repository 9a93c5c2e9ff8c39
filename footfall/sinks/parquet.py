"""Partitioned Parquet output tables in which each write touches only the affected partitions.

This works like Spark's dynamic partition overwrite, except that new partitions are written alongside the old ones
and a small manifest in `_table` then lists the active directories. A crash therefore loses no data, and files from
earlier runs are never deleted. The manifest also stores the table's schema and primary key.
"""

import uuid
from collections import deque
from collections.abc import Iterable
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.files import MAX_RETAINED_VERSIONS, HadoopDirectory, StateFile
from footfall.schemas import Layout
from footfall.session import cached, new_scratch_path
from footfall.sinks.table import DELETE_FLAG_COLUMN, WriteId, to_change_rows

_MANIFEST_NAME = "_table"


class IncrementalWrite(NamedTuple):
    """One in a sequence of writes that insert rows with new keys and delete existing rows."""

    lasting: DataFrame
    """Permanent rows: inserts that no write in the sequence deletes."""
    passing: DataFrame
    """Transient rows: inserts that a later write in the sequence deletes."""
    removed: DataFrame
    label: WriteId


class ParquetTable:
    """A `Table` backed by a Parquet directory. Writes can attach small metadata as `note`, such as a job's progress."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.layout = layout
        self._spark = spark
        self._root = HadoopDirectory(spark, path)
        self._contents = StateFile(spark, f"{path}/{_MANIFEST_NAME}")
        self._written_here: set[str] = set()
        self._replaced: deque[list[str]] = deque()

    def create(self) -> None:
        if (manifest := self._state()) != self._contents.read():
            self._contents.write(manifest)

    def has(self, write_id: WriteId) -> bool:
        return write_id.number <= self._state()["labels"].get(write_id.writer, -1)

    def note(self) -> dict:
        """Return the metadata of the latest write, or an empty dict if there is none."""
        return self._state()["note"]

    def read(self, since: date | None = None) -> DataFrame:
        return self._scan(self._folders(since))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        return (
            self._scan(self._folders_of(keys_df))
            .join(keys_df, keys_df.columns, "left_semi")
            .select(*self.layout.columns)
        )

    def append(
        self, df: DataFrame, write_id: WriteId | None = None, note: dict | None = None
    ) -> None:
        self._write([self._part(df)], [], write_id, note)

    def upsert(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        delete: Column | None = None,
        note: dict | None = None,
    ) -> None:
        changes_df = to_change_rows(self.layout, df, delete)
        if not self._folders():
            self._write(
                [self._part(changes_df.filter(~F.col(DELETE_FLAG_COLUMN)))],
                [],
                write_id,
                note,
            )
            return
        with cached(changes_df):
            affected_dirs = self._folders_of(changes_df)
            unchanged_df = self._scan(affected_dirs).join(
                changes_df, list(self.layout.keys), "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                changes_df.filter(~F.col(DELETE_FLAG_COLUMN)).drop(DELETE_FLAG_COLUMN)
            )
            self._write([self._part(merged_df)], affected_dirs, write_id, note)

    def amend(self, writes: Iterable[IncrementalWrite]) -> None:
        """Apply incremental writes to a partitioned table, committing each one separately.

        Permanent (`lasting`) rows are written without a shuffle and are not read again. Transient (`passing`) rows
        go to separate directories, which are rewritten when a key is deleted from their partition. Directories with
        pre-existing rows may be large, so they are scanned first and rewritten only if they contain a deleted key.
        """
        keys = list(self.layout.keys)
        base_dirs = {*self._folders()}
        transient_dirs = set()
        for permanent_df, transient_df, deletes_df, write_id in writes:
            if self.has(write_id):
                continue
            with cached(
                self.layout.conform(deletes_df).select(keys)
            ) as deleted_keys_df:
                candidate_dirs = self._folders_of(deleted_keys_df)
                matched_base_dirs = self._folders_holding(
                    deleted_keys_df,
                    [name for name in candidate_dirs if name in base_dirs],
                )
                affected_dirs = matched_base_dirs + [
                    name for name in candidate_dirs if name in transient_dirs
                ]
                merged_df = (
                    self._scan(affected_dirs)
                    .join(deleted_keys_df, keys, "left_anti")
                    .unionByName(self.layout.conform(transient_df))
                )
                output_dfs = [
                    self._part(permanent_df, rebalance=False),
                    self._part(merged_df),
                ]
                _, rewritten_dirs = self._write(
                    output_dfs, affected_dirs, write_id, None
                )
            (base_dirs if matched_base_dirs else transient_dirs).update(rewritten_dirs)

    def replace(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        since: date | None = None,
        note: dict | None = None,
        rebalance: bool = True,
    ) -> None:
        self._write([self._part(df, rebalance)], self._folders(since), write_id, note)

    def _state(self) -> dict:
        expected_layout = asdict(self.layout) | {"keys": list(self.layout.keys)}
        manifest = self._contents.read() or {
            "layout": expected_layout,
            "folders": [],
            "labels": {},
            "note": {},
        }
        if manifest["layout"] != expected_layout:
            raise ValueError(
                f"{self._root.path} was created as {manifest['layout']}, not as {expected_layout}"
            )
        return manifest

    def _folders(self, since: date | None = None) -> list[str]:
        return [
            name
            for name in self._state()["folders"]
            if not since or _partition(name) >= since.isoformat()
        ]

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Return the active directories for the partitions present in `df`."""
        dirs = self._folders()
        if not (dirs and self.layout.split_by):
            return dirs
        partitions_df = df.selectExpr(
            f"CAST({self.layout.folder_value} AS string)"
        ).distinct()
        partition_values = {value for (value,) in partitions_df.collect()}
        return [name for name in dirs if _partition(name) in partition_values]

    def _folders_holding(self, keys_df: DataFrame, dirs: list[str]) -> list[str]:
        """Return the directories in `dirs` that contain at least one key from `keys_df`."""
        if not dirs:
            return []
        matched_df = self._scan(dirs, "write").join(
            keys_df, keys_df.columns, "left_semi"
        )
        matched_locations = {
            *matched_df.selectExpr(
                "write", f"CAST({self.layout.folder_value} AS string)"
            )
            .distinct()
            .collect()
        }
        return [
            name
            for name in dirs
            if (_partition(name.partition("/")[0]), _partition(name))
            in matched_locations
        ]

    def _scan(self, dirs: list[str], *extra_columns: str) -> DataFrame:
        if not dirs:
            return self.layout.empty(self._spark)
        reader = self._spark.read.schema(self.layout.ddl).option(
            "basePath", self._root.path
        )
        return reader.parquet(*(f"{self._root.path}/{name}" for name in dirs)).select(
            *self.layout.columns, *extra_columns
        )

    def _part(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        return self.layout.by_folder(self.layout.conform(df), rebalance)

    def _write(
        self,
        dfs: list[DataFrame],
        replaced_dirs: list[str],
        write_id: WriteId | None,
        note: dict | None,
    ) -> list[list[str]]:
        """Write each DataFrame to its own directories, then atomically swap them in for `replaced_dirs`.

        Returns the new directories for each DataFrame.
        """
        if write_id and self.has(write_id):
            return [[] for _ in dfs]
        manifest = self._state()
        dirs_per_df = []
        added_dirs = []
        empty_dirs = []
        for df in dfs:
            write_dir = f"write=w{uuid.uuid4().hex[:16]}"
            path = f"{self._root.path}/{write_dir}"
            df.write.parquet(path, partitionBy=self.layout.folder_column)
            new_dirs = (
                [
                    f"{write_dir}/{name}"
                    for name in HadoopDirectory(self._spark, path).names()
                ]
                if self.layout.split_by
                else [write_dir]
            )
            dirs_per_df.append(new_dirs)
            added_dirs += new_dirs
            empty_dirs += [] if new_dirs else [write_dir]
        committed_writes = manifest["labels"] | (
            {write_id.writer: write_id.number} if write_id else {}
        )
        active_dirs = sorted({*manifest["folders"], *added_dirs} - {*replaced_dirs})
        self._contents.write(
            manifest
            | {"folders": active_dirs, "labels": committed_writes, "note": note or {}}
        )
        self._written_here.update(added_dirs, empty_dirs)
        self._free_later([*replaced_dirs, *empty_dirs])
        return dirs_per_df

    def _free_later(self, replaced_dirs: list[str]) -> None:
        """Delete obsolete directories written by this instance, after a grace period of a few writes so readers can finish."""
        self._replaced.append(
            [name for name in replaced_dirs if name in self._written_here]
        )
        for name in (
            self._replaced.popleft()
            if len(self._replaced) > MAX_RETAINED_VERSIONS
            else ()
        ):
            self._written_here.remove(name)
            write_dir = name.partition("/")[0]
            self._root.remove(
                name
                if any(other.startswith(write_dir) for other in self._written_here)
                else write_dir
            )


def _partition(dir_name: str) -> str:
    return dir_name.rpartition("=")[2]


class ParquetStore:
    """A `Store` that keeps each table in a subdirectory of `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "ParquetStore":
        """Return a new, empty store in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def table(self, layout: Layout) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{layout.name}", layout)

    def open(self, name: str) -> ParquetTable:
        """Open an existing table using the schema and primary key stored in its manifest."""
        manifest = StateFile(self.spark, f"{self.path}/{name}/{_MANIFEST_NAME}").read()
        if not manifest:
            raise FileNotFoundError(f"{self.path}/{name}")
        return self.table(
            Layout(**manifest["layout"] | {"keys": tuple(manifest["layout"]["keys"])})
        )

    def part(self, name: str) -> "ParquetStore":
        """Return a separate store rooted at the subdirectory `name`."""
        return ParquetStore(self.spark, f"{self.path}/{name}")
