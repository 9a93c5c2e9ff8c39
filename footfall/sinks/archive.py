"""An append-only, date-partitioned Parquet table that deduplicates on write."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.files import HadoopDirectory
from footfall.schemas import Layout
from footfall.sources.tables import read_parquet_stream


class Archive:
    """An append-only directory that works with any Parquet reader and as a streaming source.

    `identity` is the deduplication key and defaults to the primary key. Duplicates must have the same
    date, because incoming rows are only checked against their own date partitions. This check drops
    duplicates however late they arrive, and makes it safe to retry a completed or partial write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        identity: Sequence[str] = (),
    ):
        self.layout = layout
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._identity = list(identity or layout.keys)
        self._folder.create()

    def read(self) -> DataFrame:
        """Read all rows, with the date partition column appended to allow partition pruning."""
        return self._scan([self._folder.path])

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_parquet_stream(
            self._spark, self._folder.path, self.layout, files_per_batch
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows that are not yet in the archive. `df` itself must already be deduplicated."""
        df = self.layout.by_folder(self._not_yet_stored(self.layout.conform(df)))
        # Hadoop stages an append under this attempt ID and then commits everything it finds there. With the
        # default of 0, that would include files left by a crashed job.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet(
            self._folder.path, mode="append", partitionBy=self.layout.folder_column
        )

    def _not_yet_stored(self, df: DataFrame) -> DataFrame:
        existing_partitions = set(self._folder.names())
        if not existing_partitions:
            return df
        leading_key = self._identity[0]
        date_column = self.layout.folder_column
        distinct_dates = F.collect_set(F.expr(self.layout.folder_value).cast("string"))
        incoming_dates, min_key, max_key = df.agg(
            distinct_dates, F.min(leading_key), F.max(leading_key)
        ).collect()[0]
        partitions = {
            f"{date_column}={date}" for date in incoming_dates
        } & existing_partitions
        if not partitions:
            return df
        bounds = (
            F.lit(str(value)).cast(self.layout.columns[leading_key])
            for value in (min_key, max_key)
        )
        existing_df = self._scan(
            [f"{self._folder.path}/{name}" for name in partitions]
        ).filter(F.col(leading_key).between(*bounds))
        return df.join(
            existing_df,
            [df[name].eqNullSafe(existing_df[name]) for name in self._identity],
            "left_anti",
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self.layout.ddl}, {self.layout.folder_column} date"
        )
        return reader.option("basePath", self._folder.path).parquet(*paths)
