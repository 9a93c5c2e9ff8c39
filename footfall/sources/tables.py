"""Readers for input tables, each stored as `<name>.parquet` (a file or a directory) in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.files import HadoopDirectory
from footfall.schemas import Layout

# Cap the batch size because decoding shuffles and caches each micro-batch. Batching does not affect its result.
MESSAGE_BYTES_PER_BATCH = 8 << 30


def table_path(data_dir: str, spec: Layout) -> str:
    return f"{data_dir.rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: Layout) -> DataFrame:
    return (
        spark.read.schema(spec.ddl)
        .parquet(table_path(data_dir, spec))
        .select(*spec.columns)
    )


def read_parquet_stream(
    spark: SparkSession, path: str, spec: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream.

    Without `files_per_batch`, each micro-batch reads all available files, so a backlog is processed
    in one batch and file order does not matter. The exception is the messages table, whose batches
    are limited to `MESSAGE_BYTES_PER_BATCH`.
    """
    if HadoopDirectory(spark, path).is_file():
        # The file source requires a directory or a glob; braces turn the file name into a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(spec.ddl).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif spec == schemas.MESSAGES:
        reader = reader.option("maxBytesPerTrigger", MESSAGE_BYTES_PER_BATCH)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, spec: Layout) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, spec), spec)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.EVENTS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.MESSAGES)


def read_area_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.AREA_THRESHOLDS)


def read_park_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.PARK_THRESHOLDS)


def read_threshold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.THRESHOLD_CHANGES)


def read_export(
    spark: SparkSession, data_dir: str, name: str, spec: Layout
) -> DataFrame:
    """Read a result table that an earlier deployment exported under `name`."""
    return read_table(spark, data_dir, replace(spec, name=name))
