"""Spark session setup and shared storage for intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from footfall.files import HadoopDirectory

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once a table is written. By default, Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# DataFrames are only cached for a few writes, so compressing them would cost more than it saves.
UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# A scan event takes about 10 bytes on disk, and up to 30 times that in a sort or a hash table.
SMALL_TASK_BYTES = 16 << 20
_TASK_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}

DEFAULT_SETTINGS = {
    **UNCOMPRESSED_CACHE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording the Python call site of every column doubles the planning time of a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches reuse the same plans; with Spark's default of 100, jobs evict each other's compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, skipping any that already have the requested value."""
    original_settings = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name, None)) != value
    }
    for name in original_settings:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the target partition size at `SMALL_TASK_BYTES`, for steps that hold a whole partition in memory."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    oversized = (
        name
        for name, default in _TASK_SIZE_DEFAULTS.items()
        if parse_bytes(spark.conf.get(name, default)) > SMALL_TASK_BYTES
    )
    return configured(spark, dict.fromkeys(oversized, str(SMALL_TASK_BYTES)))


def expose_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode, so imports work from any working directory.

    On a cluster, the package is installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    A checkpoint directory is required on a cluster; local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/footfall/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    The result survives executor loss, has a truncated lineage, and has a known size,
    so Spark broadcasts it in joins exactly when it is small enough.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "step"))


def _write_and_read(
    rows: DataFrame, path: str, split_by: str | list[str] | None = None
) -> DataFrame:
    with configured(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


class ScratchSpace:
    """Context manager that materializes DataFrames in a temporary directory and deletes it on exit.

    Results needed after the `with` block must be written with `materialize` before it exits.
    """

    def __init__(self, spark: SparkSession):
        self._folder = HadoopDirectory(spark, new_scratch_path(spark, "steps"))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove(".")

    def keep(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        split_by: str | list[str] | None = None,
    ) -> DataFrame:
        """Materialize `rows`. In a loop, pass the previous result as `replacing` to delete its files.

        `split_by` partitions the output by those columns, which allows partition pruning.
        """
        dir_name = uuid.uuid4().hex
        materialized_df = _write_and_read(
            rows, f"{self._folder.path}/{dir_name}", split_by
        )
        self._names[materialized_df] = dir_name
        self.free(replacing)
        return materialized_df

    def free(self, *dfs: DataFrame | None) -> None:
        """Delete the files backing DataFrames returned by `keep`. Other DataFrames are ignored."""
        for df in dfs:
            if df in self._names:
                self._folder.remove(self._names.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes and unpersist on exit. Lost blocks are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
