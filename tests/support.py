"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import plans
from footfall.schemas import AREA_THRESHOLDS, EVENTS, Layout

OPENING_TIME = datetime(2025, 9, 20, 10)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `OPENING_TIME`."""
    return OPENING_TIME + timedelta(seconds=seconds)


def create_arrow_table(spec: Layout, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(spec.ddl))
    return pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, spec: Layout, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def event_rows(scans: Iterable[tuple], first_id: int = 1) -> list[tuple]:
    """Build event rows from (seconds, area, action, user), assigning IDs and arrival times in input order."""
    return [
        (
            event_id,
            None if seconds is None else at(seconds),
            area,
            action,
            user,
            at(event_id),
        )
        for event_id, (seconds, area, action, user) in enumerate(scans, start=first_id)
    ]


def create_events_df(spark: SparkSession, *scans: tuple) -> DataFrame:
    return create_df(spark, EVENTS, event_rows(scans))


def create_thresholds_df(spark: SparkSession, **thresholds: tuple) -> DataFrame:
    """Create an area thresholds DataFrame from area=(comfort, warning, alert) keyword arguments."""
    return create_df(
        spark, AREA_THRESHOLDS, [(area, *values) for area, values in thresholds.items()]
    )


def _sort_key(row: Sequence) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, selecting only `columns` if given."""
    table = _to_arrow(result).select(columns) if columns else _to_arrow(result)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: Path | str, sql: str
) -> None:
    """Assert that `result` matches the SQL output in schema (column names, order and types) and rows."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_list(expected_field.type):
            assert (
                actual_field.type.value_type == expected_field.type.value_type
            ), actual_field.name
        else:
            assert actual_field.type == expected_field.type, actual_field.name
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_reference_queries() -> dict[str, str]:
    """Return the reference SQL by query name, for queries with a matching SQL constant."""
    sql_by_query = {}
    for topic in plans.TOPICS:
        if find_spec(module_name := f"{plans.__name__}.{topic}_sql"):
            constants = vars(import_module(module_name))
            sql_by_query |= {
                query: constants[query.upper()]
                for query in plans.get_topic_queries(topic)
                if query.upper() in constants
            }
    return sql_by_query


def list_parquet_files(directory: Path | str, pattern: str = "**") -> set[Path]:
    """Return the Parquet files in subdirectories that match `pattern`."""
    return set(Path(directory).glob(f"{pattern}/*.parquet"))


def with_read_counter(
    df: DataFrame, read_counter: Accumulator, column: str = "event_id"
) -> DataFrame:
    """Wrap `df` so that each row read increments `read_counter`. Partition pruning still applies."""

    def count_read(value) -> bool:
        read_counter.add(1)
        return True

    return df.where(F.udf(count_read, "boolean", useArrow=False)(column))


def create_in_memory_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database in the driver JVM. It needs no server, port or files."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def setup_small_files_session(spark: SparkSession, data_dir: Path) -> SparkSession:
    """Write 12 scans of one pass, one per file, and return a session that would read them all in one task."""
    events = create_events_df(
        spark, *((second, "a", "in", "u") for second in range(12))
    )
    events.write.option("maxRecordsPerFile", 1).parquet(
        str(data_dir / f"{EVENTS.name}.parquet")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session
