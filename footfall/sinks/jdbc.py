"""Output tables in a relational database, for SQL dashboards.

Spark's JDBC writer only supports inserts, so executors load a staging table in parallel, and a single
SQL transaction then applies the changes and records the write ID. Rows with strings that exceed their
column length are quarantined in `footfall_refused_rows` so that they cannot fail the job.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import on_or_after
from footfall.schemas import TIMESTAMP_TYPE, Layout
from footfall.session import cached
from footfall.sinks.table import DELETE_FLAG_COLUMN, WriteId, to_change_rows

COMMITTED_WRITES = Layout(
    "footfall_writes", {"writer": "string", "last_number": "bigint"}, keys=("writer",)
)
REJECTED_ROWS = Layout(
    "footfall_refused_rows", {"table_name": "string", "refused_row": "string"}
)

# VARCHAR lengths exceed any valid ID, while keys stay within MySQL's key length limit.
MAX_KEY_LENGTH = 700
MAX_TEXT_LENGTH = 2000

READ_PARTITIONS = 32
STAGING_ATTEMPTS = 3

_STANDARD_TYPES = {
    "string": "VARCHAR({width})",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    TIMESTAMP_TYPE: "TIMESTAMP",
}
# By default, MySQL drops fractional seconds and compares keys case-insensitively.
_MYSQL_TYPES = {
    **_STANDARD_TYPES,
    "string": "VARCHAR({width}) COLLATE utf8mb4_0900_bin",
    TIMESTAMP_TYPE: "DATETIME(6)",
}


class JdbcStore:
    """A `Store` backed by the database at `url`. `options` are Spark JDBC options, such as user and password."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.options = {"url": url, "preferTimestampNTZ": "true", **(options or {})}
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._types = _MYSQL_TYPES if url.startswith("jdbc:mysql") else _STANDARD_TYPES

    def table(self, layout: Layout) -> "JdbcTable":
        return JdbcTable(self, layout)

    def quoted(self, identifier: str) -> str:
        return self._dialect.quoteIdentifier(identifier)

    def _spark_options(self, table_name: str):
        jvm = self.spark._jvm
        options = jvm.PythonUtils.toScalaMap({**self.options, "dbtable": table_name})
        return jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcOptionsInWrite(
            options
        )

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC connection that commits on success and rolls back on error."""
        connection_factory = self._dialect.createConnectionFactory(
            self._spark_options(COMMITTED_WRITES.name)
        )
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def value(self, sql: str, *params: str) -> str | None:
        """Run a scalar query and return its result as a string."""
        with self.transaction() as connection, _prepare_statement(
            connection, sql, *params
        ) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getString(1)

    def create(self, layout: Layout) -> None:
        """Create the table with its primary key if it does not exist."""
        jdbc_utils = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        with self.transaction() as connection:
            exists = jdbc_utils.tableExists(
                connection, self._spark_options(layout.name)
            )
            # In some databases, a failed existence check aborts the transaction and blocks further statements.
            connection.rollback()
            if not exists:
                _execute_update(
                    connection,
                    f"CREATE TABLE {layout.name} ({self._definition(layout)})",
                )

    def _definition(self, layout: Layout) -> str:
        definitions = []
        for name, dtype in layout.columns.items():
            is_key = name in layout.keys
            column_type = self._types[dtype].format(
                width=MAX_KEY_LENGTH if is_key else MAX_TEXT_LENGTH
            )
            definitions.append(
                f"{self.quoted(name)} {column_type}{' NOT NULL' if is_key else ''}"
            )
        if layout.keys:
            definitions.append(
                f"PRIMARY KEY ({', '.join(map(self.quoted, layout.keys))})"
            )
        return ", ".join(definitions)


def _prepare_statement(connection, sql: str, *params: str):
    statement = connection.prepareStatement(sql)
    for position, param in enumerate(params, start=1):
        statement.setString(position, param)
    return closing(statement)


def _execute_update(connection, sql: str, *params: str) -> None:
    with _prepare_statement(connection, sql, *params) as statement:
        statement.executeUpdate()


class JdbcTable:
    """A `Table` in a `JdbcStore`."""

    def __init__(self, store: JdbcStore, layout: Layout):
        self.layout = layout
        self._store = store

    def create(self) -> None:
        self._store.create(COMMITTED_WRITES)
        self._store.create(self.layout)

    def has(self, write_id: WriteId) -> bool:
        writer_column, number_column = map(self._store.quoted, COMMITTED_WRITES.columns)
        last_committed = self._store.value(
            f"SELECT MAX({number_column}) FROM {COMMITTED_WRITES.name} WHERE {writer_column} = ?",
            self._writer(write_id),
        )
        return last_committed is not None and write_id.number <= int(last_committed)

    def read(self, since: date | None = None) -> DataFrame:
        options = self._store.options
        reader = self._store.spark.read
        df = reader.jdbc(
            options["url"],
            self.layout.name,
            predicates=self._date_ranges(),
            properties=options,
        )
        return self.layout.conform(
            df.filter(on_or_after(self.layout.split_by, since)) if since else df
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        layout = self.layout
        since = (
            keys_df.selectExpr(f"min({layout.folder_value})").first()[0]
            if layout.is_split_by_time
            else None
        )
        return (
            self.read(since)
            .join(keys_df, keys_df.columns, "left_semi")
            .select(*layout.columns)
        )

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        self._apply(to_change_rows(self.layout, df, None), write_id, remove_where=None)

    def upsert(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        delete: Column | None = None,
    ) -> None:
        keys = map(self._store.quoted, self.layout.keys)
        join_condition = " AND ".join(
            f"s.{key} = {self.layout.name}.{key}" for key in keys
        )
        exists_in_staging = (
            f"EXISTS (SELECT 1 FROM {{staging}} s WHERE {join_condition})"
        )
        self._apply(
            to_change_rows(self.layout, df, delete),
            write_id,
            remove_where=exists_in_staging,
        )

    def replace(
        self, df: DataFrame, write_id: WriteId | None = None, since: date | None = None
    ) -> None:
        self._apply(
            to_change_rows(self.layout, df, None),
            write_id,
            remove_where=self._from(since) if since else "1 = 1",
        )

    def _writer(self, write_id: WriteId) -> str:
        return f"{self.layout.name}/{write_id.writer}"

    def _from(self, start_date: date) -> str:
        """Return a SQL predicate for rows on or after `start_date`."""
        time_suffix = " 00:00:00" if self.layout.is_split_by_time else ""
        return (
            f"{self._store.quoted(self.layout.split_by)} >= '{start_date}{time_suffix}'"
        )

    def _date_ranges(self) -> list[str] | None:
        """Return date-range predicates for reading a time-partitioned table in parallel. Other tables fit in one task."""
        if not self.layout.is_split_by_time:
            return None
        time_column = self._store.quoted(self.layout.split_by)
        bounds = [
            self._store.value(f"SELECT {agg}({time_column}) FROM {self.layout.name}")
            for agg in ("MIN", "MAX")
        ]
        if not all(bounds):
            return None
        min_date, max_date = (date.fromisoformat(bound[:10]) for bound in bounds)
        split_dates = sorted(
            {
                min_date + (max_date - min_date) * i // READ_PARTITIONS
                for i in range(1, READ_PARTITIONS + 1)
            }
        )
        predicates = [
            f"{self._from(start)} AND NOT ({self._from(end)})"
            for start, end in pairwise(split_dates)
        ]
        return [
            f"{time_column} IS NULL OR NOT ({self._from(split_dates[0])})",
            *predicates,
            self._from(max_date),
        ]

    def _apply(
        self, changes_df: DataFrame, write_id: WriteId | None, remove_where: str | None
    ) -> None:
        if write_id and self.has(write_id):
            return
        target_table = self.layout.name
        columns = ", ".join(map(self._store.quoted, self.layout.columns))
        with self._staged(
            changes_df
        ) as staging_table, self._store.transaction() as connection:
            if remove_where:
                _execute_update(
                    connection,
                    f"DELETE FROM {target_table} WHERE {remove_where.format(staging=staging_table)}",
                )
            select_sql = f"SELECT {columns} FROM {staging_table} WHERE {self._store.quoted(DELETE_FLAG_COLUMN)} = 0"
            _execute_update(
                connection, f"INSERT INTO {target_table} ({columns}) {select_sql}"
            )
            if write_id:
                writer = self._writer(write_id)
                _execute_update(
                    connection,
                    f"DELETE FROM {COMMITTED_WRITES.name} WHERE {self._store.quoted('writer')} = ?",
                    writer,
                )
                _execute_update(
                    connection,
                    f"INSERT INTO {COMMITTED_WRITES.name} VALUES (?, {write_id.number:d})",
                    writer,
                )

    def _fits(self) -> Column:
        """Return a predicate for rows whose strings all fit their columns, even in databases that count UTF-16 code units."""
        string_columns = [
            name for name, dtype in self.layout.columns.items() if dtype == "string"
        ]
        max_lengths = {
            name: MAX_KEY_LENGTH if name in self.layout.keys else MAX_TEXT_LENGTH
            for name in string_columns
        }
        too_long = (
            F.octet_length(F.encode(name, "UTF-16BE")) > 2 * max_length
            for name, max_length in max_lengths.items()
        )
        return ~F.array_contains(F.array(F.lit(False), *too_long), True).eqNullSafe(
            True
        )

    def _set_aside(self, df: DataFrame) -> None:
        """Quarantine rows in a table that Spark creates with unbounded text columns. Retries may add duplicates."""
        rejected_df = df.select(
            F.lit(self.layout.name), F.to_json(F.struct(*self.layout.columns))
        )
        writer = rejected_df.toDF(*REJECTED_ROWS.columns).write.format("jdbc")
        writer.options(**self._store.options, dbtable=REJECTED_ROWS.name).save(
            mode="append"
        )

    @contextmanager
    def _staged(self, changes_df: DataFrame) -> Iterator[str]:
        """Load rows within the length limits into a new staging table, yield its name, and drop it on exit.

        If an executor is lost just after a task commits, the task is retried and inserts duplicates.
        A row count check detects this and retries the load with a new staging table.
        """
        with cached(
            changes_df.withColumn(
                DELETE_FLAG_COLUMN, F.col(DELETE_FLAG_COLUMN).cast("int")
            )
        ) as input_df:
            valid_count, total_count = input_df.agg(
                F.count_if(self._fits()), F.count("*")
            ).collect()[0]
            if valid_count < total_count:
                self._set_aside(
                    input_df.filter(~self._fits() & (F.col(DELETE_FLAG_COLUMN) == 0))
                )
            valid_df = input_df.filter(self._fits())
            for _ in range(STAGING_ATTEMPTS):
                staging_table = f"footfall_staging_{uuid.uuid4().hex}"
                self._load(valid_df, staging_table)
                try:
                    if (
                        int(self._store.value(f"SELECT COUNT(*) FROM {staging_table}"))
                        == valid_count
                    ):
                        yield staging_table
                        return
                finally:
                    with self._store.transaction() as connection:
                        _execute_update(connection, f"DROP TABLE {staging_table}")
        raise OSError(
            f"could not stage the rows for {self.layout.name} without repeats"
        )

    def _load(self, df: DataFrame, staging_table: str) -> None:
        writer = df.write.format("jdbc").options(
            **self._store.options, dbtable=staging_table
        )
        string_key_types = [
            f"{key} VARCHAR({MAX_KEY_LENGTH})"
            for key in self.layout.keys
            if self.layout.columns[key] == "string"
        ]
        if string_key_types:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(string_key_types)
            )
        writer.save(mode="append")
