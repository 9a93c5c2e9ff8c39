"""Schemas and primary keys of the input and output tables. All timestamps are timezone-naive UTC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class Layout:
    """A table's name, schema, primary key and partitioning.

    Parquet tables are partitioned by the `split_by` column. A timestamp column is partitioned by
    date, under a derived name: `exit_time` becomes `exit_date=2025-09-07`. If `buckets` is set, the
    column is hash-partitioned instead. If the table has a primary key, it must include `split_by`.
    """

    name: str
    columns: dict[str, str]
    keys: tuple[str, ...] = ()
    split_by: str | None = None
    buckets: int = 0

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def folder_column(self) -> str | None:
        """The name of the partition column derived from `split_by`."""
        if self.buckets:
            return "bucket"
        return (
            self.split_by.rsplit("_", 1)[0] + "_date"
            if self.is_split_by_time
            else self.split_by
        )

    @property
    def folder_value(self) -> str | None:
        """The SQL expression that computes a row's partition value."""
        if self.buckets:
            return f"pmod(xxhash64({self.split_by}), {self.buckets})"
        return (
            f"CAST({self.split_by} AS date)" if self.is_split_by_time else self.split_by
        )

    @property
    def is_split_by_time(self) -> bool:
        return self.columns.get(self.split_by) == TIMESTAMP_TYPE

    def by_folder(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Prepare `df` for a write partitioned by `folder_column`.

        Rebalancing makes each partition's file count depend on its size rather than on the number of tasks.
        It can be skipped if the rows are already clustered by the partition column.
        """
        if not self.split_by:
            return df
        df = df.withColumn(self.folder_column, F.expr(self.folder_value))
        return df.hint("rebalance", self.folder_column) if rebalance else df

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast this table's columns in schema order, followed by `extra_columns`."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ),
            *extra_columns,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


SCAN_COLUMNS = {
    "event_id": "bigint",
    "event_time": TIMESTAMP_TYPE,
    "area_id": "string",
    "action": "string",
    "user_id": "string",
}
EVENT_COLUMNS = {**SCAN_COLUMNS, "arrived_at": TIMESTAMP_TYPE}
MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    "arrived_at": TIMESTAMP_TYPE,
    "payload": "string",
}
THRESHOLD_COLUMNS = {
    "comfort_threshold": "int",
    "warning_threshold": "int",
    "alert_threshold": "int",
}

# Input tables
EVENTS = Layout(
    "visitor_events", EVENT_COLUMNS, keys=("event_id",), split_by="event_time"
)
MESSAGES = Layout("visitor_messages", MESSAGE_COLUMNS)
AREA_THRESHOLDS = Layout(
    "area_thresholds", {"area_id": "string", **THRESHOLD_COLUMNS}, keys=("area_id",)
)
PARK_THRESHOLDS = Layout(
    "park_thresholds", {"plan_id": "string", **THRESHOLD_COLUMNS}, keys=("plan_id",)
)
THRESHOLD_CHANGES = Layout(
    "threshold_changes",
    {
        "change_id": "bigint",
        "area_id": "string",
        "changed_at": TIMESTAMP_TYPE,
        "is_delete": "boolean",
        **THRESHOLD_COLUMNS,
    },
)

# Output tables of the monitoring application; dashboards query them by these names
OCCUPANCY = Layout(
    "area_realtime_stats",
    {"area_id": "string", "current_visitors": "bigint"},
    keys=("area_id",),
)
TRAFFIC = Layout(
    "area_traffic_per_minute",
    {
        "area_id": "string",
        "window_end": TIMESTAMP_TYPE,
        "in_count": "bigint",
        "out_count": "bigint",
    },
    keys=("area_id", "window_end"),
    split_by="window_end",
)
BALANCES = Layout(
    "area_balances",
    {
        "area_id": "string",
        "scans": "bigint",
        "balance": "bigint",
        "last_scan_time": TIMESTAMP_TYPE,
    },
    keys=("area_id",),
)
NET_PER_MINUTE = Layout(
    "area_net_per_minute",
    {"area_id": "string", "window_end": TIMESTAMP_TYPE, "net_change": "bigint"},
    keys=TRAFFIC.keys,
    split_by="window_end",
)
PARK_TOTAL = Layout("park_total", {"current_visitors": "bigint"})
PARK_ALERTS = Layout(
    "park_current_alert",
    {"plan_id": "string", "current_visitors": "bigint", "alert_level": "string"},
    keys=("plan_id",),
)
CURRENT_ALERTS = Layout(
    "area_current_alert",
    {
        "area_id": "string",
        "last_alert_time": TIMESTAMP_TYPE,
        "current_visitors": "bigint",
        "alert_level": "string",
        "alert_message": "string",
    },
    keys=("area_id",),
)
STAYS = Layout(
    "visitor_stay_duration",
    {
        "user_id": "string",
        "area_id": "string",
        "entry_time": TIMESTAMP_TYPE,
        "exit_time": TIMESTAMP_TYPE,
        "duration_minutes": "bigint",
    },
    split_by="exit_time",
)
ROUTES = Layout(
    "visitor_route_log",
    {
        "user_id": "string",
        "from_area": "string",
        "to_area": "string",
        "route_time": TIMESTAMP_TYPE,
        "travel_time_minutes": "bigint",
    },
    split_by="route_time",
)
ALERT_LOG = Layout(
    "alert_log",
    {
        "event_id": "bigint",
        "alert_time": TIMESTAMP_TYPE,
        "area_id": "string",
        "current_visitors": "bigint",
        "alert_level": "string",
        "alert_message": "string",
    },
    split_by="alert_time",
)
VALIDATED_THRESHOLDS = Layout(
    "area_thresholds",
    {**AREA_THRESHOLDS.columns, "status": "string"},
    keys=("area_id",),
)
QUARANTINE = Layout(
    "quarantine",
    {**MESSAGE_COLUMNS, "reason": "string"},
    keys=("message_id",),
    split_by="arrived_at",
)
