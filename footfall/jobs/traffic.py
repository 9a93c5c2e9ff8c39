"""Batch jobs for the traffic table: daily incremental loads and retention rollups."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, MINUTE, date_of, on_or_after
from footfall.functions.scans import located, entry_exit_counts
from footfall.operators.traffic import to_rollup_periods, aggregate_per_period, roll_up
from footfall.schemas import TIMESTAMP_TYPE, TRAFFIC, Layout
from footfall.session import ScratchSpace
from footfall.sinks.parquet import ParquetTable
from footfall.sinks.table import WriteId, Table

LOADED_TRAFFIC = Layout(
    "loaded_traffic",
    {**TRAFFIC.columns, "loads": "bigint", "last_load": "date"},
    TRAFFIC.keys,
    TRAFFIC.split_by,
)
TRAFFIC_HISTORY = Layout(
    "traffic_history",
    {
        "area_id": "string",
        "period_start": TIMESTAMP_TYPE,
        "grain": "string",
        "in_count": "bigint",
        "out_count": "bigint",
        "peak_minute_in": "bigint",
    },
    split_by="grain",
)


def load_traffic(
    events: DataFrame, table: ParquetTable, through: date | None = None
) -> None:
    """Merge unprocessed arrival dates into a `LOADED_TRAFFIC` table, oldest first, up to and including `through`.

    Late-arriving rows are added to the existing per-minute counts, and each load rewrites only the affected dates.
    The last loaded date is checkpointed in the table, so runs are idempotent and an interrupted run resumes from the
    next date. Events are read once, regardless of how many dates are pending. Only load a date after it has ended.
    """
    arrivals = located(events).withColumn("last_load", date_of("arrived_at"))
    if last_loaded := table.note().get("loaded"):
        arrivals = arrivals.filter(
            on_or_after("arrived_at", date.fromisoformat(last_loaded) + DAY)
        )
    if through:
        arrivals = arrivals.filter(~on_or_after("arrived_at", through + DAY))
    with ScratchSpace(events.sparkSession) as scratch:
        increments = scratch.keep(
            aggregate_per_period(
                arrivals, ["last_load", "area_id"], MINUTE, *entry_exit_counts()
            )
        )
        totals = _cumulative_totals_per_load(
            increments, table.matching(increments.select(*TRAFFIC.keys))
        )
        totals = scratch.keep(
            totals.hint("rebalance", "last_load").sortWithinPartitions("last_load")
        )
        for (load_date,) in sorted(totals.select("last_load").distinct().collect()):
            updates = totals.filter(F.col("last_load") == load_date.isoformat())
            table.upsert(
                updates,
                WriteId("load", load_date.toordinal()),
                note={"loaded": load_date.isoformat()},
            )


def _cumulative_totals_per_load(
    increments: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the running totals for each area and minute after every load that affects it."""
    increments = increments.withColumns({"loads": F.lit(1), "is_new": F.lit(True)})
    running_window = Window.partitionBy(*TRAFFIC.keys).orderBy("last_load")
    return (
        increments.unionByName(existing, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("in_count", "out_count", "loads")
            }
        )
        .filter("is_new")
    )


def store_minutes(traffic: DataFrame, history: Table) -> None:
    """Append per-minute traffic to a `TRAFFIC_HISTORY` table. The rows must not already be in the table."""
    history.append(to_rollup_periods(traffic))


def apply_retention(history: Table) -> None:
    """Roll up old per-minute rows to hourly grain and old hourly rows to daily grain. Runs are idempotent."""
    history.replace(roll_up(history.read()))
