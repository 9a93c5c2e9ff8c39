"""Streaming counts that do not depend on event order and therefore need no watermark."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import now
from footfall.functions.scans import clamp_to_zero, is_exit
from footfall.operators.alerts import alert_states, park_levels
from footfall.operators.headcount import area_balances, as_headcounts, park_headcount
from footfall.operators.visitors import (
    PARK_CROWDING_THRESHOLD,
    count_active_visitors,
    get_latest_passages,
)
from footfall.schemas import TIMESTAMP_TYPE, Layout
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import WriteId, Table
from footfall.streaming.job import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    AggregationJob,
)

RESUMED_COUNTS = Layout(
    "resumed_counts",
    {
        "area_id": "string",
        "opening": "bigint",
        "net_change": "bigint",
        "current_visitors": "bigint",
    },
    keys=("area_id",),
)
PASSES_INSIDE = Layout(
    "passes_inside",
    {
        "user_id": "string",
        "area_id": "string",
        "event_time": TIMESTAMP_TYPE,
        "action": "string",
    },
    keys=("user_id",),
)
ACTIVE_TOTAL = Layout(
    "park_active_visitors", {"active_visitors": "bigint", "over_threshold": "boolean"}
)

View = Callable[[DataFrame, WriteId], None]
"""Callback that updates a table, given the new `BALANCES` of the changed areas and the batch's write ID."""


class HeadcountJob(AggregationJob):
    """Maintains a running balance per area and updates each view from it, in the order given."""

    output_mode = "update"
    settings = SMALL_STATE_SETTINGS

    def __init__(self, workspace: ParquetStore, *views: View):
        super().__init__(workspace)
        self._views = views

    def plan(self, stream: DataFrame) -> DataFrame:
        return area_balances(stream)

    def publish(self, df: DataFrame, label: WriteId) -> None:
        for view in self._views:
            view(df, label)


def make_occupancy_view(table: Table) -> View:
    """Return a view that upserts area headcounts, clamping negative balances to zero."""
    return lambda balances, label: table.upsert(as_headcounts(balances), label)


def make_net_flow_view(table: Table) -> View:
    """Return a view that upserts signed balances, exposing areas with more exits than entries."""
    return lambda balances, label: table.upsert(
        balances.withColumnRenamed("balance", "current_visitors"), label
    )


def make_alert_view(table: Table, read_thresholds: Callable[[], DataFrame]) -> View:
    """Return a view that maintains one row per crowded area. Thresholds are reloaded for each batch.

    Filtering the stream would emit nothing when an area recovers, so areas with no alert are passed
    through as well and applied as deletes.
    """

    def update(balances: DataFrame, label: WriteId) -> None:
        states = alert_states(as_headcounts(balances), read_thresholds(), as_of=now())
        table.upsert(states, label, delete=F.col("alert_level").isNull())

    return update


def make_park_total_view(table: Table, occupancy: Table) -> View:
    """Write the park total now and return a view that refreshes it. The occupancy view must run first."""
    table.replace(park_headcount(occupancy.read()))
    return lambda balances, label: table.replace(
        park_headcount(occupancy.read()), label
    )


def make_park_alert_view(
    table: Table, occupancy: Table, read_plans: Callable[[], DataFrame]
) -> View:
    """Return a view that writes the park alert level per operating plan. The occupancy view must run first."""

    def update(balances: DataFrame, label: WriteId) -> None:
        table.replace(
            park_levels(occupancy.read(), read_plans()).withColumnRenamed(
                "level", "alert_level"
            ),
            label,
        )

    return update


def make_resumed_occupancy_view(occupancy: Table, resumed_counts: Table) -> View:
    """Return a view that resumes headcounts from `occupancy` after a job has lost its checkpoint.

    The stored counts are copied into `resumed_counts` (`RESUMED_COUNTS`) as opening balances. This happens
    only once, because on later starts `occupancy` already includes the scans processed since then.
    """

    def with_current_visitors(df: DataFrame) -> DataFrame:
        filled = df.fillna(0, ["opening", "net_change"])
        return filled.withColumn(
            "current_visitors", clamp_to_zero(F.col("opening") + F.col("net_change"))
        )

    if resumed_counts.read().isEmpty():
        opening_balances = occupancy.read().withColumns(
            {"opening": F.col("current_visitors"), "net_change": F.lit(0)}
        )
        resumed_counts.replace(with_current_visitors(opening_balances))

    def update(balances: DataFrame, label: WriteId) -> None:
        net_changes = balances.select("area_id", F.col("balance").alias("net_change"))
        updated_counts = with_current_visitors(
            net_changes.join(
                resumed_counts.read().select("area_id", "opening"), "area_id", "left"
            )
        )
        resumed_counts.upsert(updated_counts, label)
        occupancy.upsert(updated_counts, label)

    return update


class ActiveVisitorsJob(AggregationJob):
    """Maintains the passes whose latest passage is an entry in `active_passes`, and their count in `total`."""

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(
        self,
        workspace: ParquetStore,
        active_passes: Table,
        total: Table,
        crowding_threshold: int = PARK_CROWDING_THRESHOLD,
    ):
        super().__init__(workspace)
        self._inside = active_passes
        self._total = total
        self._crowded_above = crowding_threshold
        self._store_total(label=None)

    def plan(self, stream: DataFrame) -> DataFrame:
        return get_latest_passages(stream)

    def publish(self, df: DataFrame, label: WriteId) -> None:
        self._inside.upsert(df, label, delete=is_exit())
        self._store_total(label)

    def _store_total(self, label: WriteId | None) -> None:
        self._total.replace(
            count_active_visitors(self._inside.read(), self._crowded_above), label
        )
