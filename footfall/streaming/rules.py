"""Stateful processing rules applied by an `OrderedJob`."""

from abc import abstractmethod
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, date_of, time_literal
from footfall.functions.levels import NORMAL, classify_level
from footfall.functions.scans import (
    ENTRY,
    EVENT_ORDER,
    EXIT,
    clamp_to_zero,
    identified,
    is_entry,
    located,
    step,
    tracked,
)
from footfall.operators import alerts
from footfall.operators.headcount import headcount_per_scan
from footfall.operators.orderings import lead_measures, lag_measures
from footfall.operators.ranking import last_row_per_key
from footfall.operators.routes import completed_moves, ends_a_move
from footfall.operators.stays import extract_completed_stays, ends_a_stay
from footfall.operators.thresholds import with_thresholds
from footfall.operators.timeline import Timeline
from footfall.schemas import SCAN_COLUMNS, TIMESTAMP_TYPE, Layout
from footfall.streaming.ordered import RuleResult, Rule

OVERSTAYS = Layout(
    "overstay_alerts",
    {
        "event_id": "bigint",
        "user_id": "string",
        "area_id": "string",
        "entry_time": TIMESTAMP_TYPE,
        "deadline": TIMESTAMP_TYPE,
    },
    split_by="deadline",
)
ALERT_CHANGELOG = Layout(
    "current_alert_changelog",
    {
        "event_id": "bigint",
        "area_id": "string",
        "op": "string",
        "current_visitors": "bigint",
        "alert_level": "string",
        "arrived_at": TIMESTAMP_TYPE,
    },
    split_by="arrived_at",
)
STEADY_ALERTS = Layout(
    "steady_alerts",
    {
        "event_id": "bigint",
        "area_id": "string",
        "event_time": TIMESTAMP_TYPE,
        "current_visitors": "bigint",
        "raised": "boolean",
    },
    split_by="event_time",
)

VISITOR_BUCKETS = 32


class LastScanRule(Rule):
    """Base rule for consecutive scans. Keeps each key's last scan in state, but only if it has the `opening` action.

    `patience` is an optional state timeout: stored scans expire after it, which bounds the state size.
    """

    subject = "user_id"
    opening: str
    looks_back_at: tuple[str, ...] = ()
    """Columns required from the previous scan. `next_event_time` is always available."""

    def __init__(self, patience: timedelta | None = None):
        self.patience = patience

    @abstractmethod
    def matches(self, now: datetime) -> Column:
        """Return the predicate, over a scan and its lag/lead columns, that selects scans to report."""

    @abstractmethod
    def describe(self, matched: DataFrame) -> DataFrame:
        """Convert the matched scans to log rows."""

    def advance(
        self,
        state: DataFrame,
        events: DataFrame,
        now: datetime,
        max_rows: int | None = None,
    ) -> RuleResult:
        keys = list(self.carry.keys)
        is_expired = self._too_long(F.col("event_time"), time_literal(now))
        if self.patience:
            # Other state rows are only read, which avoids sorting them with the batch and rewriting them.
            active_keys = (
                events.select(*keys).distinct().withColumn("is_active", F.lit(True))
            )
            state = state.join(active_keys, keys, "left").filter(
                F.col("is_active") | is_expired
            )
        scans = self.carry.conform(events).union(self.carry.conform(state))

        # A single ordered pass finds both the matches and the last scan per key and date.
        lags = lag_measures(*self.looks_back_at)
        with_neighbours = Timeline(events, keys, EVENT_ORDER, max_rows).scan(
            scans, **lags, **lead_measures("event_time")
        )
        relevant_scans = with_neighbours.select(
            *self.carry.columns,
            *lags,
            self.matches(now).alias("is_match"),
            (~date_of("next_event_time").eqNullSafe(date_of("event_time"))).alias(
                "is_last"
            ),
        ).filter("is_match OR is_last")
        is_done = ~F.col("action").eqNullSafe(self.opening) | is_expired
        last_scans = relevant_scans.filter("is_last").withColumns(
            {"as_of": date_of("event_time"), "done": is_done}
        )
        return RuleResult(
            self.describe(relevant_scans.filter("is_match")),
            last_scans,
            shared=relevant_scans,
        )

    def _too_long(self, start: Column, end: Column) -> Column:
        return (
            F.lit(False)
            if self.patience is None
            else start + F.lit(self.patience) < end
        )

    def _follows_in_time(self) -> Column:
        return ~self._too_long(F.col("previous_event_time"), F.col("event_time"))


class StayRule(LastScanRule):
    """Emits completed stays, excluding those longer than the `patience` timeout if one is set."""

    carry = Layout(
        "open_stays",
        SCAN_COLUMNS,
        ("user_id", "area_id"),
        split_by="user_id",
        buckets=VISITOR_BUCKETS,
    )
    opening = ENTRY
    looks_back_at = ("action", *EVENT_ORDER)

    def usable(self, events: DataFrame) -> DataFrame:
        return identified(events)

    def matches(self, now: datetime) -> Column:
        return ends_a_stay() & self._follows_in_time()

    def describe(self, matched: DataFrame) -> DataFrame:
        return extract_completed_stays(matched)


class RouteRule(LastScanRule):
    """Emits moves between areas, excluding those longer than the `patience` timeout if one is set."""

    carry = Layout(
        "open_moves",
        SCAN_COLUMNS,
        ("user_id",),
        split_by="user_id",
        buckets=VISITOR_BUCKETS,
    )
    opening = EXIT
    looks_back_at = ("action", "area_id", "event_time")

    def usable(self, events: DataFrame) -> DataFrame:
        return tracked(events)

    def matches(self, now: datetime) -> Column:
        return ends_a_move() & self._follows_in_time()

    def describe(self, matched: DataFrame) -> DataFrame:
        return completed_moves(matched)


class OverstayRule(LastScanRule):
    """Emits entries with no further scan by the visitor within `patience`, once the stream passes that deadline."""

    carry = Layout("pending_deadlines", SCAN_COLUMNS, keys=("user_id",))
    opening = ENTRY

    def __init__(self, patience: timedelta = 3 * HOUR):
        super().__init__(patience)

    def usable(self, events: DataFrame) -> DataFrame:
        return identified(events)

    def matches(self, now: datetime) -> Column:
        return is_entry() & self._too_long(
            F.col("event_time"), F.coalesce("next_event_time", time_literal(now))
        )

    def describe(self, matched: DataFrame) -> DataFrame:
        entry_time = F.col("event_time")
        return matched.withColumns(
            {"entry_time": entry_time, "deadline": entry_time + F.lit(self.patience)}
        )


class HeadcountRule(Rule):
    """Base rule for an area's headcount after each scan. Keeps each area's balance and alert level in state."""

    subject = "area_id"
    carry = Layout(
        "area_states",
        {"area_id": "string", "opening_balance": "bigint", "opening_level": "string"},
        keys=("area_id",),
    )
    has_few_keys = True
    carry_uses_findings = False

    def __init__(self, thresholds: Callable[[], DataFrame]):
        """`thresholds` is called for each batch, so edits take effect while the job runs."""
        self.thresholds = thresholds

    @abstractmethod
    def find(
        self, headcounts: DataFrame, thresholds: DataFrame, timeline: Timeline
    ) -> DataFrame:
        """Compute the rule's output rows from the result of `headcount_per_scan`."""

    def with_closing_level(
        self, closing_balances: DataFrame, thresholds: DataFrame, output: DataFrame
    ) -> DataFrame:
        """Set `opening_level` to each area's alert level at the end of each `as_of` date."""
        return with_thresholds(closing_balances, thresholds).withColumn(
            "opening_level", classify_level("current_visitors")
        )

    def usable(self, events: DataFrame) -> DataFrame:
        return located(events)

    def advance(
        self,
        state: DataFrame,
        events: DataFrame,
        now: datetime,
        max_rows: int | None = None,
    ) -> RuleResult:
        thresholds = self.thresholds()
        timeline = Timeline(events, ["area_id"], [self.clock, "event_id"], max_rows)
        output = self.find(
            headcount_per_scan(events, timeline, opening=state), thresholds, timeline
        )
        balance = F.sum("change").over(_area_history_window()) + F.coalesce(
            "opening_balance", F.lit(0)
        )
        closing_balances = (
            events.groupBy("area_id", date_of(self.clock).alias("as_of"))
            .agg(F.sum(step()).alias("change"))
            .join(state, "area_id", "left")
            .withColumns(
                {
                    "opening_balance": balance,
                    "current_visitors": clamp_to_zero(balance),
                    "done": F.lit(False),
                }
            )
        )
        state_updates = self.with_closing_level(closing_balances, thresholds, output)
        return RuleResult(
            output, state_updates, shared=output if self.carry_uses_findings else None
        )


def _area_history_window() -> WindowSpec:
    return Window.partitionBy("area_id").orderBy("as_of")


class AlertLogRule(HeadcountRule):
    """Emits a row whenever an area's alert level rises, falls or clears."""

    def find(
        self, headcounts: DataFrame, thresholds: DataFrame, timeline: Timeline
    ) -> DataFrame:
        return alerts.alert_log_entries(alerts.with_levels(headcounts, thresholds))


class AlertChangelogRule(HeadcountRule):
    """Emits the live alert table's inserts, updates and deletes for each scan, in arrival order."""

    clock = "arrived_at"

    def find(
        self, headcounts: DataFrame, thresholds: DataFrame, timeline: Timeline
    ) -> DataFrame:
        return alerts.alert_table_changes(alerts.with_levels(headcounts, thresholds))


class SteadyAlertRule(HeadcountRule):
    """Emits alerts with hysteresis: raised above the warning threshold and cleared only at the comfort threshold."""

    carry_uses_findings = True

    def find(
        self, headcounts: DataFrame, thresholds: DataFrame, timeline: Timeline
    ) -> DataFrame:
        return alerts.changes_with_hysteresis(headcounts, thresholds, timeline)

    def with_closing_level(
        self, closing_balances: DataFrame, thresholds: DataFrame, output: DataFrame
    ) -> DataFrame:
        join_keys = ["area_id", "as_of"]
        latest_alerts = last_row_per_key(
            output.withColumn("as_of", date_of("event_time")), join_keys, EVENT_ORDER
        ).select(*join_keys, "raised")
        is_raised = F.last("raised", ignorenulls=True).over(_area_history_window())
        level = (
            F.when(is_raised, alerts.RAISED)
            .when(~is_raised, NORMAL)
            .otherwise(F.col("opening_level"))
        )
        return closing_balances.join(latest_alerts, join_keys, "left").withColumn(
            "opening_level", level
        )
