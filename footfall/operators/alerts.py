"""Evaluate headcounts against thresholds to derive alert states, level changes and alert episodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import levels
from footfall.functions.clock import (
    DAY,
    micros_to_seconds,
    date_of,
    micros_between,
    start_of_day,
)
from footfall.functions.levels import NORMAL, RED, YELLOW, classify_level
from footfall.functions.scans import EVENT_ORDER, clamp_to_zero, located, step
from footfall.operators.headcount import headcount_per_scan, park_headcount
from footfall.operators.orderings import area_timeline
from footfall.operators.thresholds import changes_to_events, with_thresholds
from footfall.operators.timeline import (
    Timeline,
    lead_value,
    last_non_null,
    lag_value,
    row_number,
    running_sum,
)

RAISED = "raised"


def saturation(headcounts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each area's headcount, effective thresholds and alert label (null at the normal level)."""
    return with_thresholds(headcounts, thresholds).select(
        "area_id",
        "current_visitors",
        levels.warning_threshold_or_default().alias("warning_threshold"),
        levels.alert_threshold_or_default().alias("alert_threshold"),
        levels.level_label(classify_level("current_visitors")).alias("alert_level"),
    )


def alert_states(
    headcounts: DataFrame, thresholds: DataFrame, as_of: Column
) -> DataFrame:
    """Build rows for the live alert table. Areas with no alert are kept with a null level so a sink can delete them."""
    level = classify_level("current_visitors")
    return with_thresholds(headcounts, thresholds).select(
        "area_id",
        as_of.alias("last_alert_time"),
        "current_visitors",
        levels.level_label(level).alias("alert_level"),
        levels.alert_message(level).alias("alert_message"),
    )


def gauges(headcounts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each area's headcount as a percentage of its alert threshold, with its colour and comfort flag."""
    return with_thresholds(headcounts, thresholds).select(
        "area_id",
        "current_visitors",
        levels.percent_of_capacity().alias("percent"),
        levels.level_colour(classify_level("current_visitors")).alias("colour"),
        (F.col("current_visitors") <= F.col("comfort_threshold")).alias(
            "within_comfort"
        ),
    )


def park_levels(headcounts: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the park-wide headcount and level for each operating plan as (plan_id, current_visitors, level)."""
    return plans.withColumn(
        "current_visitors", park_headcount(headcounts).scalar()
    ).select(
        "plan_id", "current_visitors", classify_level("current_visitors").alias("level")
    )


def park_colours(headcounts: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the park-wide headcount and level colour for each operating plan."""
    return (
        park_levels(headcounts, plans)
        .withColumn("colour", levels.level_colour(F.col("level")))
        .drop("level")
    )


def _initial_level(scan_headcounts: DataFrame) -> Column:
    """Return the level before an area's first scan: carried over from a previous run, or normal by default."""
    return (
        F.coalesce("opening_level", F.lit(NORMAL))
        if "opening_level" in scan_headcounts.columns
        else F.lit(NORMAL)
    )


def with_levels(scan_headcounts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add thresholds, `level` and `previous_level` to the result of `headcount_per_scan`.

    The previous level is derived from the previous headcount, which avoids a second ordered pass.
    """
    previous_level = F.when(
        F.col("place") == 1, _initial_level(scan_headcounts)
    ).otherwise(classify_level("previous_visitors"))
    return with_thresholds(scan_headcounts, thresholds).withColumns(
        {"level": classify_level("current_visitors"), "previous_level": previous_level}
    )


def level_changes(scan_levels: DataFrame) -> DataFrame:
    return scan_levels.filter(F.col("level") != F.col("previous_level"))


def alert_log_entries(scan_levels: DataFrame) -> DataFrame:
    """Return one alert log row for each scan that raises, lowers or clears its area's level."""
    level = F.col("level")
    cleared_message = F.format_string(
        "%s is back to normal with %s visitors", "area_id", "current_visitors"
    )
    return level_changes(scan_levels).select(
        "event_id",
        F.col("event_time").alias("alert_time"),
        "area_id",
        "current_visitors",
        level.alias("alert_level"),
        F.coalesce(levels.alert_message(level), cleared_message).alias("alert_message"),
    )


def alert_table_changes(scan_levels: DataFrame) -> DataFrame:
    """Return the live alert table's change feed: an insert, update or delete for each scan that affects it."""
    was_alerting = F.col("previous_level") != NORMAL
    is_alerting = F.col("level") != NORMAL
    has_changed = (F.col("current_visitors") != F.col("previous_visitors")) | (
        F.col("level") != F.col("previous_level")
    )
    operation = (
        F.when(is_alerting & ~was_alerting, "insert")
        .when(was_alerting & ~is_alerting, "delete")
        .when(is_alerting & has_changed, "update")
    )
    changes = scan_levels.withColumns(
        {"op": operation, "alert_level": F.col("level")}
    ).filter(F.col("op").isNotNull())
    return changes.select(
        "event_id", "area_id", "op", "current_visitors", "alert_level", "arrived_at"
    )


def changes_with_hysteresis(
    scan_headcounts: DataFrame, thresholds: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return alert changes with hysteresis: raised above the warning threshold, cleared at the comfort threshold.

    The state can change only when a scan enters one of those two zones, so all other scans are
    filtered out before the second ordered pass.
    """

    def target_state(count_col: str) -> Column:
        within_comfort = F.col(count_col) <= F.coalesce(
            "comfort_threshold", levels.warning_threshold_or_default()
        )
        return F.when(
            F.col(count_col) > levels.warning_threshold_or_default(), True
        ).when(within_comfort, False)

    enters_zone = (F.col("place") == 1) | ~target_state("previous_visitors").eqNullSafe(
        F.col("raised")
    )
    candidates = (
        with_thresholds(scan_headcounts, thresholds)
        .withColumns(
            {
                "raised": target_state("current_visitors"),
                "opened_raised": _initial_level(scan_headcounts) == RAISED,
            }
        )
        .filter(F.col("raised").isNotNull() & enters_zone)
    )
    candidates = timeline.prepared(
        candidates, "current_visitors", "raised", "opened_raised"
    )
    return (
        timeline.scan(candidates, was_raised=lag_value("raised"))
        .filter(F.col("raised") != F.coalesce("was_raised", "opened_raised"))
        .select("event_id", "area_id", "event_time", "current_visitors", "raised")
    )


def point_in_time_alert_log(
    events: DataFrame, thresholds: DataFrame, threshold_changes: DataFrame
) -> DataFrame:
    """Build the alert log using the thresholds in effect at each scan's event time.

    Threshold updates are merged into each area's timeline, before scans with the same timestamp, and forward-filled.
    """
    scans = located(events).select(
        "area_id", *EVENT_ORDER, step().alias("step"), F.lit(True).alias("is_scan")
    )
    updates = changes_to_events(threshold_changes).withColumns(
        {"step": F.lit(0), "is_scan": F.lit(False)}
    )
    timeline = Timeline(scans, ["area_id"], ["event_time", "is_scan", "event_id"])
    merged = scans.unionByName(updates, allowMissingColumns=True)
    effective_thresholds = {
        name: F.when(F.col("last_edit").isNull(), F.col(name)).otherwise(
            F.col("last_edit")[name]
        )
        for name in ("warning_threshold", "alert_threshold")
    }
    balances = timeline.scan(
        merged,
        balance=running_sum(F.col("step")),
        last_edit=last_non_null("edited"),
        follows_scan=lag_value("is_scan"),
    )
    candidates = (
        with_thresholds(balances.filter("is_scan"), thresholds)
        .withColumns(
            {**effective_thresholds, "current_visitors": clamp_to_zero("balance")}
        )
        .withColumn(
            "previous_visitors", clamp_to_zero(F.col("balance") - F.col("step"))
        )
        .withColumn("alert_level", classify_level("current_visitors"))
        # Only these scans can differ in level from the previous scan, so drop the rest before the second pass.
        .filter(
            ~F.col("follows_scan").eqNullSafe(True)
            | (F.col("alert_level") != classify_level("previous_visitors"))
        )
    )
    candidates = timeline.prepared(
        candidates, "current_visitors", "alert_level", *effective_thresholds
    )
    return (
        timeline.scan(candidates, level_before=lag_value("alert_level"))
        .filter(F.col("alert_level") != F.coalesce("level_before", F.lit(NORMAL)))
        .select(
            "event_id",
            F.col("event_time").alias("alert_time"),
            "area_id",
            "current_visitors",
            "alert_level",
            levels.warning_threshold_or_default().alias("warning_threshold"),
            levels.alert_threshold_or_default().alias("alert_threshold"),
        )
    )


def episodes(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each contiguous yellow or red period, numbered per area, with its start, end, peak and first red time."""
    events = located(events)
    timeline = area_timeline(events)
    is_alerting = F.col("level") != NORMAL
    was_alerting = F.col("previous_level") != NORMAL
    episode_scans = with_levels(
        headcount_per_scan(events, timeline), thresholds
    ).filter(is_alerting | was_alerting)
    episode_scans = timeline.prepared(
        episode_scans, "current_visitors", "level", "previous_level"
    )
    return (
        timeline.scan(episode_scans, episode=running_sum((~was_alerting).cast("int")))
        .groupBy("area_id", "episode")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max(F.when(~is_alerting, F.col("event_time"))).alias("end_time"),
            F.max("current_visitors").alias("peak_visitors"),
            F.min(F.when(F.col("level") == RED, F.col("event_time"))).alias(
                "first_red_time"
            ),
        )
    )


def seconds_per_level(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the seconds spent at yellow and red per area and date. The final level ends at the park's last scan."""
    events = located(events)
    timeline = area_timeline(events)
    changes = level_changes(
        with_levels(headcount_per_scan(events, timeline), thresholds)
    )
    periods = (
        timeline.scan(
            timeline.prepared(changes, "level"), next_change=lead_value("event_time")
        )
        .withColumn(
            "until", F.coalesce("next_change", events.agg(F.max("event_time")).scalar())
        )
        .filter(F.col("level") != NORMAL)
        .withColumn(
            "alert_date", F.explode(F.sequence(date_of("event_time"), date_of("until")))
        )
    )
    day_start = start_of_day("alert_date")
    micros = micros_between(
        F.greatest("event_time", day_start), F.least("until", day_start + F.lit(DAY))
    )

    def seconds_at(level: str) -> Column:
        return micros_to_seconds(
            F.sum(F.when(F.col("level") == level, micros).otherwise(0))
        ).alias(f"{level}_seconds")

    return (
        periods.filter(micros > 0)
        .groupBy("area_id", "alert_date")
        .agg(seconds_at(YELLOW), seconds_at(RED))
    )


def park_log(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Return every park-wide level change for each operating plan.

    The total changes by at most one per scan, so the level can change only when the total crosses
    one of the plan's thresholds. That threshold is the key of an equi-join between scans and plans.
    """
    events = located(events)
    delta = F.col("current_visitors") - F.col("previous_visitors")
    deltas = headcount_per_scan(events).select(*EVENT_ORDER, delta.alias("shift"))
    timeline = Timeline(events, [], EVENT_ORDER)
    totals = timeline.scan(
        timeline.prepared(deltas, "shift"),
        total=running_sum(F.col("shift")),
        place=row_number(),
    )
    totals = totals.withColumn("previous_total", F.col("total") - F.col("shift"))

    # Join the first scan to every plan using a sentinel key outside the range of valid thresholds.
    sentinel = F.lit(-(2**40))
    is_first = F.col("place") == 1
    crossings = totals.filter(is_first | (F.col("shift") != 0)).withColumn(
        "limit",
        F.when(is_first, sentinel).otherwise(F.least("total", "previous_total")),
    )
    join_keys = F.array_distinct(
        F.array(
            sentinel,
            levels.warning_threshold_or_default(),
            levels.alert_threshold_or_default(),
        )
    )
    plan_thresholds = plans.withColumn("limit", F.explode(join_keys))
    level = classify_level("total")
    return (
        crossings.join(plan_thresholds, "limit")
        .filter(
            level
            != F.when(is_first, NORMAL).otherwise(classify_level("previous_total"))
        )
        .select(
            "plan_id",
            "event_id",
            F.col("event_time").alias("alert_time"),
            F.col("total").alias("current_visitors"),
            level.alias("alert_level"),
        )
    )
