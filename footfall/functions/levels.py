"""Crowding levels, labels and alert messages. Expressions read the threshold columns of the current row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL = "normal"
YELLOW = "yellow"
RED = "red"

# Defaults for missing thresholds, high enough to avoid false alarms.
DEFAULT_WARNING_THRESHOLD = 99999
DEFAULT_ALERT_THRESHOLD = 999999

# Level labels and message template shown to staff in the live alert table.
YELLOW_LABEL = "黄色拥堵"
RED_LABEL = "红色警戒"
ALERT_MESSAGE = "【%s】区域: %s, 当前人数: %s, 已超过阈值: %s人, 请相关人员注意！"


def warning_threshold_or_default(threshold_col: str = "warning_threshold") -> Column:
    return F.coalesce(threshold_col, F.lit(DEFAULT_WARNING_THRESHOLD))


def alert_threshold_or_default(threshold_col: str = "alert_threshold") -> Column:
    return F.coalesce(threshold_col, F.lit(DEFAULT_ALERT_THRESHOLD))


def classify_level(
    count_col: str,
    warning_col: str = "warning_threshold",
    alert_col: str = "alert_threshold",
) -> Column:
    """Return normal at or below the warning threshold; otherwise red if above the alert threshold, else yellow."""
    visitors = F.col(count_col)
    return (
        F.when(visitors <= warning_threshold_or_default(warning_col), NORMAL)
        .when(visitors > alert_threshold_or_default(alert_col), RED)
        .otherwise(YELLOW)
    )


def level_colour(level: Column) -> Column:
    return F.when(level == NORMAL, "green").otherwise(level)


def level_label(level: Column) -> Column:
    """Return the staff-facing label for `level`, or null when there is no alert."""
    return F.when(level == RED, RED_LABEL).when(level == YELLOW, YELLOW_LABEL)


def alert_message(level: Column) -> Column:
    """Return the staff alert message, including the exceeded threshold, or null when there is no alert."""
    exceeded_threshold = F.when(level == RED, alert_threshold_or_default()).otherwise(
        warning_threshold_or_default()
    )
    message = F.format_string(
        ALERT_MESSAGE,
        level_label(level),
        "area_id",
        "current_visitors",
        exceeded_threshold,
    )
    return F.when(level != NORMAL, message)


def percent_of_capacity() -> Column:
    """Return the headcount as a percentage of the alert threshold, or null unless the threshold is positive."""
    capacity = F.col("alert_threshold")
    return F.when(capacity > 0, 100.0 * F.col("current_visitors") / capacity)
