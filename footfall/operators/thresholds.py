"""Join, validate, update and recommend area thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.scans import EVENT_ORDER
from footfall.operators.ranking import (
    last_row_per_key,
    rank_at_percentile,
    values_at_ranks,
)
from footfall.schemas import THRESHOLD_COLUMNS

MAX_ID_LENGTH = 255
CHANGE_ORDER = ("changed_at", "change_id")


def with_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Left join each area's three thresholds, leaving nulls for areas that have none.

    There is no broadcast hint: Spark broadcasts the table if it is small enough, and shuffles otherwise.
    """
    return df.join(thresholds.select("area_id", *THRESHOLD_COLUMNS), "area_id", "left")


def with_status(thresholds: DataFrame) -> DataFrame:
    """Add `status`: the row's first validation failure, or 'ok'."""
    comfort, warning, alert = (F.col(name) for name in THRESHOLD_COLUMNS)
    return thresholds.withColumn(
        "status",
        F.when(F.length("area_id") > MAX_ID_LENGTH, "id_too_long")
        .when(comfort.isNull() | warning.isNull() | alert.isNull(), "incomplete")
        .when((comfort < 0) | (warning < comfort) | (alert < warning), "unordered")
        .otherwise("ok"),
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each area, including deletes."""
    return last_row_per_key(changes, ["area_id"], CHANGE_ORDER)


def changes_to_events(changes: DataFrame) -> DataFrame:
    """Convert changes to (area_id, event_time, event_id, edited) for sorting with scans. `edited` holds the new thresholds."""
    new_thresholds = (
        F.when(~F.col("is_delete"), F.col(name)).alias(name)
        for name in THRESHOLD_COLUMNS
    )
    distinct_changes = changes.select(
        "area_id", *CHANGE_ORDER, F.struct(*new_thresholds)
    ).distinct()
    return distinct_changes.toDF("area_id", *EVENT_ORDER, "edited")


def recommend_thresholds(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Recommend the 75th, 90th and 99th percentiles of each area's `current_visitors` readings as its thresholds.

    `share_over_warning` is the fraction of readings above the current warning threshold.
    """
    proposals = values_at_ranks(
        readings,
        ["area_id"],
        "current_visitors",
        proposed_comfort=rank_at_percentile(75),
        proposed_warning=rank_at_percentile(90),
        proposed_alert=rank_at_percentile(99),
    )
    over_warning = (F.col("current_visitors") > F.col("warning_threshold")).cast("int")
    share_over_warning = F.avg(over_warning).alias("share_over_warning")
    breach_rates = (
        with_thresholds(readings, thresholds).groupBy("area_id").agg(share_over_warning)
    )
    return proposals.withColumnRenamed("size", "readings").join(breach_rates, "area_id")
