"""Predict a visitor's next area and length of stay when they enter an area."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import time_literal
from footfall.functions.scans import EVENT_ORDER
from footfall.operators.itineraries import VISIT, dated_entries
from footfall.operators.ranking import first_row_per_key, lower_middle, values_at_ranks
from footfall.operators.stays import find_stays
from footfall.operators.timeline import Timeline, lead_value
from footfall.session import materialize


def _next_entries(events: DataFrame) -> DataFrame:
    entries = dated_entries(events)
    transitions = Timeline(entries, VISIT, EVENT_ORDER).scan(
        entries, actual_area=lead_value("area_id")
    )
    return transitions.filter(F.col("actual_area").isNotNull()).select(
        "event_id", "area_id", "actual_area"
    )


def predict_next_area(events: DataFrame, start: datetime) -> DataFrame:
    """Return the actual and predicted next area for each entry from `start` onwards with a same-day successor.

    The prediction is the area's most frequent successor before `start`. Unseen areas fall back to the most
    frequent successor overall, or to the current area if there is no history at all.
    """
    is_history = F.col("event_time") < time_literal(start)
    counts = materialize(
        _next_entries(events.filter(is_history))
        .groupBy("area_id", "actual_area")
        .count()
    )
    candidates = counts.select(
        "area_id",
        (-F.col("count")).alias("rarity"),
        F.col("actual_area").alias("likeliest"),
    )
    top_per_area = materialize(
        first_row_per_key(candidates, ["area_id"], ["rarity", "likeliest"])
    )
    global_candidates = candidates.groupBy("likeliest").agg(
        F.sum("rarity").alias("rarity")
    )
    fallback = global_candidates.agg(
        F.min(F.struct("rarity", "likeliest"))["likeliest"]
    ).scalar()
    prediction = F.coalesce("likeliest", fallback, "area_id")
    return (
        _next_entries(events.filter(~is_history))
        .join(top_per_area, "area_id", "left")
        .select(
            "event_id", "area_id", "actual_area", prediction.alias("predicted_area")
        )
    )


def predict_stay_length(events: DataFrame, start: datetime) -> DataFrame:
    """Return the actual duration in whole minutes and the predicted duration of each stay from `start` onwards.

    The prediction is the area's median duration over stays that ended before `start`, which minimises
    absolute error. Areas without history fall back to the mean of those medians, weighted by stay count.
    """
    is_history = F.col("event_time") < time_literal(start)
    history = find_stays(events.filter(is_history))
    medians = materialize(
        values_at_ranks(history, ["area_id"], "duration_minutes", usual=lower_middle)
    )
    fallback = medians.agg(
        F.sum(F.col("usual") * F.col("size")) / F.sum("size")
    ).scalar()
    return (
        find_stays(events.filter(~is_history))
        .join(medians, "area_id", "left")
        .select(
            F.col("entry_event_id").alias("event_id"),
            "area_id",
            F.col("duration_minutes").alias("actual_minutes"),
            F.coalesce(F.col("usual").cast("double"), fallback, F.lit(0.0)).alias(
                "predicted_minutes"
            ),
        )
    )
