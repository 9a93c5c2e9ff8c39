"""Approximate aggregations using mergeable, bounded-size sketches, for volumes where exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import micros_to_seconds, date_of, micros_between
from footfall.functions.scans import entries, filter_not_null

# A theta sketch keeps the 2**14 smallest hashes: it is exact below that many visitors and has a standard
# error of 0.8% above. Its estimate is unaffected by row order or duplicates.
SKETCH_LG_NOM_ENTRIES = 14
# The rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
# The count error for frequent passes is less than 4 / MAX_TRACKED_PASSES of all scans.
MAX_TRACKED_PASSES = 20_000


def build_daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Return (area_id, event_date, entries, sketch), where `sketch` is a theta sketch of the passes that entered."""
    # Hash the pass ids first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_LG_NOM_ENTRIES)
    return (
        entries(events)
        .groupBy("area_id", date_of("event_time").alias("event_date"))
        .agg(F.count("*").alias("entries"), sketch.alias("sketch"))
    )


def _estimate_distinct_visitors() -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES))


def estimate_visitors_cube(sketches: DataFrame) -> DataFrame:
    """Count entries and estimate distinct visitors per area and date, per area, per date and overall."""
    scope = F.get(
        F.lit(["area_day", "area", "day", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("area_id", "event_date")
        .agg(
            scope.alias("scope"),
            F.sum("entries").alias("entries"),
            _estimate_distinct_visitors().alias("visitors"),
        )
        .select("scope", "area_id", "event_date", "entries", "visitors")
    )


def estimate_rolling_visitors(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct visitors per area over the `window_days` days ending on each date that has entries."""
    event_date = F.col("event_date")
    return (
        sketches.withColumn(
            "last_date",
            F.explode(F.sequence(event_date, F.date_add(event_date, window_days - 1))),
        )
        .groupBy("area_id", "last_date")
        .agg(
            F.max(event_date).alias("event_date"),
            F.count("*").alias("active_days"),
            _estimate_distinct_visitors().alias("visitors"),
        )
        .filter(event_date == F.col("last_date"))
        .select(
            "area_id",
            event_date,
            "active_days",
            F.col("visitors").alias(f"visitors_{window_days}d"),
        )
    )


def estimate_stay_percentiles(stays: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of stay duration in seconds, per area and entry date."""
    percentiles = (50, 90, 99)
    duration_seconds = micros_to_seconds(micros_between("entry_time", "exit_time"))
    estimates = F.percentile_approx(
        duration_seconds,
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return stays.groupBy("area_id", date_of("entry_time").alias("entry_date")).agg(
        F.count("*").alias("stays"),
        *(
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitter_passes(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find passes with an estimated `min_share` or more of all scans, reading the input once in bounded memory."""
    max_heavy_hitters = int(1 / min_share) + 1
    top_k = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(max_heavy_hitters),
        F.lit(MAX_TRACKED_PASSES),
    )
    return (
        filter_not_null(events, "user_id")
        .agg(top_k.alias("frequent"), F.count("*").alias("total_scans"))
        .select(F.inline("frequent"), "total_scans")
        .filter(F.col("count") >= F.col("total_scans") * min_share)
        .select(
            F.col("item").alias("user_id"), F.col("count").alias("scans"), "total_scans"
        )
    )
