"""Data quality checks for readers, producers and the collector."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    HOUR,
    MINUTE,
    micros_to_seconds,
    date_of,
    floor_time,
    micros_between,
    minutes_between,
)
from footfall.functions.names import normalise_name
from footfall.functions.scans import (
    ARRIVAL_ORDER,
    SCAN_DEDUP_KEYS,
    filter_not_null,
    is_entry,
    is_exit,
    located,
)
from footfall.operators.ranking import first_row_per_key
from footfall.operators.thresholds import MAX_ID_LENGTH
from footfall.operators.timeline import Timeline, lag_value
from footfall.session import materialize, limit_task_size


def first_copies(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate scans, keeping the earliest arrival of each.

    `within` lists extra columns that duplicates share. Input already partitioned by them is not shuffled again.
    """
    return first_row_per_key(events, [*within, *SCAN_DEDUP_KEYS], ARRIVAL_ORDER)


def daily_violations(events: DataFrame) -> DataFrame:
    """Count the rows that violate each schema rule or result table limit, per arrival date."""
    area_id = F.col("area_id")
    user_id = F.col("user_id")
    rules = {
        "null_time": F.col("event_time").isNull(),
        "null_area": area_id.isNull(),
        "null_user": user_id.isNull(),
        "odd_action": ~is_entry() & ~is_exit(),
        "blank_id": (area_id == "") | (user_id == ""),
        "long_id": (F.length(area_id) > MAX_ID_LENGTH)
        | (F.length(user_id) > MAX_ID_LENGTH),
        "future_time": F.col("event_time") > F.col("arrived_at"),
    }
    arrival_date = date_of("arrived_at")
    violation_counts = events.groupBy(arrival_date.alias("arrival_date")).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    distinct_counts = (
        events.groupBy(*SCAN_DEDUP_KEYS)
        .agg(F.min(arrival_date).alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(F.count("*").alias("originals"))
    )
    resends = F.col("total_rows") - F.coalesce("originals", F.lit(0))
    report = violation_counts.join(distinct_counts, "arrival_date", "left").select(
        *violation_counts.columns, resends.alias("resends")
    )
    # Nearly every scan is unique, so a task's aggregation hash table holds about as many rows as the task reads.
    with limit_task_size(events.sparkSession):
        return materialize(report)


def _offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build one bitmap per topic partition and 64 offsets, so adjacent messages are aggregated before the shuffle.

    `landed` is a bit string of the offsets from `last` down to `first`: 1 if the message is present, 0 if missing.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("topic_offset", 64).cast("int")
    )
    bitmaps = messages.groupBy(
        "topic_partition", F.shiftright("topic_offset", 6).alias("word")
    ).agg(F.count("*").alias("rows"), F.bit_or(bit_mask).alias("bits"))
    bit_string = F.bin("bits")
    landed_bits = F.rtrim(bit_string, F.lit("0"))
    last_offset = F.col("word") * 64 + (F.length(bit_string) - 1)
    return bitmaps.withColumns(
        {
            "landed": landed_bits,
            "last": last_offset,
            "first": last_offset - (F.length(landed_bits) - 1),
        }
    )


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Report the ingested offset range, duplicate rows and offset gaps per topic partition."""
    bitmaps = materialize(_offset_bitmaps(messages))
    gap_before = F.col("first") - F.col("previous_last") - 1
    gaps_within = F.transform(
        F.split("landed", "1+"), lambda zeros: F.length(zeros).cast("bigint")
    )
    offset_count = F.sum(F.bit_count("bits"))
    return (
        Timeline(bitmaps, ["topic_partition"], ["word"])
        .scan(bitmaps, previous_last=lag_value("last"))
        .withColumn(
            "gaps",
            F.filter(
                F.array_append(gaps_within, gap_before), lambda length: length > 0
            ),
        )
        .groupBy("topic_partition")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            offset_count.alias("offsets"),
            (F.sum("rows") - offset_count).alias("repeated_rows"),
            F.sum(F.size("gaps")).alias("gaps"),
            (F.max("last") - F.min("first") - offset_count + 1).alias(
                "missing_offsets"
            ),
            F.coalesce(F.max(F.array_max("gaps")), F.lit(0)).alias("longest_gap"),
        )
    )


def _find_scan_gaps(minute_stats: DataFrame, min_gap: timedelta) -> DataFrame:
    """Find same-day gaps of at least `min_gap`, using the first and last scan of each area and minute."""
    gap_start = F.lag("last_scan").over(
        Window.partitionBy("area_id", date_of("minute")).orderBy("minute")
    )
    gaps = minute_stats.select(
        "area_id", gap_start.alias("gap_start"), F.col("first_scan").alias("gap_end")
    )
    return gaps.filter(F.col("gap_end") - F.col("gap_start") >= F.lit(min_gap))


def find_area_outages(events: DataFrame, min_gap: timedelta = HOUR) -> DataFrame:
    """Find periods of at least `min_gap` (a minute or more) in which an area sent no scans while other areas did.

    `park_rows` counts the other areas' scans as the difference in a park-wide running count between the gap's
    endpoints. The count is kept per minute; only minutes containing an endpoint are broken down by timestamp.
    """
    events = located(events).withColumn("minute", floor_time("event_time", MINUTE))
    scan_count = F.count("*").alias("scans")
    time_bounds = F.min("event_time").alias("first_scan"), F.max("event_time").alias(
        "last_scan"
    )
    minute_stats = materialize(
        events.groupBy("area_id", "minute").agg(scan_count, *time_bounds)
    )
    gap_keys = ["area_id", "gap_start", "gap_end"]
    gap_endpoints = (
        materialize(_find_scan_gaps(minute_stats, min_gap))
        .withColumn("event_time", F.explode(F.array("gap_start", "gap_end")))
        .withColumn("minute", floor_time("event_time", MINUTE))
    )

    def count_prior_scans(partition_col: Column | str, order_col: str) -> Column:
        return F.sum("scans").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - F.col("scans")

    park_minute_counts = minute_stats.groupBy("minute").agg(
        F.sum("scans").alias("scans")
    )
    minute_start_counts = park_minute_counts.select(
        "minute", count_prior_scans(date_of("minute"), "minute").alias("opening")
    )
    timestamp_counts = (
        events.join(gap_endpoints.select("minute").distinct(), "minute", "left_semi")
        .groupBy("minute", "event_time")
        .agg(scan_count)
        .join(minute_start_counts, "minute")
        .withColumn(
            "before", F.col("opening") + count_prior_scans("minute", "event_time")
        )
    )
    is_start = F.col("event_time") == F.col("gap_start")
    scans_during_gap = F.sum(
        F.when(is_start, -F.col("before") - F.col("scans")).otherwise(F.col("before"))
    )
    return (
        timestamp_counts.join(gap_endpoints, ["minute", "event_time"])
        .groupBy(*gap_keys)
        .agg(scans_during_gap.alias("park_rows"))
        .filter(F.col("park_rows") > 0)
        .select(
            *gap_keys,
            minutes_between("gap_start", "gap_end").alias("gap_minutes"),
            "park_rows"
        )
    )


def find_timing_anomalies(
    events: DataFrame, tolerance: timedelta = MINUTE, min_scans: int = 3
) -> DataFrame:
    """Find 15-minute windows where most of an area's scans (at least `min_scans`) were off by more than `tolerance`.

    Scans timestamped after their arrival are flagged `clock_ahead`; they advance the watermark and make
    all other readers late. Scans that arrive long after their event time indicate an `offline` reader.
    """
    delay = F.col("arrived_at") - F.col("event_time")
    fault = F.when(delay < F.lit(-tolerance), "clock_ahead").when(
        delay > F.lit(tolerance), "offline"
    )
    period_start = floor_time("event_time", 15 * MINUTE).alias("period_start")
    affected_scans = F.col("affected_scans")
    return (
        located(events)
        .groupBy("area_id", period_start, fault.alias("fault"))
        .agg(
            F.count("*").alias("affected_scans"),
            micros_to_seconds(F.avg(micros_between("event_time", "arrived_at"))).alias(
                "avg_delay_seconds"
            ),
        )
        .withColumn(
            "scans",
            F.sum(affected_scans).over(Window.partitionBy("area_id", "period_start")),
        )
        .filter(
            F.col("fault").isNotNull()
            & (affected_scans >= min_scans)
            & (affected_scans * 2 > F.col("scans"))
        )
    )


def find_unknown_areas(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Find area ids without thresholds, suggesting a known id that differs only in spaces, case or accent encoding."""
    observed_areas = (
        filter_not_null(events, "area_id")
        .groupBy("area_id")
        .agg(
            F.count("*").alias("event_rows"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    normalised_id = normalise_name("area_id")
    suggestion = F.min("area_id").alias("suggested_area")
    known_areas = (
        thresholds.withColumn("spelling", normalised_id)
        .groupBy("spelling")
        .agg(suggestion)
    )
    # Both sides are reduced to distinct ids first, so the Python UDF processes few rows.
    unknown_areas = materialize(observed_areas.join(thresholds, "area_id", "left_anti"))
    return (
        unknown_areas.withColumn("spelling", normalised_id)
        .join(known_areas, "spelling", "left")
        .drop("spelling")
    )
