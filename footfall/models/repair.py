"""Impute scans that readers missed from the surrounding scans.

A missing scan offsets a raw headcount permanently. Imputation gives every exit an entry and every entry
an exit, unless the visitor is plausibly still inside, so each error is limited to a single visit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MICROSECOND, date_of, micros_between
from footfall.functions.names import normalise_name
from footfall.functions.scans import (
    ENTRY,
    EXIT,
    clamp_to_zero,
    filter_not_null,
    is_entry,
    is_exit,
    located,
    passages,
    step,
)
from footfall.operators.orderings import lead_measures, lag_measures
from footfall.operators.quality import first_copies
from footfall.operators.sketches import QUANTILE_ACCURACY
from footfall.operators.stays import ends_a_stay
from footfall.operators.timeline import TASK_ROWS, Timeline, lead_value, lag_value
from footfall.schemas import EVENT_COLUMNS
from footfall.session import materialize, limit_task_size

# Action values that readers send for entries and exits, after trimming and lowercasing.
ENTRY_SPELLINGS = ("in",)
EXIT_SPELLINGS = ("out", "exit")
# A visitor with no later scan is assumed to be inside until this quantile of the area's stay durations has elapsed.
LONGEST_PLAUSIBLE_STAY = 0.99


def normalise_area_ids(events: DataFrame) -> DataFrame:
    """Replace each area id with its most frequent variant, ignoring spaces, case and accent encoding."""
    variants = (
        filter_not_null(events, "area_id")
        .groupBy("area_id")
        .count()
        .withColumn("spelling", normalise_name("area_id"))
    )
    canonical_id = F.max_by("area_id", F.struct("count", "area_id")).over(
        Window.partitionBy("spelling")
    )
    id_mapping = materialize(variants.select("area_id", canonical_id.alias("usual_id")))
    return (
        events.join(id_mapping, "area_id")
        .withColumn("area_id", F.col("usual_id"))
        .select(*events.columns)
    )


def clean_passages(events: DataFrame, visitors: Timeline | None = None) -> DataFrame:
    """Normalise action values and return the complete entry and exit records, deduplicated.

    If a `visitors` timeline is given, the result is already partitioned for its `scan` calls.
    """
    action_text = F.lower(F.trim("action"))
    action = F.when(action_text.isin(*ENTRY_SPELLINGS), ENTRY).when(
        action_text.isin(*EXIT_SPELLINGS), EXIT
    )
    normalised = passages(events.withColumn("action", action))
    return (
        visitors.thinned(normalised, first_copies)
        if visitors
        else first_copies(normalised)
    )


def pair_passages(events: DataFrame) -> DataFrame:
    """Pair the entries and exits from `clean_passages` and materialize the result.

    Each stay is one row: its entry, with `length` in microseconds. Unpaired rows have a null `length`. Only they
    retain `event_id`, `user_id` and the visitor's adjacent park-wide scan times, `seen_before` and `seen_after`.
    """
    # Deduplicated, a visitor has few scans per timestamp. Splitting between timestamps lets all steps share a shuffle.
    visitors = Timeline(
        filter_not_null(events, "user_id", "event_time"),
        ["user_id"],
        ["event_time"],
        key_limit=TASK_ROWS,
    )
    cleaned = clean_passages(events.select(*EVENT_COLUMNS), visitors).withColumn(
        "step", step()
    )
    # On equal timestamps, the exit from one area sorts before the entry to the next.
    park_wide = visitors.refined(order=["step", "event_id"])
    park_measures = {
        "seen_before": lag_value("event_time"),
        "seen_after": lead_value("event_time"),
    }
    area_measures = {**lag_measures("action"), **lead_measures("action", "event_time")}
    per_area = visitors.refined(["area_id"], ["event_id"])
    windowed = per_area.scan(park_wide.scan(cleaned, **park_measures), **area_measures)
    duration = F.when(
        is_entry() & is_exit("next_action"),
        micros_between("event_time", "next_event_time"),
    )
    # Keep all entries, with a duration where paired, and the unpaired exits.
    unpaired_cols = (
        F.when(duration.isNull(), F.col(name)).alias(name)
        for name in ("event_id", "user_id", *park_measures)
    )
    filtered = windowed.filter(~ends_a_stay())
    with limit_task_size(events.sparkSession):
        return materialize(
            filtered.select(
                "area_id",
                "action",
                "event_time",
                *unpaired_cols,
                duration.alias("length")
            )
        )


def _unpair_passages(paired: DataFrame) -> DataFrame:
    """Expand `pair_passages` output to one (area_id, action, event_time) row per passage, restoring paired exits."""
    exit_time = F.col("event_time") + F.lit(MICROSECOND) * F.col("length")
    exits = filter_not_null(paired, "length").select("area_id", F.lit(EXIT), exit_time)
    return paired.select("area_id", "action", "event_time").union(exits)


def impute_missing_scans(paired: DataFrame) -> DataFrame:
    """Impute the missing (user_id, area_id, action, event_time, evidence_id) for each unpaired `pair_passages` row.

    The imputed scan is offset from the unpaired one by the area's median stay duration, bounded by
    the visitor's adjacent scan anywhere in the park and by the end of the data.
    """
    quantiles = F.percentile_approx(
        "length", [0.5, LONGEST_PLAUSIBLE_STAY], QUANTILE_ACCURACY
    )
    last_scan = F.max("event_time").alias("last_scan")
    areas = materialize(
        paired.groupBy("area_id").agg(quantiles.alias("lengths"), last_scan)
    )
    median_stay, max_stay = (_stay_length(areas, index) for index in (0, 1))
    event_time = F.col("event_time")
    end_of_data = areas.agg(F.max("last_scan")).scalar()
    has_left = F.col("seen_after").isNotNull() | (event_time + max_stay < end_of_data)
    return (
        paired.filter(F.col("length").isNull())
        .join(areas, "area_id")
        .filter(is_exit() | has_left)
        .select(
            "user_id",
            "area_id",
            F.when(is_entry(), EXIT).otherwise(ENTRY).alias("action"),
            F.when(
                is_entry(), F.least(event_time + median_stay, "seen_after", end_of_data)
            )
            .otherwise(F.greatest(event_time - median_stay, "seen_before"))
            .alias("event_time"),
            F.col("event_id").alias("evidence_id"),
        )
    )


def _stay_length(areas: DataFrame, index: int) -> Column:
    """Return `lengths[index]` as an interval. Areas with no stays fall back to the median across the other areas."""
    area_quantile = F.col("lengths")[index]
    return F.lit(MICROSECOND) * F.coalesce(
        area_quantile,
        areas.agg(F.percentile_approx(area_quantile, 0.5)).scalar(),
        F.lit(0),
    )


def infer_scans(events: DataFrame) -> DataFrame:
    """Normalise and pair raw events, then apply `impute_missing_scans`."""
    return impute_missing_scans(pair_passages(normalise_area_ids(events)))


def repaired_headcounts(events: DataFrame) -> DataFrame:
    """Return imputed scan counts and closing headcounts before and after repair, per area and date."""
    events = normalise_area_ids(events)
    paired = pair_passages(events)
    sources = {
        "raw": located(events),
        "clean": _unpair_passages(paired),
        "inferred": impute_missing_scans(paired),
    }
    raw, *repaired = (
        df.select(
            "area_id",
            date_of("event_time").alias("event_date"),
            "action",
            F.lit(name).alias("source"),
        )
        for name, df in sources.items()
    )
    is_raw = F.col("source") == "raw"
    is_inferred = F.col("source") == "inferred"
    daily_totals = (
        raw.union(repaired[0])
        .union(repaired[1])
        .groupBy("area_id", "event_date")
        .agg(
            F.count_if(is_inferred & is_entry()).alias("inferred_entries"),
            F.count_if(is_inferred & is_exit()).alias("inferred_exits"),
            F.sum(F.when(is_raw, step()).otherwise(0)).alias("raw_net"),
            F.sum(F.when(~is_raw, step()).otherwise(0)).alias("repaired_net"),
        )
    )
    cumulative_window = Window.partitionBy("area_id").orderBy("event_date")
    return daily_totals.select(
        "area_id",
        "event_date",
        "inferred_entries",
        "inferred_exits",
        clamp_to_zero(F.sum("raw_net").over(cumulative_window)).alias(
            "counted_visitors"
        ),
        F.sum("repaired_net").over(cumulative_window).alias("repaired_visitors"),
    )
