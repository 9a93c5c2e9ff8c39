"""Nightly restatement of the stay and route logs for late-arriving scans, with a changelog of inserts and retractions.

Scans are loaded by arrival date. A late scan can complete a pair that is days old, or fall between the two scans
of a logged pair and invalidate it. Each run reads the archive only from the earliest event date affected by its
loads. Earlier history is represented by the pending scans, which had no successor at the start of that date.

A single pass over the scans finds the pairs that are valid after the final load. All other pairs were invalidated
by an out-of-order scan, so only the few scans surrounding those arrivals are evaluated per load.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, date_of, minutes_between, on_or_after
from footfall.functions.scans import (
    EVENT_ORDER,
    filter_date_range,
    identified,
    is_entry,
    is_exit,
    tracked,
)
from footfall.jobs.logs import left_overnight, pending_scans_layout, get_pending_scans
from footfall.operators.orderings import lead_measures, lag_measures
from footfall.operators.routes import ends_a_move
from footfall.operators.stays import ends_a_stay
from footfall.operators.timeline import TASK_ROWS, Timeline
from footfall.schemas import ROUTES, SCAN_COLUMNS, STAYS, Layout
from footfall.session import ScratchSpace, materialize
from footfall.sinks.parquet import IncrementalWrite, ParquetStore
from footfall.sinks.table import WriteId

_PAIR_COLUMNS = {"first_event_id": "bigint", "second_event_id": "bigint"}
_LAG_COLUMNS = ("action", "area_id", *EVENT_ORDER)


@dataclass(frozen=True)
class PairLog:
    """Specification for a log of consecutive scan pairs, grouped by `keys`."""

    name: str
    plain: Layout
    keys: tuple[str, ...]
    usable: Callable[[DataFrame], DataFrame]
    opens: Callable[[], Column]
    completes: Callable[[], Column]
    sources: tuple[str, ...]
    """Source columns on the pair's second scan, one for each column of `plain`."""

    @property
    def log(self) -> Layout:
        time_col = self.plain.split_by
        return Layout(
            f"restated_{self.name}_log",
            {**self.plain.columns, **_PAIR_COLUMNS},
            (*_PAIR_COLUMNS, time_col),
            time_col,
        )

    @property
    def changes(self) -> Layout:
        columns = {**self.log.columns, "withdrawn": "boolean", "load_date": "date"}
        return Layout(f"restated_{self.name}_changes", columns, split_by="load_date")

    @property
    def overnight(self) -> Layout:
        return pending_scans_layout(f"restated_{self.name}_overnight")

    def pairs(self, paired_scans: DataFrame, withdrawn: bool) -> DataFrame:
        matches = paired_scans.filter(self.completes())
        with_duration = matches.withColumn(
            "minutes", minutes_between("previous_event_time", "event_time")
        )
        rows = with_duration.select(
            *self.sources,
            "previous_event_id",
            "event_id",
            F.lit(withdrawn),
            "load_date",
        )
        return rows.toDF(*self.changes.columns)


STAY_LOG = PairLog(
    name="stay",
    plain=STAYS,
    keys=("user_id", "area_id"),
    usable=identified,
    opens=is_entry,
    completes=ends_a_stay,
    sources=("user_id", "area_id", "previous_event_time", "event_time", "minutes"),
)
ROUTE_LOG = PairLog(
    name="route",
    plain=ROUTES,
    keys=("user_id",),
    usable=tracked,
    opens=is_exit,
    completes=ends_a_move,
    sources=("user_id", "previous_area_id", "area_id", "event_time", "minutes"),
)
LOGS = (STAY_LOG, ROUTE_LOG)


def restate_logs(
    events: DataFrame, store: ParquetStore, through: date | None = None
) -> None:
    """Apply unprocessed arrival dates to both logs in chronological order, up to and including `through`.

    Runs are idempotent, and an interrupted run resumes from the next load. Only load a date after it has ended.
    """
    if through:
        events = events.filter(~on_or_after("arrived_at", through + DAY))
    # Process both logs in one pass, unless an interrupted run left them at different checkpoints.
    next_load = {
        spec.name: store.table(spec.overnight)
        .note()
        .get("next_load", date.min.isoformat())
        for spec in LOGS
    }
    for first_load in sorted({*next_load.values()}):
        specs = [spec for spec in LOGS if next_load[spec.name] == first_load]
        _restate(tracked(events), store, specs, date.fromisoformat(first_load))


def get_pair_history(store: ParquetStore) -> DataFrame:
    """Return every pair ever written to either log, with the load dates on which it was added and retracted."""
    join_keys = ["log_name", *_PAIR_COLUMNS, "user_id"]
    changelogs = (
        store.table(spec.changes).read().withColumn("log_name", F.lit(spec.name))
        for spec in LOGS
    )
    changes = reduce(
        DataFrame.union,
        (df.select(*join_keys, "withdrawn", "load_date") for df in changelogs),
    )
    added = changes.filter("NOT withdrawn").select(
        *join_keys, F.col("load_date").alias("added_on")
    )
    retracted = changes.filter("withdrawn").select(
        *join_keys, F.col("load_date").alias("withdrawn_on")
    )
    return added.join(materialize(retracted.hint("rebalance")), join_keys, "left")


def _restate(
    events: DataFrame, store: ParquetStore, specs: Sequence[PairLog], first_load: date
) -> None:
    load_date = date_of("arrived_at").alias("load_date")
    arrivals = events.filter(on_or_after("arrived_at", first_load))
    min_event_date_by_load = dict(
        arrivals.groupBy(load_date).agg(F.min(date_of("event_time"))).collect()
    )
    if not min_event_date_by_load:
        return
    since = min(min_event_date_by_load.values())
    scans = archived_scans = filter_date_range(events, since).select(
        *SCAN_COLUMNS, load_date.alias("arrived_on")
    )
    # Safe to union: a scan pending in one log never starts a pair in the other, or follows a scan pending there.
    for spec in specs:
        scans = scans.unionByName(
            get_pending_scans(store.table(spec.overnight), since),
            allowMissingColumns=True,
        )

    def apply_loads(spec: PairLog) -> None:
        log_scans = spec.usable(marked_scans.filter(F.col("log_name") == spec.name))
        invalidated = _find_retracted_pairs(log_scans, spec, first_load, scratch)
        unlogged = invalidated.withColumn("load_date", _completion_date()).filter(
            F.col("load_date") >= first_load.isoformat()
        )
        valid = spec.pairs(log_scans, withdrawn=False)
        transient = spec.pairs(unlogged, withdrawn=False)
        retracted = spec.pairs(invalidated, withdrawn=True)

        def build_incremental_write(load: date) -> IncrementalWrite:
            load_changes = (
                df.filter(F.col("load_date") == load.isoformat())
                for df in (valid, transient, retracted)
            )
            return IncrementalWrite(*load_changes, WriteId("load", load.toordinal()))

        # Write the changelog for all loads first, then apply the changes to the log one load at a time.
        changelog = valid.union(spec.changes.by_folder(transient.union(retracted)))
        store.table(spec.changes).replace(changelog, since=first_load, rebalance=False)
        store.table(spec.log).amend(
            map(build_incremental_write, sorted(min_event_date_by_load))
        )

        checkpoint = {"next_load": (max(min_event_date_by_load) + DAY).isoformat()}
        store.table(spec.overnight).replace(
            left_overnight(log_scans.filter("waits")), since=since, note=checkpoint
        )

    user_timeline = Timeline(
        archived_scans, ["user_id"], EVENT_ORDER, key_limit=TASK_ROWS
    )
    with ScratchSpace(store.spark) as scratch, ThreadPoolExecutor() as pool:
        marked_scans = scratch.keep(
            _mark_relevant_scans(scans, user_timeline, specs, first_load),
            split_by=["load_date", "log_name"],
        )
        list(pool.map(apply_loads, specs))


def _completion_date() -> Column:
    """Return the later of the arrival dates of a scan and its predecessor."""
    return F.greatest("previous_arrived_on", "arrived_on")


def _mark_relevant_scans(
    scans: DataFrame, timeline: Timeline, specs: Sequence[PairLog], first_load: date
) -> DataFrame:
    """Select and flag the scans relevant to each log, based on their neighbours after all loads.

    A scan that completes a pair on or after `first_load` gets the pair's `load_date` and its first scan's columns.
    `borders` flags a scan with a neighbour from a different load, `overtook` a scan whose predecessor arrived in a
    later load, and `waits` a scan that is still pending at the end of its day.
    """
    neighbour_measures = {
        **lag_measures(*_LAG_COLUMNS, "arrived_on"),
        **lead_measures("event_time", "arrived_on"),
    }
    is_load_boundary = F.expr(
        "previous_event_time IS NOT NULL AND previous_arrived_on IS DISTINCT FROM arrived_on"
        " OR next_event_time IS NOT NULL AND next_arrived_on IS DISTINCT FROM arrived_on"
    )
    in_load_range = _completion_date() >= first_load.isoformat()
    for spec in specs:
        completes_pair = spec.completes() & in_load_range
        is_pending = spec.opens() & ~date_of("next_event_time").eqNullSafe(
            date_of("event_time")
        )
        annotations = F.struct(
            F.lit(spec.name).alias("log_name"),
            *(
                F.when(completes_pair, F.col(name)).alias(name)
                for name in lag_measures(*_LAG_COLUMNS)
            ),
            F.when(completes_pair, _completion_date()).alias("load_date"),
            is_load_boundary.alias("borders"),
            (
                in_load_range & (F.col("previous_arrived_on") > F.col("arrived_on"))
            ).alias("overtook"),
            is_pending.alias("waits"),
            F.when(is_pending, F.col("next_event_time")).alias("next_event_time"),
        )
        scans = (
            timeline.refined(spec.keys)
            .scan(scans, **neighbour_measures)
            .withColumn(spec.name, annotations)
            .drop(*neighbour_measures)
        )
    scans_per_log = scans.select(
        *SCAN_COLUMNS, "arrived_on", F.inline(F.array(*(spec.name for spec in specs)))
    )
    return scans_per_log.filter("load_date IS NOT NULL OR borders OR waits")


def _scans_per_load(
    scans: DataFrame, keys: tuple[str, ...], first_load: date
) -> DataFrame:
    """Return the new scans for each key and load, plus any already loaded scans that could be adjacent to them.

    The candidates are all scans on the dates affected by the load, and the first and last scans of every other date.
    """
    scans = scans.withColumn("scanned_on", date_of("event_time"))
    new_scans = scans.filter(F.col("arrived_on") >= first_load.isoformat())
    affected_dates = new_scans.select(
        *keys, "scanned_on", F.col("arrived_on").alias("load_date")
    ).distinct()
    scan_struct = F.struct(
        *EVENT_ORDER,
        *(name for name in SCAN_COLUMNS if name not in (*keys, *EVENT_ORDER)),
    )
    endpoints = scans.groupBy(*keys, "scanned_on", "arrived_on").agg(
        F.array(F.min(scan_struct), F.max(scan_struct)).alias("ends")
    )
    other_date_endpoints = (
        endpoints.join(affected_dates.drop("scanned_on").distinct(), list(keys))
        .join(affected_dates, [*keys, "scanned_on", "load_date"], "left_anti")
        .select("*", F.inline(F.array_distinct("ends")))
        .drop("ends")
    )
    return (
        scans.join(affected_dates, [*keys, "scanned_on"])
        .unionByName(other_date_endpoints)
        .filter("arrived_on IS NULL OR arrived_on <= load_date")
        .selectExpr(
            *SCAN_COLUMNS,
            "arrived_on",
            "load_date",
            "arrived_on <=> load_date AS is_new",
        )
    )


def _find_retracted_pairs(
    marked_scans: DataFrame, spec: PairLog, first_load: date, scratch: ScratchSpace
) -> DataFrame:
    """Return the pairs retracted on each `load_date`: two existing scans that are now separated only by new ones.

    The second scan of such a pair arrived before its new predecessor. Both scans are on a load boundary, as are the
    endpoints of every same-load run of scans between them, so only boundary scans are needed.
    """
    out_of_order_keys = scratch.keep(
        marked_scans.filter("overtook").select(*spec.keys).distinct()
    )
    boundary_scans = marked_scans.filter("borders").join(
        out_of_order_keys, list(spec.keys), "left_semi"
    )
    boundary_scans = scratch.keep(boundary_scans.select(*SCAN_COLUMNS, "arrived_on"))
    load_scans = scratch.keep(_scans_per_load(boundary_scans, spec.keys, first_load))

    timeline = Timeline(load_scans, [*spec.keys, "load_date"], EVENT_ORDER)
    existing_scans = timeline.scan(load_scans, **lag_measures("is_new")).filter(
        "NOT is_new"
    )
    previous_measures = lag_measures(*_LAG_COLUMNS, "arrived_on")
    retracted = timeline.scan(existing_scans, **previous_measures).filter(
        F.col("previous_is_new") & spec.completes()
    )
    return scratch.keep(
        retracted.select(*load_scans.columns, *previous_measures).hint("rebalance")
    )
