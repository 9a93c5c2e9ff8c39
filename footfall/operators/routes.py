"""Moves between areas. A move is an exit whose next scan for the same pass is an entry to another area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    SECOND,
    micros_to_seconds,
    micros_between,
    minutes_between,
    units_between,
)
from footfall.functions.scans import is_entry, is_exit, tracked
from footfall.operators.orderings import visitor_timeline, lag_measures
from footfall.operators.ranking import lower_middle, upper_middle, values_at_ranks
from footfall.session import materialize

ROUTE_KEYS = ("from_area", "to_area")


def find_moves(events: DataFrame) -> DataFrame:
    """Return one row per move, with the exit time as `left_at` and the entry time as `route_time`.

    A scan with a null area or another action is never part of a move, but does interrupt one.
    """
    events = tracked(events)
    return completed_moves(
        visitor_timeline(events).scan(
            events, **lag_measures("action", "area_id", "event_time")
        )
    )


def ends_a_move() -> Column:
    return (
        is_exit("previous_action")
        & is_entry()
        & (F.col("previous_area_id") != F.col("area_id"))
    )


def completed_moves(lagged_scans: DataFrame) -> DataFrame:
    """Extract moves from scans that have the previous action, area and time of their pass (see `lag_measures`)."""
    return lagged_scans.filter(ends_a_move()).select(
        "user_id",
        F.col("previous_area_id").alias("from_area"),
        F.col("area_id").alias("to_area"),
        F.col("event_time").alias("route_time"),
        minutes_between("previous_event_time", "event_time").alias(
            "travel_time_minutes"
        ),
        F.col("previous_event_time").alias("left_at"),
    )


def trips_per_route(moves: DataFrame) -> DataFrame:
    return moves.groupBy(*ROUTE_KEYS).agg(F.count("*").alias("trips"))


def route_ranking_order() -> list[Column]:
    return [F.desc("trips"), F.asc("from_area"), F.asc("to_area")]


def busiest_routes(moves: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top routes by trip count, with their mean travel time. A to B and B to A are different routes."""
    routes = moves.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("trips"), F.avg("travel_time_minutes").alias("avg_minutes")
    )
    return routes.orderBy(*route_ranking_order()).limit(limit)


def _total_trips_per_origin() -> Column:
    return F.sum("trips").over(Window.partitionBy("from_area"))


def transition_matrix(moves: DataFrame) -> DataFrame:
    """Compute trips, distinct travellers, share of the origin's trips and exact median travel time per route."""
    travel_times = materialize(
        moves.select(
            *ROUTE_KEYS,
            "user_id",
            micros_between("left_at", "route_time").alias("micros"),
        )
    )
    medians = values_at_ranks(
        travel_times, ROUTE_KEYS, "micros", low=lower_middle, high=upper_middle
    )
    traveller_counts = travel_times.groupBy(*ROUTE_KEYS).agg(
        F.count_distinct("user_id").alias("travellers")
    )
    return (
        medians.withColumnRenamed("size", "trips")
        .join(traveller_counts, list(ROUTE_KEYS))
        .select(
            *ROUTE_KEYS,
            "trips",
            "travellers",
            (F.col("trips") / _total_trips_per_origin()).alias("share"),
            micros_to_seconds((F.col("low") + F.col("high")) / 2).alias(
                "median_seconds"
            ),
        )
    )


def frequent_route_links(moves: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return routes with at least `min_percent` of their origin's trips, weighted by lower median time in whole seconds."""
    travel_times = moves.select(
        *ROUTE_KEYS, units_between("left_at", "route_time", SECOND).alias("seconds")
    )
    return (
        values_at_ranks(travel_times, ROUTE_KEYS, "seconds", walk_seconds=lower_middle)
        .withColumnRenamed("size", "trips")
        .withColumn("leaving", _total_trips_per_origin())
        .filter(F.col("trips") * 100 >= F.col("leaving") * min_percent)
        .select(*ROUTE_KEYS, "walk_seconds")
    )
