"""Visitor journey queries: stays, routes, itineraries and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import itineraries, routes, stays, visitors
from footfall.schemas import ROUTES, STAYS
from footfall.sources.tables import read_events


def visitor_stay_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per completed visitor stay in an area."""
    return STAYS.conform(stays.find_stays(read_events(spark, data_dir)))


def area_avg_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stay count and mean duration per area."""
    return stays.compute_avg_stay_per_area(
        stays.find_stays(read_events(spark, data_dir))
    )


def stay_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stay duration histogram per area with five-minute buckets, capping durations at two hours."""
    return stays.build_duration_histogram(
        stays.find_stays(read_events(spark, data_dir))
    )


def park_avg_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time from a visitor's first entry to their last exit."""
    return visitors.compute_avg_time_in_park(read_events(spark, data_dir))


def visitors_inside_roster(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 9, 27, 6)
) -> DataFrame:
    """List the visitors in each area at `as_of`, for evacuation checks and incident reviews."""
    return visitors.get_visitors_inside(read_events(spark, data_dir), as_of)


def return_visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor retention for cohorts defined by first-visit date."""
    return visitors.compute_return_cohorts(read_events(spark, data_dir))


def visitor_route_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visitor move between areas."""
    return ROUTES.conform(routes.find_moves(read_events(spark, data_dir)))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes by trip count, with their mean travel time."""
    return routes.busiest_routes(routes.find_moves(read_events(spark, data_dir)))


def route_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's trip count, distinct travellers, share of trips from its origin and median travel time."""
    return routes.transition_matrix(routes.find_moves(read_events(spark, data_dir)))


def visitor_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the areas each visitor entered, in event-time order."""
    return itineraries.entered_areas(read_events(spark, data_dir))


def top_route_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common sequences of three consecutive areas."""
    return itineraries.common_triples(read_events(spark, data_dir))


def top_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common full-day itineraries with at least three stops."""
    return itineraries.common_tours(read_events(spark, data_dir))


def area_covisit_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and Jaccard similarity for pairs of areas visited by the same visitor on the same day."""
    return itineraries.area_affinity(read_events(spark, data_dir))
