"""Hourly top-N route rankings, updated incrementally as moves are logged."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, floor_time
from footfall.operators.routes import ROUTE_KEYS, route_ranking_order
from footfall.schemas import ROUTES, TIMESTAMP_TYPE, Layout
from footfall.session import cached
from footfall.sinks.table import WriteId, Store, merge_increments

HOURLY_TRIPS = Layout(
    "hourly_route_trips",
    {
        "hour_start": TIMESTAMP_TYPE,
        "from_area": "string",
        "to_area": "string",
        "trips": "bigint",
    },
    keys=("hour_start", *ROUTE_KEYS),
    split_by="hour_start",
)
RANKING = Layout(
    "trending_routes",
    {
        "hour_start": TIMESTAMP_TYPE,
        "position": "int",
        "from_area": "string",
        "to_area": "string",
        "trips": "bigint",
    },
    keys=("hour_start", "position"),
    split_by="hour_start",
)


def _count_hourly_trips(moves: DataFrame) -> DataFrame:
    return moves.groupBy(
        floor_time("route_time", HOUR).alias("hour_start"), *ROUTE_KEYS
    ).agg(F.count("*").alias("trips"))


class RankedRouteLog:
    """A route log for an `OrderedJob` that also maintains `ranking`, the `top_n` busiest routes per hour.

    The ranking is keyed by hour and position, so an upsert overwrites any route that drops out of the top N.
    """

    layout = ROUTES

    def __init__(self, store: Store, top_n: int = 3):
        self._log, self._trips, self.ranking = (
            store.table(spec) for spec in (ROUTES, HOURLY_TRIPS, RANKING)
        )
        self._places = top_n

    def has(self, write_id: WriteId) -> bool:
        return self._log.has(write_id)

    def read(self, since: date | None = None) -> DataFrame:
        return self._log.read(since)

    def append(self, df: DataFrame, write_id: WriteId) -> None:
        self._log.append(df, write_id)
        with cached(_count_hourly_trips(df)) as new_trips:
            merge_increments(
                self._trips, new_trips, write_id, F.sum("trips").alias("trips")
            )
            self.ranking.upsert(
                self._ranked(self._trips.matching(new_trips.select("hour_start"))),
                write_id,
            )

    def replace(
        self, df: DataFrame, write_id: WriteId | None = None, since: date | None = None
    ) -> None:
        self._log.replace(df, write_id, since)
        self._trips.replace(_count_hourly_trips(self._log.read(since)), write_id, since)
        self.ranking.replace(self._ranked(self._trips.read(since)), write_id, since)

    def _ranked(self, trips: DataFrame) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy("hour_start").orderBy(*route_ranking_order())
        )
        return trips.withColumn("position", position).filter(
            F.col("position") <= self._places
        )
