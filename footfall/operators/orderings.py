"""Standard partitioning and sort orders for scans. Timestamp ties are broken by `event_id`."""

from pyspark.sql import DataFrame

from footfall.functions.scans import ARRIVAL_ORDER, EVENT_ORDER
from footfall.operators.timeline import Measure, Timeline, lead_value, lag_value


def area_timeline(events: DataFrame) -> Timeline:
    return Timeline(events, ["area_id"], EVENT_ORDER)


def visitor_timeline(events: DataFrame) -> Timeline:
    return Timeline(events, ["user_id"], EVENT_ORDER)


def visitor_area_timeline(events: DataFrame) -> Timeline:
    return Timeline(events, ["user_id", "area_id"], EVENT_ORDER)


def arrival_timeline(events: DataFrame) -> Timeline:
    return Timeline(events, [], ARRIVAL_ORDER)


def lag_measures(*columns: str) -> dict[str, Measure]:
    """Build measures that return `columns` from the previous row as `previous_<column>`."""
    return {f"previous_{name}": lag_value(name) for name in columns}


def lead_measures(*columns: str) -> dict[str, Measure]:
    """Build measures that return `columns` from the next row as `next_<column>`."""
    return {f"next_{name}": lead_value(name) for name in columns}
