"""Publish scan events to a topic in the format the readers expect, to test a deployment or feed a new consumer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.decoding import payload
from footfall.operators.orderings import arrival_timeline
from footfall.operators.timeline import row_number
from footfall.schemas import MESSAGES


def to_topic_messages(events_df: DataFrame, partitions: int) -> DataFrame:
    """Convert scan events to landed messages, assigned round-robin across `partitions` in arrival order."""
    arrival_index = F.col("place") - 1
    message_columns = {
        "message_id": F.col("event_id"),
        "topic_partition": arrival_index % partitions,
        "topic_offset": F.call_function("div", arrival_index, F.lit(partitions)),
        "payload": payload(),
    }
    return MESSAGES.conform(
        arrival_timeline(events_df)
        .scan(events_df, place=row_number())
        .withColumns(message_columns)
    )


def publish_to_kafka(events_df: DataFrame, options: Mapping[str, str]) -> None:
    """Publish scan events at least once, with no ordering guarantee. `options` supplies the brokers, topic and credentials."""
    events_df.select(payload().alias("value")).write.format("kafka").options(
        **options
    ).save()
