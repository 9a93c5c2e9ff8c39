"""Read the message topic as a stream of `schemas.MESSAGES`, from Kafka or from files landed by a collector."""

import json
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.files import HadoopDirectory
from footfall.functions.clock import EPOCH, from_instant, time_literal

# A message ID packs the offset into the high bits and the partition into this many low bits.
PARTITION_BITS = 16
MESSAGES_PER_BATCH = 100_000_000


def read_kafka_messages(
    spark: SparkSession, options: Mapping[str, str], start: datetime | None = None
) -> DataFrame:
    """Read messages with Spark's Kafka source, which requires the spark-sql-kafka package.

    Servers, topic and credentials all come from `options`. A restarted job resumes from its checkpoint.
    """
    return records_to_messages(
        spark.readStream.format("kafka")
        .options(**build_kafka_options(options, start))
        .load()
    )


def build_kafka_options(
    options: Mapping[str, str], start: datetime | None
) -> dict[str, str]:
    """Build Kafka options to read from `start`, or from the earliest offset. `options` overrides the defaults."""
    provided_keys = {name.lower() for name in options}
    defaults = {"maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH)}
    if provided_keys.isdisjoint(
        {"startingoffsets", "startingtimestamp", "startingoffsetsbytimestamp"}
    ):
        if start is None:
            defaults["startingOffsets"] = "earliest"
        else:
            defaults["startingTimestamp"] = str(
                max(0, (start - EPOCH) // timedelta(milliseconds=1))
            )
            # Use the latest offset for partitions with no messages since `start`; by default Spark would fail.
            defaults["startingOffsetsByTimestampStrategy"] = "latest"
    return {
        **{
            name: value
            for name, value in defaults.items()
            if name.lower() not in provided_keys
        },
        **options,
    }


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the schema of landed messages."""
    return records.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        from_instant("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def filter_from_start_position(
    stream: DataFrame, start: datetime | None, job_path: str
) -> DataFrame:
    """Return the rows that arrived at or after `start`, or all rows if it is None.

    Like a Kafka starting offset, `start` only takes effect on a job's first run. It is saved under
    `job_path` and reused on restart, so a job started "now" does not skip rows that arrive while it is down.
    """
    job_dir = HadoopDirectory(stream.sparkSession, job_path)
    filename = "start_position.json"
    if not job_dir.exists(filename):
        job_dir.publish_text(filename, json.dumps(start and start.isoformat()))
    saved_start = json.loads(job_dir.read_text(filename))
    return (
        stream.filter(
            F.col("arrived_at") >= time_literal(datetime.fromisoformat(saved_start))
        )
        if saved_start
        else stream
    )
