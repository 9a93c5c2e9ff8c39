"""Arrow batch utilities for Spark tasks: rebatching by size and packing values for shuffles."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.session import expose_package_to_workers

# Bytes of text that a task processes per batch. Its working memory is a small multiple of this.
BATCH_BYTES = 4 << 20
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def get_string_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 data and the string offsets into it, including the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes` each. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that the `text` column of each batch is close to `max_bytes` in size."""
    remainder = []
    for input_batch in batches:
        batch = pa.concat_batches([*remainder, input_batch])
        *full_slices, last_slice = [*slice_by_bytes(batch["text"], max_bytes)] or [
            slice(0)
        ]
        for row_slice in full_slices:
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()
        remainder = [batch[last_slice]]
    yield from filter(len, remainder)
    pa.default_memory_pool().release_unused()


def get_text_array(batch: pa.RecordBatch | pa.Table) -> pa.StringArray:
    """Return the `text` column as a contiguous array, replacing nulls with empty strings."""
    texts = batch["text"].cast(pa.string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run Arrow functions that use this package.

    Sets the maximum Arrow batch size to `BATCH_BYTES` unless it is already configured. With Spark's default,
    several copies of each 64 MB batch would be held in off-heap memory.
    """
    expose_package_to_workers(spark)
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after making this package available to the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.StringArray], list],
    ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `ddl`, computed by `func` from each batch of texts, replacing any with the same name."""
    added_schema = StructType.fromDDL(ddl)
    docs = docs.drop(*added_schema.names)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, batch_bytes):
            yield pa.record_batch(
                [*batch.columns, *func(get_text_array(batch))],
                [*batch.schema.names, *added_schema.names],
            )

    return map_batches(docs, append_columns, StructType([*docs.schema, *added_schema]))


def pack_by_address(address: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group values into lists by the shuffle key `address`, with one row per key and input order preserved.

    Shuffling packed lists is much cheaper than shuffling one row per value.
    """
    order = np.argsort(
        address.astype(np.min_scalar_type(address.max(initial=0))), kind="stable"
    )
    address = address[order].astype(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(address)), len(address))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"address": address[offsets[:-1]], **list_columns})


def choose_group_count(
    spark: SparkSession, total_size: float, target_group_size: int
) -> int:
    """Return the number of hash groups needed to keep each at roughly `target_group_size` or less.

    If that would leave shuffle partitions idle, use smaller groups, down to 1/64 of the target size.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_groups = total_size / target_group_size
    return max(
        1, math.ceil(min_groups), min(2 * n_partitions, math.ceil(64 * min_groups))
    )
