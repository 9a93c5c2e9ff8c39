"""Row fingerprints, sort keys and prefix sums that avoid a window over an entire key. DataFrame functions only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1


def document_order() -> dict[str, Column]:
    """Return the two columns that identify and sort a document.

    `place` is the id, with nulls last. `variant` is a hash of the text that distinguishes texts with the same id.
    """
    return {
        "place": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        "variant": F.xxhash64("text"),
    }


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns as a struct of two longs."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def with_range_bucket(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition `df` and add a `bucket` column that is non-decreasing in `order`.

    Bucket boundaries are sampled, so materialize the result to keep them stable.
    """
    return df.repartitionByRange(*order).withColumn("bucket", F.spark_partition_id())


def hash_bucket(hash_value: Column, n_rows: int) -> Column:
    """Map a 64-bit hash to one of roughly sqrt(n_rows) buckets, preserving hash order."""
    return F.shiftright(hash_value, 63 - n_rows.bit_length() // 2)


def exclusive_prefix_sum(
    value: Column | str, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Sum `value` over the preceding rows of each group. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value`, partitioned by `keys` and sorted by `order`.

    `df` must have a `bucket` column that is non-decreasing in `order`; it is dropped from the result. One window
    runs within each bucket and another over each key's bucket totals, so neither processes all rows of a key.
    Keys must not be null.
    """
    return with_prefix_sums(df, {output_col: value}, order, keys)


def with_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column | str],
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like `with_prefix_sum`, for multiple columns. `values` maps output column names to the values to sum."""
    bucket_keys = [*keys, "bucket"]
    bucket_totals = df.groupBy(*bucket_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    bucket_offsets = F.struct(
        *(exclusive_prefix_sum(name, keys, ["bucket"]).alias(name) for name in values)
    )
    return (
        df.withColumns(
            {
                name: exclusive_prefix_sum(value, bucket_keys, order)
                for name, value in values.items()
            }
        )
        .join(
            bucket_totals.select(*bucket_keys, bucket_offsets.alias("bucket_base")),
            bucket_keys,
        )
        .withColumns(
            {name: F.col(name) + F.col("bucket_base")[name] for name in values}
        )
        .drop("bucket", "bucket_base")
    )
