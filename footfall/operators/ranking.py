"""First rows, last rows and exact quantiles per group, without sorting a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.timeline import Timeline, running_sum
from footfall.session import materialize


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    # Spark uses a sort-based aggregate here; a leading hash avoids most comparisons between similar ids.
    selected = df.groupBy(F.xxhash64(*keys), *keys).agg(
        agg_fn(F.struct(*order, *value_cols)).alias("picked")
    )
    return selected.select(*keys, "picked.*").select(*df.columns)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order, F.min)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order, F.max)


def rank_at_percentile(percentile: int) -> Callable[[Column], Column]:
    """Return a function that computes the rank `ceil(percentile * size / 100)` in integer arithmetic."""
    return lambda size: F.call_function("div", size * percentile + 99, F.lit(100))


def lower_middle(size: Column) -> Column:
    return F.call_function("div", size + 1, F.lit(2))


def upper_middle(size: Column) -> Column:
    return F.call_function("div", size, F.lit(2)) + 1


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's `size` and its value at each named rank, in ascending order.

    Each rank function maps the group size to a 1-based rank. Rows are first aggregated to a count
    per distinct value, and a `Timeline` computes the cumulative counts. Keys must not be null.
    """
    value_counts = materialize(df.groupBy(*keys, value_col).count())
    group_sizes = materialize(
        value_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    )
    ranked = (
        Timeline(value_counts, keys, [value_col])
        .scan(value_counts, reached=running_sum(F.col("count")))
        .join(group_sizes, list(keys))
    )
    rank_values = (
        F.min(
            F.when(F.col("reached") >= rank_fn(F.col("size")), F.col(value_col))
        ).alias(name)
        for name, rank_fn in rank_fns.items()
    )
    return ranked.groupBy(*keys).agg(F.max("size").alias("size"), *rank_values)
