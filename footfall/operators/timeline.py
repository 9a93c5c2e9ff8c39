"""Skew-resistant window functions: running aggregates, lag and lead per key.

`Window.partitionBy(key)` sorts all rows of a key in one task. A park has few areas, and a shared
pass can be as busy as an area, so that task would dominate the run time. A `Timeline` samples its
input and range-partitions each skewed key into blocks. Each block is sorted and scanned
independently; one-row block summaries supply the values carried over from other blocks.

Block boundaries use the full sort order, including tiebreakers, so even rows with the same timestamp
can be split. The sample only affects load balancing: results are exact for any boundaries. When no
key is skewed, the plan is a single ordinary window.
"""

import copy
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.session import cached, materialize

# Overrides the rows per block. If unset, the size is derived from the data and the cluster.
BLOCK_ROWS_SETTING = "spark.footfall.timeline.blockRows"

# A key is skewed if it exceeds one core's share of the rows. That share is clamped to these limits.
MIN_KEY_LIMIT = 10_000
MAX_KEY_LIMIT = 5_000_000
MIN_CORES = 8
BLOCKS_PER_SHARE = 8
SAMPLES_PER_BLOCK = 48
# Target mean rows per sort task on large inputs. Spark sizes tasks by compressed bytes and would assign millions.
TASK_ROWS = 500_000
# Caps the size of the two broadcast tables: the block boundaries and the block summaries.
MAX_BLOCK_BOUNDARIES = 200_000

_SAMPLE_SEED = 7
_STORED_BYTES_PER_ROW = 16
# A block id is the key's index followed by this many bits for the block's position within the key.
_POSITION_BITS = 32


@dataclass(frozen=True)
class Measure:
    """A window calculation, decomposed so that it can be computed per block and combined."""

    summary: Callable[[Column], Column]
    """Aggregates a block to a single value, given the rows' sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the value carried over from other blocks, using their summaries."""
    within: Callable[[WindowSpec, Column], Column]
    """Computes the result from one block's rows and the carry-over value, which is null if there is none."""


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> Measure:
    """Return a measure for the sum of a non-null `value` up to and including the current row."""
    return Measure(
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_before_current_row(window)),
        within=lambda window, carry: F.sum(value).over(_through_current_row(window))
        + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> Measure:
    """Return a measure for the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_min(column: str) -> Measure:
    """Return a measure for the minimum of `column` up to and including the current row."""
    return Measure(
        summary=lambda sort_key: F.min(column),
        across=lambda summary, window: F.min(summary).over(_before_current_row(window)),
        within=lambda window, carry: F.least(
            F.min(column).over(_through_current_row(window)), carry
        ),
    )


def preceding_max(column: str) -> Measure:
    """Return a measure for the maximum of `column` over all preceding rows; null for the first row."""
    return Measure(
        summary=lambda sort_key: F.max(column),
        across=lambda summary, window: F.max(summary).over(_before_current_row(window)),
        within=lambda window, carry: F.greatest(
            F.max(column).over(_before_current_row(window)), carry
        ),
    )


def last_non_null(column: str) -> Measure:
    """Return a measure for the last non-null value of `column` up to and including the current row (forward fill)."""
    return Measure(
        summary=lambda sort_key: F.max_by(
            column, F.when(F.col(column).isNotNull(), sort_key)
        ),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before_current_row(window)
        ),
        within=lambda window, carry: F.coalesce(
            F.last(column, ignorenulls=True).over(_through_current_row(window)), carry
        ),
    )


def lag_value(column: str) -> Measure:
    """Return a measure for the value of `column` in the previous row; null for the first row."""
    return Measure(
        summary=lambda sort_key: F.max_by(column, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
        within=lambda window, carry: F.call_function(
            "lag", column, F.lit(1), carry
        ).over(window),
    )


def lead_value(column: str) -> Measure:
    """Return a measure for the value of `column` in the next row; null for the last row."""
    return Measure(
        summary=lambda sort_key: F.min_by(column, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        within=lambda window, carry: F.call_function(
            "lead", column, F.lit(1), carry
        ).over(window),
    )


def _estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count from the optimiser's size statistics, without running a job."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        // _STORED_BYTES_PER_ROW
    )


class Timeline:
    """A per-key row ordering, with a plan for splitting skewed keys into blocks.

    The `order` columns must be non-null and uniquely identify rows within a key. Planning reads the key
    columns of `df`, so plan on a cheap input such as a table; `scan` accepts any DataFrame with the key
    and order columns. `max_rows` is an optional upper bound on the row count of `df`;
    input known to be small is not sampled. A key with more than `key_limit` rows is treated as skewed
    regardless of cluster size; lower it if a task will sort its rows several times.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows: int | None = None,
        key_limit: int = MAX_KEY_LIMIT,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._cut_keys, self._cut_order = self.keys, self.order
        suffix = uuid.uuid4().hex[:8]
        self._block = f"_block_{suffix}"
        self._number = f"_number_{suffix}"
        self._tasks: int | None = None
        self._cuts, self._most_cuts = self._plan_cuts(df, max_rows, key_limit)

    @property
    def is_divided(self) -> bool:
        return self._most_cuts > 0

    def refined(
        self, keys: Sequence[str] = (), order: Sequence[str] = ()
    ) -> "Timeline":
        """Return a timeline with the same blocks, extra `keys`, and the `order` columns appended as tiebreakers.

        Both timelines share a partitioning, so rows scanned by one are re-sorted but not shuffled by the other.
        Each block of a split key has one summary per extra key value, so use low-cardinality keys such as areas.
        """
        timeline = copy.copy(self)
        timeline.keys, timeline.order = list(dict.fromkeys([*self.keys, *keys])), [
            *self.order,
            *order,
        ]
        return timeline

    def scan(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure to `df`.

        The result also has helper columns identifying each row's block. As long as they are kept, later
        scans on this timeline reuse the partitioning and need no further shuffle or sort.
        """
        is_partitioned = self._block in df.columns
        with_blocks = df if is_partitioned else self._with_block(df)
        partitioned = df if is_partitioned else self._shuffled(with_blocks)
        # Sorting by block id first lets most comparisons skip the keys.
        window = Window.partitionBy(self._block, *self.keys).orderBy(*self.order)
        if not self.is_divided:
            return partitioned.withColumns(
                {
                    name: measure.within(window, F.lit(None))
                    for name, measure in measures.items()
                }
            )

        carry_measures = {
            f"_other_{name}": measure for name, measure in measures.items()
        }
        # Wrap the extra keys in a struct to make the join to the summaries null-safe.
        extra_keys = self.keys[len(self._cut_keys) :]
        extra_key_cols = {"_further": F.struct(*extra_keys)} if extra_keys else {}
        summaries = self._between_blocks(
            with_blocks.withColumns(extra_key_cols),
            list(extra_key_cols),
            carry_measures,
        )
        return (
            partitioned.withColumns(extra_key_cols)
            .join(F.broadcast(summaries), [self._block, *extra_key_cols], "left")
            .withColumns(
                {
                    name: measures[name].within(window, F.col(carry_col))
                    for name, carry_col in zip(measures, carry_measures)
                }
            )
            .drop(*carry_measures, *extra_key_cols)
        )

    def thinned(
        self,
        df: DataFrame,
        deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Deduplicate `df` and partition it for `scan`, so that both steps share one shuffle.

        `deduplicate` selects among rows with equal key and order values, and must also group by the helper
        columns passed to it. No boundary can separate such rows, so split keys are also deduplicated beforehand.
        """
        with_blocks = self._with_block(df)
        if not self.is_divided:
            return deduplicate(self._shuffled(with_blocks), [self._block])
        helper_cols = [self._block, self._number]
        is_unsplit = F.col(self._number).isNull()
        partially_deduplicated = with_blocks.filter(is_unsplit).unionByName(
            deduplicate(with_blocks.filter(~is_unsplit), helper_cols)
        )
        return deduplicate(self._shuffled(partially_deduplicated), helper_cols)

    def prepared(self, df: DataFrame, *columns: str) -> DataFrame:
        """Prepare an expensive `df` for a scan that needs `columns` in addition to the key and order columns.

        A scan with split keys reads its input twice, so in that case the input is materialized first.
        """
        return (
            materialize(df.select(*self.keys, *self.order, *columns))
            if self.is_divided
            else df
        )

    def lists(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Collect `value_col` into one ordered array per key, named `output_col`. Blocks are sorted separately."""
        partitioned = (
            df if self._block in df.columns else self._shuffled(self._with_block(df))
        )
        sorted_values = F.sort_array(F.collect_list(F.struct(*self.order, value_col)))[
            value_col
        ]
        block_arrays = partitioned.groupBy(self._block, *self.keys).agg(
            sorted_values.alias(output_col)
        )
        if not self.is_divided:
            return block_arrays.drop(self._block)
        concatenated = F.flatten(
            F.sort_array(F.collect_list(F.struct(self._block, output_col)))[output_col]
        )
        return block_arrays.groupBy(*self.keys).agg(concatenated.alias(output_col))

    def _shuffled(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self._tasks, self._block)
            if self._tasks
            else df.repartition(self._block)
        )

    def _key(self) -> Column:
        """Combine the keys into a single non-null join key.

        The first field is always false. Unlike a literal, it keeps the join an equi-join when there are no keys.
        """
        return F.struct(F.col(self.order[0]).isNull(), *self._cut_keys)

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add each row's block id and, for split keys, the key index. Unsplit keys use a negative hash as block id."""
        unsplit_block_id = -1 - F.shiftrightunsigned(
            F.xxhash64(F.lit(0), *self._cut_keys), 1
        )
        if not self.is_divided:
            return df.withColumn(self._block, unsplit_block_id)

        indexed = self._with_place(
            df.withColumn("_key", self._key()).join(
                F.broadcast(self._cuts), "_key", "left"
            )
        )
        split_block_id = F.shiftleft(
            F.col(self._number).cast("bigint"), _POSITION_BITS
        ) + F.col("_place")
        return indexed.select(
            *df.columns,
            self._number,
            F.coalesce(split_block_id, unsplit_block_id).alias(self._block),
        )

    def _with_place(self, df: DataFrame) -> DataFrame:
        """Add `_place`, the number of boundaries in `_cuts` that precede the row.

        The binary search is unrolled so that it benefits from codegen; a lambda version is many times slower.
        """
        block_index = F.col("_place")
        df = df.withColumns(
            {"_position": F.struct(*self._cut_order), "_place": F.lit(0)}
        )
        for power in reversed(range(self._most_cuts.bit_length())):
            is_past_boundary = F.get("_cuts", block_index + (2**power - 1)) < F.col(
                "_position"
            )
            df = df.withColumn(
                "_place", block_index + F.when(is_past_boundary, 2**power).otherwise(0)
            )
        # The optimiser traces join keys and filters back through projections, which would double the
        # expression size at each search step. A generator acts as an optimisation barrier.
        return df.withColumn("_place", F.explode(F.array(block_index)))

    def _between_blocks(
        self, df: DataFrame, extra_keys: list[str], measures: dict[str, Measure]
    ) -> DataFrame:
        """For each block of a split key, compute each measure's carry-over value from the key's other blocks."""
        sort_key = F.struct(*self.order)
        summaries = (
            df.filter(F.col(self._number).isNotNull())
            .groupBy(self._block, self._number, *extra_keys)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        window = Window.partitionBy(self._number, *extra_keys).orderBy(self._block)
        carry_cols = (
            measure.across(F.col(name), window).alias(name)
            for name, measure in measures.items()
        )
        return summaries.select(self._block, *extra_keys, *carry_cols)

    def _plan_cuts(
        self, df: DataFrame, max_rows: int | None, key_limit: int
    ) -> tuple[DataFrame | None, int]:
        """Return the sorted block boundaries of each key to split, and the maximum boundary count of any key.

        The same sample sets the number of tasks, if one per core is too few.
        """
        spark = df.sparkSession
        configured_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, "0"))
        if max_rows is not None and max_rows <= (configured_rows or MIN_KEY_LIMIT):
            return None, 0

        # Target a fixed number of samples per block. Overestimating the row count only makes balancing coarser.
        cores = max(MIN_CORES, spark.sparkContext.defaultParallelism)
        estimated_threshold = min(
            (max_rows or _estimate_row_count(df)) / cores, key_limit
        )
        fraction = min(
            1.0,
            SAMPLES_PER_BLOCK
            / (
                configured_rows
                or max(estimated_threshold / BLOCKS_PER_SHARE, MIN_KEY_LIMIT)
            ),
        )
        uncached_sample = df.select(*self.keys, *self.order).sample(
            fraction, _SAMPLE_SEED
        )
        with cached(uncached_sample) as sample:
            sample_counts = (
                sample.groupBy(*self.keys)
                .count()
                .agg(F.sum("count"), F.max("count"))
                .collect()[0]
            )
            total_rows, max_key_rows = (
                (count or 0) / fraction for count in sample_counts
            )
            if total_rows > cores * TASK_ROWS:
                self._tasks = math.ceil(total_rows / TASK_ROWS)
            skew_threshold = configured_rows or min(
                max(total_rows / cores, MIN_KEY_LIMIT), key_limit
            )
            if max_key_rows <= skew_threshold:
                return None, 0
            block_rows = max(
                configured_rows or skew_threshold / BLOCKS_PER_SHARE,
                total_rows / MAX_BLOCK_BOUNDARIES,
            )
            return self._cut(sample, every=block_rows * fraction)

    def _cut(self, sample: DataFrame, every: float) -> tuple[DataFrame, int]:
        """Place boundaries at intervals of `every` sampled rows per key, downsampling first to bound the sample size."""
        fraction = min(1.0, SAMPLES_PER_BLOCK / every)
        boundaries = (
            sample.sample(fraction, _SAMPLE_SEED + 1)
            .select(self._key().alias("_key"), F.struct(*self.order).alias("position"))
            .withColumn(
                "place",
                F.row_number().over(Window.partitionBy("_key").orderBy("position")),
            )
            .filter(F.col("place") % max(1, round(every * fraction)) == 0)
            .groupBy("_key")
            .agg(F.sort_array(F.collect_list("position")).alias("_cuts"))
        )
        # Collect to the driver once, so that retried tasks and every branch of the plan see the same boundaries.
        arrow_table = boundaries.toArrow()
        indexed_table = arrow_table.append_column(
            self._number, pa.array(range(arrow_table.num_rows), pa.int32())
        )
        stable_boundaries = sample.sparkSession.createDataFrame(
            indexed_table, boundaries.withColumn(self._number, F.lit(0)).schema
        )
        return stable_boundaries, max(map(len, arrow_table["_cuts"]), default=0)
