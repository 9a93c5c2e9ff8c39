import random
import time
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from footfall.operators.ranking import (
    first_row_per_key,
    last_row_per_key,
    lower_middle,
    rank_at_percentile,
    upper_middle,
    values_at_ranks,
)
from footfall.operators.timeline import (
    BLOCK_ROWS_SETTING,
    MAX_BLOCK_BOUNDARIES,
    Timeline,
    preceding_max,
    lead_value,
    lag_value,
    row_number,
    running_sum,
)
from footfall.schemas import Layout
from footfall.session import materialize
from tests.support import create_df, collect_sorted_rows

ROW_LAYOUT = Layout(
    "rows", {"key": "string", "time": "bigint", "id": "bigint", "value": "bigint"}
)
ORDER_COLUMNS = ["time", "id"]


def generate_skewed_rows(count: int = 400) -> list[tuple]:
    """Generate rows with one hot key, a null key and many rare keys. About half share the same time value."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", "hot", None, f"key-{rng.randrange(60)}"]),
            rng.choice([7, rng.randrange(20)]),
            row_id,
            rng.randint(-5, 5),
        )
        for row_id in rng.sample(range(-count, count), count)
    ]


def group_and_sort_rows(rows: list[tuple], keyed: bool) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0] if keyed else None].append(row)
    return groups


def compute_metrics_brute_force(rows: list[tuple], keyed: bool) -> list[tuple]:
    expected = []
    for group in group_and_sort_rows(rows, keyed).values():
        ids = [row[2] for row in group]
        values = [row[3] for row in group]
        preceding_maxima = [None, *accumulate(values, max)]
        expected += zip(
            ids,
            range(1, len(ids) + 1),
            accumulate(values),
            preceding_maxima,
            [None, *ids],
            [*ids[1:], None],
        )
    return sorted(expected)


def collect_timeline_metrics(timeline: Timeline, df) -> list[tuple]:
    totals_df = timeline.scan(
        df,
        place=row_number(),
        total=running_sum(F.col("value")),
        high=preceding_max("value"),
    )
    metrics_df = timeline.scan(
        totals_df, before=lag_value("id"), after=lead_value("id")
    )
    return collect_sorted_rows(
        metrics_df, "id", "place", "total", "high", "before", "after"
    )


@pytest.mark.parametrize("keyed", [True, False])
def test_small_input_uses_single_window(spark, keyed):
    df = create_df(spark, ROW_LAYOUT, generate_skewed_rows())
    timeline = Timeline(df, ["key"] if keyed else [], ORDER_COLUMNS)
    assert not timeline.is_divided
    assert collect_timeline_metrics(timeline, df) == compute_metrics_brute_force(
        generate_skewed_rows(), keyed
    )


@pytest.mark.parametrize("keyed", [True, False])
def test_keys_split_into_blocks_match_brute_force(spark, tiny_blocks, keyed):
    df = create_df(spark, ROW_LAYOUT, generate_skewed_rows())
    timeline = Timeline(df, ["key"] if keyed else [], ORDER_COLUMNS)
    assert timeline.is_divided
    assert collect_timeline_metrics(timeline, df) == compute_metrics_brute_force(
        generate_skewed_rows(), keyed
    )


def test_block_boundaries_apply_to_subset_with_empty_blocks(spark, tiny_blocks):
    df = create_df(spark, ROW_LAYOUT, generate_skewed_rows())
    subset = [row for row in generate_skewed_rows() if row[3] == 5]
    assert collect_timeline_metrics(
        Timeline(df, ["key"], ORDER_COLUMNS), df.filter("value = 5")
    ) == compute_metrics_brute_force(subset, keyed=True)


def test_lag_and_lead_do_not_treat_null_as_block_boundary(spark, tiny_blocks):
    values = [None if i % 3 else i for i in range(60)]
    df = create_df(
        spark,
        ROW_LAYOUT,
        [("hot", 0, row_id, value) for row_id, value in enumerate(values)],
    )
    result_df = Timeline(df, ["key"], ORDER_COLUMNS).scan(
        df, before=lag_value("value"), after=lead_value("value")
    )
    assert collect_sorted_rows(result_df, "id", "before", "after") == list(
        zip(range(60), [None, *values], [*values[1:], None])
    )


def test_prepared_rows_match_brute_force(spark, tiny_blocks):
    df = create_df(spark, ROW_LAYOUT, generate_skewed_rows())
    timeline = Timeline(df, ["key"], ORDER_COLUMNS)
    assert collect_timeline_metrics(
        timeline, timeline.prepared(df, "value")
    ) == compute_metrics_brute_force(generate_skewed_rows(), keyed=True)


def test_lists_preserve_order_across_blocks(spark, tiny_blocks):
    df = create_df(spark, ROW_LAYOUT, generate_skewed_rows())
    lists_df = Timeline(df, ["key"], ORDER_COLUMNS).lists(df, "value", "values")
    assert dict(collect_sorted_rows(lists_df)) == {
        key: [row[3] for row in group]
        for key, group in group_and_sort_rows(generate_skewed_rows(), True).items()
    }


def test_hot_key_with_identical_times_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(600_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time"), "id"
    )
    numbered_df = Timeline(df, ["key"], ORDER_COLUMNS).scan(df, place=row_number())
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("place") != F.col("id") + 1))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 600_000 / 3
    assert sum(row[2] for row in partition_stats) == 0


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("footfall.operators.timeline.TASK_ROWS", 500, raising=False)
    df = spark.range(40_000).withColumn("key", F.col("id") % 4000)
    numbered_df = Timeline(df, ["key"], ["id"]).scan(df, place=row_number())
    mismatch_count = F.count_if(F.expr("place != id DIV 4000 + 1"))
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), mismatch_count)
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 1500
    assert sum(row[2] for row in partition_stats) == 0


def test_query_planning_is_fast_with_max_block_boundaries(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "1")
    df = materialize(session.range(MAX_BLOCK_BOUNDARIES))
    numbered_df = Timeline(df, [], ["id"]).scan(df, place=row_number())
    start_time = time.monotonic()
    numbered_df.explain()
    assert time.monotonic() - start_time < 15
    assert numbered_df.filter("place = id + 1").count() == MAX_BLOCK_BOUNDARIES


def test_first_and_last_row_per_key(spark):
    df = create_df(spark, ROW_LAYOUT, generate_skewed_rows())
    groups = group_and_sort_rows(generate_skewed_rows(), True).values()
    assert set(collect_sorted_rows(first_row_per_key(df, ["key"], ORDER_COLUMNS))) == {
        group[0] for group in groups
    }
    assert set(collect_sorted_rows(last_row_per_key(df, ["key"], ORDER_COLUMNS))) == {
        group[-1] for group in groups
    }


def test_values_at_ranks(spark, tiny_blocks):
    rows = [row for row in generate_skewed_rows() if row[0]]
    result_df = values_at_ranks(
        create_df(spark, ROW_LAYOUT, rows),
        ["key"],
        "time",
        low=lower_middle,
        high=upper_middle,
        tail=rank_at_percentile(90),
    )
    expected = []
    for key, group in group_and_sort_rows(rows, True).items():
        times = [row[1] for row in group]
        size = len(group)
        expected.append(
            (
                key,
                size,
                times[(size - 1) // 2],
                times[size // 2],
                times[-(-size * 9 // 10) - 1],
            )
        )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_hot_key_rows_are_deduplicated_before_block_shuffle(spark, tiny_blocks):
    duplicates = [("hot", 7, row_id, 1) for row_id in range(200)]
    df = create_df(
        spark,
        ROW_LAYOUT,
        [*duplicates, ("hot", 8, 200, 2), (None, 7, 202, 3), (None, 7, 201, 4)],
    )
    dedup_inputs = []

    def deduplicate(candidates_df, extra_keys):
        dedup_inputs.append(candidates_df)
        return first_row_per_key(candidates_df, [*extra_keys, "key", "time"], ["id"])

    timeline = Timeline(df, ["key"], ["time"])
    result_df = timeline.scan(
        timeline.thinned(df, deduplicate), before=lag_value("value")
    )
    assert collect_sorted_rows(result_df, "id", "before") == [
        (0, None),
        (200, 1),
        (201, None),
    ]
    assert collect_sorted_rows(dedup_inputs[-1], "id") == [(0,), (200,), (201,), (202,)]
