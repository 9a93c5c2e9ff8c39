"""Tests that every operator that shuffles returns the same rows despite repeated loss of shuffle output."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import SparkContext, SparkStageInfo

from footfall.llm import queries
from footfall.session import configured
from tests.llm.support import collect_sorted_rows

SHUFFLE_QUERIES = [
    queries.line_dedup,
    queries.jaccard_classes,
    queries.source_mix,
    queries.embedding_dedup,
    queries.substring_dedup,
    queries.top_inner_products,
    queries.token_file_round_trip,
]


@contextmanager
def losing_shuffles(context: SparkContext) -> Iterator[set[int]]:
    """Repeatedly simulate losing the worker that holds all shuffle output. Yields the IDs of retried stages.

    Failures are injected during stages with more tasks than cores, so that results of two attempts are combined.
    Each job gets at most one failure, because Spark aborts a stage after four failed attempts.
    """
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    retried_stage_ids = set()

    def get_stage_infos(stage_ids: list[int]) -> Iterator[SparkStageInfo]:
        return filter(None, map(tracker.getStageInfo, stage_ids))

    def inject_failures() -> None:
        affected_job_ids = set()
        while not stop_event.wait(0.005):
            active_job_ids, active_stage_ids = (
                tracker.getActiveJobsIds(),
                tracker.getActiveStageIds(),
            )
            if affected_job_ids.isdisjoint(active_job_ids) and any(
                stage.numTasks > context.defaultParallelism
                for stage in get_stage_infos(active_stage_ids)
            ):
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                affected_job_ids.update(tracker.getActiveJobsIds())
                stop_event.wait(0.7)
                retried_stage_ids.update(
                    stage.stageId
                    for stage in get_stage_infos(active_stage_ids)
                    if stage.currentAttemptId
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_results_unchanged_after_shuffle_output_loss(spark, test_data, query):
    data_dir = str(test_data / "sf0.01")
    context = spark.sparkContext
    expected = collect_sorted_rows(query(spark, data_dir))
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(3 * context.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # Failure injection is timing-dependent, so rerun the query until it causes at least one stage retry.
    for _ in range(10):
        with configured(spark, shuffle_settings), losing_shuffles(
            context
        ) as retried_stage_ids:
            assert collect_sorted_rows(query(spark, data_dir)) == expected
        if retried_stage_ids:
            break
    assert retried_stage_ids
