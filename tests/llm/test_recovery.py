"""Tests that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from shelfcast.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql


@contextmanager
def losing_shuffle_output(spark):
    """Discard all shuffle output in the background, at most once per job, and yield the affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = set()
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = env.mapOutputTracker()
    host = env.blockManager().blockManagerId().host()

    def discard_shuffle_output() -> None:
        while not stop_event.wait(0.002):
            active_jobs = set(status_tracker.getActiveJobsIds())
            reads_shuffle = any(
                len(status_tracker.getJobInfo(job).stageIds) > 1 for job in active_jobs
            )
            if reads_shuffle and not active_jobs & affected_jobs:
                map_output_tracker.removeOutputsOnHost(host)
                affected_jobs.update(active_jobs)
                stop_event.wait(0.3)

    thread = threading.Thread(target=discard_shuffle_output)
    thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_copies, queries_sql.NEAR_DUPLICATES_SQL),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_NEIGHBORS_SQL),
        (queries.token_file_index, None),
        (queries.packed_pieces, None),
    ],
    ids=[
        "near_copies",
        "exact_copies",
        "nearest_vectors",
        "token_file_index",
        "packed_pieces",
    ],
)
def test_lost_shuffle_output_is_recomputed(spark, sample_dir, configure, query, sql):
    # Use more tasks than cores so that some finish before the shuffle loss and the rest are retried.
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    for name in ("initialPartitionNum", "minPartitionNum"):
        n_tasks = 2 * spark.sparkContext.defaultParallelism
        configure(f"spark.sql.adaptive.coalescePartitions.{name}", str(n_tasks))
    expected = run_sql(sql, sample_dir) if sql else query(spark, sample_dir).toArrow()
    with losing_shuffle_output(spark) as affected_jobs:
        actual = query(spark, sample_dir).toArrow()
    status_tracker = spark.sparkContext.statusTracker()
    stages = [
        status_tracker.getStageInfo(s)
        for job in affected_jobs
        for s in status_tracker.getJobInfo(job).stageIds
    ]
    assert any(stage.currentAttemptId > 0 for stage in stages if stage)
    assert_same_rows(actual, expected)
