"""Spark session helpers for forcing large-input query plans on small data and counting tasks."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from voltloom.session import BROADCAST_BYTES_KEY, LONG_SERIES_ROWS_KEY, temporarily


def simulate_large_input(
    spark: SparkSession, long_from: int = 10
) -> AbstractContextManager[None]:
    """Temporarily split even short series into slices and disable size-based broadcasting."""
    return temporarily(
        spark, {LONG_SERIES_ROWS_KEY: str(long_from), BROADCAST_BYTES_KEY: "0"}
    )


@contextmanager
def tasks_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    task_counts += [stage.numTasks for stage in stages if stage]
