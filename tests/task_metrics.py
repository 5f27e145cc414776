"""Collect input and shuffle metrics for an action's tasks from Spark's status store."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    rows_read: int
    shuffled_rows: int
    shuffled_bytes: int
    most_rows_received: int


def measure_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run ``action`` and return its aggregated task metrics.

    ``most_rows_received`` is the maximum number of shuffle records read by a single task.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    metrics = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        metrics += [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
    return TaskMetrics(
        sum(task.inputMetrics().recordsRead() for task in metrics),
        sum(task.shuffleWriteMetrics().recordsWritten() for task in metrics),
        sum(task.shuffleWriteMetrics().bytesWritten() for task in metrics),
        max(task.shuffleReadMetrics().recordsRead() for task in metrics),
    )
