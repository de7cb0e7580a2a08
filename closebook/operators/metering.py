"""Measure the cost of a workload from its Spark task metrics."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    """Task metrics summed over one stage. Checkpoint reads don't count as input."""

    rows_read: int
    bytes_read: int
    rows_shuffled: int
    bytes_shuffled: int


@dataclass(frozen=True)
class WorkloadMetrics:
    """Elapsed time, job count and per-stage metrics of a workload."""

    seconds: float
    jobs: int
    stages: list[StageMetrics]

    def total(self, metric: str) -> int:
        """Sum a `StageMetrics` field over all stages."""
        return sum(getattr(stage, metric) for stage in self.stages)


def collect_metrics(
    spark: SparkSession, workload: Callable[[], object]
) -> WorkloadMetrics:
    """Run `workload` and collect metrics for all its jobs, including those of child threads."""
    sc = spark.sparkContext
    job_tag = f"measured-{uuid4().hex}"
    sc.addJobTag(job_tag)
    start_time = time.perf_counter()
    try:
        workload()
    finally:
        sc.removeJobTag(job_tag)
    elapsed_seconds = time.perf_counter() - start_time

    # PySpark's status tracker doesn't expose task metrics, so read them from the JVM status store.
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = list(scala_sc.statusTracker().getJobIdsForTag(job_tag))
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (
        scala_sc.statusStore().lastStageAttempt(i)
        for i in sorted(stage_ids)
        if tracker.getStageInfo(i)
    )
    stages = [
        StageMetrics(
            s.inputRecords(),
            s.inputBytes(),
            s.shuffleWriteRecords(),
            s.shuffleWriteBytes(),
        )
        for s in attempts
    ]
    return WorkloadMetrics(elapsed_seconds, len(job_ids), stages)
