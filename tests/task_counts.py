"""Collect per-task input and shuffle read metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class TaskRowCounts:
    """Total rows read from files and caches, plus each task's shuffle read row count, grouped by stage.

    ``held_rows`` is the maximum number of rows read from files and caches by any task that sorted or
    aggregated in memory.
    """

    input_rows: int = 0
    held_rows: int = 0
    shuffled_rows: list[list[int]] = field(default_factory=list)


@contextmanager
def measured(spark) -> Iterator[TaskRowCounts]:
    """Yield a `TaskRowCounts` for the jobs run inside the block. It is populated when the block exits."""
    jvm_context = spark._jsc.sc()
    row_counts = TaskRowCounts()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000)
        task_metrics = [
            metrics_opt.get()
            for n in range(tasks.size())
            if (metrics_opt := tasks.apply(n).taskMetrics()).isDefined()
        ]
        row_counts.input_rows += sum(
            metrics.inputMetrics().recordsRead() for metrics in task_metrics
        )
        row_counts.shuffled_rows.append(
            [metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics]
        )
        in_memory_counts = (
            metrics.inputMetrics().recordsRead()
            for metrics in task_metrics
            if metrics.peakExecutionMemory()
        )
        row_counts.held_rows = max([row_counts.held_rows, *in_memory_counts])
