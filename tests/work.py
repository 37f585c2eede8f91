"""Collect shuffle and task metrics from the stages recorded in Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    # Maximum across stages of the average number of shuffle records read per task.
    rows_per_task: float = 0
    # Maximum task count among stages that read shuffle records.
    most_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for all stages that run during the block. The yielded object is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        any_status = gateway.jvm.java.util.ArrayList()
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, any_status)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    metrics = ExecutionMetrics()
    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        if stage.shuffleReadRecords():
            metrics.rows_per_task = max(
                metrics.rows_per_task, stage.shuffleReadRecords() / stage.numTasks()
            )
            metrics.most_tasks = max(metrics.most_tasks, stage.numTasks())
