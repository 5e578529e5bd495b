"""Collect query plans and execution metrics from the Spark session's status stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SparkActivityTracker:
    """Track all queries and stages run after construction, including checkpoints and writes."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext._jsc.sc()
        self._tracker = spark.sparkContext.statusTracker()
        self._executions = spark._jsparkSession.sharedState().statusStore()
        self._first_stage, self._first_execution = self._next_ids()

    def plans(self) -> list[str]:
        """Return the physical plan of each tracked query."""
        execution_ids = range(self._first_execution, self._next_ids()[1])
        executions = map(self._executions.execution, execution_ids)
        return [
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ]

    def rows_read(self) -> int:
        """Return the total number of records read from files."""
        return sum(stage.inputRecords() for stage in self._stages())

    def rows_shuffled(self) -> int:
        """Return the total number of shuffle records written."""
        return sum(stage.shuffleWriteRecords() for stage in self._stages())

    def busiest_stage_tasks(self) -> list[int]:
        """Return the number of records written per task in the stage that wrote the most bytes."""
        largest_stage = max(
            self._stages(),
            key=lambda stage: stage.shuffleWriteBytes() + stage.outputBytes(),
        )
        return [
            metrics.shuffleWriteMetrics().recordsWritten()
            + metrics.outputMetrics().recordsWritten()
            for metrics in self._task_metrics(largest_stage)
        ]

    def most_rows_received(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        task_metrics = [
            metrics for stage in self._stages() for metrics in self._task_metrics(stage)
        ]
        return max(
            metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
        )

    def _task_metrics(self, stage) -> list:
        tasks = self._context.statusStore().taskList(
            stage.stageId(), stage.attemptId(), 10_000
        )
        return [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]

    def _stages(self) -> list:
        stage_ids = filter(
            self._tracker.getStageInfo, range(self._first_stage, self._next_ids()[0])
        )
        return [
            self._context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
        ]

    def _next_ids(self) -> tuple[int, int]:
        self._context.listenerBus().waitUntilEmpty()
        executions = self._executions.executionsList()
        last_execution_id = (
            -1 if executions.isEmpty() else executions.last().executionId()
        )
        return self._context.dagScheduler().nextStageId(), last_execution_id + 1
