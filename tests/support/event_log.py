"""Capture Spark task metrics and physical plans for a block of code using a dedicated event log."""

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession


class EventLog:
    """Records all application events from creation until :meth:`stop`, so no unrelated jobs may run concurrently."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        jvm = spark._jvm
        self._context = spark.sparkContext._jsc.sc()
        self._folder = folder
        conf = self._context.getConf()
        for feature in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{feature}", "false")
        listener_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(folder.as_uri()),
        )
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        self._listener.start()
        self._context.listenerBus().waitUntilEmpty(60_000)
        self._context.addSparkListener(self._listener)

    def stop(self) -> None:
        """Stop recording. Safe to call more than once."""
        if self._listener is not None:
            self._context.listenerBus().waitUntilEmpty(60_000)
            self._context.removeSparkListener(self._listener)
            self._listener.stop()
            self._listener = None

    def rows_scanned(self) -> int:
        """Return the number of rows read from files across all tasks."""
        task_metrics = (
            event.get("Task Metrics") for event in self._events("SparkListenerTaskEnd")
        )
        return sum(
            metrics["Input Metrics"]["Records Read"]
            for metrics in task_metrics
            if metrics
        )

    def rows_shuffled(self) -> int:
        """Return the number of shuffle records written across all tasks."""
        task_metrics = (
            event.get("Task Metrics") for event in self._events("SparkListenerTaskEnd")
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
            if metrics
        )

    def peak_task_memory(self) -> int:
        """Return the highest peak execution memory (joins, sorts and aggregations) of any task, in bytes."""
        task_metrics = (
            event.get("Task Metrics") for event in self._events("SparkListenerTaskEnd")
        )
        return max(
            metrics["Peak Execution Memory"] for metrics in task_metrics if metrics
        )

    def physical_plans(self) -> list[str]:
        """Return the physical plan of every query started, including those inside loads and micro-batches."""
        return [
            event["physicalPlanDescription"]
            for event in self._events("SparkListenerSQLExecutionStart")
        ]

    def _events(self, event_type: str) -> Iterator[dict]:
        self.stop()
        with (self._folder / "events").open(encoding="utf-8") as log_file:
            yield from (
                json.loads(line) for line in log_file if event_type in line[:100]
            )
