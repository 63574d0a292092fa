"""Collect per-task input and shuffle metrics from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_read: int
    rows_shuffled: int
    bytes_fetched: int
    rows_fetched: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for every task run in the block."""
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "work").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            rows_read = metrics["Input Metrics"]["Records Read"]
            rows_shuffled = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            bytes_fetched = metrics["Shuffle Read Metrics"]["Local Bytes Read"]
            rows_fetched = metrics["Shuffle Read Metrics"]["Total Records Read"]
            tasks.append(
                Task(
                    event["Stage ID"],
                    rows_read,
                    rows_shuffled,
                    bytes_fetched,
                    rows_fetched,
                )
            )
