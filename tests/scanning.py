"""Helpers for collecting task metrics from the Spark event log."""

import json
from pathlib import Path
from tempfile import TemporaryDirectory


def capture_task_metrics(spark, action):
    """Run ``action()`` and return its result and the metrics of each task it ran."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")

    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            result = action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "tasks").open() as log_file:
            events = [json.loads(line) for line in log_file]
    return result, [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]


def measure_rows_read(spark, action):
    """Run ``action()`` and return its result and the number of rows read from files."""
    result, task_metrics = capture_task_metrics(spark, action)
    return result, sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    )
