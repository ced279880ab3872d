"""Collect Spark task input and shuffle metrics from the event log of a block of test code."""

import json
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp


class TaskMetrics:
    """Task metrics aggregated overall (``total``) and per streaming micro-batch (``batches``)."""

    def __init__(self):
        self.total = Counter()
        self.batches = defaultdict(Counter)
        self.most_rows_broadcast = 0
        self.most_task_bytes = 0

    def add(self, events):
        batch_id_by_stage, broadcast_accum_ids = {}, set()
        for event in events:
            if event["Event"] == "SparkListenerJobStart":
                batch_id = event["Properties"].get("streaming.sql.batchId")
                batch_id_by_stage |= dict.fromkeys(
                    event["Stage IDs"], batch_id and int(batch_id)
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                self.total.update(task_metrics := _extract_task_metrics(event))
                self.batches[batch_id_by_stage.get(event["Stage ID"])].update(
                    task_metrics
                )
                peak_memory = event["Task Metrics"]["Peak On Heap Execution Memory"]
                self.most_task_bytes = max(self.most_task_bytes, peak_memory)
            elif "sparkPlanInfo" in event:
                broadcast_accum_ids.update(_broadcast_counters(event["sparkPlanInfo"]))
            elif event["Event"].endswith("SparkListenerDriverAccumUpdates"):
                row_counts = (
                    value
                    for accum_id, value in event["accumUpdates"]
                    if accum_id in broadcast_accum_ids
                )
                self.most_rows_broadcast = max([self.most_rows_broadcast, *row_counts])


@contextmanager
def measured(spark, scratch):
    """Yield a :class:`TaskMetrics` that is populated when the block exits."""
    sc = spark.sparkContext
    log_dir = Path(mkdtemp(dir=scratch))
    metrics = TaskMetrics()
    jvm, scala_context = sc._jvm, sc._jsc.sc()
    conf = scala_context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc._jsc.hadoopConfiguration(),
    )
    scala_context.listenerBus().waitUntilEmpty()
    listener.start()
    scala_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        scala_context.listenerBus().waitUntilEmpty()
        scala_context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as log:
        metrics.add(map(json.loads, log))


def _broadcast_counters(plan):
    if plan["nodeName"] == "BroadcastExchange":
        accum_ids = {
            metric["name"]: metric["accumulatorId"] for metric in plan["metrics"]
        }
        yield accum_ids["number of output rows"]
    for child in plan["children"]:
        yield from _broadcast_counters(child)


def _extract_task_metrics(event):
    metrics = event["Task Metrics"]
    accumulators = event["Task Info"]["Accumulables"]
    bytes_sent = (
        accum["Update"]
        for accum in accumulators
        if accum["Name"] == "data sent to Python workers"
    )
    return {
        "rows_read": metrics["Input Metrics"]["Records Read"],
        "rows_shuffled": metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        "bytes_shuffled": metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        "bytes_to_python": sum(map(int, bytes_sent)),
    }
