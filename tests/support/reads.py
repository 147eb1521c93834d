"""Collect file scan row counts and task metrics from the Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from barloom.session import scoped_defaults


class ScanMetrics(list):
    """A list of (location, row count) pairs, one per file scan per task. ``tasks`` holds each task's metrics."""

    def __init__(self) -> None:
        super().__init__()
        self.tasks: list[dict] = []

    def shuffled(self, unit: str) -> int:
        """Return the total shuffle write in the given unit, either 'Records' or 'Bytes'."""
        return sum(
            task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
            for task in self.tasks
        )

    def of(self, path_fragment: str = "") -> int:
        return sum(
            row_count for location, row_count in self if path_fragment in location
        )

    def most_in_a_task(self, path_fragment: str) -> int:
        return max(
            row_count for location, row_count in self if path_fragment in location
        )


def _iter_file_scans(node: dict) -> Iterator[tuple[int, str]]:
    if location := node.get("metadata", {}).get("Location"):
        yield from (
            (m["accumulatorId"], location)
            for m in node["metrics"]
            if m["name"] == "number of output rows"
        )
    for child in node.get("children", []):
        yield from (
            _iter_file_scans(child) if "binaryFile" not in child["nodeName"] else ()
        )


@contextmanager
def capture_scan_metrics(spark: SparkSession) -> Iterator[ScanMetrics]:
    """Record Spark events within the block and populate the metrics on exit. File listings do not count as scans."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ScanMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir, scoped_defaults(
        spark, {"spark.sql.maxMetadataStringLength": 400}
    ):
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty(120_000)
            context.removeSparkListener(listener)
            listener.stop()
        locations = {}
        with open(f"{log_dir}/events", encoding="utf-8") as event_log:
            for event in map(json.loads, event_log):
                locations.update(_iter_file_scans(event.get("sparkPlanInfo", {})))
                if event["Event"] == "SparkListenerTaskEnd":
                    if "Task Metrics" in event:
                        metrics.tasks.append(event["Task Metrics"])
                    accumulators = (
                        acc
                        for acc in event["Task Info"]["Accumulables"]
                        if acc["ID"] in locations
                    )
                    metrics.extend(
                        (locations[acc["ID"]], int(acc["Update"]))
                        for acc in accumulators
                    )
