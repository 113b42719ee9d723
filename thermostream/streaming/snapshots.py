"""Sinks that keep a streaming aggregate's current result as a stored table.

In complete mode every trigger emits the whole result.  ``SnapshotSink``
writes it to a new ``snapshot=N`` directory and points a global temporary
view at it, so the result is queryable by name in SQL from any session of
the application and never has to fit in the driver.  It removes the older
snapshots it wrote itself, all but the last two, so storage stays in
proportion to the result.

In update mode a trigger emits only changed rows.  ``UpdateLogSink``
appends them to ``batch_id=N`` directories (skipping a batch already
written); the current result is each key's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermostream.sources.files import committed, hadoop_path, write_once


class SnapshotSink:
    def __init__(self, path: str, view_name: str | None = None):
        self.path = path.rstrip("/")
        self.view_name = view_name
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.path}/snapshot={batch_id}"
        if write_once(batch, target):
            self.written.append(target)
        if self.view_name:
            spark.read.parquet(target).createOrReplaceGlobalTempView(self.view_name)
        # The one before the newest stays for queries that still read it.
        while len(self.written) > 2:
            fs, oldest = hadoop_path(spark, self.written.pop(0))
            fs.delete(oldest, True)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed snapshot below ``path`` (found by listing, not scanning)."""
    fs, root = hadoop_path(spark, path)
    numbers = [
        int(status.getPath().getName().split("=", 1)[1])
        for status in fs.listStatus(root)
        if status.getPath().getName().startswith("snapshot=")
        and committed(spark, status.getPath().toString())
    ]
    return spark.read.parquet(f"{path.rstrip('/')}/snapshot={max(numbers)}")


class UpdateLogSink:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{self.path}/batch_id={batch_id}")


def current_from_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that updated it."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return updates.withColumn("_k", F.row_number().over(newest)).where("_k = 1").drop("_k", "batch_id")
