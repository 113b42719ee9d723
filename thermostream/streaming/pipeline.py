"""One run of the bronze, silver and gold stages in a working folder.

Stages run one after another with ``availableNow`` triggers: each processes
everything available, commits and stops.  Every stage has its own
checkpoint, so running a stage again continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from thermostream import schemas
from thermostream.sources.files import path_exists
from thermostream.sources.stream import table_stream
from thermostream.streaming import gold, ingest, live
from thermostream.streaming.dedup import start_dedup
from thermostream.streaming.repair import RepairLog, backfill_silver, repair_quarantine
from thermostream.streaming.silver import start_silver
from thermostream.streaming.snapshots import latest_snapshot


class StageFailed(RuntimeError):
    """A streaming stage stopped with an error; its checkpoint allows a restart."""


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        raise StageFailed(f"streaming query {query.name} failed: {error}") from error
    error = query.exception()
    if error is not None:
        raise StageFailed(f"streaming query {query.name} failed: {error}")


class PipelineRun:
    """Paths and stages of one pipeline instance below ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.bronze_path = f"{self.work_dir}/bronze"
        self.quarantine_path = f"{self.work_dir}/quarantine"
        self.silver_path = f"{self.work_dir}/silver"
        self.gold_path = f"{self.work_dir}/gold"
        self.gold_table_path = f"{self.work_dir}/gold_table"
        self.gold_updates_path = f"{self.work_dir}/gold_updates"
        self.gold_append_path = f"{self.work_dir}/gold_append"
        self.checkpoints = f"{self.work_dir}/_checkpoints"
        self.repairs = RepairLog(spark, f"{self.work_dir}/_repairs")

    def checkpoint(self, stage: str) -> str:
        return f"{self.checkpoints}/{stage}"

    # -- stages ---------------------------------------------------------

    def ingest(
        self, messages: DataFrame, between_writes: Callable[[int], None] | None = None
    ) -> None:
        run_to_end(
            ingest.start_ingest(
                messages,
                self.bronze_path,
                self.quarantine_path,
                self.checkpoint("bronze"),
                between_writes=between_writes,
            )
        )

    def bronze_stream(self) -> DataFrame:
        return table_stream(self.spark, self.bronze_path, schemas.READING)

    def silver_stream(self) -> DataFrame:
        return table_stream(self.spark, self.silver_path, schemas.SILVER)

    def enrich(self, sensors: DataFrame, locations: DataFrame) -> None:
        run_to_end(
            start_silver(
                self.bronze_stream(), sensors, locations, self.silver_path, self.checkpoint("silver")
            )
        )

    def dashboard(self, view_name: str = "gold") -> None:
        run_to_end(
            gold.start_dashboard(self.silver_stream(), self.gold_path, self.checkpoint("gold"), view_name)
        )

    def gold_table(self) -> None:
        run_to_end(
            gold.start_gold_table(self.silver_stream(), self.gold_table_path, self.checkpoint("gold_table"))
        )

    def gold_update_mode(self) -> None:
        run_to_end(
            gold.start_update_mode(
                self.silver_stream(), self.gold_updates_path, self.checkpoint("gold_updates")
            )
        )

    def gold_append_mode(self) -> None:
        run_to_end(
            gold.start_append_mode(
                self.silver_stream(), self.gold_append_path, self.checkpoint("gold_append")
            )
        )

    def device_stats(self, messages: DataFrame, view: str = "device_stats") -> DataFrame:
        path = f"{self.work_dir}/device_stats"
        run_to_end(live.start_device_stats(messages, path, self.checkpoint("device_stats"), view))
        return latest_snapshot(self.spark, path)

    def fault_rate(self, messages: DataFrame, view: str = "fault_rate") -> DataFrame:
        path = f"{self.work_dir}/fault_rate"
        run_to_end(live.start_fault_rate(messages, path, self.checkpoint("fault_rate"), view))
        return latest_snapshot(self.spark, path)

    def dedup(self, messages: DataFrame) -> DataFrame:
        path = f"{self.work_dir}/deduplicated"
        run_to_end(start_dedup(messages, path, self.checkpoint("dedup")))
        return self.spark.read.schema(schemas.ENVELOPE).parquet(path)

    # -- corrections of stored tables --------------------------------------

    def repair(self, after_step: Callable[[str], None] = lambda step: None) -> DataFrame:
        """Moves badly formatted readings from quarantine to bronze and returns them."""
        added = repair_quarantine(
            self.repairs, self.bronze_path, self.quarantine_path, self.quarantine_table(), after_step
        )
        return self.bronze_table().where(F.col("batch_id").isin(added))

    def backfill(self, sensors: DataFrame, locations: DataFrame) -> DataFrame:
        """Adds the silver rows of devices registered after enrichment, and returns them.

        First brings silver up to date with bronze; its stream must not run elsewhere meanwhile.
        """
        bronze = self.bronze_table()
        self.enrich(sensors, locations)
        added = backfill_silver(bronze, self.silver_table(), sensors, locations, self.silver_path)
        return self.spark.read.schema(schemas.SILVER).parquet(added) if added else self.silver_table().limit(0)

    def refresh_gold(self) -> DataFrame:
        """Brings the stored alarm counts up to date with silver and returns the counts that changed."""
        counts = [F.col("deviceId").alias("Sensor_No"), F.col("window.start").alias("interval_beginning"), "count"]
        before = latest_snapshot(self.spark, self.gold_table_path).select(*counts)
        self.gold_table()
        after = latest_snapshot(self.spark, self.gold_table_path).select(*counts)
        changes = after.withColumnRenamed("count", "alarms_after").join(
            before.withColumnRenamed("count", "alarms_before"), ["Sensor_No", "interval_beginning"], "left"
        )
        return (
            changes.fillna(0, ["alarms_before"])
            .where("alarms_before <> alarms_after")
            .select("Sensor_No", "interval_beginning", "alarms_before", "alarms_after")
        )

    # -- stored tables, read in batch -------------------------------------

    def _read(self, path: str, ddl: str, hidden: list[int]) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], ddl)
        table = self.spark.read.schema(ddl).parquet(path)
        return table.where(~F.col("batch_id").isin(hidden)) if hidden else table

    def bronze_table(self) -> DataFrame:
        """Stored bronze rows with hub position and ``batch_id``."""
        return self._read(self.bronze_path, ingest.BRONZE_DDL, self.repairs.hidden_bronze())

    def quarantine_table(self) -> DataFrame:
        """Stored rejects with ``batch_id``, without those that a repair has moved to bronze."""
        return self._read(self.quarantine_path, ingest.QUARANTINE_DDL, self.repairs.hidden_quarantine())

    def silver_table(self) -> DataFrame:
        if not path_exists(self.spark, self.silver_path):
            return self.spark.createDataFrame([], schemas.SILVER)
        reader = self.spark.read.schema(schemas.SILVER).option("recursiveFileLookup", True)
        return reader.parquet(self.silver_path)

    def gold_dashboard(self, view_name: str = "gold") -> DataFrame:
        return self.spark.sql(gold.DASHBOARD_SQL.format(view=view_name))
