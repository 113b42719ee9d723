"""Jobs that run the streaming stages, store tables and use the catalog.

Jobs that ingest or enrich start a fresh pipeline instance in a new folder below
the shared work root (``spark.checkpoint.dir``), run its stages with
``availableNow`` triggers, and return the stored result read back in batch.
Jobs that only look at stored tables, or build on silver, use a finished run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostream.operators.quality import reconcile
from thermostream.session import configure, new_work_dir, work_root
from thermostream.sources import catalog
from thermostream.sources.files import (
    committed,
    compact,
    file_inventory as inventory_of,
    is_folder,
    path_exists,
    sized_write as write_sized,
    write_once,
)
from thermostream.sources.stream import message_stream
from thermostream.sources.tables import Telemetry, input_fingerprint
from thermostream.streaming import ingest
from thermostream.streaming.pipeline import PipelineRun
from thermostream.streaming.snapshots import current_from_updates, latest_snapshot

TABLE_NAMES = {"bronze": "iot_bronze", "quarantine": "iot_quarantine", "silver": "iot_silver"}


# Message files one micro-batch reads at most (a single larger file is still read whole).
BATCH_BYTES = 16 << 30


def messages_stream_of(spark: SparkSession, data_dir: str, batch_bytes: int | None = None) -> DataFrame:
    """The ``messages`` table of a data folder, one file or a folder of them, read as a stream."""
    table, limit = f"{data_dir}/messages.parquet", batch_bytes or BATCH_BYTES
    if is_folder(spark, table):
        return message_stream(spark, table, max_bytes_per_trigger=limit)
    return message_stream(spark, data_dir, file_glob="messages.parquet", max_bytes_per_trigger=limit)


def _run(spark: SparkSession, name: str) -> PipelineRun:
    return PipelineRun(configure(spark), new_work_dir(spark, name))


def ingested(spark: SparkSession, data_dir: str, name: str = "ingest") -> PipelineRun:
    run = _run(spark, name)
    run.ingest(messages_stream_of(spark, data_dir))
    return run


def enriched(spark: SparkSession, data_dir: str, name: str = "enrich") -> PipelineRun:
    run = ingested(spark, data_dir, name)
    t = Telemetry(spark, data_dir)
    run.enrich(t.sensors, t.locations)
    return run


def finished_run(spark: SparkSession, data_dir: str) -> PipelineRun:
    """A run that has ingested and enriched the tables of a data folder as they are now.

    It is made only if the shared work folder has none for these files, and is only read afterwards.
    """
    paths = [f"{data_dir}/{table}.parquet" for table in ("messages", "devices", "sensor_types", "locations")]
    digest = "-".join(input_fingerprint(spark, path)[:12] for path in paths)
    record = f"{work_root(configure(spark))}/finished/{digest}"
    if not committed(spark, record):
        work_dir = enriched(spark, data_dir, "finished").work_dir
        write_once(spark.createDataFrame([(work_dir,)], "work_dir string").coalesce(1), record)
    return PipelineRun(spark, spark.read.schema("work_dir string").parquet(record).first().work_dir)


def over_finished_silver(spark: SparkSession, data_dir: str, name: str) -> PipelineRun:
    """A new run whose gold stages read the silver table of a finished one."""
    run = _run(spark, name)
    run.silver_path = finished_run(spark, data_dir).silver_path
    return run


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into bronze (valid readings) and quarantine; return bronze."""
    return ingest.bronze_readings(ingested(spark, data_dir).bronze_table())


def quarantine_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side of ingest, read back by path."""
    return ingest.quarantine_rows(ingested(spark, data_dir).quarantine_table())


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that were rejected for their format only, moved from quarantine to bronze."""
    repaired = ingested(spark, data_dir, "repair").repair()
    return repaired.select("partition_id", "sequence_number", "timestamp", "deviceId", "temperature")


def bronze_quarantine_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, messages against the rows stored in bronze and quarantine."""
    run = finished_run(spark, data_dir)
    messages = Telemetry(spark, data_dir).messages
    return reconcile(messages, run.bronze_table(), run.quarantine_table())


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and event-time range each ingest micro-batch added to bronze."""
    bronze = finished_run(spark, data_dir).bronze_table()
    return bronze.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("min_event_time"),
        F.max("timestamp").alias("max_event_time"),
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files, bytes and rows behind the bronze and quarantine tables."""
    run = finished_run(spark, data_dir)
    return inventory_of(run.bronze_table(), "bronze").unionByName(
        inventory_of(run.quarantine_table(), "quarantine")
    )


def compact_bronze(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """Bronze rewritten as ``files`` larger files at a new path."""
    run = finished_run(spark, data_dir)
    copy = compact(spark, run.bronze_path, f"{new_work_dir(spark, 'compacted')}/bronze", files)
    return ingest.bronze_readings(copy)


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, register it by name and return its rows."""
    run = enriched(spark, data_dir, "silver")
    names = register_pipeline_tables(spark, run)
    return spark.table(names[2])


def sized_write(spark: SparkSession, data_dir: str, max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Silver written as files of at most ``max_rows_per_file`` rows, read back."""
    target = f"{new_work_dir(spark, 'sized')}/silver"
    write_sized(Telemetry(spark, data_dir).silver, target, max_rows_per_file)
    return spark.read.parquet(target)


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the bronze, quarantine and silver folders as external tables, refreshed after each stage."""
    run = ingested(spark, data_dir, "register")
    register_pipeline_tables(spark, run)
    t = Telemetry(spark, data_dir)
    run.enrich(t.sensors, t.locations)
    names = register_pipeline_tables(spark, run)
    return catalog.table_row_counts(spark, names).select(
        F.regexp_extract("table_name", r"(iot_[a-z]+)$", 1).alias("table_name"), "row_count"
    )


def register_pipeline_tables(spark: SparkSession, run: PipelineRun, database: str | None = None) -> list[str]:
    """Register a pipeline run's folders as ``iot_bronze``, ``iot_quarantine``
    and ``iot_silver``; return the qualified table names."""
    database = catalog.ensure_database(spark, database or catalog.DEFAULT_DATABASE)
    bronze, quarantine, silver = (
        f"{database}.{TABLE_NAMES[k]}" for k in ("bronze", "quarantine", "silver")
    )
    catalog.register_external_table(spark, bronze, run.bronze_path, ingest.BRONZE_DDL, ["batch_id"], run.repairs.hidden_bronze())
    catalog.register_external_table(
        spark, quarantine, run.quarantine_path, ingest.QUARANTINE_DDL, ["batch_id"], run.repairs.hidden_quarantine()
    )
    if path_exists(spark, run.silver_path):
        catalog.register_external_table(spark, silver, run.silver_path)
    return [bronze, quarantine, silver]


def bronze_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per device from the bronze table, read by name."""
    run = finished_run(spark, data_dir)
    database = catalog.ensure_database(spark)
    name = f"{database}.{TABLE_NAMES['bronze']}"
    catalog.register_external_table(spark, name, run.bronze_path, ingest.BRONZE_DDL, ["batch_id"])
    return spark.sql(
        f"SELECT deviceId, count(*) AS n_readings FROM {name} GROUP BY deviceId ORDER BY deviceId ASC"
    )


def describe_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the registered silver table."""
    run = finished_run(spark, data_dir)
    names = register_pipeline_tables(spark, run)
    return catalog.describe_table(spark, names[2])


def gold_alarm_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm counts per sensor and five-minute window from the silver stream.

    The complete-mode result of the last trigger is queried by name in SQL.
    """
    run = over_finished_silver(spark, data_dir, "gold")
    view = f"gold_{run.work_dir.rsplit('-', 1)[-1]}"
    run.dashboard(view)
    return run.gold_dashboard(view)


def gold_alarm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute alarm counts stored as a checkpointed table."""
    run = over_finished_silver(spark, data_dir, "gold_table")
    run.gold_table()
    return _dashboard_columns(latest_snapshot(spark, run.gold_table_path))


def gold_alarms_update_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm counts emitted in update mode under a 30-minute watermark.

    Returns the current value of every window still or ever emitted: each
    (device, window)'s count from the last micro-batch that changed it.
    """
    run = over_finished_silver(spark, data_dir, "gold_update")
    run.gold_update_mode()
    updates = spark.read.parquet(run.gold_updates_path)
    return _dashboard_columns(current_from_updates(updates, ["window", "deviceId"]))


def gold_alarms_append_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm counts of the windows the watermark has closed, each emitted once."""
    run = over_finished_silver(spark, data_dir, "gold_append")
    run.gold_append_mode()
    return _dashboard_columns(spark.read.parquet(run.gold_append_path))


def _dashboard_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("deviceId").cast("int").alias("Sensor_No"),
        F.col("window.start").alias("interval_beginning"),
        F.col("window.end").alias("interval_end"),
        F.col("count").cast("bigint").alias("No_of_alarms"),
    )


def live_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running min, max and mean per device over the unfiltered message stream."""
    run = _run(spark, "live_stats")
    return run.device_stats(messages_stream_of(spark, data_dir)).orderBy(F.asc_nulls_first("deviceId"))


def live_fault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and rejects per device and arrival hour, from the message stream."""
    run = _run(spark, "fault_rate")
    return run.fault_rate(messages_stream_of(spark, data_dir))


def dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message stream with every (partition, sequence number) kept once."""
    run = _run(spark, "dedup")
    return run.dedup(messages_stream_of(spark, data_dir))


def seed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site registry stored as a managed table, only when absent."""
    locations = Telemetry(spark, data_dir).locations
    return catalog.seed_if_absent(spark, catalog.DEFAULT_DATABASE, "locations", locations)


def sensor_registry_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor registry stored as a managed table ordered by device, only when absent."""
    sensors = Telemetry(spark, data_dir).sensors
    return catalog.seed_if_absent(
        spark, catalog.DEFAULT_DATABASE, "sensors", sensors, order_by=["deviceId"]
    )
