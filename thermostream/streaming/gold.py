"""Gold: alarm counts per device and five-minute event-time window on a stream.

Three output modes are offered:

* complete (``start_dashboard``): the whole result on every trigger, as in
  an interactive dashboard; the watermark drops nothing and state grows
  with the number of windows.
* update (``start_update_mode``): only changed counts per trigger, with a
  30-minute watermark so windows older than it leave the state.
* append (``start_append_mode``): each window once, when the watermark has
  passed it.  Every reading, healthy or not, is aggregated (as
  ``count_if(alarm)``), so healthy readings advance event time and close
  windows; zero counts are filtered after the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermostream.operators.alarms import DASHBOARD_WINDOW, windowed_alarm_counts
from thermostream.operators.enrich import is_alarm
from thermostream.streaming.snapshots import SnapshotSink, UpdateLogSink
from thermostream.streaming.state import start_with_rocksdb

WATERMARK = "30 minutes"
DASHBOARD_SQL = """
SELECT deviceId AS Sensor_No, window.start AS interval_beginning,
       window.end AS interval_end, count AS No_of_alarms
FROM global_temp.{view}
ORDER BY window.start, deviceId
"""


def alarm_counts_stream(silver_stream: DataFrame, width: str = DASHBOARD_WINDOW) -> DataFrame:
    """``window, deviceId, count`` of alarms, with the event-time watermark."""
    return windowed_alarm_counts(silver_stream.withWatermark("timestamp", WATERMARK), width)


def _start(
    spark: SparkSession, writer, checkpoint: str, query_name: str, available_now: bool
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_rocksdb(spark, writer.start)


def start_dashboard(
    silver_stream: DataFrame,
    snapshot_path: str,
    checkpoint: str,
    view_name: str = "gold",
    query_name: str = "gold_query",
    available_now: bool = True,
) -> StreamingQuery:
    """Complete-mode alarm counts, each trigger's result queryable as ``global_temp.<view_name>``."""
    writer = (
        alarm_counts_stream(silver_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(SnapshotSink(snapshot_path, view_name))
    )
    return _start(silver_stream.sparkSession, writer, checkpoint, query_name, available_now)


def start_update_mode(
    silver_stream: DataFrame,
    updates_path: str,
    checkpoint: str,
    query_name: str = "gold_update_query",
    available_now: bool = True,
) -> StreamingQuery:
    """Update-mode alarm counts appended per batch to ``updates_path``."""
    writer = (
        alarm_counts_stream(silver_stream)
        .writeStream.outputMode("update")
        .foreachBatch(UpdateLogSink(updates_path))
    )
    return _start(silver_stream.sparkSession, writer, checkpoint, query_name, available_now)


def start_append_mode(
    silver_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    query_name: str = "gold_append_query",
    available_now: bool = True,
) -> StreamingQuery:
    """Final alarm counts, one row per closed window, appended to a Parquet table."""
    counts = (
        silver_stream.withWatermark("timestamp", WATERMARK)
        .where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", DASHBOARD_WINDOW).alias("window"), "deviceId")
        .agg(F.count_if(is_alarm()).alias("count"))
        .where(F.col("count") > 0)
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", table_path)
    return _start(silver_stream.sparkSession, writer, checkpoint, query_name, available_now)


def start_gold_table(
    silver_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    query_name: str = "gold_table_query",
    available_now: bool = True,
) -> StreamingQuery:
    """Complete-mode alarm counts stored as a table, one committed snapshot per trigger.

    The table and its checkpoint live in different folders.  Each trigger's
    complete result is written once as ``snapshot=N``; the table's rows are
    those of the newest snapshot (``latest_snapshot``).  A restarted query
    recomputes the result from its state, so no alarm is counted twice.
    """
    writer = (
        alarm_counts_stream(silver_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(SnapshotSink(table_path))
    )
    return _start(silver_stream.sparkSession, writer, checkpoint, query_name, available_now)
