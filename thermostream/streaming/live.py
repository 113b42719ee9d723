"""Live statistics over the unfiltered message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermostream.functions.messages import decode_messages
from thermostream.operators.stats import device_stats, fault_rate
from thermostream.streaming.snapshots import SnapshotSink
from thermostream.streaming.state import start_with_rocksdb


def parsed_stream(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields as top-level columns."""
    return decode_messages(messages).select(
        "partition_id",
        "sequence_number",
        "enqueued_time",
        F.col("json.timestamp").alias("timestamp"),
        F.col("json.deviceId").alias("deviceId"),
        F.col("json.temperature").alias("temperature"),
    )


def _start_complete(df: DataFrame, snapshot_path: str, checkpoint: str, view: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(SnapshotSink(snapshot_path, view))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_rocksdb(df.sparkSession, writer.start)


def start_device_stats(
    messages: DataFrame,
    snapshot_path: str,
    checkpoint: str,
    view: str = "device_stats",
    available_now: bool = True,
) -> StreamingQuery:
    """Running min, max and mean temperature per parsed device (complete mode)."""
    return _start_complete(
        device_stats(parsed_stream(messages)), snapshot_path, checkpoint, view, "device_stats_query", available_now
    )


def start_fault_rate(
    messages: DataFrame,
    snapshot_path: str,
    checkpoint: str,
    view: str = "fault_rate",
    available_now: bool = True,
) -> StreamingQuery:
    """Messages and rejects per parsed device and arrival hour (complete mode)."""
    routed = parsed_stream(messages)
    return _start_complete(
        fault_rate(routed), snapshot_path, checkpoint, view, "fault_rate_query", available_now
    )
