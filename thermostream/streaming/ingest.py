"""Ingest: route each micro-batch of messages to bronze and quarantine.

Both outputs of a micro-batch go to a ``batch_id=N`` directory, written to a
hidden staging folder and renamed into place when complete.  A side whose
directory is already committed is skipped, so a batch that is run again
after a failure (between the two writes, or after both) adds no row twice,
and files already read by a downstream stream are never rewritten or
deleted.  The batch is decoded once and cached for both writes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermostream.functions.messages import decode_body, decode_messages, valid_reading
from thermostream.schemas import ENVELOPE
from thermostream.sources.files import write_once
from thermostream.sources.tables import spread_thin_scan

# Bronze keeps the reading and, for audits, where the message sat in the hub.
BRONZE_COLUMNS = ["timestamp", "deviceId", "temperature", "partition_id", "sequence_number", "enqueued_time"]
BRONZE_DDL = (
    "timestamp TIMESTAMP, deviceId INT, temperature DOUBLE, partition_id INT, "
    "sequence_number BIGINT, enqueued_time TIMESTAMP, batch_id BIGINT"
)
ENVELOPE_COLUMNS = ENVELOPE.fieldNames()
QUARANTINE_DDL = (
    "sequence_number BIGINT, partition_id INT, enqueued_time TIMESTAMP, partition_key STRING, "
    "body BINARY, payload STRING, "
    "json STRUCT<timestamp: TIMESTAMP, deviceId: INT, temperature: DOUBLE>, batch_id BIGINT"
)


class BatchRouter:
    """``foreachBatch`` callback writing valid readings and rejects of one batch.

    ``between_writes`` is called with the batch id after the bronze write and
    before the quarantine write; it exists to inject failures in recovery tests.
    """

    def __init__(
        self,
        bronze_path: str,
        quarantine_path: str,
        between_writes: Callable[[int], None] | None = None,
    ):
        self.bronze_path = bronze_path.rstrip("/")
        self.quarantine_path = quarantine_path.rstrip("/")
        self.between_writes = between_writes

    @staticmethod
    def _write(df: DataFrame, path: str, batch_id: int) -> None:
        write_once(df, f"{path}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The cached batch holds the envelope and the parsed reading; the
        # payload text is derived again only for the (few) rejected rows.
        decoded = (
            decode_messages(spread_thin_scan(batch))
            .drop("payload")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            bronze = decoded.where(valid_reading()).select(
                "json.*", "partition_id", "sequence_number", "enqueued_time"
            ).select(*BRONZE_COLUMNS)
            self._write(bronze, self.bronze_path, batch_id)
            if self.between_writes is not None:
                self.between_writes(batch_id)
            rejects = decoded.where(~valid_reading()).select(
                *ENVELOPE_COLUMNS, decode_body(F.col("body")).alias("payload"), "json"
            )
            self._write(rejects, self.quarantine_path, batch_id)
        finally:
            decoded.unpersist()


def start_ingest(
    messages: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    query_name: str = "bronze_query",
    available_now: bool = True,
    between_writes: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest stream over a streaming frame of envelopes."""
    writer = (
        messages.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(BatchRouter(bronze_path, quarantine_path, between_writes))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def bronze_readings(bronze_table: DataFrame) -> DataFrame:
    """The reading columns of a stored bronze table."""
    return bronze_table.select("timestamp", "deviceId", "temperature")


def quarantine_rows(quarantine_table: DataFrame) -> DataFrame:
    """The envelope, payload and parsed struct of a stored quarantine table."""
    return quarantine_table.select(
        "sequence_number", "partition_id", "enqueued_time", "partition_key", "body", "payload", "json"
    )
