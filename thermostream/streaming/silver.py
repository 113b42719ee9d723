"""Enrichment stream: bronze to silver with sensor and site data and alert flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermostream.operators.enrich import enrich
from thermostream.sources.files import write_once


def start_silver(
    bronze_stream: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    silver_path: str,
    checkpoint: str,
    query_name: str = "silver_query",
    available_now: bool = True,
) -> StreamingQuery:
    """Append enriched, flagged readings to the silver Parquet table.

    The registries are static frames; the join is stateless, so each
    micro-batch only joins its own readings.  Every micro-batch is written
    once, to its own folder ``batch-N``; jobs may add further folders.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{silver_path}/batch-{batch_id}")

    writer = (
        enrich(bronze_stream, sensors, locations)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(query_name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
