"""Streaming sources of hub messages and of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostream import schemas
from thermostream.sources.files import committed, write_once


def message_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Hub envelopes landing as Parquet files in ``path``, read as a stream.

    The envelope schema is fixed, so no file is sampled to infer it.  Any
    other streaming source whose rows carry a binary ``body`` (Kafka's
    ``value`` renamed, for instance) can take this frame's place.
    """
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def table_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table's existing rows, then its appends, as a stream; files may lie in subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def latest_positions(messages: DataFrame) -> DataFrame:
    """Per hub partition, one past the largest sequence number present."""
    return messages.groupBy("partition_id").agg(
        (F.max("sequence_number") + 1).alias("start_sequence")
    )


def fixed_start_positions(spark: SparkSession, landing: str, positions_path: str, file_glob=None) -> DataFrame:
    """The start positions fixed at first launch, read back on every restart.

    On first launch the latest position of each partition in the files
    present now (the backlog) is stored next to the stream's checkpoint;
    later launches reuse it, so a restart continues instead of skipping
    again.
    """
    if not committed(spark, positions_path):
        reader = spark.read.schema(schemas.ENVELOPE)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        write_once(latest_positions(reader.parquet(landing)), positions_path)
    return spark.read.parquet(positions_path)


def from_positions(stream: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's start position (0 when it has none).

    The positions hold one row per hub partition; they are broadcast after
    a size check.
    """
    from thermostream.sources.tables import bounded_broadcast

    joined = stream.join(bounded_broadcast(positions), "partition_id", "left")
    start = F.coalesce(F.col("start_sequence"), F.lit(0))
    return joined.where(F.col("sequence_number") >= start).select(*schemas.ENVELOPE.fieldNames())
