"""Drop redelivered hub messages from a stream, exactly once per message id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermostream.schemas import ENVELOPE
from thermostream.streaming.state import start_with_rocksdb

# Sequence numbers whose bits share one row of state.
BLOCK = 1 << 15


def _first_deliveries(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Messages of one block whose bit is not set yet; sets their bits."""
    seen = np.zeros(BLOCK, dtype=bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8)).astype(bool)
    for batch in batches:
        place = batch.pop("place")
        new = ~seen[place] & ~place.duplicated().to_numpy()
        seen[place] = True
        yield batch[new]
    state.update((np.packbits(seen).tobytes(),))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each (partition, sequence number) of a stream once.

    A copy may arrive long after the original, so every number ever seen is remembered, without a
    watermark: as one bit in a bitmap per hub partition and ``BLOCK`` numbers.  A block is a small group,
    so a busy hub partition is spread over many tasks.
    """
    place = F.pmod("sequence_number", F.lit(BLOCK))
    blocks = messages.select(
        *ENVELOPE.fieldNames(),
        place.cast("int").alias("place"),
        ((F.col("sequence_number") - place) / BLOCK).cast("bigint").alias("block"),
    )
    return blocks.groupBy("partition_id", "block").applyInPandasWithState(
        lambda key, batches, state: _first_deliveries(key, (batch.drop(columns="block") for batch in batches), state),
        ENVELOPE,
        "bits binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def start_dedup(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    query_name: str = "dedup_query",
    available_now: bool = True,
) -> StreamingQuery:
    """Append each (partition, sequence number) once to a Parquet table.

    The numbers seen are kept in the query's state (see ``first_deliveries``), in RocksDB; the
    checkpoint makes a restart remember every id already written.
    """
    writer = (
        first_deliveries(messages)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(query_name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_rocksdb(messages.sparkSession, writer.start)
