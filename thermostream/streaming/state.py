"""State store choice for the stateful streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_rocksdb(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a stateful query whose state lives in RocksDB.

    RocksDB keeps state on local disk and checkpoints it incrementally, so
    large state (many windows, many message ids) does not sit in executor
    memory.  A query records its provider in its checkpoint at the first
    start, so the session setting is changed only while the query starts.
    """
    previous = spark.conf.get(PROVIDER_KEY, None)
    spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return start()
    finally:
        if previous is None:
            spark.conf.unset(PROVIDER_KEY)
        else:
            spark.conf.set(PROVIDER_KEY, previous)
