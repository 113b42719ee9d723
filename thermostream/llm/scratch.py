"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from thermostream.session import new_work_dir

# Drops a query's shuffle files when it ends, so disk use peaks at one step, not at their sum.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows sent to Python at a time: texts can be long, and a worker holds a batch in several forms.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_TOGETHER = 1000


def frugal(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Makes a task's function return the memory it has freed to the machine when it ends.

    Spark keeps Python workers for later tasks, and each would hold on to the most it ever used.
    """

    @functools.wraps(run)
    def whole(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library keeps freed memory, and has a call for it.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return whole


class Scratch:
    """Tables one run of an operator writes between its steps.

    ``keep`` writes a frame and reads it back: the lineage ends there, lost executors
    repeat only the current step, and both sides of a later join are plain scans whose
    skewed partitions adaptive execution can split.  ``drop`` removes such a table.
    Lowers the session's Arrow batches to ``TEXTS_TOGETHER`` rows.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_TOGETHER:
            spark.conf.set(BATCH_ROWS, str(TEXTS_TOGETHER))
        self.root = new_work_dir(spark, name)
        self._made: list[tuple[DataFrame, str]] = []

    def keep(self, frame: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._made)}"
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            frame.write.parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self._made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        for made in [path for table, path in self._made if any(table is each for each in tables)]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
