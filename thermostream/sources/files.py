"""File-level helpers: existence checks, well-sized writes, compaction, inventory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a batch write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


class PartialWrite(RuntimeError):
    """A target folder exists but its write never committed."""


def write_once(df: DataFrame, target: str) -> bool:
    """Write ``df`` to ``target`` unless a committed write is already there.

    The rows are written to a hidden staging folder next to the target and
    renamed into place once complete, so the target only ever appears whole
    and nothing that exists is deleted.  Returns whether this call wrote.
    A target left without a ``_SUCCESS`` marker (possible only where renames
    are not atomic) raises, rather than being replaced or duplicated.
    """
    spark = df.sparkSession
    target = target.rstrip("/")
    if committed(spark, target):
        return False
    fs, target_path = hadoop_path(spark, target)
    if fs.exists(target_path):
        raise PartialWrite(f"{target} exists without a committed write")
    parent, name = target.rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(staging)
    fs.mkdirs(target_path.getParent())
    _, staging_path = hadoop_path(spark, staging)
    if not fs.rename(staging_path, target_path):
        if committed(spark, target):
            return False
        raise PartialWrite(f"could not move {staging} to {target}")
    return True


def sized_write(df: DataFrame, path: str, max_rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as a few well-sized Parquet files of at most ``max_rows_per_file``.

    The ``rebalance`` hint lets adaptive execution cut the data into
    partitions of the advisory size (merging small ones, splitting skewed
    ones); ``maxRecordsPerFile`` caps each file.  Empty partitions write no file.
    """
    (
        df.hint("rebalance")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(path)
    )


def compact(spark: SparkSession, source: str, target: str, files: int = 8) -> DataFrame:
    """Rewrite the Parquet table at ``source`` as ``files`` even files at ``target``.

    The source and its files are left untouched, so a stream reading it sees
    nothing new; rows are unchanged.  Partition directories of the source
    become ordinary columns of the copy.
    """
    spark.read.parquet(source).repartition(files).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def file_inventory(df: DataFrame, table_name: str) -> DataFrame:
    """Data files behind a file-based frame: ``table_name, files, bytes, rows``."""
    per_file = df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").cast("bigint").alias("bytes"),
        F.sum("rows").cast("bigint").alias("rows"),
    ).select(F.lit(table_name).alias("table_name"), "files", "bytes", "rows")
