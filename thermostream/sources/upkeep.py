"""Upkeep of stored tables, found by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermostream.session import new_work_dir
from thermostream.sources.catalog import refresh_table, register_external_table, use_database


def _files_with_rows(table: DataFrame) -> int:
    return table.select("_metadata.file_path").distinct().count()


def maintain_tables(
    spark: SparkSession, database: str, tables: list[str], storage_format: str = "parquet", files: int = 8
) -> DataFrame:
    """Copies stored tables into few even files and names each copy ``<table>_compact``.

    The namespace ``database`` becomes the current one.  Sources, and copies of earlier calls, keep their
    files; the name moves to the new copy once it is complete.

    Args:
        tables: names of file-based tables in the namespace.
        storage_format: format of the copies, such as ``parquet`` or ``orc``.
        files: most data files a copy may have.

    Returns ``table_name``, ``row_count`` of the copy, and data files with rows in source and copy,
    ``files_before`` and ``files_after``.
    """
    use_database(spark, database)
    folder = new_work_dir(spark, "compact")
    report = []
    for name in tables:
        refresh_table(spark, name)
        source = spark.table(name)
        source.repartition(files).write.format(storage_format).save(f"{folder}/{name}")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in source.schema)
        copy = f"{name}_compact"
        register_external_table(spark, copy, f"{folder}/{name}", columns, storage_format=storage_format)
        stored = spark.table(copy)
        report.append((name, stored.count(), _files_with_rows(source), _files_with_rows(stored)))
    schema = "table_name string, row_count long, files_before long, files_after long"
    return spark.createDataFrame(report, schema).orderBy("table_name")
