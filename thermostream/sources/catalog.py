"""Namespace and table registration in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermostream.session import work_root

DEFAULT_DATABASE = "iot_demo"


def ensure_database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> str:
    """Create the namespace if it is missing and return its name.

    A new namespace gets its own folder below the shared work root, so
    managed tables never collide with files of an earlier session.
    """
    if not spark.catalog.databaseExists(name):
        location = f"{work_root(spark)}/catalog-{uuid.uuid4().hex[:12]}/{name}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def use_database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> str:
    """Create the namespace if it is missing, make it the current one and return its name."""
    spark.catalog.setCurrentDatabase(ensure_database(spark, name))
    return name


def seed_if_absent(spark: SparkSession, database: str, table: str, rows: DataFrame, order_by=None) -> DataFrame:
    """Store ``rows`` as a managed table unless the current namespace has one of that name.

    An existing table (names match case-insensitively) is left as it is.
    Otherwise ``database`` becomes the current namespace, and the table is
    stored there if absent.  Returns the stored table.
    """
    current = spark.catalog.currentDatabase()
    if spark.catalog.tableExists(f"{current}.{table}"):
        return spark.table(f"`{current}`.`{table}`")
    name = f"`{use_database(spark, database)}`.`{table}`"
    if not spark.catalog.tableExists(f"{database}.{table}"):
        data = rows.orderBy(*order_by) if order_by else rows
        data.write.mode("ignore").saveAsTable(name)
    return spark.table(name)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema_ddl: str | None = None,
    partition_columns: list[str] | None = None,
    hidden: list[int] | None = None,
    storage_format: str = "parquet",
) -> None:
    """Name an existing folder of data files, then make it see every committed file.

    Without partition columns, files in subfolders belong to the table too.
    With one, its values in ``hidden`` are left out; their files stay.

    Registering again changes nothing; a name registered over another
    folder is pointed at the new one, whose old files stay.  A managed table
    of that name owns its files, so it is left alone and an error is raised.
    """
    columns = f"({schema_ddl})" if schema_ddl else ""
    layout = (
        f"PARTITIONED BY ({', '.join(partition_columns)})"
        if partition_columns
        else "OPTIONS (recursiveFileLookup 'true')"
    )
    current = table_location(spark, name)
    if current is not None and current.rstrip("/") != _qualified(spark, path):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; drop or rename it before registering a folder by that name")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {columns} USING {storage_format} {layout} LOCATION '{path}'"
    )
    refresh_table(spark, name, bool(partition_columns))
    if hidden:
        partitions = ", ".join(f"PARTITION ({partition_columns[0]} = '{value}')" for value in hidden)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partitions}")


def _qualified(spark: SparkSession, path: str) -> str:
    from thermostream.sources.files import hadoop_path

    fs, p = hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a table, or None when no such table exists."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def refresh_table(spark: SparkSession, name: str, partitioned: bool = False) -> None:
    """Pick up partitions and files added since the table was registered."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """``position, col_name, data_type`` of a table's columns, in table order."""
    described = spark.sql(f"DESCRIBE TABLE {name}").withColumn("_i", F.monotonically_increasing_id())
    columns = described.where(
        (F.col("col_name") != "") & ~F.col("col_name").startswith("#")
    )
    first_dup = Window.partitionBy("col_name").orderBy("_i")
    columns = columns.withColumn("_k", F.row_number().over(first_dup)).where("_k = 1")
    return columns.select(
        F.row_number().over(Window.orderBy("_i")).cast("int").alias("position"),
        "col_name",
        "data_type",
    )


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows a batch query by name returns, per table."""
    frames = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def drop_database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> None:
    """Drop the namespace and its tables; external table files remain."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
