"""The telemetry tables of one data folder and the frames derived from them."""

from __future__ import annotations

import hashlib
import re
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostream import schemas
from thermostream.functions.messages import decode_messages, valid_reading
from thermostream.operators.enrich import build_sensors, enrich
from thermostream.session import configure

# Version of the stored bronze layout; a change to decoding gets a new one.
STORED_FORMAT = "v2"
BRONZE_SCHEMA = (
    "partition_id INT, sequence_number BIGINT, enqueued_time TIMESTAMP, "
    "timestamp TIMESTAMP, deviceId INT, temperature DOUBLE"
)

# Largest registry that is shipped whole to every task instead of shuffled.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a static frame for broadcast only after checking its row count.

    A frame above the bound is returned unmarked, so the join falls back to a
    shuffle join (which adaptive execution may still turn into a broadcast
    once it has measured the real size).
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than task slots over all slots.

    Decoding messages is CPU-bound.  A large table has far more splits than
    slots and is left as it is; a table stored in a few row groups would
    otherwise be decoded by a few tasks while the other slots idle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """One table stored as ``<data_dir>/<name>.parquet``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the data files below ``path``: names, sizes and modification times."""
    from thermostream.sources.files import hadoop_path

    fs, root = hadoop_path(spark, path)
    files = fs.listFiles(root, True)
    entries = []
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:20]


# What precedes the folders in a file's address; Spark writes it with varying slashes.
_SCHEME = "^[A-Za-z0-9+.-]+:/*"


def _file_keys(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files of a table by a digest of their address, size and modification time."""
    from thermostream.sources.files import hadoop_path

    fs, root = hadoop_path(spark, path)
    files, keys = fs.listFiles(root, True), {}
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            address = re.sub(_SCHEME, "", status.getPath().toUri().toString())
            text = f"{address}|{status.getLen()}|{status.getModificationTime()}"
            keys[hashlib.md5(text.encode()).hexdigest()] = status.getPath().toString()
    return keys


def _file_key() -> Column:
    """The same digest for the file a row was read from."""
    return F.md5(
        F.concat_ws(
            "|",
            F.regexp_replace("_metadata.file_path", _SCHEME, ""),
            "_metadata.file_size",
            F.unix_millis("_metadata.file_modification_time"),
        )
    )


def stored_bronze(telemetry: "Telemetry") -> DataFrame:
    """The valid readings of the current message files, decoded once per file and reused.

    Below the shared work root, each call that finds new or changed files decodes those only and stores
    their readings (a few columns, no message bodies) in a folder of its own, one subfolder per file.
    A list of the files is written last, so an interrupted call leaves nothing that counts.
    """
    from thermostream.session import work_root
    from thermostream.sources.files import hadoop_path

    spark = telemetry.spark
    root = f"{work_root(spark)}/stored/bronze-{STORED_FORMAT}"
    lists = f"{root}/lists"
    files = _file_keys(spark, f"{telemetry.data_dir}/messages.parquet")

    def folders() -> dict[str, str | None]:
        fs, path = hadoop_path(spark, lists)
        if not fs.exists(path):
            return {}
        known = spark.read.schema("file_key string, folder string").parquet(lists)
        return {row.file_key: row.folder for row in known.where(F.col("file_key").isin(list(files))).collect()}

    missing = files.keys() - folders().keys()
    if missing:
        target = f"{root}/{uuid.uuid4().hex}"
        messages = spark.read.schema(schemas.ENVELOPE).parquet(*[files[key] for key in sorted(missing)])
        decoded = decode_messages(spread_thin_scan(messages.withColumn("file_key", _file_key())))
        decoded.where(valid_reading()).select(
            "partition_id", "sequence_number", "enqueued_time", "json.*", "file_key"
        ).write.partitionBy("file_key").parquet(target)
        fs, path = hadoop_path(spark, target)
        stored = {status.getPath().getName().removeprefix("file_key=") for status in fs.listStatus(path)}
        rows = [(key, f"{target}/file_key={key}" if key in stored else None) for key in missing]
        spark.createDataFrame(rows, "file_key string, folder string").coalesce(1).write.mode("append").parquet(lists)
    paths = [folder for folder in folders().values() if folder]
    if not paths:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).parquet(*paths)


class Telemetry:
    """Lazily built frames over one folder of telemetry tables.

    ``messages``, ``devices``, ``sensor_types`` and ``locations`` are read as
    stored.  ``bronze``, ``quarantine``, ``sensors`` and ``silver`` are the
    batch forms of the pipeline stages, built with the same functions the
    streaming stages use.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_bronze: bool = True):
        self.spark = configure(spark)
        self.data_dir = data_dir.rstrip("/")
        self.store_bronze = store_bronze

    def table(self, name: str, schema=None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, schema)

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("messages", schemas.ENVELOPE)

    @cached_property
    def devices(self) -> DataFrame:
        return self.table("devices", schemas.DEVICES)

    @cached_property
    def sensor_types(self) -> DataFrame:
        return self.table("sensor_types", schemas.SENSOR_TYPES)

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations", schemas.LOCATIONS)

    @cached_property
    def decoded(self) -> DataFrame:
        """Every message with its ``payload`` text and parsed ``json`` struct."""
        return decode_messages(spread_thin_scan(self.messages))

    @cached_property
    def routed(self) -> DataFrame:
        """Decoded messages with the envelope, the reading fields and ``valid``."""
        return self.decoded.select(
            "partition_id",
            "sequence_number",
            "enqueued_time",
            "partition_key",
            "body",
            "json",
            F.col("json.timestamp").alias("timestamp"),
            F.col("json.deviceId").alias("deviceId"),
            F.col("json.temperature").alias("temperature"),
            valid_reading().alias("valid"),
        )

    @cached_property
    def bronze(self) -> DataFrame:
        """Valid readings: ``timestamp, deviceId, temperature``."""
        return self.bronze_envelope.select("timestamp", "deviceId", "temperature")

    @cached_property
    def bronze_envelope(self) -> DataFrame:
        """Valid readings with the envelope fields that locate them in the hub.

        Read from the stored bronze table of the current message files (see
        ``stored_bronze``), so reports do not decode the messages again.
        """
        if not self.store_bronze:
            return self.decode_bronze()
        return stored_bronze(self)

    def decode_bronze(self) -> DataFrame:
        """Valid readings decoded from the messages now."""
        return self.decoded.where(valid_reading()).select(
            "partition_id", "sequence_number", "enqueued_time", "json.*"
        )

    @cached_property
    def quarantine(self) -> DataFrame:
        """Messages whose temperature did not parse, kept whole."""
        return self.decoded.where(~valid_reading())

    @cached_property
    def sensors(self) -> DataFrame:
        return build_sensors(self.devices, self.sensor_types)

    @cached_property
    def silver(self) -> DataFrame:
        return enrich(self.bronze, self.sensors, self.locations)
