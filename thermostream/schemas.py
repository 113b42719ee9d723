"""Explicit schemas of the hub envelope, the reading and the registries."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One message as the hub delivers it.
ENVELOPE = StructType(
    [
        StructField("sequence_number", LongType()),
        StructField("partition_id", IntegerType()),
        StructField("enqueued_time", TimestampType()),
        StructField("partition_key", StringType()),
        StructField("body", BinaryType()),
    ]
)

# The reading carried as JSON in a message body; also the bronze table.
READING = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("deviceId", IntegerType()),
        StructField("temperature", DoubleType()),
    ]
)

QUARANTINE = StructType(
    ENVELOPE.fields
    + [StructField("payload", StringType()), StructField("json", READING)]
)

DEVICES = StructType(
    [
        StructField("deviceId", LongType()),
        StructField("s_st_id", LongType()),
        StructField("l_id", LongType()),
    ]
)

SENSOR_TYPES = StructType(
    [
        StructField("st_id", LongType()),
        StructField("Sensor_Type", StringType()),
        StructField("Manufacturer", StringType()),
        StructField("mu", DoubleType()),
        StructField("sigma", DoubleType()),
    ]
)

SENSORS = StructType(
    [
        StructField("deviceId", LongType()),
        StructField("l_id", LongType()),
        StructField("Sensor_Type", StringType()),
        StructField("Manufacturer", StringType()),
        StructField("min_accept_temp", DoubleType()),
        StructField("max_accept_temp", DoubleType()),
    ]
)

LOCATIONS = StructType(
    [
        StructField("l_id", LongType()),
        StructField("Name", StringType()),
        StructField("City", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

SILVER = StructType(
    [
        StructField("l_id", LongType()),
        StructField("deviceId", IntegerType()),
        StructField("timestamp", TimestampType()),
        StructField("temperature", DoubleType()),
        StructField("Sensor_Type", StringType()),
        StructField("Manufacturer", StringType()),
        StructField("min_accept_temp", DoubleType()),
        StructField("max_accept_temp", DoubleType()),
        StructField("Name", StringType()),
        StructField("City", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("Temp_high_alert", BooleanType()),
        StructField("Temp_low_alert", BooleanType()),
    ]
)

GOLD = StructType(
    [
        StructField("Sensor_No", IntegerType()),
        StructField("interval_beginning", TimestampType()),
        StructField("interval_end", TimestampType()),
        StructField("No_of_alarms", LongType()),
    ]
)
