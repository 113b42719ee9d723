"""Data-quality checks on the hub stream and the registries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_key_mismatch(routed: DataFrame) -> DataFrame:
    """Messages whose routing key is not the decimal text of the body's device id."""
    key = F.col("partition_key")
    device = F.col("deviceId")
    return routed.where(
        key.isNotNull() & device.isNotNull() & (key != device.cast("string"))
    ).select("partition_id", "sequence_number", "partition_key", "deviceId")


def unregistered_devices(bronze: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices sending valid readings that are missing from the registry.

    Readings are reduced to one row per device before the anti join, so the
    join moves a device-sized table, not the readings.
    """
    per_device = (
        bronze.where(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    registered = devices.select(F.col("deviceId").alias("_registered"))
    return per_device.join(
        registered, per_device["deviceId"] == registered["_registered"], "left_anti"
    )


def silent_devices(devices: DataFrame, bronze: DataFrame) -> DataFrame:
    """Registered devices without a single valid reading."""
    senders = bronze.where(F.col("deviceId").isNotNull()).select(
        F.col("deviceId").alias("_sender")
    ).distinct()
    return devices.join(senders, devices["deviceId"] == senders["_sender"], "left_anti").select(
        "deviceId", "s_st_id", "l_id"
    )


def orphan_registry_rows(devices: DataFrame, sensor_types: DataFrame, locations: DataFrame) -> DataFrame:
    """Registered devices whose sensor type or site is missing."""
    from thermostream.sources.tables import bounded_broadcast

    types = bounded_broadcast(sensor_types.select(F.col("st_id").alias("_type")).distinct())
    sites = bounded_broadcast(locations.select(F.col("l_id").alias("_site")).distinct())
    joined = devices.join(types, devices["s_st_id"] == types["_type"], "left").join(
        sites, devices["l_id"] == sites["_site"], "left"
    )
    missing_type = F.col("_type").isNull()
    missing_site = F.col("_site").isNull()
    return joined.where(missing_type | missing_site).select(
        "deviceId", missing_type.alias("missing_type"), missing_site.alias("missing_site")
    )


def reconcile(messages: DataFrame, bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per hub partition: messages, rows routed to each side, and whether they balance.

    Each input is first reduced to one row per partition, so the final joins
    are tiny.
    """
    def per_partition(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("partition_id").agg(F.count(F.lit(1)).alias(name))

    joined = (
        per_partition(messages, "messages")
        .join(per_partition(bronze, "bronze"), "partition_id", "left")
        .join(per_partition(quarantine, "quarantine"), "partition_id", "left")
    )
    b = F.coalesce("bronze", F.lit(0)).cast("bigint")
    q = F.coalesce("quarantine", F.lit(0)).cast("bigint")
    return joined.select(
        "partition_id",
        "messages",
        b.alias("bronze"),
        q.alias("quarantine"),
        (F.col("messages") == b + q).alias("balanced"),
    )


def duplicate_report(routed: DataFrame) -> DataFrame:
    """Per hub partition: rows, distinct messages, redeliveries and resent bodies.

    A redelivery repeats a (partition, sequence number); a resend repeats a
    body under a new sequence number.  Copies are collapsed first with a
    shuffle on the message id, which spreads evenly; the distinct bodies are
    then counted with a second evenly spread shuffle on (partition, body).
    """
    messages = routed.groupBy("partition_id", "sequence_number").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("body").alias("body"),
        F.first("timestamp").alias("timestamp"),
    )
    timed = F.col("body").isNotNull() & F.col("timestamp").isNotNull()
    per_partition = messages.groupBy("partition_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.count_if(timed).alias("_timed_messages"),
        F.countDistinct(F.when(timed, F.col("body"))).alias("distinct_bodies"),
    )
    return per_partition.select(
        "partition_id",
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_messages",
        (F.col("rows") - F.col("distinct_messages")).cast("bigint").alias("redelivered"),
        "distinct_bodies",
        (F.col("_timed_messages") - F.col("distinct_bodies")).alias("resent"),
    )


def quarantine_reason():
    """Why a message was rejected: empty body, malformed JSON or a bad temperature."""
    body = F.col("body")
    all_null = (
        F.col("json.timestamp").isNull()
        & F.col("json.deviceId").isNull()
        & F.col("json.temperature").isNull()
    )
    return (
        F.when(body.isNull() | (F.length(body) == 0), F.lit("empty"))
        .when(all_null, F.lit("malformed"))
        .otherwise(F.lit("bad_temperature"))
    )


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows and distinct parsed devices per rejection reason."""
    return (
        quarantine.withColumn("reason", quarantine_reason())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("json.deviceId").alias("devices"))
    )


def bronze_null_fields(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a null event time, a null device or a NaN temperature."""
    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("deviceId").isNull()).alias("null_device"),
        F.count_if(F.isnan("temperature")).alias("nan_temperature"),
    )


def device_health_scorecard(
    devices: DataFrame, routed: DataFrame, silver: DataFrame, outages: DataFrame
) -> DataFrame:
    """One row per registered device: volume, freshness, faults, alarms and silences.

    Each input is reduced to one row per device before the joins, so only
    device-sized tables are joined.  Devices with no messages get zero
    counts and null rates.
    """
    sent = routed.where(F.col("deviceId").isNotNull()).groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("valid")).alias("readings"),
        F.max(F.when(F.col("valid"), F.col("timestamp"))).alias("last_reading"),
        (F.count_if(~F.col("valid")) / F.count(F.lit(1))).alias("fault_rate"),
    )
    from thermostream.operators.enrich import is_alarm

    alarmed = silver.groupBy("deviceId").agg(
        F.count_if(is_alarm()).alias("alarms"),
        (F.count_if(is_alarm()) / F.count(F.lit(1))).alias("alert_ratio"),
    )
    silences = outages.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("outages"), F.sum("gap_seconds").alias("outage_seconds")
    )
    per_device = (
        sent.join(alarmed, "deviceId", "left")
        .join(silences, "deviceId", "left")
        .withColumnRenamed("deviceId", "_sender")
    )
    joined = devices.join(per_device, devices["deviceId"] == per_device["_sender"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "deviceId",
        "s_st_id",
        "l_id",
        F.coalesce("messages", zero).alias("messages"),
        F.coalesce("readings", zero).alias("readings"),
        "last_reading",
        "fault_rate",
        F.coalesce("alarms", zero).alias("alarms"),
        "alert_ratio",
        F.coalesce("outages", zero).alias("outages"),
        F.coalesce("outage_seconds", F.lit(0.0)).alias("outage_seconds"),
    )
