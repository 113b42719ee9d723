"""Temperature statistics per device, site and time window, exact and approximate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermostream.operators.enrich import is_alarm


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def device_stats(readings: DataFrame) -> DataFrame:
    """Min, max and mean parsed temperature per parsed device (null is a group).

    ``readings`` carries ``deviceId`` and ``temperature`` columns; unparsed
    temperatures are ignored, so a device with only faulty readings gets nulls.
    """
    t = F.col("temperature")
    return readings.groupBy("deviceId").agg(
        F.min(t).alias("min"), F.max(t).alias("max"), F.avg(t).alias("mean")
    )


def device_counts(bronze: DataFrame) -> DataFrame:
    """Readings per device, null being one group, ordered by device (nulls first)."""
    return (
        bronze.groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .orderBy(F.asc_nulls_first("deviceId"))
    )


def hourly_device_stats(bronze: DataFrame, width: str = "1 hour") -> DataFrame:
    """Readings and temperature range and mean per device and event-time window."""
    t = F.col("temperature")
    return (
        bronze.where(F.col("timestamp").isNotNull())
        .groupBy("deviceId", F.window("timestamp", width).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(t).alias("min_temp"),
            F.max(t).alias("max_temp"),
            F.avg(t).alias("mean_temp"),
        )
        .select(
            "deviceId",
            F.col("window.start").alias("window_start"),
            "readings",
            "min_temp",
            "max_temp",
            "mean_temp",
        )
    )


def device_daily_summary(silver: DataFrame) -> DataFrame:
    """Per enriched device and UTC day: readings, range, mean and alarm counts."""
    t = F.col("temperature")
    return (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy("deviceId", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(t).alias("min_temp"),
            F.max(t).alias("max_temp"),
            F.avg(t).alias("mean_temp"),
            F.count_if(F.col("Temp_high_alert")).alias("high_alerts"),
            F.count_if(F.col("Temp_low_alert")).alias("low_alerts"),
        )
    )


def hourly_site_temperature(silver: DataFrame, width: str = "1 hour") -> DataFrame:
    """Mean, min and max non-NaN temperature per site and event-time window."""
    t = F.col("temperature")
    return (
        silver.where(F.col("timestamp").isNotNull() & ~F.isnan(t))
        .groupBy("l_id", F.window("timestamp", width).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(t).alias("mean_temp"),
            F.min(t).alias("min_temp"),
            F.max(t).alias("max_temp"),
        )
        .select(
            "l_id",
            F.col("window.start").alias("window_start"),
            "readings",
            "mean_temp",
            "min_temp",
            "max_temp",
        )
    )


def latest_reading_per_device(bronze: DataFrame) -> DataFrame:
    """Each device's latest event time and the (largest) temperature at that time.

    ``max`` over the struct ``(timestamp, temperature)`` picks the latest time
    and, among readings sharing it, the greatest temperature (NaN greatest),
    in one partial-then-final aggregation.
    """
    latest = F.max(F.struct("timestamp", "temperature"))
    return (
        bronze.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("deviceId")
        .agg(latest.alias("_last"), F.count(F.lit(1)).alias("readings"))
        .select(
            "deviceId",
            F.col("_last.timestamp").alias("last_time"),
            F.col("_last.temperature").alias("last_temperature"),
            "readings",
        )
    )


def approx_temperature_percentiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile temperature per device.

    ``percentile_approx`` keeps a bounded quantile summary per group and task,
    with rank error at most ``1/accuracy`` of the group size.
    """
    t = F.col("temperature")
    q = F.percentile_approx(t, [0.5, 0.9, 0.99], accuracy)
    return (
        bronze.where(F.col("deviceId").isNotNull() & ~F.isnan(t))
        .groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "deviceId",
            "readings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_devices_hourly(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and approximate distinct devices per event-time hour (HyperLogLog++)."""
    return (
        bronze.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", "1 hour").alias("window"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("deviceId", rsd).alias("devices"),
        )
        .select(F.col("window.start").alias("window_start"), "readings", "devices")
    )


def arrival_lag(readings: DataFrame) -> DataFrame:
    """Valid readings (with their hub envelope) that have an event time, with
    their lag from device clock to hub."""
    return readings.where(F.col("timestamp").isNotNull()).withColumn(
        "lag", seconds_between(F.col("enqueued_time"), F.col("timestamp"))
    )


def approx_lag_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile arrival lag per hub partition."""
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return (
        arrival_lag(readings)
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "partition_id", "readings", F.col("_q")[0].alias("p50_lag"), F.col("_q")[1].alias("p99_lag")
        )
    )


def ingest_lag_stats(readings: DataFrame, width: str = "1 hour") -> DataFrame:
    """Readings and min, max and mean lag per hub partition and arrival hour."""
    lag = F.col("lag")
    return (
        arrival_lag(readings)
        .groupBy("partition_id", F.window("enqueued_time", width).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(lag).alias("min_lag"),
            F.max(lag).alias("max_lag"),
            F.avg(lag).alias("mean_lag"),
        )
        .select(
            "partition_id",
            F.col("window.start").alias("window_start"),
            "readings",
            "min_lag",
            "max_lag",
            "mean_lag",
        )
    )


def clock_skew_devices(readings: DataFrame) -> DataFrame:
    """Devices with valid readings stamped later than the hub received them."""
    ahead = seconds_between(F.col("timestamp"), F.col("enqueued_time"))
    return (
        readings.where(
            F.col("deviceId").isNotNull() & (F.col("timestamp") > F.col("enqueued_time"))
        )
        .groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("ahead_readings"), F.max(ahead).alias("max_ahead_seconds"))
    )


def hub_throughput(messages: DataFrame, width: str = "1 minute") -> DataFrame:
    """Messages and body bytes per hub partition and arrival minute."""
    return (
        messages.groupBy("partition_id", F.window("enqueued_time", width).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.length("body"), F.lit(0))).cast("bigint").alias("bytes"),
        )
        .select("partition_id", F.col("window.start").alias("window_start"), "messages", "bytes")
    )


def heavy_senders(routed: DataFrame, total: int, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all ``total`` messages, with counts.

    Counts are exact: a partial-then-final count per device is cheap at any
    scale because the per-task partial results are one row per device.
    """
    threshold = share * total
    return (
        routed.where(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("approx_messages"))
        .where(F.col("approx_messages") >= F.lit(threshold))
    )


def fault_rate(routed: DataFrame, width: str = "1 hour") -> DataFrame:
    """Messages and rejects per parsed device and arrival window."""
    return (
        routed.groupBy("deviceId", F.window("enqueued_time", width).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("temperature").isNull()).alias("rejected"),
        )
        .select(
            "deviceId",
            F.col("window.start").alias("window_start"),
            "messages",
            "rejected",
            (F.col("rejected") / F.col("messages")).alias("reject_ratio"),
        )
    )
