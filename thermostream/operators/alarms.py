"""Alarm counts over event-time windows, per device, site and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermostream.operators.enrich import is_alarm

DASHBOARD_WINDOW = "300 seconds"


def alarm_rows(silver: DataFrame) -> DataFrame:
    """Silver rows with an event time whose high or low flag is true."""
    return silver.where(F.col("timestamp").isNotNull() & is_alarm())


def windowed_alarm_counts(
    silver: DataFrame, width: str = DASHBOARD_WINDOW, slide: str | None = None
) -> DataFrame:
    """``window, deviceId, count`` of alarms per device and event-time window.

    Windows are aligned to 1970-01-01 UTC and half open.  Counting is a
    partial-then-final aggregation, so a device sending a large share of all
    readings is pre-counted in every task before the shuffle.
    """
    win = F.window("timestamp", width) if slide is None else F.window("timestamp", width, slide)
    return alarm_rows(silver).groupBy(win.alias("window"), "deviceId").count()


def dashboard_columns(counts: DataFrame) -> DataFrame:
    """Rename ``window, deviceId, count`` to the dashboard's columns."""
    return counts.select(
        F.col("deviceId").cast("int").alias("Sensor_No"),
        F.col("window.start").alias("interval_beginning"),
        F.col("window.end").alias("interval_end"),
        F.col("count").alias("No_of_alarms"),
    )


def alarm_dashboard(silver: DataFrame, width: str = DASHBOARD_WINDOW) -> DataFrame:
    """Alarms per sensor and window, ordered by window start."""
    return dashboard_columns(windowed_alarm_counts(silver, width)).orderBy(
        "interval_beginning", "Sensor_No"
    )


def sliding_alarm_windows(
    silver: DataFrame, width: str = "900 seconds", slide: str = "300 seconds"
) -> DataFrame:
    """Alarms per device over overlapping windows of ``width`` every ``slide``."""
    return windowed_alarm_counts(silver, width, slide).select(
        "deviceId",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("count").alias("alarms"),
    )


def alarms_by_site_window(silver: DataFrame, width: str = "1 hour") -> DataFrame:
    """Alarms per site and window with the number of distinct alarming devices."""
    return (
        alarm_rows(silver)
        .groupBy("l_id", "Name", F.window("timestamp", width).alias("window"))
        .agg(F.count(F.lit(1)).alias("alarms"), F.countDistinct("deviceId").alias("devices"))
        .select("l_id", "Name", F.col("window.start").alias("window_start"), "alarms", "devices")
    )


def alarms_by_type_manufacturer(silver: DataFrame) -> DataFrame:
    """Readings and high and low alarms per exact (type, manufacturer) label pair."""
    return silver.groupBy("Sensor_Type", "Manufacturer").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("Temp_high_alert")).alias("high_alerts"),
        F.count_if(F.col("Temp_low_alert")).alias("low_alerts"),
    )


def device_alert_rates(silver: DataFrame) -> DataFrame:
    """Per device: readings, high, low and the share of readings that alarmed."""
    return silver.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("Temp_high_alert")).alias("high_alerts"),
        F.count_if(F.col("Temp_low_alert")).alias("low_alerts"),
        (F.count_if(is_alarm()) / F.count(F.lit(1))).alias("alert_ratio"),
    )


def alarm_counts(silver: DataFrame) -> DataFrame:
    """Alarms per device over the whole period (devices with alarms only)."""
    return silver.where(is_alarm()).groupBy("deviceId").agg(F.count(F.lit(1)).alias("alarms"))


def top_alarm_devices(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most alarms, ties broken by smaller id, ranked 1..k.

    The limit is the report itself; Spark plans it as a per-task top-k
    followed by a merge of at most ``k`` rows per task.
    """
    top = alarm_counts(silver).orderBy(F.desc("alarms"), F.asc("deviceId")).limit(k)
    order = Window.orderBy(F.desc("alarms"), F.asc("deviceId"))
    return top.select(F.row_number().over(order).alias("rank"), "deviceId", "alarms")


def rank_devices_per_site(silver: DataFrame) -> DataFrame:
    """Dense rank of devices within each site by alarm count, most alarms first.

    The rank is computed over the distinct alarm counts of a site, not over
    its devices, so a site holding a large share of the fleet does not pull
    all its devices into one task: the dense rank of a count is one plus the
    number of distinct larger counts at the site.  Distinct counts at a site
    sum to at most its total alarms ``A``, so there are at most about
    ``sqrt(2 * A) + 1`` of them, whatever the number of devices.
    """
    per_device = silver.groupBy("l_id", "deviceId").agg(F.count_if(is_alarm()).alias("alarms"))
    levels = per_device.select("l_id", "alarms").distinct()
    ranked = levels.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("l_id").orderBy(F.desc("alarms")))
    )
    return per_device.join(ranked, ["l_id", "alarms"]).select(
        "l_id", "deviceId", "alarms", F.col("rank").cast("int").alias("rank")
    )


def alarm_rollup(silver: DataFrame) -> DataFrame:
    """Daily readings and alarms per device, per site and overall in one result."""
    day = F.to_date("timestamp").alias("day")
    rows = silver.where(F.col("timestamp").isNotNull()).select(
        day, "l_id", "deviceId", is_alarm().alias("_alarm")
    )
    grouped = rows.groupingSets(
        [["day", "l_id", "deviceId"], ["day", "l_id"], ["day"]], "day", "l_id", "deviceId"
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_alarm").alias("alarms"),
        F.grouping("l_id").alias("_g_site"),
        F.grouping("deviceId").alias("_g_device"),
    )
    level = (
        F.when(F.col("_g_device") == 0, "device")
        .when(F.col("_g_site") == 0, "site")
        .otherwise("all")
    )
    return grouped.select(
        "day", level.alias("level"), "l_id", F.col("deviceId").cast("int"), "readings", "alarms"
    )


def site_summary(silver: DataFrame) -> DataFrame:
    """Per site: devices, readings, alarms and mean of non-NaN temperatures."""
    t = F.col("temperature")
    return silver.groupBy("l_id", "Name", "City").agg(
        F.countDistinct("deviceId").alias("devices"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_alarm()).alias("alarms"),
        F.avg(F.when(~F.isnan(t), t)).alias("mean_temp"),
    )


def site_map_markers(locations: DataFrame, sensors: DataFrame, silver: DataFrame) -> DataFrame:
    """Every site with coordinates, its registered sensors and its alarms."""
    sensor_counts = sensors.groupBy("l_id").agg(F.count(F.lit(1)).alias("sensors"))
    site_alarms = silver.where(is_alarm()).groupBy("l_id").agg(F.count(F.lit(1)).alias("alarms"))
    return (
        locations.join(sensor_counts, "l_id", "left")
        .join(site_alarms, "l_id", "left")
        .select(
            "l_id",
            "Name",
            "latitude",
            "longitude",
            F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"),
            F.coalesce("alarms", F.lit(0)).cast("bigint").alias("alarms"),
        )
    )


def alarm_escalations(episodes: DataFrame, sensors: DataFrame, locations: DataFrame, min_seconds: float = 3600.0) -> DataFrame:
    """Alarm episodes lasting at least ``min_seconds``, with the sensor and its site.

    Episodes are one row per run of alarms; the registry is reduced to the
    labels needed before the join.
    """
    labels = sensors.join(locations.select("l_id", "Name", "City"), "l_id").select(
        F.col("deviceId").alias("_sensor"), "l_id", "Name", "City", "Sensor_Type", "Manufacturer"
    )
    long_ones = episodes.where(F.col("duration_seconds") >= F.lit(min_seconds))
    return long_ones.join(labels, long_ones["deviceId"] == labels["_sensor"]).select(
        "deviceId", "l_id", "Name", "City", "Sensor_Type", "Manufacturer",
        "first_alarm", "last_alarm", "alarms", "duration_seconds",
    )
