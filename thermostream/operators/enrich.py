"""Sensor registry, enrichment joins and alert flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermostream.functions.limits import lower_limit, upper_limit

SILVER_COLUMNS = [
    "l_id",
    "deviceId",
    "timestamp",
    "temperature",
    "Sensor_Type",
    "Manufacturer",
    "min_accept_temp",
    "max_accept_temp",
    "Name",
    "City",
    "latitude",
    "longitude",
    "Temp_high_alert",
    "Temp_low_alert",
]


# Largest sensor registry shipped whole to every task (about 100 bytes a row).
SENSOR_BROADCAST_MAX_ROWS = 1_000_000


def _broadcast_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    from thermostream.sources.tables import BROADCAST_MAX_ROWS, bounded_broadcast

    return bounded_broadcast(df, max_rows or BROADCAST_MAX_ROWS)


def build_sensors(devices: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Each registered device with its type labels and acceptance limits.

    Devices whose type is unknown drop out (inner match).  The type registry
    is small and fixed, so it is broadcast after a size check; the device
    registry grows with the fleet and is never broadcast here.
    """
    types = sensor_types.select(
        F.col("st_id"),
        "Sensor_Type",
        "Manufacturer",
        lower_limit(F.col("mu"), F.col("sigma")).alias("min_accept_temp"),
        upper_limit(F.col("mu"), F.col("sigma")).alias("max_accept_temp"),
    )
    types = _broadcast_small(types)
    return devices.join(types, devices["s_st_id"] == types["st_id"], "inner").select(
        devices["deviceId"],
        devices["l_id"],
        "Sensor_Type",
        "Manufacturer",
        "min_accept_temp",
        "max_accept_temp",
    )


def alert_flags(df: DataFrame) -> DataFrame:
    """Add ``Temp_high_alert`` and ``Temp_low_alert``.

    A value on a limit is no alert; NaN is above every limit; a null limit
    gives a null flag.
    """
    return df.withColumns(
        {
            "Temp_high_alert": F.col("temperature") > F.col("max_accept_temp"),
            "Temp_low_alert": F.col("temperature") < F.col("min_accept_temp"),
        }
    )


def is_alarm() -> Column:
    """True when either flag is true; a null flag counts as not true."""
    return F.coalesce(F.col("Temp_high_alert"), F.lit(False)) | F.coalesce(
        F.col("Temp_low_alert"), F.lit(False)
    )


def enrich(bronze: DataFrame, sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver rows: readings of registered devices at known sites, flagged.

    The sensor registry is joined to the (small, fixed) site registry first,
    so the readings take part in a single join on ``deviceId``.  Works on a
    streaming ``bronze`` as a stream-static join.  The readings are never the
    broadcast side.
    """
    sites = sensors.join(_broadcast_small(locations), "l_id", "inner")
    sites = sites.select(
        F.col("deviceId").alias("_sensor_device"),
        "l_id",
        "Sensor_Type",
        "Manufacturer",
        "min_accept_temp",
        "max_accept_temp",
        "Name",
        "City",
        "latitude",
        "longitude",
    )
    # Above the checked row count this is a plain shuffle join, whose partitions of
    # very hot devices adaptive execution splits.
    sites = _broadcast_small(sites, SENSOR_BROADCAST_MAX_ROWS)
    joined = bronze.join(sites, bronze["deviceId"] == sites["_sensor_device"], "inner")
    return alert_flags(joined).select(*SILVER_COLUMNS)
