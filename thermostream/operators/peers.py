"""Devices compared with others of their sensor type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermostream.operators.ordered import with_position


def device_peer_comparison(silver: DataFrame, devices: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each device's daily mean temperature beside the median of its type's other devices.

    Rows without a time or a finite temperature are left out.  A device alone in its type on a day has
    no median.

    Devices are ranked within type and day.  Without the device itself, the others' median lies at
    one or two of at most four middle ranks, so only those are joined back.
    """
    finite = F.abs("temperature") < F.lit(float("inf"))
    daily = (
        silver.where(F.col("timestamp").isNotNull() & finite)
        .groupBy("deviceId", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temp"))
    )
    types = devices.select(F.col("deviceId").cast("int"), F.col("s_st_id").alias("st_id"))
    ranked = with_position(daily.join(types, "deviceId"), ["st_id", "day"], ["mean_temp", "deviceId"], ranges)
    low, high = F.floor(F.col("_total") / 2), F.floor((F.col("_total") - 1) / 2) + 1
    middle = (
        ranked.where(F.col("_position").between(low, high + 1))
        .groupBy("st_id", "day")
        .agg(F.map_from_entries(F.collect_list(F.struct("_position", "mean_temp"))).alias("middle"))
    )

    def among_others(place):
        """Value at a place in the order that leaves the row itself out."""
        return F.try_element_at("middle", F.when(place < F.col("_position"), place).otherwise(place + 1))

    median = (among_others(low) + among_others(high)) / 2
    return (
        ranked.join(middle, ["st_id", "day"])
        .withColumn("peer_median", F.when(F.col("_total") > 1, median))
        .select(
            "deviceId",
            "day",
            "st_id",
            "readings",
            "mean_temp",
            (F.col("_total") - 1).alias("peers"),
            "peer_median",
            (F.col("mean_temp") - F.col("peer_median")).alias("deviation"),
        )
    )
