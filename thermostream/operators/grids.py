"""Readings at irregular times put on a regular time grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP_SECONDS = 300
LONGEST_CARRY_STEPS = 6


def regular_readings(bronze: DataFrame, step: int = STEP_SECONDS, carry: int = LONGEST_CARRY_STEPS) -> DataFrame:
    """Each device's latest reading at every multiple of ``step`` seconds.

    A reading is carried forward for less than ``carry`` steps after its time, so a longer outage
    leaves a gap.  Of readings at the same time the highest temperature wins.  Readings without a
    device, time or number are left out.

    Readings are first reduced to the latest of each step, then handed to the grid times they can
    serve; no device's readings have to be in one task.
    """
    usable = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & ~F.isnan("temperature")
    width = step * 1_000_000
    time = F.unix_micros("timestamp")
    latest = F.max(F.struct("timestamp", "temperature")).alias("latest")
    next_step = (time + F.pmod(-time, F.lit(width))).alias("first_grid")
    per_step = bronze.where(usable).groupBy("deviceId", next_step).agg(latest)
    served = F.sequence("first_grid", F.col("first_grid") + (carry - 1) * width, F.lit(width))
    return (
        per_step.select("deviceId", F.explode(served).alias("grid"), "latest.*")
        .groupBy("deviceId", F.timestamp_micros("grid").alias("grid_time"))
        .agg(latest)
        .select("deviceId", "grid_time", "latest.temperature", F.col("latest.timestamp").alias("reading_time"))
    )
