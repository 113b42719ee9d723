"""Corrections of tables that streams have stored: repaired rejects and late registrations.

Nothing stored is ever rewritten in place, so streams and readers can go on.  A correction writes new
folders next to the old ones; which folders count is decided by small records, the last of which takes
effect in one step.  A correction that was interrupted anywhere is completed by the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostream.functions.messages import repair_reading
from thermostream.operators.enrich import enrich
from thermostream.schemas import READING
from thermostream.sources.files import committed, hadoop_path, write_once


class RepairLog:
    """Repairs of a run's quarantine, numbered from 1.

    Repair n first notes in ``plan-n`` the quarantine batches it replaces.  It then stores the readings
    it recovers as bronze batch -n and the other rows as quarantine batch -n.  Once ``done-n`` exists,
    these batches count and the planned ones don't; until then it is the other way round.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _numbers(self, kind: str) -> set[int]:
        fs, root = hadoop_path(self.spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        found = {int(name.split("-")[1]) for name in names if name.startswith(f"{kind}-")}
        return {number for number in found if committed(self.spark, f"{self.path}/{kind}-{number}")}

    def unfinished(self) -> list[int]:
        return sorted(self._numbers("plan") - self._numbers("done"))

    def planned(self, number: int) -> list[int]:
        rows = self.spark.read.schema("batch_id long").parquet(f"{self.path}/plan-{number}").collect()
        return sorted(row.batch_id for row in rows)

    def plan(self, batches: list[int]) -> None:
        number = max(self._numbers("plan"), default=0) + 1
        plan = self.spark.createDataFrame([(batch,) for batch in batches], "batch_id long")
        write_once(plan.coalesce(1), f"{self.path}/plan-{number}")

    def finish(self, number: int) -> None:
        write_once(self.spark.range(1), f"{self.path}/done-{number}")

    def hidden_bronze(self) -> list[int]:
        """Bronze batches that don't count yet."""
        return [-number for number in self.unfinished()]

    def hidden_quarantine(self) -> list[int]:
        """Quarantine batches that don't count yet or no longer."""
        replaced = [batch for number in self._numbers("done") for batch in self.planned(number)]
        return sorted([*self.hidden_bronze(), *replaced])


def repair_quarantine(
    log: RepairLog,
    bronze_path: str,
    quarantine_path: str,
    quarantine: DataFrame,
    after_step: Callable[[str], None] = lambda step: None,
) -> list[int]:
    """Moves readings that are only badly formatted from quarantine to bronze.

    ``quarantine`` holds the rows that count, with their ``batch_id``.  Only batches with such a reading
    are written anew.  Streams that read bronze get the recovered readings like any other batch.
    Returns the bronze batches added, also those of an interrupted run completed by this one; none if
    there was nothing to repair.  ``after_step`` exists to inject failures in recovery tests.
    """
    readings = quarantine.withColumn("repaired", repair_reading(F.col("payload")))
    recovered = F.col("repaired.temperature").isNotNull()
    if not log.unfinished():
        batches = [row.batch_id for row in readings.where(recovered).select("batch_id").distinct().collect()]
        if not batches:
            return []
        log.plan(batches)
        after_step("plan")
    numbers = log.unfinished()
    for number in numbers:
        planned = readings.where(F.col("batch_id").isin(log.planned(number))).drop("batch_id")
        position = ["partition_id", "sequence_number", "enqueued_time"]
        write_once(planned.where(recovered).select("repaired.*", *position), f"{bronze_path}/batch_id={-number}")
        after_step("bronze")
        write_once(planned.where(~recovered).drop("repaired"), f"{quarantine_path}/batch_id={-number}")
        after_step("quarantine")
        log.finish(number)
        after_step("done")
    return [-number for number in numbers]


def missing_readings(bronze: DataFrame, silver: DataFrame, sensors: DataFrame, locations: DataFrame) -> DataFrame | None:
    """Readings of registered devices that silver lacks, repeated ones as often as they are missing.

    Only devices with fewer rows in silver than in bronze are compared reading by reading.  None if there
    are no such devices.
    """
    registered = sensors.join(locations, "l_id", "left_semi").select(F.col("deviceId").cast("int")).distinct()
    stored = silver.groupBy("deviceId").agg(F.count(F.lit(1)).alias("stored"))
    behind = (
        bronze.groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("readings"))
        .join(registered, "deviceId", "left_semi")
        .join(stored, "deviceId", "left")
        .where(F.col("readings") > F.coalesce("stored", F.lit(0)))
        .select("deviceId")
    )
    if behind.isEmpty():
        return None
    columns = READING.fieldNames()
    there = bronze.join(behind, "deviceId", "left_semi").select(*columns)
    return there.exceptAll(silver.join(behind, "deviceId", "left_semi").select(*columns))


def backfill_silver(
    bronze: DataFrame, silver: DataFrame, sensors: DataFrame, locations: DataFrame, silver_path: str
) -> str | None:
    """Adds to silver the readings it lost because their devices were registered too late.

    The silver stream must have read all of ``bronze`` and be stopped meanwhile.  Stored rows stay as
    they are.  The new rows appear in one step, in the folder that is returned; None if none are missing.
    """
    missing = missing_readings(bronze, silver, sensors, locations)
    if missing is None:
        return None
    target = f"{silver_path}/backfill-{uuid.uuid4().hex[:12]}"
    write_once(enrich(missing, sensors, locations), target)
    return target
