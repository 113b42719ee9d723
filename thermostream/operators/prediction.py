"""Predicts which devices will raise an alarm in the coming hour."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermostream.operators.enrich import is_alarm
from thermostream.session import new_work_dir

HOUR = 3600
SCORED_HOURS = 24
FEATURES = ["past_odds", "day_odds", "last_hour", "hours_since"]


def _log_odds(alarms: Column, hours: Column) -> Column:
    return F.log((alarms + 0.5) / (hours - alarms + 0.5))


def hourly_features(alarms: DataFrame, last_hour: int, first_hour: int) -> DataFrame:
    """Per device and hour whether it raised an alarm, with features of the hours before only.

    ``alarms`` has ``deviceId``, ``hour`` and ``raised`` (0 or 1) for the hours with readings.  Hours are
    numbered from 1970.  Every device has a row for each hour after ``first_hour`` up to ``last_hour``: the
    log odds of an alarm over all hours so far and over the last day, whether the hour before had one, how
    long the last one is ago, and the hour the device was first ``seen``.

    The hours without readings are added as rows and not by a join, whose smaller side would go to every task.
    """
    hours = F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour)))
    seen = alarms.groupBy("deviceId").agg(F.min("hour").alias("seen"))
    grid = seen.select("deviceId", hours.alias("hour"), F.lit(0).alias("raised"), "seen")
    known = alarms.select("deviceId", "hour", "raised", F.lit(None).cast("long").alias("seen"))
    filled = grid.unionByName(known).groupBy("deviceId", "hour").agg(F.max("raised").alias("raised"), F.max("seen").alias("seen"))
    past = Window.partitionBy("deviceId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    day = past.rowsBetween(-SCORED_HOURS, -1)
    alarm_hour = F.when(F.col("raised") == 1, F.col("hour"))
    return filled.select(
        "deviceId",
        "hour",
        "raised",
        "seen",
        _log_odds(F.sum("raised").over(past), F.count("raised").over(past)).alias("past_odds"),
        _log_odds(F.sum("raised").over(day), F.count("raised").over(day)).alias("day_odds"),
        F.lag("raised").over(Window.partitionBy("deviceId").orderBy("hour")).cast("double").alias("last_hour"),
        F.log1p(F.col("hour") - F.coalesce(F.max(alarm_hour).over(past), F.lit(first_hour - 1))).alias("hours_since"),
    ).where(F.col("hour") > first_hour)


def predict_alarms(silver: DataFrame) -> DataFrame:
    """Chance of an alarm per device for each of the last 24 hours and the coming one.

    A logistic regression learns from the hours before the scored ones; each prediction looks only at
    rows before its own hour.  Rows without a time are left out.  Devices first seen within the
    scored hours have no row.  With less than two hours of history before them there is nothing to learn
    from, and the result is empty.

    Returns ``deviceId, hour_start, raised_alarm`` (null for the coming hour) and ``probability``.
    """
    spark = silver.sparkSession
    path = new_work_dir(spark, "alarm-features")
    hour = F.floor(F.unix_seconds("timestamp") / HOUR)
    raised = silver.where(F.col("timestamp").isNotNull()).groupBy("deviceId", hour.alias("hour"))
    raised.agg(F.max(is_alarm().cast("int")).alias("raised")).write.parquet(f"{path}/hours")
    alarms = spark.read.parquet(f"{path}/hours")
    first, last = alarms.agg(F.min("hour"), F.max("hour")).first()
    if first is None or last + 1 - SCORED_HOURS - first < 2:
        return spark.createDataFrame([], "deviceId int, hour_start timestamp, raised_alarm boolean, probability double")
    coming, scored_from = last + 1, last + 1 - SCORED_HOURS
    known = alarms.where(F.col("deviceId").isNotNull())
    hourly_features(known, coming, first).where(F.col("seen") < scored_from).write.parquet(f"{path}/features")
    table = spark.read.parquet(f"{path}/features")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    learner = LogisticRegression(labelCol="raised", regParam=1e-4, maxIter=50)
    model = learner.fit(vectors.where(F.col("hour") < scored_from))
    return model.transform(vectors.where(F.col("hour") >= scored_from)).select(
        "deviceId",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        F.when(F.col("hour") < coming, F.col("raised") == 1).alias("raised_alarm"),
        vector_to_array("probability")[1].alias("probability"),
    )
