"""Estimated temperature distributions, baselines, forecasts and device profiles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermostream.functions.limits import Z_99, acceptance_limits, lower_limit, upper_limit
from thermostream.operators.enrich import is_alarm
from thermostream.session import new_work_dir


def _numeric_readings(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("deviceId").isNotNull() & ~F.isnan("temperature"))


def fit_type_distributions(bronze: DataFrame, devices: DataFrame) -> DataFrame:
    """Mean, sample deviation and derived limits of each sensor type's readings.

    Readings are first reduced per device to (count, mean, sum of squared
    deviations); only that device-sized table is joined to the registry.
    Per-type moments are then merged with the parallel-variance formula
    ``M2 = sum(M2_i + n_i * (mean_i - mean)^2)``, which stays exact where a
    sum of squares would cancel.
    """
    t = F.col("temperature")
    per_device = (
        _numeric_readings(bronze)
        .groupBy("deviceId")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(t).alias("_mean"),
            (F.var_pop(t) * F.count(F.lit(1))).alias("_m2"),
        )
    )
    typed = per_device.join(
        devices.select(F.col("deviceId").alias("_registered"), F.col("s_st_id").alias("st_id")),
        per_device["deviceId"] == F.col("_registered"),
    ).drop("_registered")
    means = typed.groupBy("st_id").agg(
        F.sum("_n").alias("n"), (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("mu_hat")
    )
    from thermostream.sources.tables import bounded_broadcast

    spread = typed.join(bounded_broadcast(means), "st_id").groupBy("st_id", "n", "mu_hat").agg(
        F.sum(F.col("_m2") + F.col("_n") * F.pow(F.col("_mean") - F.col("mu_hat"), 2)).alias("_m2")
    )
    sigma = F.when(F.col("n") >= 2, F.sqrt(F.col("_m2") / (F.col("n") - 1)))
    return spread.select(
        "st_id", F.col("n").cast("bigint").alias("n"), "mu_hat", sigma.alias("sigma_hat")
    ).select(
        "st_id",
        "n",
        "mu_hat",
        "sigma_hat",
        lower_limit(F.col("mu_hat"), F.col("sigma_hat")).alias("min_accept_temp"),
        upper_limit(F.col("mu_hat"), F.col("sigma_hat")).alias("max_accept_temp"),
    )


def limit_drift_report(sensor_types: DataFrame, fitted: DataFrame) -> DataFrame:
    """Configured against fitted acceptance limits per sensor type."""
    configured = acceptance_limits(sensor_types).select(
        "st_id",
        F.col("min_accept_temp").alias("configured_min"),
        F.col("max_accept_temp").alias("configured_max"),
    )
    fit = fitted.select(
        "st_id",
        F.col("min_accept_temp").alias("fitted_min"),
        F.col("max_accept_temp").alias("fitted_max"),
    )
    return configured.join(fit, "st_id").select(
        "st_id",
        "configured_min",
        "configured_max",
        "fitted_min",
        "fitted_max",
        (F.col("fitted_min") - F.col("configured_min")).alias("min_shift"),
        (F.col("fitted_max") - F.col("configured_max")).alias("max_shift"),
    )


def robust_type_limits(
    bronze: DataFrame, devices: DataFrame, clip: float = 3.0, max_rounds: int = 50
) -> DataFrame:
    """Per-type mean and deviation after repeated ``clip``-sigma clipping.

    Round k takes the mean ``m`` and population deviation ``s`` of the
    current set and keeps values with ``|x - m| <= clip * s``; a type stops
    when a round removes nothing, or after ``max_rounds``.  What passes every
    test so far is all that lies between the smallest and the largest value
    left, so a small stored table with one interval and its moments per type
    describes the current sets, and each round is one aggregation over the
    readings joined with it.  Devices without a type are left out.
    """
    from thermostream.operators.enrich import SENSOR_BROADCAST_MAX_ROWS
    from thermostream.sources.tables import bounded_broadcast

    spark = bronze.sparkSession
    registry = bounded_broadcast(
        devices.select(F.col("deviceId").alias("_registered"), F.col("s_st_id").alias("st_id")),
        SENSOR_BROADCAST_MAX_ROWS,
    )
    typed = (
        _numeric_readings(bronze)
        .join(registry, F.col("deviceId") == F.col("_registered"))
        .where(F.col("st_id").isNotNull() & F.col("temperature").isNotNull())
        .select("st_id", "temperature")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    t = F.col("temperature")
    path = new_work_dir(spark, "clipping")

    def moments(readings: DataFrame) -> DataFrame:
        return readings.groupBy("st_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(t).alias("m"),
            F.stddev_pop(t).alias("s"),
            F.min(t).alias("low"),
            F.max(t).alias("high"),
        )

    def stored(sets: DataFrame, round_no: int) -> DataFrame:
        sets.write.parquet(f"{path}/{round_no}")
        return spark.read.schema(sets.schema).parquet(f"{path}/{round_no}")

    try:
        sets = stored(moments(typed).withColumns({"rounds": F.lit(0), "active": F.lit(True)}), 0)
        for round_no in range(1, max_rounds + 1):
            passing = t.between(F.col("low"), F.col("high")) & (F.abs(t - F.col("m")) <= F.lit(clip) * F.col("s"))
            kept = typed.join(sets.where("active").drop("n"), "st_id").where(passing).select("st_id", "temperature")
            after = moments(kept).select("st_id", F.struct("n", "m", "s", "low", "high").alias("after"))
            n_after = F.coalesce("after.n", F.lit(0))
            changed = F.col("active") & (n_after != F.col("n"))
            sets = stored(
                sets.join(after, "st_id", "left").select(
                    "st_id",
                    F.when(changed, n_after).otherwise(F.col("n")).alias("n"),
                    *[
                        F.when(changed, F.col(f"after.{name}")).otherwise(F.col(name)).alias(name)
                        for name in ("m", "s", "low", "high")
                    ],
                    F.when(F.col("active"), F.lit(round_no)).otherwise(F.col("rounds")).alias("rounds"),
                    changed.alias("active"),
                ),
                round_no,
            )
            if sets.where("active").isEmpty():
                break
    finally:
        typed.unpersist()
    return sets.select(
        F.col("st_id").cast("bigint").alias("st_id"),
        "rounds",
        "n",
        F.col("m").alias("mu_hat"),
        F.col("s").alias("sigma_hat"),
    ).withColumns(
        {
            "min_accept_temp": lower_limit(F.col("mu_hat"), F.col("sigma_hat"), Z_99),
            "max_accept_temp": upper_limit(F.col("mu_hat"), F.col("sigma_hat"), Z_99),
        }
    )


def device_baseline_anomalies(bronze: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` deviations from their device's own mean.

    The baseline, one row per device, is stored first: joining it back then is
    a join of two plain scans, which adaptive execution turns into a broadcast
    when it is small and whose partitions of very hot devices it splits otherwise.
    """
    t = F.col("temperature")
    readings = bronze.where(
        F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & ~F.isnan(t)
    ).select("deviceId", "timestamp", "temperature")
    baseline = readings.groupBy("deviceId").agg(
        F.avg(t).alias("_mean"), F.stddev_pop(t).alias("_sd")
    )
    path = new_work_dir(bronze.sparkSession, "baseline")
    baseline.write.parquet(path)
    baseline = bronze.sparkSession.read.schema(baseline.schema).parquet(path)
    z = (t - F.col("_mean")) / F.col("_sd")
    return (
        readings.join(baseline, "deviceId")
        .where((F.col("_sd") > 0) & (F.abs(t - F.col("_mean")) > F.lit(threshold) * F.col("_sd")))
        .select("deviceId", "timestamp", "temperature", z.alias("z"))
    )


def temperature_forecast(bronze: DataFrame) -> DataFrame:
    """Next-hour mean temperature per device from a linear trend of hourly means.

    Hourly means come from a partial-then-final aggregation.  The trend is
    fitted by least squares (``regr_slope``/``regr_intercept``) over all of the
    device's hours with data; with fewer than three such hours the forecast is
    their plain mean.
    """
    t = F.col("temperature")
    hourly = (
        bronze.where(
            F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & ~F.isnan(t)
        )
        .groupBy("deviceId", F.window("timestamp", "1 hour").alias("w"))
        .agg(F.avg(t).alias("hour_mean"))
        .select(
            "deviceId",
            (F.unix_seconds(F.col("w.start")) / 3600).cast("bigint").alias("hour"),
            "hour_mean",
        )
    )
    fit = hourly.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("history_hours"),
        F.max("hour").alias("_last_hour"),
        F.avg("hour_mean").alias("_level"),
        F.regr_slope("hour_mean", "hour").alias("trend_per_hour"),
        F.regr_intercept("hour_mean", "hour").alias("_intercept"),
    )
    next_hour = F.col("_last_hour") + 1
    trend = F.col("_intercept") + F.col("trend_per_hour") * next_hour
    forecast = F.when(
        (F.col("history_hours") >= 3) & F.col("trend_per_hour").isNotNull(), trend
    ).otherwise(F.col("_level"))
    return fit.select(
        "deviceId",
        F.timestamp_seconds(next_hour * 3600).alias("forecast_hour"),
        forecast.alias("forecast_mean_temp"),
        F.when(F.col("history_hours") >= 3, F.col("trend_per_hour")).alias("trend_per_hour"),
        F.col("history_hours").cast("int").alias("history_hours"),
    )


def device_profiles(routed: DataFrame, silver: DataFrame) -> DataFrame:
    """Per sending device: volume, fault rate, temperature level and spread, alarm rate."""
    t = F.col("temperature")
    numeric = F.when(~F.isnan(t), t)
    sent = (
        routed.where(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            (F.count_if(t.isNull()) / F.count(F.lit(1))).alias("fault_rate"),
            F.avg(numeric).alias("mean_temp"),
            F.stddev_pop(numeric).alias("std_temp"),
        )
    )
    alarms = silver.groupBy("deviceId").agg(
        (F.count_if(is_alarm()) / F.count(F.lit(1))).alias("alert_rate")
    )
    return sent.join(alarms, "deviceId", "left").fillna(
        0.0, subset=["alert_rate", "std_temp"]
    )


PROFILE_FEATURES = ["fault_rate", "mean_temp", "std_temp", "alert_rate"]


def device_profile_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of standardised device profiles (Spark ML, distributed).

    Devices without any numeric temperature have no level to compare and are
    given cluster -1.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from thermostream.session import work_root

    # Fitting scans its input many times; the profiles (one row per device)
    # are written once to the shared checkpoint folder so that each pass
    # reads them instead of re-deriving them from the messages.
    work_root(profiles.sparkSession)
    profiles = profiles.checkpoint(eager=True)
    usable = profiles.where(F.col("mean_temp").isNotNull())
    assembled = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw").transform(usable)
    scaled = (
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).select("deviceId", F.col("cluster").cast("int"))
    return profiles.join(clustered, "deviceId", "left").select(
        "deviceId",
        F.coalesce("cluster", F.lit(-1)).alias("cluster"),
        "messages",
        *PROFILE_FEATURES,
    )


def type_limit_backtest(
    bronze: DataFrame, devices: DataFrame, configured: DataFrame, fitted: DataFrame, robust: DataFrame
) -> DataFrame:
    """Alarms each sensor type would raise under configured, fitted and robust limits.

    Every valid reading of a registered device with a known type is tested
    against the three pairs of limits of its type (one row per type, broadcast
    after a size check); a null limit raises nothing and NaN is above every
    limit.
    """
    from thermostream.operators.enrich import SENSOR_BROADCAST_MAX_ROWS
    from thermostream.sources.tables import bounded_broadcast

    def pair(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "st_id",
            F.col("min_accept_temp").alias(f"{name}_min"),
            F.col("max_accept_temp").alias(f"{name}_max"),
        )

    limits = (
        pair(configured, "configured")
        .join(pair(fitted, "fitted"), "st_id", "left")
        .join(pair(robust, "robust"), "st_id", "left")
    )
    registry = bounded_broadcast(
        devices.select(F.col("deviceId").alias("_registered"), F.col("s_st_id").alias("st_id")),
        SENSOR_BROADCAST_MAX_ROWS,
    )
    typed = bronze.where(F.col("deviceId").isNotNull()).join(
        registry, F.col("deviceId") == F.col("_registered")
    )
    t = F.col("temperature")

    def alarms(name: str):
        outside = F.coalesce(t > F.col(f"{name}_max"), F.lit(False)) | F.coalesce(
            t < F.col(f"{name}_min"), F.lit(False)
        )
        return F.count_if(outside).alias(f"{name}_alarms")

    return (
        typed.join(bounded_broadcast(limits), "st_id")
        .groupBy("st_id")
        .agg(F.count(F.lit(1)).alias("readings"), alarms("configured"), alarms("fitted"), alarms("robust"))
    )
