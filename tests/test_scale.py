"""Properties the jobs rely on at scale: even ranges, write-once outputs, bounded broadcasts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from thermostream import schemas
from thermostream.operators import ordered
from thermostream.operators.enrich import enrich
from thermostream.session import new_work_dir
from thermostream.sources.files import PartialWrite, committed, write_once
from thermostream.sources.tables import bounded_broadcast


def _burst(spark, n=20_000):
    # Made-up readings: device 3 sends 90% of them within one second, the rest are spread out.
    start = datetime(2024, 3, 4)
    rows = [(3, start + timedelta(microseconds=i), 20.0 + (i % 7)) for i in range(int(n * 0.9))]
    rows += [(i % 50 + 10, start + timedelta(minutes=i), 15.0) for i in range(n - len(rows))]
    return spark.createDataFrame(rows, "deviceId int, timestamp timestamp, temperature double")


def test_ranges_are_even_under_a_burst(spark):
    ranged = ordered._ranged(_burst(spark), ["deviceId"], ["timestamp", "temperature"], 8)
    sizes = [r["count"] for r in ranged.groupBy("_bucket").count().collect()]
    assert len(sizes) == 8
    assert max(sizes) <= 2 * (sum(sizes) / len(sizes))
    hot_ranges = ranged.where("deviceId = 3").select("_bucket").distinct().count()
    assert hot_ranges >= 6


def test_burst_results_match_a_single_range(spark):
    burst = _burst(spark, 3_000)
    many = ordered.reading_deltas(burst, ranges=8).select("deviceId", "timestamp", "delta")
    one = ordered.reading_deltas(burst, ranges=1).select("deviceId", "timestamp", "delta")
    assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0


def test_write_once(spark):
    target = f"{new_work_dir(spark, 'write_once')}/batch_id=0"
    df = spark.range(10)
    assert write_once(df, target) is True
    assert write_once(df, target) is False
    assert committed(spark, target)
    assert spark.read.parquet(target).count() == 10
    stale = f"{new_work_dir(spark, 'write_once')}/batch_id=1"
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stale)
    with pytest.raises(PartialWrite):
        write_once(df, stale)
    assert spark.read.parquet(stale).count() == 3


def test_registry_broadcast_is_bounded(spark):
    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(50).withColumnRenamed("id", "k")
    assert "ResolvedHint" in small.hint("broadcast")._jdf.queryExecution().analyzed().toString()
    marked = bounded_broadcast(small, max_rows=10)._jdf.queryExecution().analyzed().toString()
    unmarked = bounded_broadcast(big, max_rows=10)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in marked.lower() and "broadcast" not in unmarked.lower()


def test_readings_are_never_the_broadcast_side(spark):
    bronze = spark.createDataFrame(
        [(datetime(2024, 3, 4), i % 5, 20.0) for i in range(100)], schemas.READING
    )
    sensors = spark.createDataFrame([(d, 0, "T", "M", 5.0, 25.0) for d in range(5)], schemas.SENSORS)
    locations = spark.createDataFrame([(0, "S", "C", 1.0, 1.0)], schemas.LOCATIONS)
    plan = enrich(bronze, sensors, locations)._jdf.queryExecution().executedPlan().toString()
    assert "BuildLeft" not in plan
    assert enrich(bronze, sensors, locations).where(F.col("deviceId").isNotNull()).count() == 100


@pytest.mark.parametrize("job", ["enrich", "baseline"])
def test_hot_device_is_split_in_joins(spark, data_root, monkeypatch, job):
    import thermostream.operators.enrich as enrich_module
    from thermostream.operators.models import device_baseline_anomalies
    from thermostream.sources.tables import Telemetry

    t = Telemetry(spark, f"{data_root}/sf0.001")
    path = new_work_dir(spark, "burst")
    _burst(spark, 60_000).repartition(8).write.parquet(path)
    burst = spark.read.parquet(path)
    monkeypatch.setattr(enrich_module, "SENSOR_BROADCAST_MAX_ROWS", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        out = enrich_module.enrich(burst, t.sensors, t.locations) if job == "enrich" else device_baseline_anomalies(burst)
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_large_registry_gives_the_same_rows(spark, data_root, monkeypatch):
    import thermostream.operators.enrich as enrich_module
    from thermostream.sources.tables import Telemetry

    t = Telemetry(spark, f"{data_root}/sf0.001")
    expected = t.silver.collect()
    monkeypatch.setattr(enrich_module, "SENSOR_BROADCAST_MAX_ROWS", 2)
    got = enrich_module.enrich(t.bronze, t.sensors, t.locations).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
