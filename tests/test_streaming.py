"""Streaming stages on small hand-made inputs: routing, restart, replay, output modes."""

import json
import uuid
from datetime import datetime

import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from thermostream import schemas
from thermostream.operators.alarms import alarm_dashboard
from thermostream.functions.messages import decode_messages, valid_reading
from thermostream.operators.enrich import enrich
from thermostream.sources.stream import message_stream, table_stream
from thermostream.sources.files import hadoop_path
from thermostream.streaming import dedup, gold, ingest
from thermostream.streaming.pipeline import PipelineRun, StageFailed, run_to_end
from thermostream.streaming.snapshots import latest_snapshot
from thermostream.session import new_work_dir

T0 = "2024-01-01 "

# Made-up readings: (event time, device, temperature); "ERROR" marks a faulty reading.
READINGS = [
    ("00:00:10", 0, 15.0),
    ("00:00:20", 0, 25.0),
    ("00:00:30", 0, 5.0),
    ("00:01:00", 0, 25.5),
    ("00:04:59.999999", 0, 4.5),
    ("00:05:00", 0, 30.0),
    ("00:02:00", 3, 75.5),
    ("00:03:00", 3, 76.5),
    ("00:03:30", 3, "ERROR"),
    ("00:02:30", 20, 99.0),
    ("00:02:40", 7, 99.0),
    ("00:06:00", 9, "ERROR"),
]


def _ts(text):
    return datetime.fromisoformat(T0 + text)


def _messages(spark, readings, first_seq=0):
    rows = []
    for i, (t, dev, temp) in enumerate(readings):
        body = json.dumps({"timestamp": T0 + t, "deviceId": dev, "temperature": temp}).encode()
        rows.append((first_seq + i, i % 2, _ts(t), str(dev), body))
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def _registries(spark):
    sensors = spark.createDataFrame(
        [(d, l, "T", "M", 5.0, 25.0) for d, l in [(0, 0), (3, 1), (7, 99), (9, 0)]], schemas.SENSORS
    )
    locations = spark.createDataFrame(
        [(0, "Site 0", "City 0", 50.0, 1.0), (1, "Site 1", "City 1", 51.0, 2.0)], schemas.LOCATIONS
    )
    return sensors, locations


@pytest.fixture
def work(spark):
    return new_work_dir(spark, "test")


def _stage_all(spark, run, landing):
    sensors, locations = _registries(spark)
    run.ingest(message_stream(spark, landing))
    run.enrich(sensors, locations)


def test_end_to_end_counts(spark, work):
    landing = f"{work}/landing"
    _messages(spark, READINGS).write.parquet(landing)
    run = PipelineRun(spark, f"{work}/run")
    _stage_all(spark, run, landing)
    assert run.bronze_table().count() == 10
    assert run.quarantine_table().count() == 2
    assert run.silver_table().count() == 8
    view = f"gold_{uuid.uuid4().hex[:8]}"
    run.dashboard(view)
    got = rows_of(run.gold_dashboard(view), ["Sensor_No", "interval_beginning", "No_of_alarms"])
    base = int(_ts("00:00:00").timestamp() * 1e6)
    assert sorted(got) == sorted([(0, base, 2), (0, base + 300_000_000, 1), (3, base, 2)])
    stats = {r.deviceId: (r["min"], r["max"], r["mean"]) for r in run.device_stats(message_stream(spark, landing)).collect()}
    assert stats[0] == (4.5, 30.0, 17.5) and stats[3] == (75.5, 76.5, 76.0)
    assert stats[7] == (99.0, 99.0, 99.0) and stats[20] == (99.0, 99.0, 99.0)
    assert stats[9] == (None, None, None)


def test_stream_equals_batch(spark, work):
    landing = f"{work}/landing"
    messages = _messages(spark, READINGS)
    for part in range(3):
        messages.where(F.col("sequence_number") % 3 == part).write.mode("append").parquet(landing)
    run = PipelineRun(spark, f"{work}/run")
    sensors, locations = _registries(spark)
    run.ingest(message_stream(spark, landing, max_files_per_trigger=1))
    run.enrich(sensors, locations)
    run.gold_table()
    streamed = rows_of(latest_snapshot(spark, run.gold_table_path).select(
        "deviceId", F.col("window.start").alias("s"), "count"))
    bronze = decode_messages(messages).where(valid_reading()).select("json.*")
    batch = rows_of(alarm_dashboard(enrich(bronze, sensors, locations)), ["Sensor_No", "interval_beginning", "No_of_alarms"])
    assert_same_rows(streamed, batch)


def test_restart_replay_and_failure_between_writes(spark, work):
    landing = f"{work}/landing"
    messages = _messages(spark, READINGS)
    run = PipelineRun(spark, f"{work}/run")
    messages.where("sequence_number < 6").write.mode("append").parquet(landing)
    _stage_all(spark, run, landing)
    _stage_all(spark, run, landing)  # restart with no new input
    messages.where("sequence_number >= 6").write.mode("append").parquet(landing)
    calls = []

    def fail_once(batch_id):
        calls.append(batch_id)
        if len(calls) == 1:
            raise RuntimeError("made-up failure between the two writes")

    sensors, locations = _registries(spark)
    with pytest.raises(StageFailed):
        run.ingest(message_stream(spark, landing), fail_once)
    _stage_all(spark, run, landing)
    ingest.BatchRouter(run.bronze_path, run.quarantine_path)(messages, 0)  # replay a finished batch
    _stage_all(spark, run, landing)
    assert run.bronze_table().count() == 10
    assert run.quarantine_table().count() == 2
    assert run.silver_table().count() == 8
    history = run.bronze_table().groupBy("batch_id").count().collect()
    assert sum(r["count"] for r in history) == 10


def _silver_rows(times, alert=True):
    rows = []
    for t in times:
        rows.append((0, 1, _ts(t), 99.0, "T", "M", 5.0, 25.0, "S", "C", 1.0, 1.0, alert, False))
    return rows


def _late_data_run(spark, work, batches, start):
    source = f"{work}/silver_in"
    for times, alert in batches:
        spark.createDataFrame(_silver_rows(times, alert), schemas.SILVER).coalesce(1).write.mode(
            "append"
        ).parquet(source)
    stream = table_stream(spark, source, schemas.SILVER, max_files_per_trigger=1)
    out = f"{work}/out"
    run_to_end(start(stream, out, f"{work}/checkpoint"))
    return out


def _window_counts(df):
    return {(r["window"]["start"].strftime("%H:%M")): r["count"] for r in df.collect()}


LATE_BATCHES = [
    (["00:01:00", "00:04:59.999999", "00:05:00"], True),
    (["01:00:00"], True),
    (["01:01:00"], True),
    (["00:02:00", "00:31:00"], True),
    (["02:00:00"], True),
]


def test_append_mode_emits_closed_windows_once(spark, work):
    out = _late_data_run(spark, work, LATE_BATCHES, gold.start_append_mode)
    got = _window_counts(spark.read.parquet(out))
    assert got == {"00:00": 2, "00:05": 1, "00:30": 1, "01:00": 2}


def test_update_mode_keeps_latest_values(spark, work):
    from thermostream.streaming.snapshots import current_from_updates

    out = _late_data_run(spark, work, LATE_BATCHES, gold.start_update_mode)
    got = _window_counts(current_from_updates(spark.read.parquet(out), ["window", "deviceId"]))
    assert got == {"00:00": 2, "00:05": 1, "00:30": 1, "01:00": 2, "02:00": 1}


def test_healthy_readings_advance_event_time(spark, work):
    out = _late_data_run(
        spark, work, [(["00:01:00"], True), (["02:00:00"], False)], gold.start_append_mode
    )
    assert _window_counts(spark.read.parquet(out)) == {"00:00": 1}


def test_only_the_last_snapshots_stay(spark, work):
    table = _late_data_run(spark, work, LATE_BATCHES, gold.start_gold_table)
    fs, path = hadoop_path(spark, table)
    names = {status.getPath().getName() for status in fs.listStatus(path)}
    assert {name for name in names if name.startswith("snapshot=")} == {"snapshot=3", "snapshot=4"}
    assert _window_counts(latest_snapshot(spark, table)) == {"00:00": 3, "00:05": 1, "00:30": 1, "01:00": 2, "02:00": 1}


def test_copies_are_dropped_after_a_restart(spark, work, monkeypatch):
    monkeypatch.setattr(dedup, "BLOCK", 8)
    landing, readings = f"{work}/landing", [("00:00:10", 0, float(n)) for n in range(20)]
    messages = _messages(spark, readings)
    batches = [messages.where("sequence_number < 11"), messages.where("sequence_number > 5"), messages.unionByName(messages)]
    batches.append(_messages(spark, readings[:3], first_seq=-2))
    run = PipelineRun(spark, f"{work}/run")
    for batch in batches:
        batch.write.mode("append").parquet(landing)
        table = run.dedup(message_stream(spark, landing))
    # Numbers -2 to 0 lie in the partitions 0, 1 and 0; number 0 is a copy there.
    expected = messages.unionByName(_messages(spark, readings[:2], first_seq=-2))
    assert_same_rows(rows_of(table), rows_of(expected))
