"""Corrections of stored tables: nothing is lost or repeated, wherever they are interrupted."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta

import brute as B
import pytest
from compare import assert_same_rows, rows_of

from thermostream import schemas
from thermostream.operators.enrich import enrich
from thermostream.plans.pipeline import register_pipeline_tables, repair_quarantine
from thermostream.session import new_work_dir
from thermostream.sources.catalog import drop_database, ensure_database, register_external_table
from thermostream.sources.stream import message_stream
from thermostream.sources.upkeep import maintain_tables
from thermostream.streaming.pipeline import PipelineRun
from thermostream.streaming.repair import missing_readings

T0 = datetime(2024, 1, 1)
STEPS = ["plan", "bronze", "quarantine", "done"]


class Crash(RuntimeError):
    pass


def _message(sequence, device, temperature, mark=b""):
    """A made-up hub message; ``mark`` is put before its body."""
    reading = {"timestamp": str(T0 + timedelta(minutes=sequence)), "deviceId": device, "temperature": temperature}
    return sequence, 0, T0 + timedelta(minutes=sequence), str(device), mark + json.dumps(reading).encode()


MESSAGES = [
    _message(0, 1, 20.5),
    _message(1, 1, "21.5"),
    _message(1, 1, "21.5"),
    _message(2, 2, "ERROR"),
    _message(3, 2, 90.0, b"\xef\xbb\xbf"),
    _message(4, 3, "ERROR"),
    _message(5, 3, 22.5),
    _message(5, 3, 22.5),
    (6, 0, T0, None, None),
]
RECOVERED = Counter({(1, 21.5): 2, (3, 90.0): 1})


@pytest.fixture
def run(spark):
    """Two ingested batches; the second (messages 4 to 6) holds nothing to repair."""
    work = new_work_dir(spark, "repair")
    run = PipelineRun(spark, f"{work}/run")
    for part in (MESSAGES[:5], MESSAGES[5:]):
        spark.createDataFrame(part, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        run.ingest(message_stream(spark, f"{work}/landing"))
    return run


def _positions(*tables):
    return Counter(row.sequence_number for table in tables for row in table.select("sequence_number").collect())


def _recovered(df):
    return Counter((row.sequence_number, row.temperature) for row in df.collect())


def _files(spark, path):
    return set(spark.read.option("recursiveFileLookup", True).parquet(path).inputFiles())


ALL = Counter(message[0] for message in MESSAGES)


@pytest.mark.parametrize("crash_after", [None, *STEPS])
def test_repair_moves_rows_once(spark, run, crash_after):
    before = _files(spark, run.bronze_path)

    def crash(step):
        if step == crash_after:
            raise Crash(step)

    if crash_after:
        with pytest.raises(Crash):
            run.repair(crash)
        assert _positions(run.bronze_table(), run.quarantine_table()) == ALL
    if crash_after != "done":
        assert _recovered(run.repair()) == RECOVERED
    for _ in range(2):
        assert _positions(run.bronze_table(), run.quarantine_table()) == ALL
        assert _positions(run.quarantine_table()) == Counter([2, 4, 6])
        assert run.repair().count() == 0
    assert before < _files(spark, run.bronze_path)
    names = register_pipeline_tables(spark, run, "t_repair")
    assert _positions(spark.table(names[0]), spark.table(names[1])) == ALL


def test_only_batches_with_recovered_rows_are_rewritten(run):
    run.repair()
    assert run.repairs.planned(1) == [0]
    assert {row.batch_id for row in run.quarantine_table().collect()} == {1, -1}


def test_late_registrations_and_repairs_reach_silver_and_gold(spark, run):
    sensors = spark.createDataFrame([(d, 0, "T", "M", 5.0, 22.0) for d in (1, 2, 3)] + [(4, 9, "T", "M", 5.0, 22.0)], schemas.SENSORS)
    locations = spark.createDataFrame([(0, "Site", "City", 50.0, 1.0)], schemas.LOCATIONS)

    def silver():
        return Counter(map(tuple, run.silver_table().collect()))

    run.enrich(sensors.where("deviceId = 1"), locations)
    run.gold_table()
    first, files = silver(), _files(spark, run.silver_path)
    assert sum(first.values()) == 1
    assert sum(Counter(map(tuple, run.backfill(sensors, locations).collect())).values()) == 2
    run.repair()
    run.backfill(sensors, locations)
    assert silver() == Counter(map(tuple, enrich(run.bronze_table().select("timestamp", "deviceId", "temperature"), sensors, locations).collect()))
    assert not first - silver() and files < _files(spark, run.silver_path)
    changes = {(row.Sensor_No, row.alarms_before, row.alarms_after) for row in run.refresh_gold().collect()}
    assert changes == {(2, 0, 1), (3, 0, 2)}
    assert run.refresh_gold().count() == 0

    files = _files(spark, run.silver_path)
    assert run.backfill(sensors, locations).count() == 0
    assert _files(spark, run.silver_path) == files


def test_backfill_adds_only_missing_copies(spark, run):
    sensors = spark.createDataFrame([(3, 0, "T", "M", 5.0, 22.0)], schemas.SENSORS)
    locations = spark.createDataFrame([(0, "Site", "City", 50.0, 1.0)], schemas.LOCATIONS)
    readings = run.bronze_table().where("deviceId = 3").select("timestamp", "deviceId", "temperature")
    one = enrich(readings.limit(1), sensors, locations)
    assert missing_readings(readings, one, sensors, locations).count() == 1
    assert missing_readings(readings, enrich(readings, sensors, locations), sensors, locations) is None


def _without_format_faults(body):
    """A message body with the faults mended that repair looks for."""
    text = body.decode("utf-8", "replace").removeprefix("﻿")
    try:
        reading = json.loads(text)
        if re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", reading["temperature"]):
            reading["temperature"] = float(reading["temperature"])
            return json.dumps(reading).encode()
    except (ValueError, KeyError, TypeError):
        pass
    return text.encode()


def test_recovered_readings_match_rules(spark, data_dir, brute):
    expected = []
    for row in brute.quarantine:
        time, device, temperature = B.parse_body(_without_format_faults(bytes(row["body"] or b""))) or (None,) * 3
        if temperature is not None:
            expected.append((row["partition_id"], row["sequence_number"], time, device, temperature))
    assert expected
    assert_same_rows(rows_of(repair_quarantine(spark, data_dir)), expected)


def test_copies_are_named_and_sources_stay(spark, tmp_path):
    database = ensure_database(spark, "t_upkeep")
    spark.range(100).selectExpr("id", "named_struct('a', id) s").repartition(9).write.parquet(f"{tmp_path}/t")
    register_external_table(spark, f"{database}.readings", f"{tmp_path}/t")
    before = spark.catalog.currentDatabase()
    files = _files(spark, f"{tmp_path}/t")
    try:
        for storage_format in ("parquet", "orc", "orc"):
            report = maintain_tables(spark, database, ["readings"], storage_format, 2).collect()
            assert [tuple(row) for row in report] == [("readings", 100, 9, 2)]
            assert spark.table("readings").exceptAll(spark.table("readings_compact")).isEmpty()
        assert _files(spark, f"{tmp_path}/t") == files
    finally:
        spark.catalog.setCurrentDatabase(before)
        drop_database(spark, database)
