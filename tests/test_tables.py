"""Stored tables, catalog registration and file upkeep."""

from collections import Counter

import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from thermostream.plans import pipeline
from thermostream.sources import catalog
from thermostream.sources.files import compact, sized_write
from thermostream.sources.stream import message_stream
from thermostream.sources.tables import Telemetry


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def small_brute(small):
    from brute import Tables

    return Tables(small)


def test_ingest_outputs(spark, small, small_brute):
    run = pipeline.ingested(spark, small, "t_ingest")
    bronze = rows_of(run.bronze_table(), ["timestamp", "deviceId", "temperature"])
    assert_same_rows(bronze, [(r["ts"], r["dev"], r["temp"]) for r in small_brute.bronze])
    quarantine = run.quarantine_table()
    assert quarantine.count() == len(small_brute.quarantine)
    payload = Counter(r.payload for r in quarantine.collect())
    assert payload == Counter(
        bytes(r["body"]).decode("utf-8", "replace") if r["body"] is not None else None
        for r in small_brute.quarantine
    )
    assert bronze and quarantine.count() + len(bronze) == len(small_brute.messages)


def test_register_tables_sees_later_batches(spark, small, small_brute):
    from thermostream.session import new_work_dir
    from thermostream.streaming.pipeline import PipelineRun

    t = Telemetry(spark, small)
    run = PipelineRun(spark, new_work_dir(spark, "t_register"))
    landing = f"{run.work_dir}/landing"
    t.messages.write.parquet(landing)
    run.ingest(message_stream(spark, landing))
    run.enrich(t.sensors, t.locations)
    names = pipeline.register_pipeline_tables(spark, run)
    again = pipeline.register_pipeline_tables(spark, run)
    assert names == again
    counts = dict(rows_of(catalog.table_row_counts(spark, names)))
    assert counts[names[0]] == len(small_brute.bronze)
    assert counts[names[1]] == len(small_brute.quarantine)
    assert counts[names[2]] == len(small_brute.silver)
    # a micro-batch committed after registration is visible once the table is refreshed
    t.messages.write.mode("append").parquet(landing)
    run.ingest(message_stream(spark, landing))
    run.enrich(t.sensors, t.locations)
    catalog.refresh_table(spark, names[0], partitioned=True)
    catalog.refresh_table(spark, names[2])
    assert spark.table(names[0]).count() == 2 * len(small_brute.bronze)
    assert spark.table(names[2]).count() == 2 * len(small_brute.silver)
    spark.sql(f"DROP TABLE {names[0]}")
    assert run.bronze_table().count() == 2 * len(small_brute.bronze)


def test_describe_silver(spark, small):
    rows = rows_of(pipeline.describe_silver(spark, small))
    assert rows == [
        (1, "l_id", "bigint"), (2, "deviceId", "int"), (3, "timestamp", "timestamp"),
        (4, "temperature", "double"), (5, "Sensor_Type", "string"), (6, "Manufacturer", "string"),
        (7, "min_accept_temp", "double"), (8, "max_accept_temp", "double"), (9, "Name", "string"),
        (10, "City", "string"), (11, "latitude", "double"), (12, "longitude", "double"),
        (13, "Temp_high_alert", "boolean"), (14, "Temp_low_alert", "boolean"),
    ]


def test_bronze_device_counts(spark, small, small_brute):
    rows = rows_of(pipeline.bronze_device_counts(spark, small))
    assert rows[0][0] is None or all(r[0] is not None for r in rows)
    assert_same_rows(rows, list(Counter(r["dev"] for r in small_brute.bronze).items()))
    ids = [r[0] for r in rows if r[0] is not None]
    assert ids == sorted(ids)


def test_seed_tables_only_when_absent(spark, small):
    first = rows_of(pipeline.seed_locations(spark, small))
    spark.sql(f"INSERT INTO {catalog.DEFAULT_DATABASE}.LOCATIONS VALUES (999, 'x', 'y', 0.0, 0.0)")
    second = rows_of(pipeline.seed_locations(spark, small))
    assert len(second) == len(first) + 1
    sensors = pipeline.sensor_registry_build(spark, small)
    assert sensors.count() == Telemetry(spark, small).sensors.count()


def test_compact_and_sized_write(spark, small, small_brute, tmp_path):
    run = pipeline.ingested(spark, small, "t_compact")
    before = sorted(f for f in run.bronze_table().inputFiles())
    copy = compact(spark, run.bronze_path, f"{run.work_dir}/compacted", files=2)
    assert len(copy.inputFiles()) <= 2
    assert_same_rows(
        rows_of(copy, ["timestamp", "deviceId", "temperature"]),
        rows_of(run.bronze_table(), ["timestamp", "deviceId", "temperature"]),
    )
    assert sorted(run.bronze_table().inputFiles()) == before
    silver = Telemetry(spark, small).silver
    target = f"{run.work_dir}/sized"
    sized_write(silver, target, max_rows_per_file=300)
    per_file = spark.read.parquet(target).groupBy(F.input_file_name()).count().collect()
    assert all(0 < r["count"] <= 300 for r in per_file)
    assert sum(r["count"] for r in per_file) == len(small_brute.silver)


def test_file_inventory_and_history(spark, small, small_brute):
    inventory = {r.table_name: r for r in pipeline.file_inventory(spark, small).collect()}
    assert inventory["bronze"].rows == len(small_brute.bronze)
    assert inventory["quarantine"].rows == len(small_brute.quarantine)
    assert all(r.files > 0 and r.bytes > 0 for r in inventory.values())
    history = pipeline.ingest_history(spark, small).collect()
    assert sum(r.rows for r in history) == len(small_brute.bronze)
    assert all(r.batch_id >= 0 for r in history)


def test_dedup_and_reconciliation(spark, small, small_brute):
    dedup = pipeline.dedup_redeliveries(spark, small)
    ids = {(r["partition_id"], r["sequence_number"]) for r in small_brute.messages}
    assert dedup.count() == len(ids)
    assert dedup.select("partition_id", "sequence_number").distinct().count() == len(ids)
    rec = {r.partition_id: r for r in pipeline.bronze_quarantine_reconciliation(spark, small).collect()}
    assert all(r.balanced for r in rec.values())
    assert sum(r.bronze for r in rec.values()) == len(small_brute.bronze)


def test_live_fault_rate(spark, small, small_brute):
    from brute import floor_to, group

    groups = group(small_brute.routed, lambda r: (r["dev"], floor_to(r["enq"], 3600)))
    expected = [
        (d, w, len(v), sum(r["temp"] is None for r in v), sum(r["temp"] is None for r in v) / len(v))
        for (d, w), v in groups.items()
    ]
    assert_same_rows(rows_of(pipeline.live_fault_rate(spark, small)), expected)


def test_messages_in_several_files_stream_as_one(spark, small, tmp_path):
    whole = spark.read.parquet(f"{small}/messages.parquet")
    whole.repartition(3).write.parquet(f"{tmp_path}/messages.parquet")
    runs = [pipeline.ingested(spark, small, "t_one")]
    runs.append(pipeline._run(spark, "t_parts"))
    runs[1].ingest(pipeline.messages_stream_of(spark, str(tmp_path), batch_bytes=1))
    assert runs[1].bronze_table().select("batch_id").distinct().count() == 3
    for stored in ("bronze_table", "quarantine_table"):
        one, parts = (getattr(run, stored)().drop("batch_id") for run in runs)
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts).count() == 0


def test_managed_table_is_never_replaced(spark, tmp_path):
    database = catalog.ensure_database(spark, "t_managed")
    spark.range(5).write.saveAsTable(f"{database}.iot_bronze")
    spark.range(3).write.parquet(f"{tmp_path}/new")
    with pytest.raises(ValueError):
        catalog.register_external_table(spark, f"{database}.iot_bronze", f"{tmp_path}/new")
    assert spark.table(f"{database}.iot_bronze").count() == 5
    catalog.register_external_table(spark, f"{database}.other", f"{tmp_path}/new")
    catalog.drop_database(spark, database)
    assert not spark.catalog.databaseExists(database)
    assert spark.read.parquet(f"{tmp_path}/new").count() == 3


def test_seed_keeps_a_table_of_the_current_namespace(spark, small):
    before = spark.catalog.currentDatabase()
    catalog.use_database(spark, "t_current")
    spark.range(1).write.saveAsTable("t_current.locations")
    assert pipeline.seed_locations(spark, small).count() == 1
    spark.catalog.setCurrentDatabase(before)
    catalog.drop_database(spark, "t_current")
