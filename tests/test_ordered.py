"""Ordered operators against sequential loops, at several range counts."""

import math

import brute as B
import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from thermostream.operators import alarms, ordered
from thermostream.sources.tables import Telemetry

RANGES = [2, 16]


def _readings(brute):
    return [r for r in brute.bronze if r["dev"] is not None and r["ts"] is not None and not math.isnan(r["temp"])]


def _by_device(rows):
    out = B.group(rows, lambda r: r["dev"])
    return {d: sorted(v, key=lambda r: (r["ts"], r["temp"])) for d, v in out.items()}


@pytest.mark.parametrize("ranges", RANGES)
def test_reading_deltas(spark, data_dir, brute, ranges):
    expected = []
    for d, v in _by_device(_readings(brute)).items():
        for i, r in enumerate(v):
            p = v[i - 1] if i else None
            expected.append((
                d, r["ts"], r["temp"],
                p["temp"] if p else None,
                r["temp"] - p["temp"] if p else None,
                (r["ts"] - p["ts"]) / 1e6 if p else None,
            ))
    df = ordered.reading_deltas(Telemetry(spark, data_dir).bronze, ranges=ranges)
    assert_same_rows(rows_of(df), expected)


@pytest.mark.parametrize("ranges", RANGES)
def test_rolling_mean(spark, data_dir, brute, ranges):
    expected = []
    for d, v in _by_device(_readings(brute)).items():
        for i, r in enumerate(v):
            window = [x["temp"] for x in v[max(0, i - 9): i + 1]]
            expected.append((d, r["ts"], r["temp"], sum(window) / len(window), len(window)))
    df = ordered.rolling_mean(Telemetry(spark, data_dir).bronze, ranges=ranges)
    assert_same_rows(rows_of(df), expected)


@pytest.mark.parametrize("ranges", RANGES)
def test_ewma(spark, data_dir, brute, ranges):
    expected = []
    for d, v in _by_device(_readings(brute)).items():
        s = None
        for r in v:
            s = r["temp"] if s is None else 0.2 * r["temp"] + 0.8 * s
            expected.append((d, r["ts"], r["temp"], s))
    df = ordered.ewma(Telemetry(spark, data_dir).bronze, ranges=ranges)
    assert_same_rows(rows_of(df), expected, rel=1e-9)


@pytest.mark.parametrize("ranges", [1, 8, 64])
def test_ewma_keeps_infinite_readings(spark, ranges):
    rows = spark.range(40_000).selectExpr(
        "1 as deviceId",
        "timestamp_seconds(id) as timestamp",
        "case id when 5 then double('Infinity') when 30000 then double('-Infinity') else 20.0 end as temperature",
    )
    kind = "case when isnan(smoothed) then 'nan' when smoothed = double('Infinity') then 'infinite' when smoothed is not null then 'finite' end"
    found = ordered.ewma(rows, ranges=ranges).groupBy(F.expr(kind).alias("kind")).count().collect()
    assert {row["kind"]: row["count"] for row in found} == {"finite": 5, "infinite": 29_995, "nan": 10_000}


@pytest.mark.parametrize("ranges", RANGES)
def test_device_outages(spark, data_dir, brute, ranges):
    rows = [r for r in brute.bronze if r["dev"] is not None and r["ts"] is not None]
    expected = []
    for d, v in B.group(rows, lambda r: r["dev"]).items():
        times = sorted({r["ts"] for r in v})
        for a, b in zip(times, times[1:]):
            if b - a > 1_800_000_000:
                expected.append((d, a, b, (b - a) / 1e6))
    df = ordered.device_outages(Telemetry(spark, data_dir).bronze, ranges=ranges)
    assert_same_rows(rows_of(df), expected)


@pytest.mark.parametrize("ranges", RANGES)
def test_alarm_episodes(spark, data_dir, brute, ranges):
    rows = [r for r in brute.silver if r["alarm"] and r["ts"] is not None]
    expected = []
    for d, v in B.group(rows, lambda r: r["deviceId"]).items():
        times = sorted(r["ts"] for r in v)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > 600_000_000:
                expected.append((d, start, prev, n, (prev - start) / 1e6))
                start, n = t, 0
            n += 1
            prev = t
        expected.append((d, start, prev, n, (prev - start) / 1e6))
    silver = Telemetry(spark, data_dir).silver
    df = ordered.alarm_episodes(alarms.alarm_rows(silver), ranges=ranges)
    assert_same_rows(rows_of(df), expected)


@pytest.mark.parametrize("ranges", [1, 5, 16])
def test_late_arrivals(spark, data_dir, brute, ranges):
    rows = sorted(
        (r for r in brute.bronze if r["ts"] is not None),
        key=lambda r: (r["enq"], r["partition_id"], r["sequence_number"]),
    )
    expected = []
    mark = None
    i = 0
    while i < len(rows):
        j = i
        key = (rows[i]["enq"], rows[i]["partition_id"], rows[i]["sequence_number"])
        while j < len(rows) and (rows[j]["enq"], rows[j]["partition_id"], rows[j]["sequence_number"]) == key:
            j += 1
        for r in rows[i:j]:
            if mark is not None and r["ts"] < mark - 1_800_000_000:
                expected.append((r["partition_id"], r["sequence_number"], r["dev"], r["ts"], mark, (mark - r["ts"]) / 1e6))
        for r in rows[i:j]:
            mark = r["ts"] if mark is None else max(mark, r["ts"])
        i = j
    df = ordered.late_arrivals(Telemetry(spark, data_dir).bronze_envelope, ranges=ranges)
    assert_same_rows(rows_of(df), expected)


@pytest.mark.parametrize("ranges", [3, 16])
def test_sequence_gaps_small_ranges(spark, data_dir, brute, ranges):
    expected = []
    for p, rows in B.group(brute.messages, lambda r: r["partition_id"]).items():
        seqs = sorted({r["sequence_number"] for r in rows})
        for a, b in zip(seqs, seqs[1:]):
            if b > a + 1:
                expected.append((p, a, b, b - a - 1))
    df = ordered.sequence_gaps(Telemetry(spark, data_dir).messages, ranges=ranges)
    assert_same_rows(rows_of(df), expected)


def test_alarm_escalations(spark, data_dir, brute):
    from thermostream.plans import batch

    episodes = rows_of(batch.alarm_episodes(spark, data_dir))
    sites = {loc["l_id"]: loc for loc in brute.locations}
    expected = []
    for d, first, last, n, duration in episodes:
        s = brute.sensors.get(d)
        if duration >= 3600 and s is not None and s["l_id"] in sites:
            site = sites[s["l_id"]]
            expected.append((d, s["l_id"], site["Name"], site["City"], s["Sensor_Type"], s["Manufacturer"], first, last, n, duration))
    assert_same_rows(rows_of(batch.alarm_escalations(spark, data_dir)), expected)


def test_alarm_episodes_with_alarms_at_the_same_instant(spark):
    from datetime import datetime

    # Made-up alarms: a pair 438 s apart, then two copies of one alarm hours later.
    times = ["2024-03-09 20:50:27", "2024-03-09 20:57:46", "2024-03-10 00:58:32", "2024-03-10 00:58:32"]
    rows = [(13, datetime.fromisoformat(t)) for t in times]
    for ranges in (1, 2, 3):
        alarms_df = spark.createDataFrame(rows * 3, "deviceId int, timestamp timestamp")
        got = sorted(
            (r.alarms, r.duration_seconds)
            for r in ordered.alarm_episodes(alarms_df, ranges=ranges).collect()
        )
        assert got == [(6, 439.0), (6, 0.0)] or got == sorted([(6, 439.0), (6, 0.0)])


def test_rolling_mean_with_copies_split_across_ranges(spark):
    from datetime import datetime, timedelta

    # Made-up readings: runs of identical copies, so copies straddle range boundaries.
    start = datetime(2024, 3, 4)
    rows = []
    for i in range(60):
        rows += [(5, start + timedelta(seconds=i), float(i % 4))] * (1 + i % 5)
    df = spark.createDataFrame(rows, "deviceId int, timestamp timestamp, temperature double")
    ordered_rows = sorted(rows, key=lambda r: (r[1], r[2]))
    expected = []
    for i, r in enumerate(ordered_rows):
        window = [x[2] for x in ordered_rows[max(0, i - 9): i + 1]]
        expected.append((5, B.micros(r[1]), r[2], sum(window) / len(window), len(window)))
    for ranges in (2, 7, 16):
        assert_same_rows(rows_of(ordered.rolling_mean(df, ranges=ranges)), expected)
