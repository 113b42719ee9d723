"""Decoding, routing and message-level checks against row-by-row rules."""

import math
from collections import Counter, defaultdict

import brute as B
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from thermostream.functions.messages import decode_messages, parse_reading, repair_reading
from thermostream.plans import batch


def test_decode_matches_rules(spark, data_dir, brute):
    df = batch.decode_messages(spark, data_dir)
    actual = rows_of(df, ["partition_id", "sequence_number", "timestamp", "deviceId", "temperature"])
    expected = [(r["partition_id"], r["sequence_number"], r["ts"], r["dev"], r["temp"]) for r in brute.routed]
    assert_same_rows(actual, expected)


def test_bronze_and_quarantine_partition_messages(spark, data_dir, brute):
    from thermostream.sources.tables import Telemetry

    t = Telemetry(spark, data_dir)
    assert t.bronze.count() == len(brute.bronze)
    assert t.quarantine.count() == len(brute.quarantine)
    assert t.bronze.count() + t.quarantine.count() == len(brute.messages)


def test_parse_cases(spark):
    # Made-up message bodies covering each parsing rule.
    t = '"timestamp": "2024-01-01 00:00:01.250000"'
    cases = [
        ('{%s, "deviceId": 1, "temperature": 15.5}' % t, (True, 1, 15.5)),
        ('{"timestamp": "2024-01-01 00:00:02", "deviceId": 1, "temperature": 20}', (True, 1, 20.0)),
        ('{%s, "deviceId": 1, "temperature": 15.5, "firmware": "1.2"}' % t, (True, 1, 15.5)),
        ('{%s, "deviceId": 1, "temperature": "NaN"}' % t, (True, 1, float("nan"))),
        ('{%s, "deviceId": 1, "temperature": NaN}' % t, (True, 1, float("nan"))),
        ('{"timestamp": "soon", "deviceId": 1, "temperature": 15.5}', (False, 1, 15.5)),
        ('{"timestamp": "2024-03-04", "deviceId": 1, "temperature": 15.5}', (False, 1, 15.5)),
        ('{"timestamp": 1709510400, "deviceId": 1, "temperature": 15.5}', (False, 1, 15.5)),
        ('{"timestamp": "04/03/2024 10:00:00", "deviceId": 1, "temperature": 15.5}', (False, 1, 15.5)),
        ('{"timestamp": "2024-03-04T10:00:00", "deviceId": 1, "temperature": 15.5}', (False, 1, 15.5)),
        ('{%s, "deviceId": "x", "temperature": 15.5}' % t, (True, None, 15.5)),
        ('{%s, "deviceId": "7", "temperature": 15.5}' % t, (True, None, 15.5)),
        ('{%s, "deviceId": 1, "temperature": "ERROR"}' % t, (True, 1, None)),
        ('{"temperature": "ERROR", %s, "deviceId": 1}' % t, (True, 1, None)),
        ('{%s, "deviceId": 1}' % t, (True, 1, None)),
        ('{%s, "deviceId": 1, "temperature": null}' % t, (True, 1, None)),
        ('{%s, "deviceId": 1, "temperature": "12.5"}' % t, (True, 1, None)),
        ('{%s, "deviceId": 1, "temperature": 15.5' % t, (False, None, None)),
        ("not json", (False, None, None)),
        ('{%s, "deviceId": 1, "temperature": 15.5} \n' % t, (True, 1, 15.5)),
        ('{%s, "deviceId": 1, "temperature": 15.5} trailing' % t, (False, None, None)),
        ('{%s, "deviceId": 1, "temperature": 15.5}{"a": 1}' % t, (False, None, None)),
        ('{%s, "deviceId": 1, "temperature": 15.5},{"a": 1}' % t, (False, None, None)),
        ('{%s, "deviceId": 1, "temperature": 15.5}]' % t, (False, None, None)),
        ('{%s, "deviceId": 1, "temperature": 15.5}],[{"a": 1}' % t, (False, None, None)),
        ('{%s, "deviceId": 1, "temperature": 15.5} x }' % t, (False, None, None)),
        ("{'deviceId': 1, 'temperature': 15.5}", (False, None, None)),
        ("[1]", (False, None, None)),
        ('{%s, "deviceId": 1, "temperature": "-Infinity"}' % t, (True, 1, -math.inf)),
        ('{%s, "deviceId": 1, "temperature": Infinity}' % t, (True, 1, None)),
        ('{%s, "deviceId": 1, "temperature": "+Infinity"}' % t, (True, 1, None)),
        ('{%s, "deviceId": 1, "temperature": 1e999}' % t, (True, 1, None)),
        ('{%s, "deviceId": 1, "temperature": Infinity, "x": {"temperature": "Infinity"}}' % t, (True, 1, None)),
        ('{%s, "deviceId": 1, "temperature": "+Infinity", "x": {"temperature": "Infinity"}}' % t, (True, 1, None)),
        ("﻿{%s, \"deviceId\": 1, \"temperature\": 15.5}" % t, (False, None, None)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "p string").select(
        "p", parse_reading(F.col("p")).alias("j")
    )
    got = {r.p: r.j for r in df.collect()}
    for text, (has_ts, dev, temp) in cases:
        j = got[text]
        assert (j.timestamp is not None) == has_ts, text
        assert j.deviceId == dev, text
        if temp is None:
            assert j.temperature is None, text
        elif math.isnan(temp):
            assert math.isnan(j.temperature), text
        else:
            assert j.temperature == temp, text
    empty = spark.createDataFrame([("",), (None,)], "p string").select(parse_reading(F.col("p")).alias("j"))
    for r in empty.collect():
        assert r.j is None or (r.j.timestamp, r.j.deviceId, r.j.temperature) == (None, None, None)


def test_repair_cases(spark):
    # Made-up message bodies with the faults that repair looks for.
    cases = {
        '{"deviceId": 1, "temperature": "21.4"}': 21.4,
        '\ufeff{"deviceId": 1, "temperature": "-2e1"}': -20.0,
        '\ufeff{"deviceId": 1, "temperature": 21.4}': 21.4,
        '\ufeff{"deviceId": 1, "temperature": "Infinity"}': math.inf,
        '\ufeff{"deviceId": 1, "temperature": Infinity}': None,
        '\ufeff\ufeff{"deviceId": 1, "temperature": 21.4}': None,
        ' \ufeff{"deviceId": 1, "temperature": 21.4}': None,
        '{"deviceId": 1, "temperature": " 21.4"}': None,
        '{"deviceId": 1, "temperature": "21.4\\n"}': None,
        '{"deviceId": 1, "temperature": "1e999"}': None,
        '{"deviceId": 1, "temperature": "021"}': None,
        '{"deviceId": 1, "temperature": "+21"}': None,
        '{"deviceId": 1, "temperature": "21."}': None,
        '{"deviceId": 1, "temperature": "21d"}': None,
        '{"deviceId": 1, "temperature": [21.4]}': None,
        '{"deviceId": 1, "temperature": "ERROR"}': None,
        '{"deviceId": 1, "temperature": "21.4"}],[{"a": 1}': None,
        '{"deviceId": 1, "temperature": "21.4"': None,
        "not json": None,
        "": None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "p string")
    found = df.select("p", repair_reading(F.col("p"))["temperature"].alias("t")).collect()
    assert {row.p: row.t for row in found} == cases


def test_encode_round_trip(spark, data_dir, brute):
    encoded = batch.encode_readings(spark, data_dir)
    back = decode_messages(encoded.withColumnRenamed("body", "body")).select(
        "partition_id", "sequence_number", "json.*"
    )
    actual = rows_of(back, ["partition_id", "sequence_number", "timestamp", "deviceId", "temperature"])
    expected = [(r["partition_id"], r["sequence_number"], r["ts"], r["dev"], r["temp"]) for r in brute.routed]
    assert_same_rows(actual, expected, rel=0)
    texts = [r.body.decode() for r in encoded.where(F.col("body").isNotNull()).limit(50).collect()]
    assert all(t.startswith("{") and t.endswith("}") for t in texts)


def test_event_time_text(spark, data_dir, brute):
    df = batch.event_time_text(spark, data_dir)
    rows = df.collect()
    assert len(rows) == sum(1 for r in brute.bronze if r["ts"] is not None)
    for r in rows:
        assert len(r.event_time_text) == 26
        assert B.parse_body(('{"timestamp": "%s", "deviceId": 1, "temperature": 1}' % r.event_time_text).encode())[0] == B.micros(r.timestamp)


def test_partition_key_mismatch(spark, data_dir, brute):
    actual = rows_of(batch.partition_key_mismatch(spark, data_dir))
    expected = [
        (r["partition_id"], r["sequence_number"], r["partition_key"], r["dev"])
        for r in brute.routed
        if r["partition_key"] is not None and r["dev"] is not None and r["partition_key"] != str(r["dev"])
    ]
    assert_same_rows(actual, expected)


def test_quarantine_reasons(spark, data_dir, brute):
    groups = defaultdict(list)
    for r in brute.quarantine:
        if r["body"] is None or len(r["body"]) == 0:
            reason = "empty"
        elif r["ts"] is None and r["dev"] is None and r["temp"] is None:
            reason = "malformed"
        else:
            reason = "bad_temperature"
        groups[reason].append(r)
    expected = [(k, len(v), len({r["dev"] for r in v if r["dev"] is not None})) for k, v in groups.items()]
    assert_same_rows(rows_of(batch.quarantine_reasons(spark, data_dir)), expected)


def test_bronze_null_fields(spark, data_dir, brute):
    b = brute.bronze
    expected = [(
        len(b),
        sum(r["ts"] is None for r in b),
        sum(r["dev"] is None for r in b),
        sum(math.isnan(r["temp"]) for r in b),
    )]
    assert_same_rows(rows_of(batch.bronze_null_fields(spark, data_dir)), expected)


def test_duplicate_report(spark, data_dir, brute):
    by_partition = B.group(brute.routed, lambda r: r["partition_id"])
    expected = []
    for p, rows in by_partition.items():
        ids = {}
        for r in rows:
            ids[r["sequence_number"]] = r
        bodies = {bytes(r["body"]) for r in ids.values() if r["body"] is not None and r["ts"] is not None}
        carrying = sum(1 for r in ids.values() if r["body"] is not None and r["ts"] is not None)
        expected.append((p, len(rows), len(ids), len(rows) - len(ids), len(bodies), carrying - len(bodies)))
    assert_same_rows(rows_of(batch.duplicate_report(spark, data_dir)), expected)


def test_sequence_gaps(spark, data_dir, brute):
    expected = []
    for p, rows in B.group(brute.messages, lambda r: r["partition_id"]).items():
        seqs = sorted({r["sequence_number"] for r in rows})
        for a, b in zip(seqs, seqs[1:]):
            if b > a + 1:
                expected.append((p, a, b, b - a - 1))
    assert_same_rows(rows_of(batch.sequence_gaps(spark, data_dir)), expected)


def test_hub_throughput(spark, data_dir, brute):
    groups = defaultdict(lambda: [0, 0])
    for r in brute.routed:
        key = (r["partition_id"], B.floor_to(r["enq"], 60))
        groups[key][0] += 1
        groups[key][1] += len(r["body"]) if r["body"] is not None else 0
    expected = [(p, w, n, b) for (p, w), (n, b) in groups.items()]
    assert_same_rows(rows_of(batch.hub_throughput(spark, data_dir)), expected)


def _lags(brute):
    return [r for r in brute.routed if r["valid"] and r["ts"] is not None]


def test_ingest_lag_stats(spark, data_dir, brute):
    groups = B.group(_lags(brute), lambda r: (r["partition_id"], B.floor_to(r["enq"], 3600)))
    expected = []
    for (p, w), rows in groups.items():
        lags = [(r["enq"] - r["ts"]) / 1e6 for r in rows]
        expected.append((p, w, len(rows), min(lags), max(lags), B.mean(lags)))
    assert_same_rows(rows_of(batch.ingest_lag_stats(spark, data_dir)), expected)


def test_clock_skew_devices(spark, data_dir, brute):
    ahead = [r for r in _lags(brute) if r["dev"] is not None and r["ts"] > r["enq"]]
    expected = [
        (d, len(rows), max((r["ts"] - r["enq"]) / 1e6 for r in rows))
        for d, rows in B.group(ahead, lambda r: r["dev"]).items()
    ]
    assert_same_rows(rows_of(batch.clock_skew_devices(spark, data_dir)), expected)


def _rank_ok(values, reported, p, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(k - target) <= tolerance * n for k in ranks)


def test_approx_lag_percentiles(spark, data_dir, brute):
    groups = B.group(_lags(brute), lambda r: r["partition_id"])
    for row in batch.approx_lag_percentiles(spark, data_dir).collect():
        lags = [(r["enq"] - r["ts"]) / 1e6 for r in groups[row.partition_id]]
        assert row.readings == len(lags)
        assert _rank_ok(lags, row.p50_lag, 0.5) and _rank_ok(lags, row.p99_lag, 0.99)


def test_approx_temperature_percentiles(spark, data_dir, brute):
    rows = [r for r in brute.bronze if r["dev"] is not None and not math.isnan(r["temp"])]
    groups = B.group(rows, lambda r: r["dev"])
    out = batch.approx_temperature_percentiles(spark, data_dir).collect()
    assert len(out) == len(groups)
    for row in out:
        values = [r["temp"] for r in groups[row.deviceId]]
        assert row.readings == len(values)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, p)


def test_approx_distinct_devices_hourly(spark, data_dir, brute):
    rows = [r for r in brute.bronze if r["dev"] is not None and r["ts"] is not None]
    groups = B.group(rows, lambda r: B.floor_to(r["ts"], 3600))
    out = rows_of(batch.approx_distinct_devices_hourly(spark, data_dir))
    assert len(out) == len(groups)
    for w, readings, devices in out:
        exact = len({r["dev"] for r in groups[w]})
        assert readings == len(groups[w])
        assert abs(devices - exact) <= 0.05 * exact


def test_heavy_senders(spark, data_dir, brute):
    n = len(brute.routed)
    counts = Counter(r["dev"] for r in brute.routed if r["dev"] is not None)
    out = dict(rows_of(batch.heavy_senders(spark, data_dir)))
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in out
        if c < 0.009 * n:
            assert d not in out
    for d, c in out.items():
        assert abs(c - counts[d]) <= 0.001 * n
