"""Enrichment and the reports over silver against row-by-row rules."""

import math
from collections import defaultdict

import brute as B
from compare import assert_same_rows, rows_of

from thermostream.plans import batch
from thermostream.sources.tables import Telemetry

DAY = 86_400


def _alarms(brute):
    return [r for r in brute.silver if r["alarm"] and r["ts"] is not None]


def test_sensors(spark, data_dir, brute):
    actual = rows_of(Telemetry(spark, data_dir).sensors)
    expected = [tuple(s.values()) for s in brute.sensors.values()]
    assert_same_rows(actual, expected)


def test_silver(spark, data_dir, brute):
    silver = Telemetry(spark, data_dir).silver
    assert silver.columns == [
        "l_id", "deviceId", "timestamp", "temperature", "Sensor_Type", "Manufacturer",
        "min_accept_temp", "max_accept_temp", "Name", "City", "latitude", "longitude",
        "Temp_high_alert", "Temp_low_alert",
    ]
    expected = [
        (r["l_id"], r["deviceId"], r["ts"], r["temp"], r["Sensor_Type"], r["Manufacturer"],
         r["min_accept_temp"], r["max_accept_temp"], r["Name"], r["City"], r["latitude"],
         r["longitude"], r["high"], r["low"])
        for r in brute.silver
    ]
    assert_same_rows(rows_of(silver), expected, rel=0)


def test_alarm_dashboard(spark, data_dir, brute):
    df = batch.alarm_dashboard(spark, data_dir)
    rows = rows_of(df)
    assert_same_rows(rows, B.alarm_windows(brute.silver, 300))
    starts = [r[1] for r in rows]
    assert starts == sorted(starts)
    assert sum(r[3] for r in rows) == len(_alarms(brute))


def test_alarm_counts_daily(spark, data_dir, brute):
    assert_same_rows(rows_of(batch.alarm_counts_daily(spark, data_dir)), B.alarm_windows(brute.silver, DAY))


def test_sliding_alarm_windows(spark, data_dir, brute):
    counts = defaultdict(int)
    for r in _alarms(brute):
        last = B.floor_to(r["ts"], 300)
        for k in range(3):
            counts[(r["deviceId"], last - k * 300_000_000)] += 1
    expected = [(d, w, w + 900_000_000, n) for (d, w), n in counts.items()]
    assert_same_rows(rows_of(batch.sliding_alarm_windows(spark, data_dir)), expected)


def test_alarms_by_site_window(spark, data_dir, brute):
    groups = B.group(_alarms(brute), lambda r: (r["l_id"], r["Name"], B.floor_to(r["ts"], 3600)))
    expected = [(l, name, w, len(v), len({r["deviceId"] for r in v})) for (l, name, w), v in groups.items()]
    assert_same_rows(rows_of(batch.alarms_by_site_window(spark, data_dir)), expected)


def test_alarms_by_type_manufacturer(spark, data_dir, brute):
    groups = B.group(brute.silver, lambda r: (r["Sensor_Type"], r["Manufacturer"]))
    expected = [
        (t, m, len(v), sum(r["high"] is True for r in v), sum(r["low"] is True for r in v))
        for (t, m), v in groups.items()
    ]
    assert_same_rows(rows_of(batch.alarms_by_type_manufacturer(spark, data_dir)), expected)


def test_device_alert_rates(spark, data_dir, brute):
    groups = B.group(brute.silver, lambda r: r["deviceId"])
    expected = [
        (d, len(v), sum(r["high"] is True for r in v), sum(r["low"] is True for r in v),
         sum(r["alarm"] for r in v) / len(v))
        for d, v in groups.items()
    ]
    assert_same_rows(rows_of(batch.device_alert_rates(spark, data_dir)), expected)


def test_top_alarm_devices(spark, data_dir, brute):
    counts = defaultdict(int)
    for r in brute.silver:
        if r["alarm"]:
            counts[r["deviceId"]] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    expected = [(i + 1, d, n) for i, (d, n) in enumerate(ranked)]
    assert rows_of(batch.top_alarm_devices(spark, data_dir).orderBy("rank")) == expected


def test_rank_devices_per_site(spark, data_dir, brute):
    counts = defaultdict(int)
    for r in brute.silver:
        counts[(r["l_id"], r["deviceId"])] += int(r["alarm"])
    expected = []
    for (l, d), n in counts.items():
        higher = {c for (l2, _), c in counts.items() if l2 == l and c > n}
        expected.append((l, d, n, len(higher) + 1))
    assert_same_rows(rows_of(batch.rank_devices_per_site(spark, data_dir)), expected)


def test_alarm_rollup(spark, data_dir, brute):
    rows = [r for r in brute.silver if r["ts"] is not None]
    expected = []
    for level, key in (
        ("device", lambda r: (r["ts"] // (DAY * 10**6), r["l_id"], r["deviceId"])),
        ("site", lambda r: (r["ts"] // (DAY * 10**6), r["l_id"], None)),
        ("all", lambda r: (r["ts"] // (DAY * 10**6), None, None)),
    ):
        for (day, l, d), v in B.group(rows, key).items():
            expected.append((day + 719163, level, l, d, len(v), sum(r["alarm"] for r in v)))
    assert_same_rows(rows_of(batch.alarm_rollup(spark, data_dir)), expected)


def test_device_daily_summary(spark, data_dir, brute):
    rows = [r for r in brute.silver if r["ts"] is not None]
    expected = []
    for (d, day), v in B.group(rows, lambda r: (r["deviceId"], r["ts"] // (DAY * 10**6))).items():
        temps = [r["temp"] for r in v]
        expected.append((
            d, day + 719163, len(v), B.nan_min(temps), B.nan_max(temps), B.mean(temps),
            sum(r["high"] is True for r in v), sum(r["low"] is True for r in v),
        ))
    assert_same_rows(rows_of(batch.device_daily_summary(spark, data_dir)), expected)


def test_site_summary(spark, data_dir, brute):
    expected = []
    for (l, name, city), v in B.group(brute.silver, lambda r: (r["l_id"], r["Name"], r["City"])).items():
        numbers = [r["temp"] for r in v if not math.isnan(r["temp"])]
        expected.append((
            l, name, city, len({r["deviceId"] for r in v}), len(v), sum(r["alarm"] for r in v),
            B.mean(numbers) if numbers else None,
        ))
    assert_same_rows(rows_of(batch.site_summary(spark, data_dir)), expected)


def test_site_map_markers(spark, data_dir, brute):
    sensors = defaultdict(int)
    for s in brute.sensors.values():
        sensors[s["l_id"]] += 1
    alarms = defaultdict(int)
    for r in brute.silver:
        alarms[r["l_id"]] += int(r["alarm"])
    expected = [
        (loc["l_id"], loc["Name"], loc["latitude"], loc["longitude"], sensors[loc["l_id"]], alarms[loc["l_id"]])
        for loc in brute.locations
    ]
    assert_same_rows(rows_of(batch.site_map_markers(spark, data_dir)), expected)


def test_hourly_site_temperature(spark, data_dir, brute):
    rows = [r for r in brute.silver if r["ts"] is not None and not math.isnan(r["temp"])]
    expected = []
    for (l, w), v in B.group(rows, lambda r: (r["l_id"], B.floor_to(r["ts"], 3600))).items():
        temps = [r["temp"] for r in v]
        expected.append((l, w, len(v), B.mean(temps), min(temps), max(temps)))
    assert_same_rows(rows_of(batch.hourly_site_temperature(spark, data_dir)), expected)


def test_hourly_device_stats(spark, data_dir, brute):
    rows = [r for r in brute.bronze if r["ts"] is not None]
    expected = []
    for (d, w), v in B.group(rows, lambda r: (r["dev"], B.floor_to(r["ts"], 3600))).items():
        temps = [r["temp"] for r in v]
        expected.append((d, w, len(v), B.nan_min(temps), B.nan_max(temps), B.mean(temps)))
    assert_same_rows(rows_of(batch.hourly_device_stats(spark, data_dir)), expected)


def test_latest_reading_per_device(spark, data_dir, brute):
    rows = [r for r in brute.bronze if r["dev"] is not None and r["ts"] is not None]
    expected = []
    for d, v in B.group(rows, lambda r: r["dev"]).items():
        last = max(r["ts"] for r in v)
        at_last = [r["temp"] for r in v if r["ts"] == last]
        expected.append((d, last, B.nan_max(at_last), len(v)))
    assert_same_rows(rows_of(batch.latest_reading_per_device(spark, data_dir)), expected)


def test_unregistered_and_silent_devices(spark, data_dir, brute):
    registered = {d["deviceId"] for d in brute.devices}
    rows = [r for r in brute.bronze if r["dev"] is not None and r["dev"] not in registered]
    expected = []
    for d, v in B.group(rows, lambda r: r["dev"]).items():
        times = [r["ts"] for r in v if r["ts"] is not None]
        expected.append((d, len(v), min(times) if times else None, max(times) if times else None))
    assert_same_rows(rows_of(batch.unregistered_devices(spark, data_dir)), expected)
    senders = {r["dev"] for r in brute.bronze if r["dev"] is not None}
    silent = [(d["deviceId"], d["s_st_id"], d["l_id"]) for d in brute.devices if d["deviceId"] not in senders]
    assert_same_rows(rows_of(batch.silent_devices(spark, data_dir)), silent)


def test_orphan_registry_rows(spark, data_dir, brute):
    types = {t["st_id"] for t in brute.types}
    sites = {loc["l_id"] for loc in brute.locations}
    expected = [
        (d["deviceId"], d["s_st_id"] not in types, d["l_id"] not in sites)
        for d in brute.devices
        if d["s_st_id"] not in types or d["l_id"] not in sites
    ]
    assert_same_rows(rows_of(batch.orphan_registry_rows(spark, data_dir)), expected)


def test_acceptance_limits(spark, data_dir, brute):
    expected = []
    for t in brute.types:
        ok = t["mu"] is not None and t["sigma"] is not None
        expected.append((t["st_id"], t["mu"] - B.Z * t["sigma"] if ok else None, t["mu"] + B.Z * t["sigma"] if ok else None))
    assert_same_rows(rows_of(batch.acceptance_limits(spark, data_dir)), expected, rel=0)
    assert repr(15 - B.Z * 5) == "3.3682606297957953"


def test_device_health_scorecard(spark, data_dir, brute):
    sent = B.group([r for r in brute.routed if r["dev"] is not None], lambda r: r["dev"])
    silver = B.group(brute.silver, lambda r: r["deviceId"])
    expected = []
    for d in brute.devices:
        msgs = sent.get(d["deviceId"], [])
        valid = [r for r in msgs if r["valid"]]
        times = sorted({r["ts"] for r in valid if r["ts"] is not None})
        gaps = [b - a for a, b in zip(times, times[1:]) if b - a > 1_800_000_000]
        s = silver.get(d["deviceId"], [])
        last = max((r["ts"] for r in valid if r["ts"] is not None), default=None)
        expected.append((
            d["deviceId"], d["s_st_id"], d["l_id"], len(msgs), len(valid), last,
            (len(msgs) - len(valid)) / len(msgs) if msgs else None,
            sum(r["alarm"] for r in s), sum(r["alarm"] for r in s) / len(s) if s else None,
            len(gaps), sum(gaps) / 1e6,
        ))
    assert_same_rows(rows_of(batch.device_health_scorecard(spark, data_dir)), expected)
