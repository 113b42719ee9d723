"""Fitted distributions, clipping, baselines, forecasts and profiles."""

import math
from collections import defaultdict

import brute as B
import numpy as np
from compare import assert_same_rows, rows_of

from thermostream.operators import models
from thermostream.plans import batch


def _typed(brute):
    types = {d["deviceId"]: d["s_st_id"] for d in brute.devices}
    out = defaultdict(list)
    for r in brute.bronze:
        if r["dev"] in types and not math.isnan(r["temp"]):
            out[types[r["dev"]]].append(r["temp"])
    return out


def _fit(values):
    n = len(values)
    mu = sum(values) / n
    sigma = math.sqrt(sum((v - mu) ** 2 for v in values) / (n - 1)) if n >= 2 else None
    return n, mu, sigma


def test_fit_type_distributions(spark, data_dir, brute):
    expected = []
    for st, values in _typed(brute).items():
        n, mu, sigma = _fit(values)
        lo = mu - B.Z * sigma if sigma is not None else None
        hi = mu + B.Z * sigma if sigma is not None else None
        expected.append((st, n, mu, sigma, lo, hi))
    assert_same_rows(rows_of(batch.fit_type_distributions(spark, data_dir)), expected, rel=1e-9)


def test_limit_drift_report(spark, data_dir, brute):
    fitted = {r[0]: r for r in rows_of(batch.fit_type_distributions(spark, data_dir))}
    expected = []
    for t in brute.types:
        if t["st_id"] not in fitted:
            continue
        ok = t["mu"] is not None and t["sigma"] is not None
        cmin = t["mu"] - B.Z * t["sigma"] if ok else None
        cmax = t["mu"] + B.Z * t["sigma"] if ok else None
        fmin, fmax = fitted[t["st_id"]][4], fitted[t["st_id"]][5]
        shift = lambda a, b: a - b if a is not None and b is not None else None
        expected.append((t["st_id"], cmin, cmax, fmin, fmax, shift(fmin, cmin), shift(fmax, cmax)))
    assert_same_rows(rows_of(batch.limit_drift_report(spark, data_dir)), expected, rel=1e-9)


def test_robust_type_limits(spark, data_dir, brute):
    expected = []
    for st, values in _typed(brute).items():
        current = list(values)
        rounds = 0
        while True:
            rounds += 1
            m = sum(current) / len(current)
            s = math.sqrt(sum((v - m) ** 2 for v in current) / len(current))
            kept = [v for v in current if abs(v - m) <= 3 * s]
            if len(kept) == len(current) or rounds == 50:
                final = current if len(kept) == len(current) else kept
                break
            current = kept
        n = len(final)
        mu = sum(final) / n
        sigma = math.sqrt(sum((v - mu) ** 2 for v in final) / n)
        expected.append((st, rounds, n, mu, sigma, mu - B.Z * sigma, mu + B.Z * sigma))
    assert_same_rows(rows_of(batch.robust_type_limits(spark, data_dir)), expected, rel=1e-9)


def test_robust_type_limits_of_thousands_of_types(spark):
    """Each type has eleven readings of its own number and an outlier, which only the first round removes."""
    rows = spark.range(2500 * 12).selectExpr(
        "cast(id div 12 as int) AS deviceId", "if(id % 12 = 0, 1e6, id div 12) AS temperature"
    )
    devices = spark.range(2500).selectExpr("cast(id as int) AS deviceId", "nullif(id, 7) AS s_st_id")
    found = {r.st_id: (r.rounds, r.n, r.mu_hat, r.sigma_hat) for r in models.robust_type_limits(rows, devices).collect()}
    assert found == {st: (2, 11, float(st), 0.0) for st in range(2500) if st != 7}


def test_robust_type_limits_when_nothing_is_left(spark):
    rows = spark.createDataFrame([(1, 10.0), (1, 20.0)], "deviceId int, temperature double")
    devices = spark.createDataFrame([(1, 5)], "deviceId int, s_st_id long")
    found = models.robust_type_limits(rows, devices, clip=0.5).first()
    assert tuple(found) == (5, 2, 0, None, None, None, None)


def test_device_baseline_anomalies(spark, data_dir, brute):
    rows = [r for r in brute.bronze if r["dev"] is not None and r["ts"] is not None and not math.isnan(r["temp"])]
    expected = []
    for d, v in B.group(rows, lambda r: r["dev"]).items():
        temps = [r["temp"] for r in v]
        m = sum(temps) / len(temps)
        sd = math.sqrt(sum((t - m) ** 2 for t in temps) / len(temps))
        for r in v:
            if sd > 0 and abs(r["temp"] - m) > 3 * sd:
                expected.append((d, r["ts"], r["temp"], (r["temp"] - m) / sd))
    assert_same_rows(rows_of(batch.device_baseline_anomalies(spark, data_dir)), expected, rel=1e-6)


def test_temperature_forecast(spark, data_dir, brute):
    rows = [r for r in brute.bronze if r["dev"] is not None and r["ts"] is not None and not math.isnan(r["temp"])]
    out = {r.deviceId: r for r in batch.temperature_forecast(spark, data_dir).collect()}
    groups = B.group(rows, lambda r: r["dev"])
    assert set(out) == set(groups)
    for d, v in groups.items():
        hourly = B.group(v, lambda r: r["ts"] // 3_600_000_000)
        hours = sorted(hourly)
        means = [sum(r["temp"] for r in hourly[h]) / len(hourly[h]) for h in hours]
        if len(hours) >= 3:
            slope, intercept = np.polyfit(hours, means, 1)
            want = intercept + slope * (hours[-1] + 1)
        else:
            want = sum(means) / len(means)
        got = out[d]
        assert got.history_hours == len(hours)
        assert B.micros(got.forecast_hour) == (hours[-1] + 1) * 3_600_000_000
        assert math.isclose(got.forecast_mean_temp, want, rel_tol=1e-6, abs_tol=1e-6)


def test_device_profile_clusters(spark, data_dir, brute):
    df = batch.device_profile_clusters(spark, data_dir)
    rows = df.collect()
    senders = {r["dev"] for r in brute.routed if r["dev"] is not None}
    assert {r.deviceId for r in rows} == senders
    assert all(-1 <= r.cluster < 4 for r in rows)
    again = {r.deviceId: r.cluster for r in batch.device_profile_clusters(spark, data_dir).collect()}
    assert again == {r.deviceId: r.cluster for r in rows}


def test_type_limit_backtest(spark, data_dir, brute):
    types = {d["deviceId"]: d["s_st_id"] for d in brute.devices}
    configured = {
        t["st_id"]: (
            t["mu"] - B.Z * t["sigma"] if t["sigma"] is not None else None,
            t["mu"] + B.Z * t["sigma"] if t["sigma"] is not None else None,
        )
        for t in brute.types
    }
    fitted = {r[0]: (r[4], r[5]) for r in rows_of(batch.fit_type_distributions(spark, data_dir))}
    robust = {r[0]: (r[5], r[6]) for r in rows_of(batch.robust_type_limits(spark, data_dir))}

    def outside(t, limits):
        lo, hi = limits if limits else (None, None)
        above = hi is not None and (math.isnan(t) or t > hi)
        below = lo is not None and not math.isnan(t) and t < lo
        return above or below

    rows = defaultdict(list)
    for r in brute.bronze:
        if r["dev"] in types and types[r["dev"]] in configured:
            rows[types[r["dev"]]].append(r["temp"])
    expected = [
        (st, len(v), sum(outside(t, configured[st]) for t in v), sum(outside(t, fitted.get(st)) for t in v),
         sum(outside(t, robust.get(st)) for t in v))
        for st, v in rows.items()
    ]
    assert_same_rows(rows_of(batch.type_limit_backtest(spark, data_dir)), expected)
