"""Row-by-row Python versions of the pipeline rules, used to check the Spark jobs.

Everything here loops over plain rows read with PyArrow; nothing is shared
with the engine's code.  Times are integers of microseconds since the epoch.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from statistics import NormalDist

import pyarrow.parquet as pq

Z = NormalDist().inv_cdf(0.99)
TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros(value) -> int | None:
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_body(body: bytes | None):
    """(timestamp micros, deviceId, temperature) following the wire rules."""
    if body is None or len(body) == 0:
        return None
    text = bytes(body).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_constant=float)
    except ValueError:
        return (None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None)
    ts, dev, temp = obj.get("timestamp"), obj.get("deviceId"), obj.get("temperature")
    ts_value = None
    if isinstance(ts, str) and TS_RE.match(ts):
        try:
            ts_value = micros(datetime.fromisoformat(ts))
        except ValueError:
            ts_value = None
    dev_value = dev if isinstance(dev, int) and not isinstance(dev, bool) and -(2**31) <= dev < 2**31 else None
    if isinstance(temp, bool):
        temp_value = None
    elif isinstance(temp, (int, float)):
        temp_value = float(temp)
    elif temp in ("NaN", "Infinity", "-Infinity"):
        temp_value = float(temp.replace("Infinity", "inf"))
    else:
        temp_value = None
    return (ts_value, dev_value, temp_value)


class Tables:
    """Parsed messages and the derived rows of one data folder."""

    def __init__(self, data_dir: str):
        self.messages = read(data_dir, "messages")
        self.devices = read(data_dir, "devices")
        self.types = read(data_dir, "sensor_types")
        self.locations = read(data_dir, "locations")
        self.routed = []
        for m in self.messages:
            parsed = parse_body(m["body"])
            ts, dev, temp = parsed if parsed is not None else (None, None, None)
            self.routed.append(
                dict(
                    m,
                    enq=micros(m["enqueued_time"]),
                    json=parsed,
                    ts=ts,
                    dev=dev,
                    temp=temp,
                    valid=temp is not None,
                )
            )
        self.bronze = [r for r in self.routed if r["valid"]]
        self.quarantine = [r for r in self.routed if not r["valid"]]
        types = {t["st_id"]: t for t in self.types}
        self.sensors = {}
        for d in self.devices:
            t = types.get(d["s_st_id"])
            if t is None:
                continue
            mu, sigma = t["mu"], t["sigma"]
            lo = None if mu is None or sigma is None else mu - Z * sigma
            hi = None if mu is None or sigma is None else mu + Z * sigma
            self.sensors[d["deviceId"]] = dict(
                deviceId=d["deviceId"], l_id=d["l_id"], Sensor_Type=t["Sensor_Type"],
                Manufacturer=t["Manufacturer"], min_accept_temp=lo, max_accept_temp=hi,
            )
        sites = {loc["l_id"]: loc for loc in self.locations}
        self.silver = []
        for b in self.bronze:
            s = self.sensors.get(b["dev"])
            if s is None or s["l_id"] not in sites:
                continue
            site = sites[s["l_id"]]
            t = b["temp"]
            hi, lo = s["max_accept_temp"], s["min_accept_temp"]
            high = None if hi is None else (True if math.isnan(t) else t > hi)
            low = None if lo is None else (False if math.isnan(t) else t < lo)
            self.silver.append(
                dict(
                    l_id=s["l_id"], deviceId=b["dev"], ts=b["ts"], temp=t,
                    Sensor_Type=s["Sensor_Type"], Manufacturer=s["Manufacturer"],
                    min_accept_temp=lo, max_accept_temp=hi, Name=site["Name"], City=site["City"],
                    latitude=site["latitude"], longitude=site["longitude"],
                    high=high, low=low, alarm=high is True or low is True,
                )
            )


def floor_to(us: int, width_s: int) -> int:
    return us - us % (width_s * 1_000_000)


def nan_max(values):
    return float("nan") if any(math.isnan(v) for v in values) else max(values)


def nan_min(values):
    numbers = [v for v in values if not math.isnan(v)]
    return min(numbers) if numbers else float("nan")


def mean(values):
    return sum(values) / len(values)


def alarm_windows(silver, width_s: int):
    counts = Counter(
        (r["deviceId"], floor_to(r["ts"], width_s)) for r in silver if r["alarm"] and r["ts"] is not None
    )
    return [(d, w, w + width_s * 1_000_000, n) for (d, w), n in counts.items()]


def previous_pairs(rows_by_key):
    """For each key, rows sorted, paired with the previous row."""
    out = []
    for key, rows in rows_by_key.items():
        rows = sorted(rows)
        for i, r in enumerate(rows):
            out.append((key, r, rows[i - 1] if i else None, i, rows))
    return out


def group(rows, key):
    grouped = defaultdict(list)
    for r in rows:
        grouped[key(r)].append(r)
    return grouped
