"""Peer medians, regular grids and field profiles on small made-up inputs."""

import random
import statistics
from datetime import datetime, timedelta

from thermostream.operators.fields import field_profile
from thermostream.operators.grids import regular_readings
from thermostream.operators.peers import device_peer_comparison

DAY = datetime(2024, 1, 1)


def test_peer_medians_of_odd_even_and_tied_groups(spark):
    chance = random.Random(3)
    types = {device: 1 if device < 41 else 2 if device < 61 else 3 if device < 63 else 4 for device in range(64)}
    temperature = {device: float(chance.randrange(6)) for device in types}
    silver = [(device, DAY, value) for device, value in temperature.items()]
    silver += [(0, None, 99.0), (1, DAY, float("nan")), (2, DAY, float("inf"))]
    out = device_peer_comparison(
        spark.createDataFrame(silver, "deviceId int, timestamp timestamp, temperature double"),
        spark.createDataFrame(list(types.items()), "deviceId long, s_st_id long"),
        ranges=9,
    )
    rows = out.collect()
    assert len(rows) == len(types)
    for row in rows:
        peers = [temperature[d] for d in types if types[d] == types[row.deviceId] and d != row.deviceId]
        median = statistics.median(peers) if peers else None
        assert (row.st_id, row.peers, row.peer_median) == (types[row.deviceId], len(peers), median)
        assert row.deviation == (None if median is None else row.mean_temp - median)


def test_grid_serves_the_latest_reading_and_leaves_gaps(spark):
    def at(minutes, seconds=0):
        return DAY + timedelta(minutes=minutes, seconds=seconds)

    rows = [(1, at(0), 5.0), (1, at(0), 7.0), (1, at(4, 59), 6.0), (1, at(100), 1.0), (1, at(101), float("nan")), (None, at(1), 2.0)]
    out = regular_readings(spark.createDataFrame(rows, "deviceId int, timestamp timestamp, temperature double"))
    found = {row.grid_time: (row.temperature, row.reading_time) for row in out.collect()}
    expected = {at(0): (7.0, at(0))}
    expected |= {at(minute): (6.0, at(4, 59)) for minute in range(5, 35, 5)}
    expected |= {at(minute): (1.0, at(100)) for minute in range(100, 130, 5)}
    assert found == expected


def test_every_field_and_type_is_listed(spark):
    # Made-up message bodies, some deliberately broken.
    bodies = [
        b'{"a": 1, "b": NaN, "A": "1", " a": null, "c": {"d": 1}, "e": [1], "f": true}',
        b'{"a": "1", "b": 1.5e300, "a": "2"}',
        b'{"a": 1}],[{"lost": 1}',
        b'{"lost": 1',
        b"\xef\xbb\xbf{\"lost\": 1}",
        b'{"lost\xff": 1}',
        b"[1]",
        b"",
        None,
        b"{}",
    ]
    rows = [(DAY + timedelta(hours=n), body) for n, body in enumerate(bodies)]
    out = field_profile(spark.createDataFrame(rows, "enqueued_time timestamp, body binary")).collect()
    found = {(row.field, row.json_type): (row.messages, row.first_seen, row.last_seen) for row in out}
    first, second = (1, DAY, DAY), (1, rows[1][0], rows[1][0])
    assert found == {
        ("a", "number"): first,
        ("a", "string"): second,
        ("b", "number"): (2, DAY, rows[1][0]),
        ("A", "string"): first,
        (" a", "null"): first,
        ("c", "object"): first,
        ("e", "array"): first,
        ("f", "boolean"): first,
    }
