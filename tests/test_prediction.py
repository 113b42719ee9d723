"""Alarm predictions: how good they are, and that they never look ahead."""

import random
from datetime import datetime, timedelta

import pytest

from thermostream.operators.prediction import predict_alarms
from thermostream.sources.tables import Telemetry

SCHEMA = "deviceId int, timestamp timestamp, Temp_high_alert boolean, Temp_low_alert boolean"
START = datetime(2024, 1, 1)


def _rows(hours, chance_of_alarm):
    chance = random.Random(1)
    return [
        (device, START + timedelta(hours=hour, minutes=chance.randrange(60)), chance.random() < chance_of_alarm[device], None)
        for device in range(len(chance_of_alarm))
        for hour in range(hours)
    ]


def _by_hour(df):
    return {(row.deviceId, row.hour_start): (row.raised_alarm, row.probability) for row in df.collect()}


def test_error_is_close_to_predicting_the_past_share(spark, data_root):
    silver = Telemetry(spark, f"{data_root}/sf0.01").silver.where("timestamp is not null").cache()
    out = _by_hour(predict_alarms(silver))
    scored = {key: value for key, value in out.items() if value[0] is not None}
    begin, first = min(hour for _, hour in scored), silver.selectExpr("min(date_trunc('hour', timestamp))").first()[0]
    alarms = silver.where("timestamp < '%s' and (Temp_high_alert or Temp_low_alert)" % begin)
    past = {(row[0], row[1]) for row in alarms.selectExpr("deviceId", "date_trunc('hour', timestamp)").collect()}
    hours = (begin - first) / timedelta(hours=1)
    share = {device: sum(other == device for other, _ in past) / hours for device, _ in scored}
    error = sum((probability - raised) ** 2 for raised, probability in scored.values()) / len(scored)
    plain = sum((share[device] - raised) ** 2 for (device, _), (raised, _) in scored.items()) / len(scored)
    assert error <= plain + 0.01
    assert len(out) == len(scored) * 25 / 24


def test_later_rows_change_no_earlier_prediction(spark):
    rows = _rows(72, [0.05, 0.4, 0.9])
    change = START + timedelta(hours=60)
    later = [row if row[1] < change else (*row[:2], not row[2], None) for row in rows]
    before, after = (_by_hour(predict_alarms(spark.createDataFrame(each, SCHEMA))) for each in (rows, later))
    assert before.keys() == after.keys()
    same = [before[key][1] == after[key][1] for key in before if key[1] <= change]
    assert all(same) and len(same) == 3 * 13
    assert any(before[key][1] != after[key][1] for key in before if key[1] > change)


def test_rows_and_short_histories(spark):
    rows = _rows(40, [0.5, 0.5]) + [(7, START + timedelta(hours=39), True, None), (8, None, True, None)]
    out = _by_hour(predict_alarms(spark.createDataFrame(rows, SCHEMA)))
    assert {device for device, _ in out} == {0, 1} and len(out) == 50
    assert [value[0] for (_, hour), value in out.items() if hour == START + timedelta(hours=40)] == [None, None]
    assert predict_alarms(spark.createDataFrame(_rows(20, [0.5]), SCHEMA)).count() == 0
    assert predict_alarms(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {value[1] for value in _by_hour(predict_alarms(spark.createDataFrame(_rows(50, [0.0]), SCHEMA))).values()} == {0.0}


def test_no_table_of_devices_and_hours_goes_to_every_task(spark):
    rows = _rows(72, [0.05, 0.4, 0.9])
    seen = []
    table = type(spark.range(0))
    write = table.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "write", property(lambda df: seen.append(df) or write(df)))
        seen.append(predict_alarms(spark.createDataFrame(rows, SCHEMA)))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in seen]
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
