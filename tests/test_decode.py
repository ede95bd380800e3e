"""Decoding message values and parsing event times, case by case."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airtrace.functions.decode import parse_event_time
from airtrace.operators import ingest
from airtrace.schemas import MESSAGE_SCHEMA

UTC = dt.timezone.utc

# A reading with invented values, changed case by case below.
BASE = {
    "sensor_id": "sensor_1", "location": "site_1", "latitude": 45.0, "longitude": 25.0,
    "timestamp": "2024-01-01T00:00:10.123456+00:00", "temperature": 20.0, "humidity": 50.0,
    "co2_ppm": 420.0, "pm2_5": 11.8, "pm10": 25.0, "aqi": 50.0,
}


def messages(spark, values):
    """A message log with one message per value (str, bytes or None)."""
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((i, 0, b"sensor_1", raw, t0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def with_change(**change) -> str:
    d = dict(BASE)
    for k, v in change.items():
        if v is _DROP:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()


def decoded_rows(spark, values):
    df = ingest.decode_messages(messages(spark, values))
    return {r["message_offset"]: r for r in df.collect()}


def test_base_message_decodes(spark):
    r = decoded_rows(spark, [with_change()])[0]
    assert r["decodable"] is True
    assert r["sensor_id"] == "sensor_1" and r["temperature"] == 20.0
    assert r["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 10, 123456)


def test_undecodable_values_give_all_null_fields(spark):
    # Deliberately corrupted values, made up for the test.
    values = ['{"sensor_id": "a", "temp', "plain text", "[" + with_change() + "]", "", None, "123", '"str"']
    rows = decoded_rows(spark, values)
    for r in rows.values():
        assert r["decodable"] is False
        assert all(r[c] is None for c in ["sensor_id", "location", "temperature", "timestamp", "aqi"])


def test_field_types_are_permissive(spark):
    # Made-up messages with mistyped and special field values.
    values = [
        '{"sensor_id": 7, "temperature": "21.5", "aqi": 3}',
        '{"sensor_id": "a", "temperature": "NaN", "humidity": NaN, "aqi": -Infinity, "pm10": "Infinity"}',
        '{"sensor_id": "a", "temperature": "n/a", "humidity": true, "co2_ppm": {"x": 1}, "aqi": 5}',
        '{"SENSOR_ID": "x", "temperature": 1}',
        '{"sensor_id": "", "location": "", "extra": [1, 2], "battery_v": 3.6}',
        '{"temperature": "n/a"}',
    ]
    rows = decoded_rows(spark, values)
    assert rows[0]["sensor_id"] == "7" and rows[0]["temperature"] is None and rows[0]["aqi"] == 3.0
    r = rows[1]
    assert r["temperature"] != r["temperature"] and r["humidity"] != r["humidity"]
    assert r["aqi"] == float("-inf") and r["pm10"] == float("inf")
    r = rows[2]
    assert r["temperature"] is None and r["humidity"] is None and r["co2_ppm"] is None and r["aqi"] == 5.0
    assert rows[3]["decodable"] is True and rows[3]["sensor_id"] is None
    assert rows[4]["sensor_id"] == "" and rows[4]["location"] == ""
    # A valid object whose only field is mistyped is still an object.
    assert rows[5]["decodable"] is True and rows[5]["temperature"] is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01T02:00:10+02:00", dt.datetime(2024, 1, 1, 0, 0, 10)),
        ("2024-01-01T00:00:10Z", dt.datetime(2024, 1, 1, 0, 0, 10)),
        ("2024-01-01T00:00:10.123Z", dt.datetime(2024, 1, 1, 0, 0, 10, 123000)),
        ("2024-01-01T00:00:10.123456789+00:00", dt.datetime(2024, 1, 1, 0, 0, 10, 123456)),
        ("2024-01-01T00:00:10.999999999+00:00", dt.datetime(2024, 1, 1, 0, 0, 10, 999999)),
        ("2024-01-01T03:00:10+03:00", dt.datetime(2024, 1, 1, 0, 0, 10)),
        ("2024-01-01 00:00:10", dt.datetime(2024, 1, 1, 0, 0, 10)),
        ("2024-01-01T00:10", dt.datetime(2024, 1, 1, 0, 10)),
        ("2024-01-01T00:10Z", dt.datetime(2024, 1, 1, 0, 10)),
        ("2024-01-01", dt.datetime(2024, 1, 1)),
        ("  2024-01-01T00:00:10Z  ", dt.datetime(2024, 1, 1, 0, 0, 10)),
        ("2024-01-01T00:00:00-05:00", dt.datetime(2024, 1, 1, 5, 0, 0)),
        ("junk", None),
        ("1704067210", None),
        ("2024", None),
        ("2024-01", None),
        ("01/01/2024", None),
        ("2024-13-01", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_time(F.col("t")).alias("e")).first()["e"] == expected


def test_time_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-01T00:00:10",)], "t string")
        value = df.select(F.unix_micros(parse_event_time(F.col("t"))).alias("u")).first()["u"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == int(dt.datetime(2024, 1, 1, 0, 0, 10, tzinfo=UTC).timestamp() * 1_000_000)


def test_epoch_number_time_is_rejected(spark):
    rows = decoded_rows(spark, [with_change(timestamp=1704067210), with_change(timestamp=_DROP)])
    assert rows[0]["timestamp"] == "1704067210" and rows[0]["event_time"] is None
    assert rows[1]["timestamp"] is None and rows[1]["event_time"] is None


def test_rejects_carry_the_first_reason(spark):
    # Made-up messages: corrupted text, missing id, bad time, and one valid reading.
    values = ["oops", with_change(sensor_id=None), with_change(sensor_id=_DROP), with_change(timestamp="junk"),
              with_change()]
    df = ingest.rejected_messages(messages(spark, values))
    got = {r["message_offset"]: r["reason"] for r in df.collect()}
    assert got == {0: "undecodable", 1: "no_sensor_id", 2: "no_sensor_id", 3: "no_event_time"}


def test_decode_parses_each_message_once(spark):
    kept = ingest.timed_readings(messages(spark, [with_change()]))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField(value,StructType") == 1


def test_values_that_are_not_one_strict_json_object(spark):
    """Made-up broken values: text after the object, a second object, single quotes, invalid UTF-8."""
    from airtrace.operators.ingest import decode_messages

    values = [b'{"sensor_id":"a"} x', b'{"sensor_id":"a"}{"sensor_id":"b"}', b"{'sensor_id':'a'}", b'{"sensor_id":"\xff"}',
              b'{"sensor_id":1.50,"timestamp":1e3,"aqi":"+INF","co2_ppm":"-Infinity","temperature":"n/a"}']
    rows = [(i, 0, None, v, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "message_offset long, topic_partition int, message_key binary, "
                                     "message_value binary, broker_time timestamp")
    got = {r["message_offset"]: r for r in decode_messages(df).collect()}
    assert [got[i]["decodable"] for i in range(5)] == [False] * 4 + [True]
    assert all(got[i]["sensor_id"] is None for i in range(4))
    last = got[4]
    assert (last["sensor_id"], last["timestamp"], last["aqi"], last["temperature"]) == ("1.50", "1e3", None, None)
    assert last["co2_ppm"] == float("-inf")
