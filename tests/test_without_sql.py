"""Queries without reference SQL, checked by round trips and brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from airtrace.plans import dashboard, store
from airtrace.schemas import METRICS
from comparing import rows_match
from test_store_and_series import parse_line


def _finite(v) -> bool:
    return v is not None and not math.isnan(v) and not math.isinf(v)


def test_every_exported_line_parses_back(spark, data_root):
    base = f"{data_root}/odd"
    points = {(r["sensor_id"], r["location"], r["event_time"]): r
              for r in store.compact_reading_points(spark, base).collect()}
    for row in store.export_line_protocol(spark, base).collect():
        measurement, tags, fields, ts = parse_line(row["line"])
        point = points[(row["sensor_id"], row["location"], row["event_time"])]
        assert measurement == "sensor_reading"
        assert tags.get("sensor_id", "") == point["sensor_id"] and tags.get("location", "") == point["location"]
        assert fields == {**{m: point[m] for m in METRICS if _finite(point[m])}, "is_anomaly": point["is_anomaly"]}
        assert ts % 1000 == 0


def test_every_rollup_line_parses_back(spark, data_root):
    base = f"{data_root}/odd"
    rollups = {(r["location"], r["window_end"]): r for r in store.compact_window_rollups(spark, base).collect()}
    for row in store.export_rollup_lines(spark, base).collect():
        measurement, tags, fields, _ = parse_line(row["line"])
        r = rollups[(row["location"], row["window_end"])]
        assert measurement == "sensor_aggregation" and tags.get("location", "") == r["location"]
        assert fields["reading_count"] == r["reading_count"] and fields["anomaly_count"] == r["anomaly_count"]
        assert fields["avg_temperature"] == r["avg_temperature"]


def test_dashboard_refresh_holds_every_panel(spark, data_root):
    base = f"{data_root}/odd"
    whole = dashboard.dashboard_refresh(spark, base)
    legends = {(r["panel"], r["result"], r["sensor_id"], r["location"], r["legend"]): r["value"] for r in whole.filter("legend IS NOT NULL").collect()}
    expected = {(r["panel"], r["result"], r["sensor_id"], r["location"], k): r[f"{k}_value"]
                for r in dashboard.series_legends(spark, base).collect() for k in ("mean", "max", "min", "last") if r[f"{k}_value"] is not None}
    expected |= {("anomalies_by_location", None, None, r["location"], k): r[f"{k}_count"]
                 for r in dashboard.anomaly_legend(spark, base).collect() for k in ("sum", "max", "last")}
    assert legends.keys() == expected.keys() and all(legends[k] == pytest.approx(v, nan_ok=True) for k, v in expected.items())
    refresh = whole.filter("legend IS NULL").drop("legend")
    stats = refresh.filter(F.col("sensor_id").isNull() & F.col("location").isNull()).select(
        "panel", "value", "band", "label")
    ok, why = rows_match([tuple(r) for r in stats.collect()],
                         [tuple(r) for r in dashboard.stat_panels(spark, base).collect()])
    assert ok, why
    temps = refresh.filter(F.col("panel") == "temperature_series").select("sensor_id", "location", "time", "value")
    ok, why = rows_match([tuple(r) for r in temps.collect()],
                         [tuple(r) for r in dashboard.temperature_series(spark, base).collect()])
    assert ok, why
    pm = refresh.filter(F.col("panel") == "particulate_series").select("result", "sensor_id", "location", "time",
                                                                        "value")
    ok, why = rows_match([tuple(r) for r in pm.collect()],
                         [tuple(r) for r in dashboard.particulate_series(spark, base).collect()])
    assert ok, why
    anomalies = refresh.filter(F.col("panel") == "anomalies_by_location").select(
        "location", "time", F.col("value").cast("bigint"))
    ok, why = rows_match([tuple(r) for r in anomalies.collect()],
                         [tuple(r) for r in dashboard.anomalies_by_location(spark, base).collect()])
    assert ok, why


def test_late_readings_with_a_hot_broker_second(spark, tmp_path):
    """Most messages share one broker time; the result still matches brute force.

    The messages are made up for the test.
    """
    import datetime as dt
    import json
    import random

    from airtrace.plans import quality
    from airtrace.schemas import MESSAGE_SCHEMA

    rng = random.Random(7)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        hot = i < 400
        broker = t0 + dt.timedelta(seconds=600 if hot else rng.randint(0, 1200))
        event = broker - dt.timedelta(seconds=rng.randint(-60, 600))
        value = {"sensor_id": f"s{i % 5}", "location": "x", "timestamp": event.isoformat(), "temperature": 1.0}
        rows.append((i, rng.randint(0, 3), b"k", json.dumps(value).encode(), broker))
    folder = str(tmp_path)
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/sensor_messages.parquet")
    got = {(r["topic_partition"], r["message_offset"]): r["lag_seconds"]
           for r in quality.late_readings(spark, folder).collect()}

    ordered = sorted(rows, key=lambda r: (r[4], r[1], r[0]))
    expected, high = {}, None
    for offset, partition, _, value, _ in ordered:
        event = dt.datetime.fromisoformat(json.loads(value)["timestamp"])
        if high is not None and event < high - dt.timedelta(minutes=2):
            expected[(partition, offset)] = (high - event).total_seconds()
        high = event if high is None else max(high, event)
    assert got == expected
