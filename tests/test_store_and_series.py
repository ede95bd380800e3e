"""Store resolution, retention, merge, exports and series operators."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from airtrace.operators import ingest
from airtrace.operators import series as ops
from airtrace.plans import dashboard, store
from airtrace.schemas import MESSAGE_SCHEMA, POINT_SCHEMA
from comparing import rows_match

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def points(spark, rows):
    """Stored points: (sensor_id, location, seconds, temperature, batch_id, write_offset)."""
    full = [(s, loc, at(t), temp, 50.0, 420.0, 10.0, 20.0, 40.0, 0, b, w) for s, loc, t, temp, b, w in rows]
    return spark.createDataFrame(full, POINT_SCHEMA)


def test_newest_write_wins_and_repeats_collapse(spark):
    df = points(spark, [("s", "a", 0, 2.0, 1, 5), ("s", "a", 0, 3.0, 2, 1), ("s", "a", 0, 3.0, 2, 1),
                        ("s", "a", 0, 9.0, 2, 0), ("s", "A", 0, 1.0, 1, 1), ("", "a", 0, 4.0, 1, 1)])
    got = {(r["sensor_id"], r["location"]): r["temperature"] for r in ops.resolve_points(df).collect()}
    assert got == {("s", "a"): 3.0, ("s", "A"): 1.0, ("", "a"): 4.0}


def test_resolution_is_idempotent(spark, data_root):
    once = store.compact_reading_points(spark, f"{data_root}/odd")
    twice = ops.resolve_points(once)
    ok, why = rows_match([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])
    assert ok, why


def test_retention_boundary(spark):
    now = at(8 * 86400)
    df = points(spark, [("s", "a", 86400, 1.0, 1, 1), ("s", "a", 86400 - 1e-6, 2.0, 1, 2),
                        ("s", "a", 9 * 86400, 3.0, 1, 3)])
    kept = sorted(r["temperature"] for r in store.expire(df, now).collect())
    assert kept == [1.0, 3.0]


def test_range_is_half_open(spark):
    df = points(spark, [("s", "a", 0, 1.0, 1, 1), ("s", "a", 60, 2.0, 1, 2), ("s", "a", 30, 3.0, 1, 3)])
    kept = sorted(r["temperature"] for r in ops.time_range(df, at(0), at(60)).collect())
    assert kept == [1.0, 3.0]


def test_downsample_stamps_bucket_end_capped_at_stop(spark):
    df = points(spark, [("s", "a", 5, 10.0, 1, 1), ("s", "a", 25, 20.0, 1, 2), ("s", "a", 65, 40.0, 1, 3)])
    got = sorted((r["time"], r["value"]) for r in
                 ops.downsample(df, "temperature", dt.timedelta(seconds=30), at(75)).collect())
    assert got == [(at(30).replace(tzinfo=None), 15.0), (at(75).replace(tzinfo=None), 40.0)]


def test_last_value_skips_later_nulls(spark):
    df = spark.createDataFrame([("a", at(1), 1.0), ("a", at(2), None)], "location string, t timestamp, v double")
    row = ops.last_not_null(df, "v", ["location"], "t").first()
    assert row["value"] == 1.0 and row["time"] == at(1).replace(tzinfo=None)


def test_series_summary_reduces_bucket_values(spark):
    df = spark.createDataFrame([("s", "a", at(30), 1.0), ("s", "a", at(60), float("nan")), ("s", "a", at(90), 3.0)],
                               "sensor_id string, location string, time timestamp, value double")
    r = ops.series_summary(df).first()
    assert math.isnan(r["mean_value"]) and math.isnan(r["max_value"]) and r["min_value"] == 1.0
    assert r["last_value"] == 3.0


def test_to_series_has_one_row_per_point_and_field(spark, data_root):
    base = f"{data_root}/sf0.001"
    long = ops.to_series(store.compact_reading_points(spark, base), store.compact_window_rollups(spark, base))
    n_points = store.compact_reading_points(spark, base).count()
    n_rollups = store.compact_window_rollups(spark, base).count()
    assert long.count() == 7 * n_points + 8 * n_rollups


def test_merge_is_idempotent_and_keeps_every_point(spark, data_root):
    base = f"{data_root}/odd"
    once = store.merge_readings_into_store(spark, base)
    batch = ingest.store_defaults(ingest.timed_readings(
        spark.read.parquet(f"{base}/sensor_messages.parquet"), dedupe=False))
    again = store.merge_points(once.withColumn("batch_id", F.lit(0).cast("bigint"))
                               .withColumn("write_offset", F.lit(0).cast("bigint")), batch)
    ok, why = rows_match([tuple(r) for r in once.collect()], [tuple(r) for r in again.collect()])
    assert ok, why
    stored = {tuple(r) for r in store.compact_reading_points(spark, base).select(
        "sensor_id", "location", "event_time").collect()}
    merged = [tuple(r) for r in once.select("sensor_id", "location", "event_time").collect()]
    assert stored <= set(merged) and len(merged) == len(set(merged))


def parse_line(line: str) -> tuple[str, dict, dict, int]:
    """Split one line-protocol record (escaped tag values allowed)."""
    parts, cur, esc = [], "", False
    for ch in line:
        if esc:
            cur += ch
            esc = False
        elif ch == "\\":
            cur += ch
            esc = True
        elif ch == " ":
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    head, fields, ts = parts
    tags = {}
    pieces = []
    cur, esc = "", False
    for ch in head:
        if esc:
            cur += ch
            esc = False
        elif ch == "\\":
            esc = True
        elif ch == ",":
            pieces.append(cur)
            cur = ""
        else:
            cur += ch
    pieces.append(cur)
    for p in pieces[1:]:
        k, v = p.split("=", 1)
        tags[k] = v
    values = {}
    for f in fields.split(","):
        k, v = f.split("=", 1)
        values[k] = int(v[:-1]) if v.endswith("i") else float(v)
    return pieces[0], tags, values, int(ts)


def test_line_protocol_fields(spark):
    df = spark.createDataFrame(
        [("aq-1", "Brook Lane, 5=x", at(0.5), 14.28, 50.0, float("nan"), 1.0, 2.0, 3.0, 1),
         ("", "site", at(1), 1.0, float("inf"), 3.0, 4.0, 5.0, 6.0, 0)],
        "sensor_id string, location string, event_time timestamp, temperature double, humidity double, "
        "co2_ppm double, pm2_5 double, pm10 double, aqi double, is_anomaly bigint")
    lines = {r["sensor_id"]: r["line"] for r in store.reading_lines(df).collect()}
    assert lines["aq-1"].startswith("sensor_reading,location=Brook\\ Lane\\,\\ 5\\=x,sensor_id=aq-1 ")
    m, tags, fields, ts = parse_line(lines["aq-1"])
    assert m == "sensor_reading" and tags == {"location": "Brook Lane, 5=x", "sensor_id": "aq-1"}
    assert fields == {"temperature": 14.28, "humidity": 50.0, "pm2_5": 1.0, "pm10": 2.0, "aqi": 3.0,
                      "is_anomaly": 1}
    assert ts == int(at(0.5).timestamp() * 1e6) * 1000
    m, tags, fields, _ = parse_line(lines[""])
    assert tags == {"location": "site"} and "humidity" not in fields


def test_encoded_messages_decode_back(spark, data_root):
    base = f"{data_root}/odd"
    current = store.compact_reading_points(spark, base)
    encoded = store.encode_points(current)
    log = encoded.select(F.monotonically_increasing_id().alias("message_offset"),
                         F.lit(0).alias("topic_partition"), "message_key", "message_value",
                         F.col("event_time").alias("broker_time"))
    log = spark.createDataFrame(log.rdd, MESSAGE_SCHEMA)
    decoded = ingest.decode_messages(log).select("sensor_id", "location", "event_time", "temperature",
                                                 "humidity", "co2_ppm", "pm2_5", "pm10", "aqi")

    def finite(c):
        return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)

    expected = current.select("sensor_id", "location", "event_time",
                              *[finite(F.col(m)).alias(m) for m in
                                ["temperature", "humidity", "co2_ppm", "pm2_5", "pm10", "aqi"]])
    ok, why = rows_match([tuple(r) for r in decoded.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_panels_push_the_time_range_into_the_scan(spark, data_root):
    df = dashboard.temperature_series(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "humidity" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_regroup_merges_all_series(spark, data_root):
    base = f"{data_root}/sf0.01"
    current = store.compact_reading_points(spark, base)
    total = ops.series_count(current, "temperature", keys=[]).first()["point_count"]
    assert total == current.count()
    per_series = ops.series_count(current, "temperature").agg(F.sum("point_count")).first()[0]
    assert per_series == total


def test_named_results_equal_the_single_scan_panel(spark, data_root):
    base = f"{data_root}/odd"
    start, stop = ops.resolve_range(None, None, None)
    every = dt.timedelta(seconds=30)
    pts = ops.points_in_range(spark.read.parquet(f"{base}/reading_points.parquet"), start, stop)
    separate = ops.named_results({"PM2.5": ops.downsample(pts, "pm2_5", every, stop),
                                  "PM10": ops.downsample(pts, "pm10", every, stop)})
    ok, why = rows_match([tuple(r) for r in separate.collect()],
                         [tuple(r) for r in dashboard.particulate_series(spark, base).collect()])
    assert ok, why
