"""Summaries of minutes: long panels, expired points and repeated messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airtrace.operators import series
from airtrace.plans import history, store
from comparing import rows_match

NOW = dt.datetime(2024, 5, 14, tzinfo=dt.timezone.utc)


def test_history_of_a_week_outlives_its_points(spark, data_root, tmp_path):
    base, points, summaries = f"{data_root}/odd", str(tmp_path / "points"), str(tmp_path / "history")
    messages = spark.read.parquet(f"{base}/sensor_messages.parquet")
    store.compact_store(spark.read.parquet(f"{base}/reading_points.parquet"), points, keep=history.EVER)
    history.refresh_history(spark, points, summaries)
    history.merge_with_history(spark, messages, points, summaries)

    start, every = NOW - dt.timedelta(days=7), dt.timedelta(minutes=30)
    panel = history.downsampled_history(history.read_history(spark, summaries), "humidity", every, start, NOW)
    raw = series.downsample(series.time_range(store.read_store(spark, points), start, NOW), "humidity", every, NOW)
    assert panel.columns == raw.columns
    expected = [tuple(r) for r in raw.collect()]
    ok, why = rows_match([tuple(r) for r in panel.collect()], expected)
    assert ok and expected, why

    hourly = lambda: [tuple(r) for r in history.hourly_history(history.read_history(spark, summaries)).collect()]
    before = hourly()
    store.expire_store(spark, points, NOW + dt.timedelta(days=3))
    # Messages of expired dates come again, with those of dates that are still stored.
    history.merge_with_history(spark, messages, points, summaries)
    ok, why = rows_match(hourly(), before)
    assert ok, why


def test_a_panel_reads_only_the_dates_of_its_range(spark, tmp_path):
    rows = [("s", "x", dt.datetime(2024, 5, day, 12), *[float(day)] * 6, 0) for day in range(1, 10)]
    stored = spark.createDataFrame(rows, "sensor_id string, location string, event_time timestamp, temperature double, "
                                   "humidity double, co2_ppm double, pm2_5 double, pm10 double, aqi double, is_anomaly long")
    store.compact_store(stored, str(tmp_path / "points"), keep=history.EVER)
    history.refresh_history(spark, str(tmp_path / "points"), str(tmp_path / "history"))
    panel = history.downsampled_history(history.read_history(spark, str(tmp_path / "history")), "aqi", dt.timedelta(days=1),
                                        dt.datetime(2024, 5, 3), dt.datetime(2024, 5, 5))
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r["value"] for r in panel.orderBy(F.col("time")).collect()] == [3.0, 4.0]
