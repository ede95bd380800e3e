"""Forecasts against what was measured later, and the grid at its edges."""

from __future__ import annotations

import datetime as dt
from statistics import median

import pytest
from pyspark.sql import functions as F

from airtrace.operators.ingest import timed_readings
from airtrace.plans import estimates
from airtrace.sources import tables

NOW = dt.datetime(2024, 5, 13, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_is_close_to_the_next_day(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    found = estimates.forecast_temperature(spark, base).collect()
    forecast = {(r["sensor_id"], r["hour"]): r["forecast"] for r in found}
    temperature = F.col("temperature")
    usable = timed_readings(tables.messages(spark, base), columns=["sensor_id", "event_time", "temperature"]).filter(
        temperature.isNotNull() & ~F.isnan(temperature) & (F.abs(temperature) != float("inf")))
    known = {r[0] for r in usable.filter(F.col("broker_time") < F.lit(NOW)).select("sensor_id").distinct().collect()}
    assert {s for s, _ in forecast} == known and len(forecast) == len(found) == 24 * len(known)
    assert all(abs(v) < 1000 for v in forecast.values())
    later = usable.groupBy("sensor_id", F.date_trunc("hour", "event_time").alias("hour")).agg(F.median("temperature").alias("t")).collect()
    errors = [abs(forecast[r["sensor_id"], r["hour"]] - r["t"]) for r in later if (r["sensor_id"], r["hour"]) in forecast]
    assert len(errors) > 100 and median(errors) <= 0.6


def test_grid_points_at_the_poles_and_the_date_line(spark):
    places = [("pole", 89.9, 10.0), ("south", -90.0, 0.0), ("line", 0.1, 179.99), ("west", 0.0, -180.0), ("far north", 89.3, 0.0)]
    got = estimates.grid_points_near(spark.createDataFrame(places, "sensor_id string, latitude double, longitude double")).select(
        "sensor_id", "grid_lat", "grid_lon").collect()
    grid = spark.range(-360, 361).select((F.col("id") * 0.25).alias("la")).crossJoin(spark.range(-720, 720).select((F.col("id") * 0.25).alias("lo")))
    expected = []
    for name, lat, lon in places:
        km = estimates.distance_km(F.lit(lat), F.lit(lon), F.col("la"), F.col("lo"))
        expected += [(name, *r) for r in grid.filter(km <= 50).select("la", "lo").collect()]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert {r[2] for r in got if r[0] == "line"} >= {-180.0, 179.75}
