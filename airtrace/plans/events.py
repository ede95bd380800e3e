"""Reports that compare the sensors of a site with each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.operators.ingest import timed_readings
from airtrace.operators.series import resolve_points
from airtrace.plans.ingest import KEPT_READINGS_SQL
from airtrace.plans.store import RESOLVED_POINTS_SQL
from airtrace.schemas import POINT_KEY, UNKNOWN_LOCATION
from airtrace.sources import tables

#: What neighbouring sensors should agree on.
COMPARED = ["temperature", "humidity", "co2_ppm", "pm2_5", "pm10"]


def confirmed_anomalies(spark: SparkSession, base: str, within: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Each anomalous point with the number of other sensors on site that agree.

    A sensor agrees if it has an anomalous point at the same location at most
    ``within`` earlier or later. This tells events from the spikes of a single
    sensor. The unknown location is no site, so nothing confirms its points.

    Time is cut into slots as long as ``within``. A sensor's first and last
    anomaly in a slot decide for the slots beside it, so points meet one row
    per sensor and slot and never each other, and a busy site is split by time.
    """
    width = within // dt.timedelta(microseconds=1)
    points = resolve_points(tables.reading_points(spark, base).select(
        *POINT_KEY, "is_anomaly", "batch_id", "write_offset")).filter("is_anomaly = 1")
    timed = points.select(*POINT_KEY, F.unix_micros("event_time").alias("at")).withColumn(
        "slot", F.col("at") - F.pmod("at", F.lit(width)))
    seen = timed.filter(F.col("location") != UNKNOWN_LOCATION).groupBy("location", "slot", "sensor_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    others = seen.select(
        F.col("location").alias("site"), F.col("sensor_id").alias("other"), "first", "last",
        F.explode(F.array(F.col("slot") - width, F.col("slot"), F.col("slot") + width)).alias("near"))
    agrees = ((F.col("location") == F.col("site")) & (F.col("slot") == F.col("near"))
              & (F.col("sensor_id") != F.col("other"))
              & (F.col("last") >= F.col("at") - width) & (F.col("first") <= F.col("at") + width))
    return timed.join(others, agrees, "left").groupBy(*POINT_KEY).agg(F.count_distinct("other").alias("confirmed_by"))


def sensor_against_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's hourly means beside those of the other sensors at its location.

    A lasting gap between ``own_mean`` and ``neighbour_mean`` tells that a
    sensor needs calibration. Only finite values count, only hours in which
    another sensor has a mean are compared, and the unknown location is left out.

    Readings are reduced to one row per sensor and hour before sensors meet;
    the others' mean follows from the total of the site's hour.
    """
    readings = timed_readings(tables.messages(spark, base), keep=["topic_partition", "message_offset"],
                              columns=["sensor_id", "location", "event_time", *COMPARED])
    finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c))
    keys = ["location", "sensor_id", "hour"]
    hourly = readings.filter(F.col("location") != UNKNOWN_LOCATION).withColumn(
        "hour", F.floor(F.unix_seconds("event_time") / 3600)).groupBy(*keys).agg(
        *[F.avg(finite(c)).alias(c) for c in COMPARED])
    site = Window.partitionBy("location", "hour", "metric")
    means = hourly.unpivot(keys, COMPARED, "metric", "own").filter("own IS NOT NULL").withColumn(
        "others", F.count(F.lit(1)).over(site) - 1).withColumn("total", F.sum("own").over(site))
    return means.filter("others > 0").groupBy("location", "sensor_id", "metric").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("own").alias("own_mean"),
        F.avg((F.col("total") - F.col("own")) / F.col("others")).alias("neighbour_mean"))


# --- reference SQL (DuckDB) ---------------------------------------------------

SENSOR_AGAINST_NEIGHBOURS_SQL = f"""
WITH readings AS (
  SELECT DISTINCT topic_partition, message_offset, location, sensor_id, event_time,
         temperature, humidity, co2_ppm, pm2_5, pm10
  FROM ({KEPT_READINGS_SQL}) k WHERE location <> 'unknown'
), hourly AS (
  SELECT location, sensor_id, metric, floor(epoch(event_time) / 3600) AS hour, avg(value) AS own
  FROM (UNPIVOT readings ON temperature, humidity, co2_ppm, pm2_5, pm10 INTO NAME metric VALUE value) u
  WHERE isfinite(value) GROUP BY ALL
), compared AS (
  SELECT a.location, a.sensor_id, a.metric, a.hour, any_value(a.own) AS own, avg(b.own) AS others
  FROM hourly a JOIN hourly b ON a.location = b.location AND a.metric = b.metric AND a.hour = b.hour
    AND a.sensor_id <> b.sensor_id
  GROUP BY ALL
)
SELECT location, sensor_id, metric, count(*)::BIGINT AS hours, avg(own) AS own_mean, avg(others) AS neighbour_mean
FROM compared GROUP BY ALL
"""

CONFIRMED_ANOMALIES_SQL = f"""
WITH a AS (SELECT * FROM ({RESOLVED_POINTS_SQL}) p WHERE is_anomaly = 1)
SELECT a.sensor_id, a.location, a.event_time, count(DISTINCT b.sensor_id)::BIGINT AS confirmed_by
FROM a LEFT JOIN a AS b ON a.location = b.location AND a.location <> 'unknown' AND a.sensor_id <> b.sensor_id
  AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 300000000
GROUP BY ALL
"""
