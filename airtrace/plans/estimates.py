"""Estimates from readings: unusual values, forecasts and a map of air quality.

Quartiles and medians are exact. Spark counts the distinct values of a group for
them, in each task first; sensors report with few decimals, so these stay few
however many readings there are.
"""

from __future__ import annotations

import datetime as dt
import math
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.functions.decode import utc_floor
from airtrace.operators.ingest import timed_readings
from airtrace.operators.series import as_utc, resolve_points
from airtrace.plans.ingest import KEPT_READINGS_SQL
from airtrace.plans.store import RESOLVED_POINTS_SQL
from airtrace.schemas import DEFAULT_NOW, MESSAGE_ID, POINT_KEY, POINT_VERSION
from airtrace.sources import tables

#: Metrics that are watched for unusual values.
WATCHED = ["temperature", "humidity", "co2_ppm", "pm2_5", "pm10"]
DAY = dt.timedelta(days=1)
EARTH_KM, REACH_KM, GRID = 6371.0, 50.0, 0.25


def _finite(value: Column) -> Column:
    """The value, or null if it is null, NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def _utc_hour(time: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(time) / 3_600_000_000), F.lit(24)).cast("int")


# --- unusual readings ---------------------------------------------------------

def unusual_readings(spark: SparkSession, base: str, fences: float = 3.0) -> DataFrame:
    """Readings far outside what the same sensor usually reports at that hour of the day.

    Usual is what lies within ``fences`` times the distance between the quartiles
    below the first or above the third one. Finds spikes that the fixed limits miss:
    they have ``is_anomaly`` 0.
    """
    # Checkpointed, as the decoded readings are needed for the quartiles and again to be judged.
    readings = timed_readings(tables.messages(spark, base), keep=MESSAGE_ID, columns=[
        "sensor_id", "location", "event_time", *WATCHED, "is_anomaly"]).withColumn("hour", _utc_hour(F.col("event_time"))).checkpoint()
    quartiles = readings.groupBy("sensor_id", "hour").agg(*[
        F.percentile(_finite(F.col(m)), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q_{m}") for m in WATCHED])

    def judged(metric: str) -> Column:
        low, high = F.get(f"q_{metric}", F.lit(0)), F.get(f"q_{metric}", F.lit(1))
        return F.struct(F.lit(metric).alias("metric"), _finite(F.col(metric)).alias("value"),
                        (low - fences * (high - low)).alias("usual_low"), (high + fences * (high - low)).alias("usual_high"))

    unusual = lambda x: (x.value < x.usual_low - 1e-6) | (x.value > x.usual_high + 1e-6)
    return readings.join(quartiles, ["sensor_id", "hour"]).select(
        *MESSAGE_ID, "sensor_id", "location", "event_time", F.when(F.col("is_anomaly"), 1).otherwise(0).cast("bigint").alias("is_anomaly"),
        F.inline(F.filter(F.array(*map(judged, WATCHED)), unusual))).select(
        *MESSAGE_ID, "metric", "sensor_id", "location", "event_time", "value", "usual_low", "usual_high", "is_anomaly")


# --- forecast -----------------------------------------------------------------

def forecast_temperature(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW - DAY) -> DataFrame:
    """The temperature expected at each sensor in each of the 24 hours from ``now``.

    All sensors share the course of the day: the median of each hour. A sensor adds
    its usual distance from that course, which even a few readings tell. Only
    messages that had arrived before ``now`` are used.
    """
    now = as_utc(now)
    arrived = tables.messages(spark, base).filter(F.col("broker_time") < F.lit(now))
    readings = timed_readings(arrived, keep=MESSAGE_ID, columns=["sensor_id", "event_time", "temperature"]).select(
        "sensor_id", _utc_hour(F.col("event_time")).alias("of_day"), _finite(F.col("temperature")).alias("value")).filter(
        "value IS NOT NULL").checkpoint()
    course = dict(map(tuple, readings.groupBy("of_day").agg(F.median("value")).collect()))
    if not course:
        return spark.createDataFrame([], "sensor_id string, hour timestamp, forecast double")
    usual = F.create_map(*[F.lit(x) for pair in course.items() for x in pair])
    distance = readings.groupBy("sensor_id").agg(F.median(F.col("value") - usual[F.col("of_day")]).alias("distance"))
    start = now.replace(minute=0, second=0, microsecond=0)
    hours = [start + dt.timedelta(hours=i) for i in range(24)]
    # An hour of the day without any reading gets the median of the others.
    ahead = F.array(*[F.struct(F.lit(h).alias("hour"), F.lit(course.get(h.hour, median(course.values()))).alias("usual")) for h in hours])
    return distance.select("sensor_id", "distance", F.inline(ahead)).select(
        "sensor_id", "hour", (F.col("usual") + F.col("distance")).alias("forecast"))


# --- map ----------------------------------------------------------------------

def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    root = F.sqrt(half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b))
    return 2 * EARTH_KM * F.asin(F.least(root, F.lit(1.0)))


def grid_points_near(places: DataFrame) -> DataFrame:
    """``places`` (latitude, longitude) once for each grid point within reach: grid_lat, grid_lon and km.

    Only the rows and columns of the grid that a place can reach are tried. Near a pole these are all columns.
    """
    angle = math.degrees(REACH_KM / EARTH_KM)
    row, slack = F.col("latitude"), 1e-9
    to_pole = F.abs(row) + angle >= 90
    width = F.when(to_pole, 180.0).otherwise(F.degrees(F.asin(F.least(
        F.lit(math.sin(math.radians(angle))) / F.cos(F.radians(row)), F.lit(1.0))))) + slack
    first_row, last_row = F.greatest(F.ceil((row - angle - slack) / GRID), F.lit(-90 / GRID)), F.least(F.floor((row + angle + slack) / GRID), F.lit(90 / GRID))
    around = int(360 / GRID)
    west = F.when(to_pole, F.lit(0)).otherwise(F.ceil((F.col("longitude") - width) / GRID))
    east = F.when(to_pole, F.lit(around - 1)).otherwise(F.floor((F.col("longitude") + width) / GRID))
    rows = places.withColumn("grid_lat", F.explode(F.transform(
        F.sequence(first_row.cast("int"), last_row.cast("int")), lambda i: i * F.lit(GRID))))
    columns = F.when(west <= east, F.sequence(west.cast("int"), F.greatest(west, east).cast("int"))).otherwise(F.array().cast("array<int>"))
    degrees = lambda i: (F.pmod(i + F.lit(around // 2), F.lit(around)) - F.lit(around // 2)) * F.lit(GRID)
    return rows.withColumn("grid_lon", F.explode(F.transform(columns, degrees))).withColumn(
        "km", distance_km(row, F.col("longitude"), F.col("grid_lat"), F.col("grid_lon"))).filter(F.col("km") <= REACH_KM)


def air_quality_map(spark: SparkSession, base: str) -> DataFrame:
    """The air-quality index of each hour at every point of a regular grid with a sensor nearby.

    Sensors count by the inverse square of their distance. Which grid points a sensor
    reaches is worked out once for each sensor, not for each hour.
    """
    points = resolve_points(tables.reading_points(spark, base).select(*POINT_KEY, "aqi", *POINT_VERSION))
    hourly = points.groupBy("sensor_id", utc_floor(F.col("event_time"), 3600).alias("hour")).agg(
        F.avg(_finite(F.col("aqi"))).alias("index")).filter("index IS NOT NULL")
    places = tables.registry(spark, base).select("sensor_id", "latitude", "longitude").filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    near = grid_points_near(places).select("sensor_id", "grid_lat", "grid_lon", weight.alias("weight"))
    return hourly.join(near, "sensor_id").groupBy("hour", F.col("grid_lat").alias("latitude"), F.col("grid_lon").alias("longitude")).agg(
        (F.sum(F.col("index") * F.col("weight")) / F.sum("weight")).alias("aqi"), F.count(F.lit(1)).alias("sensors"))


# --- reference SQL (DuckDB) ---------------------------------------------------

UNUSUAL_READINGS_SQL = f"""
WITH fields AS (
  SELECT topic_partition, message_offset, sensor_id, location, event_time, extract(hour FROM event_time) AS hour,
         CASE WHEN is_anomaly THEN 1 ELSE 0 END::BIGINT AS is_anomaly,
         unnest([{", ".join(f"'{m}'" for m in WATCHED)}]) AS metric, unnest([{", ".join(WATCHED)}]) AS value
  FROM ({KEPT_READINGS_SQL}) k
),
usable AS (SELECT * FROM fields WHERE isfinite(value)),
quartiles AS (
  SELECT sensor_id, metric, hour, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM usable GROUP BY ALL
)
SELECT topic_partition, message_offset, metric, sensor_id, location, event_time, value,
       q1 - 3 * (q3 - q1) AS usual_low, q3 + 3 * (q3 - q1) AS usual_high, is_anomaly
FROM usable JOIN quartiles USING (sensor_id, metric, hour)
WHERE value < q1 - 3 * (q3 - q1) - 0.000001 OR value > q3 + 3 * (q3 - q1) + 0.000001
"""

AIR_QUALITY_MAP_SQL = f"""
WITH hourly AS (
  SELECT sensor_id, to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour, avg(aqi) AS index
  FROM ({RESOLVED_POINTS_SQL}) p WHERE isfinite(aqi) GROUP BY ALL
),
grid AS (
  SELECT la * 0.25 AS latitude, lo * 0.25 AS longitude FROM range(-360, 361) AS a(la), range(-720, 720) AS o(lo)
),
places AS (
  SELECT sensor_id, latitude AS lat, longitude AS lon FROM sensor_registry
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
near AS (
  SELECT sensor_id, latitude, longitude, 12742 * asin(least(1, sqrt(
    power(sin(radians(latitude - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(latitude)) * power(sin(radians(longitude - lon) / 2), 2)))) AS km
  FROM places JOIN grid ON latitude BETWEEN lat - 0.5 AND lat + 0.5
)
SELECT hour, latitude, longitude, sum(index / power(greatest(km, 1), 2)) / sum(1 / power(greatest(km, 1), 2)) AS aqi, count(*) AS sensors
FROM hourly JOIN near USING (sensor_id) WHERE km <= 50 GROUP BY ALL
"""
