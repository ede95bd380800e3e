"""Series queries over the stored points: ranges, selections and reducers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.operators import series as ops
from airtrace.schemas import DEFAULT_EVERY, DEFAULT_NOW, POINT_SCHEMA, READING_MEASUREMENT
from airtrace.sources import tables

POINT_COLUMNS_STORED = [f.name for f in POINT_SCHEMA.fields]


def _points_in(spark: SparkSession, base: str, start, stop, now, fields: list[str] | None = None) -> DataFrame:
    start, stop = ops.resolve_range(now, start, stop)
    points = ops.time_range(tables.reading_points(spark, base), start, stop)
    if fields is not None:
        points = points.select("sensor_id", "location", "event_time", *fields, "batch_id", "write_offset")
    return ops.resolve_points(points)


def time_range(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None, stop=None) -> DataFrame:
    """Resolved points with ``start <= event_time < stop`` (default: the last 15 minutes)."""
    return _points_in(spark, base, start, stop, now).select(*POINT_COLUMNS_STORED)


def to_series(spark: SparkSession, base: str) -> DataFrame:
    """Long series rows of both measurements, resolved."""
    points = ops.resolve_points(tables.reading_points(spark, base))
    rollups = ops.resolve_rollups(tables.window_rollups(spark, base))
    return ops.to_series(points, rollups)


def select_series(spark: SparkSession, base: str, measurement: str = READING_MEASUREMENT,
                  field: str = "temperature") -> DataFrame:
    """Series rows of one measurement and field (tags, time, value)."""
    points = ops.resolve_points(tables.reading_points(spark, base))
    rollups = ops.resolve_rollups(tables.window_rollups(spark, base))
    return ops.select_series(points, rollups, measurement, field)


def series_count(spark: SparkSession, base: str, field: str = "temperature", now: dt.datetime = DEFAULT_NOW,
                 start=None, stop=None, keys: list[str] = ops.SERIES_KEYS) -> DataFrame:
    """Points per series (or per group of ``keys``; [] merges all) with a non-null field in the range."""
    return ops.series_count(_points_in(spark, base, start, stop, now, [field]), field, keys)


def series_sum(spark: SparkSession, base: str, field: str = "is_anomaly", now: dt.datetime = DEFAULT_NOW,
               start=None, stop=None, keys: list[str] = ops.SERIES_KEYS) -> DataFrame:
    """Sum of a field per series in the range."""
    return ops.series_sum(_points_in(spark, base, start, stop, now, [field]), field, keys)


def series_mean(spark: SparkSession, base: str, field: str = "temperature", now: dt.datetime = DEFAULT_NOW,
                start=None, stop=None, keys: list[str] = ops.SERIES_KEYS) -> DataFrame:
    """Mean of a field over each series' points in the range."""
    return ops.series_mean(_points_in(spark, base, start, stop, now, [field]), field, keys)


def regrouped_series(spark: SparkSession, base: str, field: str = "temperature", now: dt.datetime = DEFAULT_NOW,
                     start=None, stop=None) -> DataFrame:
    """Count, sum and mean of a field over all series together, per location and per sensor.

    One scan serves the three levels. The mean is over all points of a group,
    not a mean of the means of its series. A range without points gives no rows.
    """
    value = F.col(field).cast("double")
    groups = _points_in(spark, base, start, stop, now, [field]).groupingSets(
        [[], ["location"], ["sensor_id"]], "location", "sensor_id").agg(
        F.when(F.grouping("location") == 0, "location").when(F.grouping("sensor_id") == 0, "sensor_id")
        .otherwise("all").alias("grouping"),
        F.count(F.lit(1)).alias("point_count"), F.sum(value).alias("total"), F.avg(value).alias("mean_value"))
    return groups.filter("point_count > 0").select(
        "grouping", "location", "sensor_id", "point_count", "total", "mean_value")


def downsample(spark: SparkSession, base: str, field: str = "temperature", every: dt.timedelta = DEFAULT_EVERY,
               now: dt.datetime = DEFAULT_NOW, start=None, stop=None) -> DataFrame:
    """Bucket means of a field per series over the range."""
    start, stop = ops.resolve_range(now, start, stop)
    return ops.downsample(_points_in(spark, base, start, stop, now, [field]), field, every, stop)


def series_summary(spark: SparkSession, base: str, field: str = "temperature",
                   every: dt.timedelta = DEFAULT_EVERY, now: dt.datetime = DEFAULT_NOW, start=None,
                   stop=None) -> DataFrame:
    """Legend reducers per series over the bucket means of ``downsample``."""
    return ops.series_summary(downsample(spark, base, field, every, now, start, stop))


def last_not_null(spark: SparkSession, base: str, field: str = "anomaly_count", now: dt.datetime = DEFAULT_NOW,
                  start=None, stop=None) -> DataFrame:
    """Latest non-null value of a rollup field per location in the range of window ends."""
    start, stop = ops.resolve_range(now, start, stop)
    # The range comes first, while the date partitions of a store can still be pruned.
    rollups = ops.time_range(tables.window_rollups(spark, base), start, stop, time_col="window_end")
    resolved = ops.resolve_rollups(rollups.select("location", "window_end", field, "batch_id"))
    return ops.last_not_null(resolved, field, ["location"], "window_end")


# --- reference SQL (DuckDB), for the default now 2024-05-14 00:00 UTC -----------

_RESOLVED = """
SELECT * FROM reading_points
QUALIFY row_number() OVER (PARTITION BY sensor_id, location, event_time
                           ORDER BY batch_id DESC, write_offset DESC) = 1
"""

_LAST_15_MIN = f"""
SELECT * FROM ({_RESOLVED}) p
WHERE event_time >= TIMESTAMPTZ '2024-05-13 23:45:00+00' AND event_time < TIMESTAMPTZ '2024-05-14 00:00:00+00'
"""

TIME_RANGE_SQL = f"""
SELECT sensor_id, location, event_time, temperature, humidity, co2_ppm, pm2_5, pm10, aqi, is_anomaly,
       batch_id, write_offset FROM ({_LAST_15_MIN}) p
"""

SERIES_COUNT_SQL = f"""
SELECT sensor_id, location, count(temperature)::BIGINT AS point_count FROM ({_LAST_15_MIN}) p GROUP BY ALL
"""

SERIES_SUM_SQL = f"""
SELECT sensor_id, location, sum(is_anomaly)::DOUBLE AS total FROM ({_LAST_15_MIN}) p GROUP BY ALL
"""

SERIES_MEAN_SQL = f"""
SELECT sensor_id, location, avg(temperature) AS mean_value FROM ({_LAST_15_MIN}) p GROUP BY ALL
"""

REGROUPED_SERIES_SQL = f"""
SELECT CASE WHEN grouping(location) = 0 THEN 'location' WHEN grouping(sensor_id) = 0 THEN 'sensor_id'
            ELSE 'all' END AS grouping,
       location, sensor_id, count(*)::BIGINT AS point_count, sum(temperature) AS total, avg(temperature) AS mean_value
FROM ({_LAST_15_MIN}) p GROUP BY GROUPING SETS ((), (location), (sensor_id)) HAVING count(*) > 0
"""

DOWNSAMPLE_SQL = f"""
SELECT sensor_id, location,
       least(to_timestamp((floor(epoch_us(event_time) / 30000000) + 1) * 30),
             TIMESTAMPTZ '2024-05-14 00:00:00+00') AS time,
       avg(temperature) AS value
FROM ({_LAST_15_MIN}) p GROUP BY ALL
"""

SERIES_SUMMARY_SQL = f"""
SELECT sensor_id, location, avg(value) AS mean_value, max(value) AS max_value, min(value) AS min_value,
       sum(value) AS sum_value, arg_max(value, time) FILTER (WHERE value IS NOT NULL) AS last_value
FROM ({DOWNSAMPLE_SQL}) d GROUP BY ALL
"""

LAST_NOT_NULL_SQL = """
WITH r AS (
  SELECT * FROM window_rollups
  WHERE window_end >= TIMESTAMPTZ '2024-05-13 23:45:00+00' AND window_end < TIMESTAMPTZ '2024-05-14 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY location, window_end ORDER BY batch_id DESC) = 1
)
SELECT location, max(window_end) AS time, arg_max(anomaly_count, window_end)::DOUBLE AS value
FROM r WHERE anomaly_count IS NOT NULL GROUP BY location
"""

SELECT_SERIES_SQL = f"""
SELECT sensor_id, location, event_time AS time, temperature AS value FROM ({_RESOLVED}) p
WHERE temperature IS NOT NULL
"""

TO_SERIES_SQL = f"""
WITH p AS ({_RESOLVED}),
r AS (
  SELECT * FROM window_rollups
  QUALIFY row_number() OVER (PARTITION BY location, window_end ORDER BY batch_id DESC) = 1
),
long AS (
  SELECT 'sensor_reading' AS measurement, sensor_id, location, field, event_time AS time, value
  FROM (UNPIVOT (SELECT sensor_id, location, event_time, temperature, humidity, co2_ppm, pm2_5, pm10, aqi,
                        is_anomaly::DOUBLE AS is_anomaly FROM p)
        ON temperature, humidity, co2_ppm, pm2_5, pm10, aqi, is_anomaly INTO NAME field VALUE value)
  UNION ALL
  SELECT 'sensor_aggregation', NULL, location, field, window_end, value
  FROM (UNPIVOT (SELECT location, window_end, avg_temperature, avg_humidity, avg_co2_ppm, avg_aqi,
                        max_temperature, min_temperature, anomaly_count::DOUBLE AS anomaly_count,
                        reading_count::DOUBLE AS reading_count FROM r)
        ON avg_temperature, avg_humidity, avg_co2_ppm, avg_aqi, max_temperature, min_temperature,
           anomaly_count, reading_count INTO NAME field VALUE value)
)
SELECT measurement, sensor_id, location, field, time, value FROM long WHERE value IS NOT NULL
"""
