"""Data-quality reports over the message log, the registry and the store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.functions.decode import utc_date, utc_floor
from airtrace.functions.rules import anomaly_rules_from, rule_holds
from airtrace.operators import ingest as ops
from airtrace.operators.registry import attach_registry as attach
from airtrace.operators.series import as_utc
from airtrace.schemas import DEFAULT_NOW, METRICS
from airtrace.plans.ingest import DECODED_MESSAGES_SQL, KEPT_READINGS_SQL
from airtrace.sources import tables

WATERMARK = dt.timedelta(minutes=2)


def _kept(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages whose reading carries a sensor id (decoded)."""
    decoded = ops.decode_messages(tables.messages(spark, base))
    return ops.require_sensor_id(decoded)


def attach_registry(spark: SparkSession, base: str) -> DataFrame:
    """Kept readings with their registry row (nulls for unregistered sensors)."""
    kept = ops.distinct_messages(
        _kept(spark, base).select("topic_partition", "message_offset", "sensor_id",
                                  F.col("location").alias("sent_location")))
    return attach(kept, tables.registry(spark, base)).select(
        "topic_partition", "message_offset", "sensor_id", "sent_location", "registry_location",
        "latitude", "longitude", "model", "is_active")


def unregistered_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Sensor ids that send readings but are missing from the registry."""
    kept = ops.distinct_messages(
        _kept(spark, base).select("topic_partition", "message_offset", "sensor_id", "event_time"))
    per_sensor = kept.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    registered = tables.registry(spark, base).select("sensor_id")
    return per_sensor.join(registered, "sensor_id", "left_anti")


def location_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Registered sensors whose readings report a different location.

    Most readings report the registered one. They go before copies are looked for,
    so that only the others are shuffled.
    """
    reg = tables.registry(spark, base).select("sensor_id", F.col("location").alias("registry_location"))
    decoded = ops.decode_messages(tables.messages(spark, base), keep=["topic_partition", "message_offset"],
                                  fields=["sensor_id", "location"])
    kept = ops.default_location(ops.require_sensor_id(decoded)).select(
        "topic_partition", "message_offset", "sensor_id", F.col("location").alias("sent_location"))
    elsewhere = kept.join(reg.withColumnRenamed("sensor_id", "registered"), (F.col("sensor_id") == F.col("registered")) & (
        F.col("registry_location") != F.col("sent_location")), "left_semi")
    per_pair = ops.distinct_messages(elsewhere).groupBy("sensor_id", "sent_location").agg(
        F.count(F.lit(1)).alias("reading_count"))
    joined = attach(per_pair, reg, registry_columns=["registry_location"], how="inner")
    return joined.filter(F.col("registry_location") != F.col("sent_location")).select(
        "sensor_id", "registry_location", "sent_location", "reading_count")


def key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Kept messages whose log key is null or differs from the sensor id inside."""
    kept = _kept(spark, base).select("topic_partition", "message_offset", "message_key", "sensor_id")
    out = kept.filter(F.col("message_key").isNull() | (F.col("message_key") != F.col("sensor_id")))
    return ops.distinct_messages(out)


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Message values delivered at two or more distinct offsets, with their copies.

    Exact repeats of a whole row are one message, so the value groups count
    distinct (topic_partition, message_offset). A hash finds the values that may
    repeat, so only those are shuffled whole; a much-repeated value sends one
    partial row per task.
    """
    msgs = tables.messages(spark, base).filter(F.col("message_value").isNotNull()).withColumn("hash", F.xxhash64("message_value"))
    repeated = msgs.select("topic_partition", "message_offset", "hash").distinct().groupBy("hash").count().filter("count > 1")
    distinct = msgs.join(repeated, "hash", "left_semi").select("topic_partition", "message_offset", "message_value", "broker_time").dropDuplicates(
        ["topic_partition", "message_offset"])
    groups = distinct.groupBy("message_value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    ).filter(F.col("copies") >= 2)
    decoded = ops.decode_messages(groups.withColumn("message_key", F.lit(None).cast("binary")),
                                  keep=["message_value", "copies", "first_broker_time", "last_broker_time"])
    return decoded.select("message_value", "sensor_id", "copies", "first_broker_time", "last_broker_time")


def anomaly_rule_hits(spark: SparkSession, base: str) -> DataFrame:
    """Per location and anomaly rule: readings breaking it and readings on its limit.

    One aggregation per location computes two conditional counts per rule
    (partial aggregation keeps the shuffle at one row per location and
    task); the per-rule columns are then turned into (location, rule) rows.
    """
    rules = anomaly_rules_from(tables.threshold_rules(spark, base))
    readings = ops.timed_readings(tables.messages(spark, base), keep=["topic_partition", "message_offset"],
                                  columns=["location", *sorted({r.metric for r in rules})])
    counts = []
    for r in rules:
        counts.append(F.count(F.when(rule_holds(r), 1)).alias(f"hits_{r.rule_id}"))
        counts.append(F.count(F.when(F.col(r.metric) == F.lit(r.limit), 1)).alias(f"on_limit_{r.rule_id}"))
    per_location = readings.groupBy("location").agg(*counts)
    per_rule = F.array(*[
        F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.metric).alias("metric"),
                 F.col(f"hits_{r.rule_id}").alias("hits"), F.col(f"on_limit_{r.rule_id}").alias("on_limit"))
        for r in rules
    ])
    return per_location.select("location", F.inline(per_rule))


def sensor_data_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: readings, unparseable times, null and non-finite metrics, anomalies."""
    kept = ops.distinct_messages(ops.flag_anomalies(_kept(spark, base)).select(
        "topic_partition", "message_offset", "sensor_id", "event_time", *METRICS, "is_anomaly"))

    def count_true(conditions):
        return sum((F.coalesce(c.cast("int"), F.lit(0)) for c in conditions), F.lit(0))

    nulls = count_true([F.col(m).isNull() for m in METRICS])
    nonfinite = count_true([F.isnan(F.col(m)) | (F.abs(F.col(m)) == F.lit(float("inf"))) for m in METRICS])
    per_row = kept.select("sensor_id", F.col("event_time").isNull().cast("int").alias("no_time"),
                          nulls.alias("nulls"), nonfinite.alias("nonfinite"), F.col("is_anomaly"))
    return per_row.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("no_time").cast("bigint").alias("without_time"),
        F.sum("nulls").cast("bigint").alias("null_values"),
        F.sum("nonfinite").cast("bigint").alias("nan_values"),
        F.count(F.when(F.col("is_anomaly"), 1)).alias("anomalies"),
    )


def silent_sensors(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW,
                   quiet: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Active registered sensors with no stored point in ``[now - quiet, now)``."""
    now = as_utc(now)
    # Rewrites keep a point's key (and so its time), so the latest time per
    # sensor is the same over every stored version as over resolved points.
    points = tables.reading_points(spark, base).select("sensor_id", "event_time").filter(
        F.col("event_time") < F.lit(now))
    last = points.groupBy("sensor_id").agg(F.max("event_time").alias("last_event_time"))
    active = tables.registry(spark, base).filter(F.col("is_active")).select("sensor_id", "location")
    joined = active.join(last, "sensor_id", "left")
    return joined.filter(
        F.col("last_event_time").isNull() | (F.col("last_event_time") < F.lit(now - quiet))
    ).select("sensor_id", "location", "last_event_time")


def sensor_daily_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and UTC day: stored points, minutes with a point and the covered share.

    A sensor reporting every few seconds covers all 1,440 minutes of a day;
    gaps show outages. Points are counted once per (sensor_id, location,
    event_time) whatever the number of stored versions; minutes are counted
    with a two-step aggregation (minute, then day), both partially
    aggregated, so a busy sensor spreads over its minutes.
    """
    points = tables.reading_points(spark, base).select("sensor_id", "location", "event_time").distinct()
    t = F.col("event_time")
    per_minute = points.groupBy("sensor_id", utc_date(t).alias("day"), utc_floor(t, 60).alias("minute")).agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    return per_minute.groupBy("sensor_id", "day").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count(F.lit(1)).alias("active_minutes"),
        (F.count(F.lit(1)) / F.lit(1440.0)).alias("coverage"),
        F.min("first").alias("first_event_time"),
        F.max("last").alias("last_event_time"),
    )


def late_readings(spark: SparkSession, base: str, delay: dt.timedelta = WATERMARK) -> DataFrame:
    """Readings that arrive after the watermark has passed their event time.

    In arrival order (broker_time, topic_partition, message_offset), a
    reading's high water is the greatest event time among strictly earlier
    readings; it is late when ``event_time < high_water - delay``.

    The running maximum needs no global sort: it runs within each broker
    second, and the maximum before a second comes from the maxima of the
    seconds in its hour (of 4096 seconds) and of the hours before.

    Neither key of these joins can be null. Otherwise Spark would filter each
    side of a join by its own key, and decode the log once for every side.
    """
    readings = ops.timed_readings(tables.messages(spark, base), columns=["sensor_id", "event_time"]).withColumn(
        "__second", F.coalesce(F.unix_seconds("broker_time"), F.lit(-(1 << 62))))
    hour = F.shiftright("__second", 12).alias("__hour")
    seconds = readings.groupBy("__second", hour).agg(F.max("event_time").alias("__top"))
    hours = seconds.groupBy("__hour").agg(F.max("__top").alias("__hour_top"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("__hour", F.max("__hour_top").over(earlier(Window.orderBy("__hour"))).alias("__hours_before"))
    in_hour = F.max("__top").over(earlier(Window.partitionBy("__hour").orderBy("__second")))
    before = seconds.withColumn("__seconds_before", in_hour).join(hours, "__hour").select(
        "__second", F.greatest("__seconds_before", "__hours_before").alias("__before"))
    arrival = Window.partitionBy("__second").orderBy("broker_time", "topic_partition", "message_offset")
    high = F.when(F.col("broker_time").isNotNull(), F.greatest(F.max("event_time").over(earlier(arrival)), F.col("__before")))
    lag = (F.unix_micros("high_water") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        readings.join(before, "__second").withColumn("high_water", high)
        .filter(F.col("event_time") < F.col("high_water") - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS"))
        .select("topic_partition", "message_offset", "sensor_id", "event_time", "broker_time", "high_water",
                lag.alias("lag_seconds"))
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

_WITH_ID = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) d WHERE sensor_id IS NOT NULL"

ATTACH_REGISTRY_SQL = f"""
SELECT k.topic_partition, k.message_offset, k.sensor_id, k.location AS sent_location,
       r.location AS registry_location, r.latitude, r.longitude, r.model, r.is_active
FROM ({_WITH_ID}) k LEFT JOIN sensor_registry r ON k.sensor_id = r.sensor_id
"""

UNREGISTERED_SENSORS_SQL = f"""
SELECT sensor_id, count(*)::BIGINT AS reading_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM ({_WITH_ID}) k
WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_registry)
GROUP BY sensor_id
"""

LOCATION_MISMATCH_SQL = f"""
SELECT k.sensor_id, r.location AS registry_location,
       CASE WHEN k.location IS NULL OR k.location = '' THEN 'unknown' ELSE k.location END AS sent_location,
       count(*)::BIGINT AS reading_count
FROM ({_WITH_ID}) k JOIN sensor_registry r ON k.sensor_id = r.sensor_id
WHERE r.location <> CASE WHEN k.location IS NULL OR k.location = '' THEN 'unknown' ELSE k.location END
GROUP BY ALL
"""

KEY_MISMATCH_SQL = f"""
SELECT topic_partition, message_offset, message_key, sensor_id FROM ({_WITH_ID}) k
WHERE message_key IS NULL OR message_key <> sensor_id
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT message_value, any_value(sensor_id) AS sensor_id, count(*)::BIGINT AS copies,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM ({DECODED_MESSAGES_SQL}) d WHERE message_value IS NOT NULL
GROUP BY message_value HAVING count(*) >= 2
"""

ANOMALY_RULE_HITS_SQL = f"""
WITH k AS ({KEPT_READINGS_SQL}),
r AS (SELECT rule_id, metric, comparison, lower_value FROM threshold_rules WHERE rule_set = 'anomaly'),
v AS (
  SELECT k.location, r.rule_id, r.metric, r.comparison, r.lower_value,
         CASE r.metric WHEN 'temperature' THEN k.temperature WHEN 'humidity' THEN k.humidity
                       WHEN 'co2_ppm' THEN k.co2_ppm WHEN 'pm2_5' THEN k.pm2_5 WHEN 'pm10' THEN k.pm10
                       WHEN 'aqi' THEN k.aqi END AS x
  FROM k CROSS JOIN r
)
SELECT location, rule_id, metric,
       count(CASE WHEN (comparison = '>' AND (x > lower_value OR isnan(x)))
                    OR (comparison = '<' AND x < lower_value AND NOT isnan(x)) THEN 1 END)::BIGINT AS hits,
       count(CASE WHEN x = lower_value AND NOT isnan(x) THEN 1 END)::BIGINT AS on_limit
FROM v GROUP BY location, rule_id, metric
"""

SENSOR_DATA_QUALITY_SQL = f"""
SELECT sensor_id, count(*)::BIGINT AS readings,
       count(CASE WHEN event_time IS NULL THEN 1 END)::BIGINT AS without_time,
       sum((temperature IS NULL)::INT + (humidity IS NULL)::INT + (co2_ppm IS NULL)::INT
           + (pm2_5 IS NULL)::INT + (pm10 IS NULL)::INT + (aqi IS NULL)::INT)::BIGINT AS null_values,
       sum(coalesce(isnan(temperature) OR isinf(temperature), false)::INT
           + coalesce(isnan(humidity) OR isinf(humidity), false)::INT
           + coalesce(isnan(co2_ppm) OR isinf(co2_ppm), false)::INT
           + coalesce(isnan(pm2_5) OR isinf(pm2_5), false)::INT
           + coalesce(isnan(pm10) OR isinf(pm10), false)::INT
           + coalesce(isnan(aqi) OR isinf(aqi), false)::INT)::BIGINT AS nan_values,
       count(CASE WHEN is_anomaly THEN 1 END)::BIGINT AS anomalies
FROM ({_WITH_ID}) k GROUP BY sensor_id
"""

SILENT_SENSORS_SQL = """
WITH last AS (
  SELECT sensor_id, max(event_time) AS last_event_time FROM reading_points
  WHERE event_time < TIMESTAMPTZ '2024-05-14 00:00:00+00' GROUP BY sensor_id
)
SELECT r.sensor_id, r.location, l.last_event_time
FROM sensor_registry r LEFT JOIN last l ON r.sensor_id = l.sensor_id
WHERE r.is_active AND (l.last_event_time IS NULL OR l.last_event_time < TIMESTAMPTZ '2024-05-13 23:00:00+00')
"""

LATE_READINGS_SQL = f"""
WITH k AS ({KEPT_READINGS_SQL}),
h AS (
  SELECT *, max(event_time) OVER (ORDER BY broker_time, topic_partition, message_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM k
)
SELECT topic_partition, message_offset, sensor_id, event_time, broker_time, high_water,
       (epoch_us(high_water) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM h WHERE event_time < high_water - INTERVAL 2 MINUTE
"""

ANOMALY_ALERTS_SQL = f"""
WITH k AS ({KEPT_READINGS_SQL}), r AS (SELECT * FROM threshold_rules WHERE rule_set = 'anomaly')
SELECT k.topic_partition, k.message_offset, k.sensor_id, k.location, k.event_time, k.temperature, k.humidity,
       k.co2_ppm, k.pm2_5, k.aqi,
       list(r.rule_id ORDER BY r.rule_id) FILTER (WHERE
         (r.comparison = '>' AND (CASE r.metric WHEN 'temperature' THEN k.temperature WHEN 'humidity' THEN k.humidity
            WHEN 'co2_ppm' THEN k.co2_ppm WHEN 'pm2_5' THEN k.pm2_5 WHEN 'pm10' THEN k.pm10
            WHEN 'aqi' THEN k.aqi END) > r.lower_value)
         OR (r.comparison = '<' AND (CASE r.metric WHEN 'temperature' THEN k.temperature
            WHEN 'humidity' THEN k.humidity WHEN 'co2_ppm' THEN k.co2_ppm WHEN 'pm2_5' THEN k.pm2_5
            WHEN 'pm10' THEN k.pm10 WHEN 'aqi' THEN k.aqi END) < r.lower_value)) AS rule_ids
FROM k CROSS JOIN r WHERE k.is_anomaly
GROUP BY ALL
"""

SENSOR_DAILY_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT sensor_id, location, event_time FROM reading_points),
m AS (
  SELECT sensor_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
         date_trunc('minute', timezone('UTC', event_time)) AS minute,
         count(*) AS n, min(event_time) AS first, max(event_time) AS last
  FROM p GROUP BY ALL
)
SELECT sensor_id, day, sum(n)::BIGINT AS readings, count(*)::BIGINT AS active_minutes,
       count(*) / 1440.0 AS coverage, min(first) AS first_event_time, max(last) AS last_event_time
FROM m GROUP BY sensor_id, day
"""
