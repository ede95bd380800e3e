"""Dashboard queries over the stored points.

Stat panels (one value each), per-sensor series panels (bucket means), the
anomalies-by-location panel over the rollup store, their legend reducers and
colour bands. Each query reads only the fields it shows, filters on the time
range before resolving rewritten points (the range reaches the Parquet scan)
and aggregates with partial aggregation, so a panel over a short range reads
and shuffles little however large the store is.

All ranges are half-open, ``start <= time < stop``, relative to an explicit
``now``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.functions.decode import utc_floor
from airtrace.functions.rules import RuleSet, band, band_steps_from, label_ranges_from, load_rules
from airtrace.functions.rules import range_label as label_of
from airtrace.operators.series import (
    SERIES_KEYS,
    as_utc,
    downsample,
    downsample_many,
    resolve_points,
    resolve_range,
    resolve_rollups,
    time_range,
    unpivot_named,
)
from airtrace.schemas import DEFAULT_EVERY, DEFAULT_NOW, METRICS
from airtrace.sources import tables

HOUR = dt.timedelta(hours=1)
FIVE_MINUTES = dt.timedelta(minutes=5)


def _points(spark: SparkSession, base: str, fields: list[str], start: dt.datetime, stop: dt.datetime) -> DataFrame:
    points = time_range(tables.reading_points(spark, base), start, stop).select(
        "sensor_id", "location", "event_time", *fields, "batch_id", "write_offset")
    return resolve_points(points)


def _single_value(points: DataFrame, name: str, value) -> DataFrame:
    """A one-row panel value; no row when the range holds no point."""
    return (
        points.agg(value.alias(name), F.count(F.lit(1)).alias("__points"))
        .filter(F.col("__points") > 0)
        .select(name)
    )


def total_readings(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Points stored in the last hour, all sensors together."""
    now = as_utc(now)
    pts = _points(spark, base, ["temperature"], now - HOUR, now)
    return _single_value(pts, "total_readings", F.count("temperature"))


def total_anomalies(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Anomalous points stored in the last hour, all sensors together."""
    now = as_utc(now)
    pts = _points(spark, base, ["is_anomaly"], now - HOUR, now)
    return _single_value(pts, "total_anomalies", F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("bigint"))


def current_temperature(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Mean temperature over all points of the last five minutes (stored zeros count)."""
    now = as_utc(now)
    pts = _points(spark, base, ["temperature"], now - FIVE_MINUTES, now)
    return _single_value(pts, "current_temperature", F.avg("temperature"))


def current_aqi(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Mean air-quality index over all points of the last five minutes."""
    now = as_utc(now)
    pts = _points(spark, base, ["aqi"], now - FIVE_MINUTES, now)
    return _single_value(pts, "current_aqi", F.avg("aqi"))


def field_series(spark: SparkSession, base: str, field: str, now: dt.datetime = DEFAULT_NOW,
                 start=None, stop=None, every: dt.timedelta = DEFAULT_EVERY) -> DataFrame:
    """Per-sensor bucket means of one field over a range (default: last 15 minutes)."""
    start, stop = resolve_range(now, start, stop)
    pts = _points(spark, base, [field], start, stop)
    return downsample(pts, field, every, stop)


def temperature_series(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None, stop=None,
                       every: dt.timedelta = DEFAULT_EVERY) -> DataFrame:
    return field_series(spark, base, "temperature", now, start, stop, every)


def humidity_series(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None, stop=None,
                    every: dt.timedelta = DEFAULT_EVERY) -> DataFrame:
    return field_series(spark, base, "humidity", now, start, stop, every)


def co2_series(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None, stop=None,
               every: dt.timedelta = DEFAULT_EVERY) -> DataFrame:
    return field_series(spark, base, "co2_ppm", now, start, stop, every)


def aqi_series(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None, stop=None,
               every: dt.timedelta = DEFAULT_EVERY) -> DataFrame:
    return field_series(spark, base, "aqi", now, start, stop, every)


# Named results of the particulate panel: result name -> field.
PARTICULATE_RESULTS = {"PM2.5": "pm2_5", "PM10": "pm10"}


def particulate_series(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None, stop=None,
                       every: dt.timedelta = DEFAULT_EVERY) -> DataFrame:
    """PM2.5 and PM10 bucket means as two named results, from one scan."""
    start, stop = resolve_range(now, start, stop)
    pts = _points(spark, base, list(PARTICULATE_RESULTS.values()), start, stop)
    wide = downsample_many(pts, list(PARTICULATE_RESULTS.values()), every, stop)
    return unpivot_named(wide, PARTICULATE_RESULTS, [*SERIES_KEYS, "time"])


def recent_temperature(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per-sensor 30-second temperature means over the last five minutes."""
    return field_series(spark, base, "temperature", now, -FIVE_MINUTES, None, dt.timedelta(seconds=30))


def rollups_in_range(spark: SparkSession, base: str, fields: list[str], start: dt.datetime,
                     stop: dt.datetime) -> DataFrame:
    """Resolved window statistics with ``start <= window_end < stop``."""
    rollups = time_range(tables.window_rollups(spark, base), start, stop, time_col="window_end")
    return resolve_rollups(rollups.select("location", "window_end", *fields, "batch_id"))


def anomalies_by_location(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None,
                          stop=None) -> DataFrame:
    """Resolved anomaly count per location and window ending in the range."""
    start, stop = resolve_range(now, start, stop)
    return rollups_in_range(spark, base, ["anomaly_count"], start, stop).select(
        "location", "window_end", "anomaly_count")


def anomaly_legend(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None,
                   stop=None) -> DataFrame:
    """Per location: sum, maximum and last anomaly count over the panel's windows."""
    rows = anomalies_by_location(spark, base, now, start, stop)
    c = F.col("anomaly_count")
    return rows.groupBy("location").agg(
        F.sum(c).cast("bigint").alias("sum_count"),
        F.max(c).alias("max_count"),
        F.max_by(c, F.col("window_end")).alias("last_count"),
    )


# Series panels and what their legends show: panel -> {result name: field}, reducers.
SERIES_PANELS = {
    "temperature_series": ({None: "temperature"}, ("mean", "max", "min", "last")),
    "humidity_series": ({None: "humidity"}, ("mean", "max", "min", "last")),
    "co2_series": ({None: "co2_ppm"}, ("mean", "max", "last")),
    "aqi_series": ({None: "aqi"}, ("mean", "max", "last")),
    "particulate_series": (PARTICULATE_RESULTS, ("mean", "max", "last")),
}


def series_legends(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None, stop=None,
                   every: dt.timedelta = DEFAULT_EVERY) -> DataFrame:
    """Legend values of every series panel from one scan and two aggregations.

    All panels share one downsampling pass (one column per field); the bucket
    means are then turned into (panel, result) rows and reduced per series.
    """
    start, stop = resolve_range(now, start, stop)
    fields = sorted({f for results, _ in SERIES_PANELS.values() for f in results.values()})
    wide = downsample_many(_points(spark, base, fields, start, stop), fields, every, stop)
    pairs = []
    for panel, (results, _) in SERIES_PANELS.items():
        for result, field in results.items():
            pairs.append(F.struct(F.lit(panel).alias("panel"), F.lit(result).cast("string").alias("result"),
                                  F.col(field).alias("value")))
    long = wide.select(*SERIES_KEYS, "time", F.inline(F.array(*pairs)))
    v = F.col("value")
    shows_min = F.col("panel").isin([p for p, (_, calcs) in SERIES_PANELS.items() if "min" in calcs])
    return long.groupBy("panel", "result", *SERIES_KEYS).agg(
        F.avg(v).alias("mean_value"),
        F.max(v).alias("max_value"),
        F.when(shows_min, F.min(v)).alias("min_value"),
        F.max_by(v, F.col("time")).alias("last_value"),
    )


# The stat panels: name -> query returning one value column of that name.
STAT_PANELS = {
    "total_readings": total_readings,
    "total_anomalies": total_anomalies,
    "current_temperature": current_temperature,
    "current_aqi": current_aqi,
}


def stat_values(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The four stat panel values from one scan of the last hour.

    Returns (panel, value) rows; a panel whose range holds no point has no row.
    """
    now = as_utc(now)
    recent = F.col("event_time") >= F.lit(now - FIVE_MINUTES)
    pts = _points(spark, base, ["temperature", "is_anomaly", "aqi"], now - HOUR, now)
    row = pts.agg(
        F.count("temperature").cast("double").alias("total_readings"),
        F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("double").alias("total_anomalies"),
        F.avg(F.when(recent, F.col("temperature"))).alias("current_temperature"),
        F.avg(F.when(recent, F.col("aqi"))).alias("current_aqi"),
        F.count(F.lit(1)).alias("hour_points"),
        F.count(F.when(recent, 1)).alias("recent_points"),
    )
    panels = F.array(
        F.struct(F.lit("total_readings").alias("panel"), F.col("total_readings").alias("value"),
                 (F.col("hour_points") > 0).alias("present")),
        F.struct(F.lit("total_anomalies").alias("panel"), F.col("total_anomalies").alias("value"),
                 (F.col("hour_points") > 0).alias("present")),
        F.struct(F.lit("current_temperature").alias("panel"), F.col("current_temperature").alias("value"),
                 (F.col("recent_points") > 0).alias("present")),
        F.struct(F.lit("current_aqi").alias("panel"), F.col("current_aqi").alias("value"),
                 (F.col("recent_points") > 0).alias("present")),
    )
    return row.select(F.inline(panels)).filter("present").select("panel", "value")


def _with_band_and_label(values: DataFrame, rules: RuleSet, panels: list[str]) -> DataFrame:
    value = F.col("value")
    band_expr = None
    for panel in panels:
        _, steps = rules.band_steps(panel)
        cond = F.col("panel") == panel
        band_expr = (F.when(cond, band(value, steps)) if band_expr is None
                     else band_expr.when(cond, band(value, steps)))
    label = F.when(F.col("panel") == "current_aqi", label_of(value, rules.labels))
    return values.select("panel", "value", band_expr.alias("band"), label.alias("label"))


def stat_panels(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The four stat panels with their colour bands and the air-quality label."""
    rules = load_rules(tables.threshold_rules(spark, base))
    return _with_band_and_label(stat_values(spark, base, now), rules, list(STAT_PANELS))


def threshold_band(spark: SparkSession, base: str, panel: str = "current_aqi") -> DataFrame:
    """Each resolved point's value under a panel's colour steps."""
    metric, steps = band_steps_from(tables.threshold_rules(spark, base), panel)
    pts = resolve_points(tables.reading_points(spark, base))
    value = F.col(metric).cast("double")
    return pts.select("sensor_id", "location", "event_time", value.alias("value"), band(value, steps).alias("band"))


def range_label(spark: SparkSession, base: str) -> DataFrame:
    """Each resolved point's air-quality label (null in gaps and outside the ranges)."""
    ranges = label_ranges_from(tables.threshold_rules(spark, base))
    pts = resolve_points(tables.reading_points(spark, base))
    return pts.select("sensor_id", "location", "event_time", "aqi", label_of(F.col("aqi"), ranges).alias("label"))


def aqi_label_counts(spark: SparkSession, base: str, start: dt.datetime | dt.timedelta | None = None,
                     stop: dt.datetime | dt.timedelta | None = None, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Readings per location and air-quality label (null label included).

    ``start`` and ``stop`` are instants or offsets from ``now``; all points without them.
    """
    ranges = label_ranges_from(tables.threshold_rules(spark, base))
    points = tables.reading_points(spark, base)
    if start is not None or stop is not None:
        always = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
        lo, hi = resolve_range(now, always[0] if start is None else start, always[1] if stop is None else stop)
        points = time_range(points, lo, hi)
    points = points.select("sensor_id", "location", "event_time", "aqi", "batch_id", "write_offset")
    labelled = resolve_points(points).select("location", label_of(F.col("aqi"), ranges).alias("label"))
    return labelled.groupBy("location", "label").agg(F.count(F.lit(1)).alias("readings"))


def dashboard_refresh(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, start=None, stop=None,
                      every: dt.timedelta = DEFAULT_EVERY) -> DataFrame:
    """Every panel for one ``now`` and range, as one long result.

    Rows: (panel, result, sensor_id, location, time, value, band, label, legend).
    Stat panels give one row each; series panels one row per series and
    bucket with its band; the anomalies panel one row per location and
    window. The rules are read once; the four stat values come from one
    scan and all series panels share one downsampling pass. Rows with a
    ``legend`` (mean, max, min, last or sum) hold that legend value of a series
    instead; they have no time, band or label.
    """
    rules = load_rules(tables.threshold_rules(spark, base))
    null_text = F.lit(None).cast("string")
    stats = _with_band_and_label(stat_values(spark, base, now), rules, list(STAT_PANELS)).select(
        "panel", null_text.alias("result"), null_text.alias("sensor_id"), null_text.alias("location"),
        F.lit(as_utc(now)).alias("time"), "value", "band", "label")

    lo, hi = resolve_range(now, start, stop)
    fields = sorted({f for results, _ in SERIES_PANELS.values() for f in results.values()})
    wide = downsample_many(_points(spark, base, fields, lo, hi), fields, every, hi)
    pairs = []
    for panel, (results, _) in SERIES_PANELS.items():
        _, steps = rules.band_steps(panel)
        for result, field in results.items():
            v = F.col(field)
            pairs.append(F.struct(F.lit(panel).alias("panel"), F.lit(result).cast("string").alias("result"),
                                  v.alias("value"), band(v, steps).alias("band")))
    series_rows = wide.select("sensor_id", "location", "time", F.inline(F.array(*pairs))).select(
        "panel", "result", "sensor_id", "location", "time", "value", "band", null_text.alias("label"))

    _, steps = rules.band_steps("anomalies_by_location")
    count = F.col("anomaly_count").cast("double")
    anomalies = anomalies_by_location(spark, base, now, start, stop).select(
        F.lit("anomalies_by_location").alias("panel"), null_text.alias("result"), null_text.alias("sensor_id"),
        "location", F.col("window_end").alias("time"), count.alias("value"), band(count, steps).alias("band"),
        null_text.alias("label"))
    shown = stats.unionByName(series_rows).unionByName(anomalies).withColumn("legend", null_text)

    def legends(values: DataFrame, names: list[str]) -> DataFrame:
        each = F.inline(F.array(*[F.struct(F.lit(name.split("_")[0]).alias("legend"), F.col(name).cast("double").alias("value")) for name in names]))
        return values.select("panel", "result", "sensor_id", "location", each).filter("value IS NOT NULL").select(
            "*", F.lit(None).cast("timestamp").alias("time"), null_text.alias("band"), null_text.alias("label"))

    series_values = series_legends(spark, base, now, start, stop, every)
    anomaly_values = anomaly_legend(spark, base, now, start, stop).select(
        F.lit("anomalies_by_location").alias("panel"), null_text.alias("result"), null_text.alias("sensor_id"), "*")
    return shown.unionByName(legends(series_values, ["mean_value", "max_value", "min_value", "last_value"])).unionByName(
        legends(anomaly_values, ["sum_count", "max_count", "last_count"]))


def unhealthy_aqi_episodes(spark: SparkSession, base: str, label: str = "unhealthy") -> DataFrame:
    """Per location, runs of consecutive windows whose mean AQI is in a label's range.

    The range is the label's in threshold_rules; NaN and values beyond it don't count.
    Windows end every 30 s; a run (gaps-and-islands: window number minus its
    rank) is one episode, reported with its first window start, last window
    end, number of windows, peak mean AQI and peak anomaly count. The rank is
    taken per location over the resolved rollups, which hold one row per
    window, so a partition's size is bounded by the time span, not the
    number of readings.
    """
    ranges = [r for r in label_ranges_from(tables.threshold_rules(spark, base)) if r.label == label]
    if not ranges:
        raise ValueError(f"no label range named {label!r}")
    rollups = resolve_rollups(tables.window_rollups(spark, base).select(
        "location", "window_end", "avg_aqi", "anomaly_count", "batch_id"))
    high = rollups.filter(label_of(F.col("avg_aqi"), ranges) == label)
    step = F.floor(F.unix_seconds("window_end") / F.lit(30))
    rank = F.row_number().over(Window.partitionBy("location").orderBy("window_end"))
    islands = high.withColumn("island", step - rank)
    return islands.groupBy("location", "island").agg(
        (F.min("window_end") - F.expr("INTERVAL 60 SECONDS")).alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("avg_aqi").alias("peak_avg_aqi"),
        F.max("anomaly_count").alias("peak_anomaly_count"),
    ).drop("island")


def hourly_location_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per location and UTC hour: metric means, readings and anomaly share."""
    pts = resolve_points(tables.reading_points(spark, base))
    agg = pts.groupBy("location", utc_floor(F.col("event_time"), 3600).alias("hour")).agg(
        *[F.avg(m).alias(f"mean_{m}") for m in METRICS],
        F.count(F.lit(1)).alias("readings"),
        F.sum("is_anomaly").cast("bigint").alias("anomalies"),
    )
    return agg.withColumn("anomaly_share", F.col("anomalies") / F.col("readings"))


__all__ = [
    "total_readings", "total_anomalies", "current_temperature", "current_aqi", "temperature_series",
    "humidity_series", "co2_series", "aqi_series", "particulate_series", "recent_temperature",
    "anomalies_by_location", "anomaly_legend", "series_legends", "stat_panels", "threshold_band",
    "range_label", "aqi_label_counts", "dashboard_refresh", "hourly_location_profile",
]


# --- reference SQL (DuckDB), for the default now 2024-05-14 00:00 UTC -----------

def _points_between_sql(start: str, stop: str) -> str:
    return f"""
SELECT * FROM reading_points
WHERE event_time >= TIMESTAMPTZ '{start}+00' AND event_time < TIMESTAMPTZ '{stop}+00'
QUALIFY row_number() OVER (PARTITION BY sensor_id, location, event_time
                           ORDER BY batch_id DESC, write_offset DESC) = 1
"""


_LAST_HOUR = _points_between_sql("2024-05-13 23:00:00", "2024-05-14 00:00:00")
_LAST_5_MIN = _points_between_sql("2024-05-13 23:55:00", "2024-05-14 00:00:00")
_LAST_15_MIN = _points_between_sql("2024-05-13 23:45:00", "2024-05-14 00:00:00")

TOTAL_READINGS_SQL = f"SELECT count(temperature)::BIGINT AS total_readings FROM ({_LAST_HOUR}) p HAVING count(*) > 0"
TOTAL_ANOMALIES_SQL = (
    f"SELECT coalesce(sum(is_anomaly), 0)::BIGINT AS total_anomalies FROM ({_LAST_HOUR}) p HAVING count(*) > 0")
CURRENT_TEMPERATURE_SQL = (
    f"SELECT avg(temperature) AS current_temperature FROM ({_LAST_5_MIN}) p HAVING count(*) > 0")
CURRENT_AQI_SQL = f"SELECT avg(aqi) AS current_aqi FROM ({_LAST_5_MIN}) p HAVING count(*) > 0"


def _bucket_means_sql(field: str, points: str, stop: str, every_seconds: int = 30) -> str:
    return f"""
SELECT sensor_id, location,
       least(to_timestamp((floor(epoch_us(event_time) / {every_seconds * 1_000_000}) + 1) * {every_seconds}),
             TIMESTAMPTZ '{stop}+00') AS time,
       avg({field}) AS value
FROM ({points}) p GROUP BY ALL
"""


TEMPERATURE_SERIES_SQL = _bucket_means_sql("temperature", _LAST_15_MIN, "2024-05-14 00:00:00")
HUMIDITY_SERIES_SQL = _bucket_means_sql("humidity", _LAST_15_MIN, "2024-05-14 00:00:00")
CO2_SERIES_SQL = _bucket_means_sql("co2_ppm", _LAST_15_MIN, "2024-05-14 00:00:00")
AQI_SERIES_SQL = _bucket_means_sql("aqi", _LAST_15_MIN, "2024-05-14 00:00:00")
RECENT_TEMPERATURE_SQL = _bucket_means_sql("temperature", _LAST_5_MIN, "2024-05-14 00:00:00")
PARTICULATE_SERIES_SQL = f"""
SELECT 'PM2.5' AS result, * FROM ({_bucket_means_sql("pm2_5", _LAST_15_MIN, "2024-05-14 00:00:00")}) a
UNION ALL
SELECT 'PM10' AS result, * FROM ({_bucket_means_sql("pm10", _LAST_15_MIN, "2024-05-14 00:00:00")}) b
"""

_ROLLUPS_LAST_15_MIN = """
SELECT * FROM window_rollups
WHERE window_end >= TIMESTAMPTZ '2024-05-13 23:45:00+00' AND window_end < TIMESTAMPTZ '2024-05-14 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY location, window_end ORDER BY batch_id DESC) = 1
"""

ANOMALIES_BY_LOCATION_SQL = f"SELECT location, window_end, anomaly_count FROM ({_ROLLUPS_LAST_15_MIN}) r"

ANOMALY_LEGEND_SQL = f"""
SELECT location, sum(anomaly_count)::BIGINT AS sum_count, max(anomaly_count) AS max_count,
       arg_max(anomaly_count, window_end) AS last_count
FROM ({_ROLLUPS_LAST_15_MIN}) r GROUP BY location
"""

_SERIES_LONG = f"""
SELECT 'temperature_series' AS panel, NULL::VARCHAR AS result, * FROM ({TEMPERATURE_SERIES_SQL}) a
UNION ALL SELECT 'humidity_series', NULL, * FROM ({HUMIDITY_SERIES_SQL}) b
UNION ALL SELECT 'co2_series', NULL, * FROM ({CO2_SERIES_SQL}) c
UNION ALL SELECT 'aqi_series', NULL, * FROM ({AQI_SERIES_SQL}) d
UNION ALL SELECT 'particulate_series', * FROM ({PARTICULATE_SERIES_SQL}) e
"""

SERIES_LEGENDS_SQL = f"""
SELECT panel, result, sensor_id, location, avg(value) AS mean_value, max(value) AS max_value,
       CASE WHEN panel IN ('temperature_series', 'humidity_series') THEN min(value) END AS min_value,
       arg_max(value, time) AS last_value
FROM ({_SERIES_LONG}) s GROUP BY panel, result, sensor_id, location
"""

_RESOLVED = """
SELECT * FROM reading_points
QUALIFY row_number() OVER (PARTITION BY sensor_id, location, event_time
                           ORDER BY batch_id DESC, write_offset DESC) = 1
"""


def _band_sql(value: str, panel: str) -> str:
    return f"""(SELECT b.color FROM threshold_rules b
        WHERE b.rule_set = 'band' AND b.panel = '{panel}' AND {value} IS NOT NULL
          AND (b.lower_value IS NULL OR {value} >= b.lower_value OR isnan({value}))
        ORDER BY b.lower_value DESC NULLS LAST LIMIT 1)"""


def _label_sql(value: str) -> str:
    return f"""(SELECT l.label FROM threshold_rules l
        WHERE l.rule_set = 'label' AND {value} >= l.lower_value AND {value} <= l.upper_value
              AND NOT isnan({value})
        ORDER BY l.rule_id LIMIT 1)"""


THRESHOLD_BAND_SQL = f"""
SELECT sensor_id, location, event_time, aqi AS value, {_band_sql('p.aqi', 'current_aqi')} AS band
FROM ({_RESOLVED}) p
"""

RANGE_LABEL_SQL = f"""
SELECT sensor_id, location, event_time, aqi, {_label_sql('p.aqi')} AS label FROM ({_RESOLVED}) p
"""

AQI_LABEL_COUNTS_SQL = f"""
SELECT location, label, count(*)::BIGINT AS readings FROM ({RANGE_LABEL_SQL}) l GROUP BY location, label
"""

STAT_PANELS_SQL = f"""
WITH v AS (
  SELECT 'total_readings' AS panel, total_readings::DOUBLE AS value FROM ({TOTAL_READINGS_SQL}) a
  UNION ALL SELECT 'total_anomalies', total_anomalies::DOUBLE FROM ({TOTAL_ANOMALIES_SQL}) b
  UNION ALL SELECT 'current_temperature', current_temperature FROM ({CURRENT_TEMPERATURE_SQL}) c
  UNION ALL SELECT 'current_aqi', current_aqi FROM ({CURRENT_AQI_SQL}) d
)
SELECT panel, value,
       (SELECT b.color FROM threshold_rules b
        WHERE b.rule_set = 'band' AND b.panel = v.panel AND v.value IS NOT NULL
          AND (b.lower_value IS NULL OR v.value >= b.lower_value OR isnan(v.value))
        ORDER BY b.lower_value DESC NULLS LAST LIMIT 1) AS band,
       CASE WHEN panel = 'current_aqi' THEN {_label_sql('v.value')} END AS label
FROM v
"""

HOURLY_LOCATION_PROFILE_SQL = f"""
SELECT location, timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour,
       avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity, avg(co2_ppm) AS mean_co2_ppm,
       avg(pm2_5) AS mean_pm2_5, avg(pm10) AS mean_pm10, avg(aqi) AS mean_aqi,
       count(*)::BIGINT AS readings, sum(is_anomaly)::BIGINT AS anomalies,
       sum(is_anomaly) / count(*) AS anomaly_share
FROM ({_RESOLVED}) p GROUP BY ALL
"""

UNHEALTHY_AQI_EPISODES_SQL = """
WITH r AS (
  SELECT * FROM window_rollups
  QUALIFY row_number() OVER (PARTITION BY location, window_end ORDER BY batch_id DESC) = 1
),
h AS (
  SELECT *, floor(epoch(window_end) / 30) - row_number() OVER (PARTITION BY location ORDER BY window_end) AS island
  FROM r
  WHERE EXISTS (SELECT 1 FROM threshold_rules t WHERE rule_set = 'label' AND label = 'unhealthy'
                AND avg_aqi BETWEEN lower_value AND upper_value)
)
SELECT location, min(window_end) - INTERVAL 60 SECOND AS episode_start, max(window_end) AS episode_end,
       count(*)::BIGINT AS windows, max(avg_aqi) AS peak_avg_aqi, max(anomaly_count) AS peak_anomaly_count
FROM h GROUP BY location, island
"""
