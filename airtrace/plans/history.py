"""History that outlives the stored points: summaries of each series and minute.

A summary holds the number of points and, for each metric, their sum, minimum and
maximum, so summaries combine into those of any longer period. They are kept in a
table of their own, date by date, and are made anew for the dates that a batch of
messages touches. Panels over long ranges read them instead of the points.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.functions.decode import utc_floor
from airtrace.operators.series import SERIES_KEYS, as_utc, duration_text
from airtrace.plans.store import EVENT_DATE, MERGE_READINGS_INTO_STORE_SQL, STORE_SCHEMA, compact_store, merge_batch_job
from airtrace.schemas import METRICS
from airtrace.session import new_work_dir
from airtrace.sources import dated, tables

PARTS = [f"{m}_{part}" for m in METRICS for part in ("sum", "min", "max")]
SUMMARY_SCHEMA = ", ".join(["sensor_id string, location string, minute timestamp, point_count bigint", *[f"{p} double" for p in PARTS]])
EVER = dt.timedelta(days=100_000)


def summarise(points: DataFrame) -> DataFrame:
    """One row per series and minute with a point. NaN makes a sum NaN and is greater than any number."""
    measures = [f(m).alias(f"{m}_{part}") for m in METRICS for part, f in (("sum", F.sum), ("min", F.min), ("max", F.max))]
    return points.groupBy(*SERIES_KEYS, utc_floor(F.col("event_time"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("point_count"), *measures)


def refresh_history(spark: SparkSession, store_path: str, history_path: str, days: list[dt.date] | None = None) -> None:
    """Make the summaries of some dates anew from the store's points, or those of all its dates."""
    points, history = dated.current(spark, store_path, EVENT_DATE), dated.current(spark, history_path, EVENT_DATE)
    days = list(points.changes) if days is None else days
    dated.replace(summarise(dated.read(spark, points, STORE_SCHEMA, days)), history, "minute", drop=days)


def merge_with_history(spark: SparkSession, messages: DataFrame, store_path: str, history_path: str) -> None:
    """Upsert a batch of messages into the store and bring the summaries up to date.

    Only the dates that the batch touches are read and written. Once the points of a
    date have expired, its summaries are final: messages that come later still don't
    change them, as they can't be told from points already counted.
    """
    before = dated.current(spark, store_path, EVENT_DATE).changes
    touched = merge_batch_job(spark, messages, store_path)
    known = dated.current(spark, history_path, EVENT_DATE).changes
    days = [day for day in touched if day in before or day not in known]
    if days:
        refresh_history(spark, store_path, history_path, days)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All summaries: series, minute, point_count and the parts of each metric."""
    return dated.read(spark, dated.current(spark, path, EVENT_DATE), SUMMARY_SCHEMA)


def combined(summaries: DataFrame, every: dt.timedelta) -> DataFrame:
    """Summaries of longer buckets, a whole number of minutes each; ``bucket`` has start and end."""
    if every % dt.timedelta(minutes=1):
        raise ValueError("buckets must be whole minutes")
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    return summaries.groupBy(*SERIES_KEYS, F.window("minute", duration_text(every)).alias("bucket")).agg(
        F.sum("point_count").alias("point_count"), *[merge[p.rsplit("_", 1)[1]](p).alias(p) for p in PARTS])


def downsampled_history(summaries: DataFrame, field: str, every: dt.timedelta, start: dt.datetime, stop: dt.datetime) -> DataFrame:
    """Bucket means of a metric per series, as ``operators.series.downsample`` gives them from the points.

    ``start`` and ``stop`` are whole minutes.
    """
    start, stop = as_utc(start), as_utc(stop)
    in_range = summaries.filter((F.col(EVENT_DATE) >= F.lit(start.date())) & (F.col(EVENT_DATE) <= F.lit(stop.date()))
                                & (F.col("minute") >= F.lit(start)) & (F.col("minute") < F.lit(stop)))
    return combined(in_range, every).select(
        *SERIES_KEYS, F.least(F.col("bucket.end"), F.lit(stop)).alias("time"), (F.col(f"{field}_sum") / F.col("point_count")).alias("value"))


def hourly_history(summaries: DataFrame) -> DataFrame:
    """Points, mean, minimum and maximum of each metric per series and UTC hour."""
    metrics = F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), (F.col(f"{m}_sum") / F.col("point_count")).alias("mean_value"),
                 F.col(f"{m}_min").alias("min_value"), F.col(f"{m}_max").alias("max_value")) for m in METRICS]))
    return combined(summaries, dt.timedelta(hours=1)).select(
        *SERIES_KEYS, F.col("bucket.start").alias("hour"), "point_count", metrics).select(
        *SERIES_KEYS, "metric", "hour", "point_count", "mean_value", "min_value", "max_value")


def long_range_history(spark: SparkSession, base: str) -> DataFrame:
    """Hourly history of every sensor, from summaries of the stored points that a batch of messages has updated."""
    work = new_work_dir(spark, "long_range_history")
    compact_store(tables.reading_points(spark, base), f"{work}/points", keep=EVER)
    refresh_history(spark, f"{work}/points", f"{work}/history")
    merge_with_history(spark, tables.messages(spark, base), f"{work}/points", f"{work}/history")
    return hourly_history(read_history(spark, f"{work}/history"))


# --- reference SQL (DuckDB) ---------------------------------------------------

LONG_RANGE_HISTORY_SQL = f"""
WITH points AS ({MERGE_READINGS_INTO_STORE_SQL}),
fields AS (
  SELECT sensor_id, location, to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour,
         unnest([{", ".join(f"'{m}'" for m in METRICS)}]) AS metric, unnest([{", ".join(METRICS)}]) AS value FROM points
)
SELECT sensor_id, location, metric, hour, count(*) AS point_count, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM fields GROUP BY ALL
"""
