"""Store maintenance and export: compaction, retention, merge, line protocol, messages.

The stored tables keep every written version of a point (the stream sinks
append, replays repeat). Readers resolve versions with the latest-write rule;
the maintenance jobs here rewrite the tables in resolved form and expire old
dates, one date partition at a time where the layout allows it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.functions.lineproto import field_value, line, line_time, tag_value
from airtrace.operators.ingest import ingest_readings, store_defaults, timed_readings
from airtrace.operators.latest import latest_per_key
from airtrace.operators.series import DATE_COLUMNS, as_utc, resolve_points, resolve_rollups
from airtrace.schemas import (
    ARRIVAL_ORDER,
    DEFAULT_NOW,
    METRICS,
    POINT_COLUMNS,
    POINT_KEY,
    POINT_SCHEMA,
    READING_MEASUREMENT,
    RETENTION,
    ROLLUP_DOUBLE_FIELDS,
    ROLLUP_INT_FIELDS,
    ROLLUP_MEASUREMENT,
    ROLLUP_SCHEMA,
    VERSION_ORDER,
)
from airtrace.plans.ingest import INGEST_READINGS_SQL
from airtrace.session import new_work_dir
from airtrace.sources import dated, store, tables

STORED_POINT_COLUMNS = [f.name for f in POINT_SCHEMA.fields]
STORED_ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]
EVENT_DATE = "event_date"
WINDOW_DATE = "window_date"


# --- resolution -------------------------------------------------------------

def compact_reading_points(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored point, the newest write (batch_id, then write_offset) winning."""
    return resolve_points(tables.reading_points(spark, base)).select(*STORED_POINT_COLUMNS)


def compact_window_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Final statistics per (location, window_end): the latest emitting batch wins."""
    return resolve_rollups(tables.window_rollups(spark, base)).select(*STORED_ROLLUP_COLUMNS)


# --- retention --------------------------------------------------------------

def retention_cutoff(now: dt.datetime = DEFAULT_NOW, keep: dt.timedelta = RETENTION) -> dt.datetime:
    return as_utc(now) - keep


def expire(points: DataFrame, now: dt.datetime = DEFAULT_NOW, keep: dt.timedelta = RETENTION,
           time_col: str = "event_time") -> DataFrame:
    """Rows with ``time >= now - keep``: a row exactly ``keep`` old stays, future rows stay."""
    cutoff, date_col = retention_cutoff(now, keep), DATE_COLUMNS.get(time_col)
    if date_col in points.columns:
        points = points.filter(F.col(date_col) >= F.lit(cutoff.date()))
    return points.filter(F.col(time_col) >= F.lit(cutoff))


def apply_retention(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW,
                    keep: dt.timedelta = RETENTION) -> DataFrame:
    """Stored rows inside the retention period, every version and repeat kept."""
    return expire(tables.reading_points(spark, base), now, keep).select(*STORED_POINT_COLUMNS)


def compact_and_expire(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW,
                       keep: dt.timedelta = RETENTION) -> DataFrame:
    """Resolved points inside the retention period.

    Expiry runs first: the filter reaches the scan (and the date partitions
    of a partitioned store), so expired rows are neither read nor shuffled.
    """
    return resolve_points(expire(tables.reading_points(spark, base), now, keep)).select(*STORED_POINT_COLUMNS)


# --- jobs that rewrite stored tables -----------------------------------------

VERSION_TYPES = dict(zip(VERSION_ORDER, ["timestamp", "int", "bigint", "bigint", "bigint"]))


STORE_SCHEMA = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in POINT_SCHEMA.fields if f.name in POINT_COLUMNS]
                         + [f"{c} {t}" for c, t in VERSION_TYPES.items()])


def with_versions(points: DataFrame) -> DataFrame:
    """Points with every column that orders their versions, null where a store kept none."""
    missing = {c: F.lit(None).cast(t) for c, t in VERSION_TYPES.items() if c not in points.columns}
    return points.withColumns(missing) if missing else points


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Stored readings with their version columns, as compaction, merge or retention left them. Empty if there is no store."""
    return dated.read(spark, dated.current(spark, path, EVENT_DATE), STORE_SCHEMA)


def current_points(points: DataFrame) -> DataFrame:
    """The newest version of each stored point, with its version columns."""
    return latest_per_key(with_versions(points).select(*POINT_COLUMNS, *VERSION_ORDER), POINT_KEY, VERSION_ORDER)


def compact_store(points: DataFrame, path: str, now: dt.datetime = DEFAULT_NOW, keep: dt.timedelta = RETENTION) -> None:
    """Nightly maintenance: the resolved, unexpired ``points`` become the whole content of the store.

    ``points`` may be what ingest wrote, the store itself (``read_store``) or both.
    Expired dates are pruned from the scan, so they are never read. Readers see the
    store's old content until the job has succeeded.
    """
    dates = dated.current(points.sparkSession, path, EVENT_DATE)
    dated.replace(current_points(expire(points, now, keep)), dates, "event_time", drop=dates.changes)


def compact_dates(spark: SparkSession, path: str, days: list[dt.date]) -> None:
    """Resolve the points of some dates of a store.

    A point's key contains its time, so versions of a point never cross a date:
    a daily job can compact the dates that received writes and reads no others.
    """
    dates = dated.current(spark, path, EVENT_DATE)
    dated.replace(current_points(dated.read(spark, dates, STORE_SCHEMA, days)), dates, "event_time")


def compact_rollup_log(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite a rollup change log as its final statistics, one row per window.

    The log is partitioned by window date (and batch); the result is written
    as a new table partitioned by window date.
    """
    log = spark.read.parquet(source)
    final = resolve_rollups(log).select(*STORED_ROLLUP_COLUMNS)
    store.write_new_table(store.with_date(final, "window_end", WINDOW_DATE), target, [WINDOW_DATE])


def expire_store(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW, keep: dt.timedelta = RETENTION) -> None:
    """Drop the expired dates of a store and rewrite the one that straddles the cutoff.

    Expired dates leave the store's list without being read. Readers see the store
    before or after the job, never in between.
    """
    cutoff, dates = retention_cutoff(now, keep), dated.current(spark, path, EVENT_DATE)
    expired, last = [day for day in dates.changes if day < cutoff.date()], cutoff.date()
    if last in dates.changes:
        kept = expire(dated.read(spark, dates, STORE_SCHEMA, [last]), now, keep)
        dated.replace(kept, dates, "event_time", drop=[*expired, last])
    else:
        dated.drop(spark, dates, expired)


# --- merge a new batch into the store ------------------------------------------

def merge_points(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: points of ``batch`` replace stored points with the same key.

    Both sides are unioned and resolved in one shuffle on the point key. The
    message that arrived last wins, and any message wins over a stored row
    without arrival columns, so merging a batch again changes nothing.
    """
    columns = [*POINT_COLUMNS, *VERSION_ORDER]
    return current_points(with_versions(existing).select(*columns).unionByName(with_versions(batch).select(*columns)))


def merge_readings_into_store(spark: SparkSession, base: str) -> DataFrame:
    """The store after upserting the ingested message log into it."""
    batch = store_defaults(timed_readings(tables.messages(spark, base), dedupe=False))
    return merge_points(tables.reading_points(spark, base), batch).select(*POINT_COLUMNS)


def merge_batch_job(spark: SparkSession, messages: DataFrame, path: str) -> list[dt.date]:
    """Upsert one batch of messages into a store, rewriting only the dates it touches, which are returned.

    The decoded batch is checkpointed, as it is read for its dates and for its
    points. Readers see all touched dates as they were, or all of them merged.
    """
    batch = store.with_date(store_defaults(timed_readings(messages, dedupe=False)), "event_time", EVENT_DATE).checkpoint()
    days, dates = [row[0] for row in batch.select(EVENT_DATE).distinct().collect()], dated.current(spark, path, EVENT_DATE)
    if days:
        dated.replace(merge_points(dated.read(spark, dates, STORE_SCHEMA, days), batch), dates, "event_time")
    return days


# --- exports ----------------------------------------------------------------

def reading_lines(points: DataFrame) -> DataFrame:
    """(sensor_id, location, event_time, line) for resolved reading points."""
    text = line(
        READING_MEASUREMENT,
        tags=[("location", F.col("location")), ("sensor_id", F.col("sensor_id"))],
        floats=[(m, F.col(m)) for m in METRICS],
        ints=[("is_anomaly", F.col("is_anomaly"))],
        time=F.col("event_time"),
    )
    return points.select("sensor_id", "location", "event_time", text.alias("line"))


def rollup_lines(rollups: DataFrame) -> DataFrame:
    """(location, window_end, line) for resolved window statistics."""
    text = line(
        ROLLUP_MEASUREMENT,
        tags=[("location", F.col("location"))],
        floats=[(f, F.col(f)) for f in ROLLUP_DOUBLE_FIELDS],
        ints=[(f, F.col(f)) for f in ROLLUP_INT_FIELDS],
        time=F.col("window_end"),
    )
    return rollups.select("location", "window_end", text.alias("line"))


def export_line_protocol(spark: SparkSession, base: str) -> DataFrame:
    """Line-protocol text of every current reading point."""
    return reading_lines(resolve_points(tables.reading_points(spark, base)))


def export_rollup_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line-protocol text of every resolved window statistic."""
    return rollup_lines(resolve_rollups(tables.window_rollups(spark, base)))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files, one line per record."""
    lines.select("line").write.mode("errorifexists").text(path)


def read_reading_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reading points from files that ``write_lines`` wrote, one row per line.

    A tag that a line leaves out is empty, a metric that it leaves out is null.
    """
    text = F.col("value")
    return spark.read.text(path).select(
        tag_value(text, "sensor_id").alias("sensor_id"), tag_value(text, "location").alias("location"),
        line_time(text).alias("event_time"), *[field_value(text, m).cast("double").alias(m) for m in METRICS],
        field_value(text, "is_anomaly").cast("bigint").alias("is_anomaly"))


def export_line_protocol_files(spark: SparkSession, base: str) -> DataFrame:
    """Every current reading point written to line-protocol files and read back from them."""
    path = new_work_dir(spark, "line_protocol")
    write_lines(export_line_protocol(spark, base), path)
    return read_reading_lines(spark, path)


def send_lines(lines: DataFrame, writer: Callable[[list[str]], None], chunk_size: int = 5000) -> None:
    """Hand each partition's lines to ``writer`` in chunks of at most ``chunk_size``.

    Runs on the executors (``foreachPartition``); ``writer`` must be
    picklable and is called once per chunk, e.g. one bulk write request.
    """
    def send_partition(rows: Iterable) -> None:
        chunk: list[str] = []
        for row in rows:
            chunk.append(row[0])
            if len(chunk) >= chunk_size:
                writer(chunk)
                chunk = []
        if chunk:
            writer(chunk)

    lines.select("line").foreachPartition(send_partition)


def encode_points(points: DataFrame) -> DataFrame:
    """Keyed JSON messages for resolved points, the inverse of decoding.

    Key: sensor_id as UTF-8. Value: sensor_id, location, timestamp (ISO-8601
    UTC, six fractional digits, +00:00) and the six metrics; NaN and infinite
    values are written as null.
    """
    def finite(c: str):
        v = F.col(c)
        return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v).alias(c)

    body = F.struct(F.col("sensor_id"), F.col("location"), F.col("event_time").alias("timestamp"),
                    *[finite(m) for m in METRICS])
    options = {"ignoreNullFields": "false", "timeZone": "UTC",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return points.select(
        "sensor_id", "location", "event_time",
        F.encode(F.col("sensor_id"), "UTF-8").alias("message_key"),
        F.encode(F.to_json(body, options), "UTF-8").alias("message_value"),
    )


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Current stored readings as keyed JSON messages."""
    return encode_points(resolve_points(tables.reading_points(spark, base)))


def write_messages(messages: DataFrame, path: str, partitions: int = 12) -> None:
    """Write encoded messages as Parquet files with the message log's columns, for replay.

    A message's log partition follows from its key; offsets are unique and
    rise with the written order, and the event time stands for the broker's.
    """
    messages.select(
        F.monotonically_increasing_id().alias("message_offset"),
        F.pmod(F.xxhash64("message_key"), F.lit(partitions)).cast("int").alias("topic_partition"),
        "message_key", "message_value", F.col("event_time").alias("broker_time"),
    ).write.mode("errorifexists").parquet(path)


def replay_stored_readings(spark: SparkSession, base: str) -> DataFrame:
    """The store rebuilt from its own points: published as a new message log, which is then ingested.

    Points are published in the order in which they were stored, so of two that
    coincide once an empty location is 'unknown', the later one stays.
    """
    path = new_work_dir(spark, "replayed_messages")
    points = resolve_points(tables.reading_points(spark, base)).orderBy("batch_id", "write_offset")
    write_messages(encode_points(points), path)
    return ingest_readings(spark.read.parquet(path))


def publish_messages(messages: DataFrame, servers: str, topic: str) -> None:
    """Send encoded messages to a Kafka topic (needs the Kafka connector)."""
    messages.select(F.col("message_key").alias("key"), F.col("message_value").alias("value")).write.format(
        "kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


__all__ = [
    "compact_reading_points", "compact_window_rollups", "apply_retention", "compact_and_expire",
    "merge_readings_into_store", "export_line_protocol", "export_rollup_lines", "encode_messages",
    "export_line_protocol_files", "replay_stored_readings",
]


# --- reference SQL (DuckDB) ---------------------------------------------------

RESOLVED_POINTS_SQL = """
SELECT sensor_id, location, event_time, temperature, humidity, co2_ppm, pm2_5, pm10, aqi, is_anomaly,
       batch_id, write_offset
FROM reading_points
QUALIFY row_number() OVER (PARTITION BY sensor_id, location, event_time
                           ORDER BY batch_id DESC, write_offset DESC) = 1
"""

RESOLVED_ROLLUPS_SQL = """
SELECT location, window_end, avg_temperature, avg_humidity, avg_co2_ppm, avg_aqi, max_temperature,
       min_temperature, anomaly_count, reading_count, batch_id
FROM window_rollups
QUALIFY row_number() OVER (PARTITION BY location, window_end ORDER BY batch_id DESC) = 1
"""

COMPACT_READING_POINTS_SQL = RESOLVED_POINTS_SQL
COMPACT_WINDOW_ROLLUPS_SQL = RESOLVED_ROLLUPS_SQL

APPLY_RETENTION_SQL = """
SELECT sensor_id, location, event_time, temperature, humidity, co2_ppm, pm2_5, pm10, aqi, is_anomaly,
       batch_id, write_offset
FROM reading_points WHERE event_time >= TIMESTAMPTZ '2024-05-07 00:00:00+00'
"""

COMPACT_AND_EXPIRE_SQL = f"""
SELECT * FROM ({RESOLVED_POINTS_SQL}) p WHERE event_time >= TIMESTAMPTZ '2024-05-07 00:00:00+00'
"""

MERGE_READINGS_INTO_STORE_SQL = f"""
WITH new AS ({INGEST_READINGS_SQL}),
old AS (
  SELECT sensor_id, location, event_time, temperature, humidity, co2_ppm, pm2_5, pm10, aqi, is_anomaly
  FROM ({RESOLVED_POINTS_SQL}) p
)
SELECT * FROM new
UNION ALL
SELECT o.* FROM old o ANTI JOIN new n
  ON o.sensor_id = n.sensor_id AND o.location = n.location AND o.event_time = n.event_time
"""

# Metrics as a line or a message carries them: NaN and infinite values are left out.
_SENT_POINTS_SQL = f"""
SELECT * REPLACE ({", ".join(f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in METRICS)})
FROM ({RESOLVED_POINTS_SQL}) p
"""

EXPORT_LINE_PROTOCOL_FILES_SQL = f"SELECT {', '.join(POINT_COLUMNS)} FROM ({_SENT_POINTS_SQL}) s"

REPLAY_STORED_READINGS_SQL = f"""
SELECT sensor_id, CASE WHEN location = '' THEN 'unknown' ELSE location END AS location, event_time,
       {", ".join(f"coalesce({m}, 0.0) AS {m}" for m in METRICS)},
       CASE WHEN temperature > 38 OR temperature < -5 OR humidity > 92 OR co2_ppm > 1000 OR pm2_5 > 50
            OR aqi > 150 THEN 1 ELSE 0 END::BIGINT AS is_anomaly
FROM ({_SENT_POINTS_SQL}) s
QUALIFY row_number() OVER (PARTITION BY sensor_id, CASE WHEN location = '' THEN 'unknown' ELSE location END, event_time
                           ORDER BY batch_id DESC, write_offset DESC) = 1
"""
