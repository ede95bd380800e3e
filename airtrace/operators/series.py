"""Time-series operators over stored points.

Stored tables are wide (one row per point, one column per field); the long
view (measurement, tags, field, time, value) is produced only where a query
needs it, after filters and column pruning have reached the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrace.operators.latest import latest_per_key
from airtrace.schemas import (
    DEFAULT_NOW,
    DEFAULT_RANGE,
    METRICS,
    POINT_KEY,
    POINT_VERSION,
    READING_MEASUREMENT,
    ROLLUP_DOUBLE_FIELDS,
    ROLLUP_INT_FIELDS,
    ROLLUP_KEY,
    ROLLUP_MEASUREMENT,
)

Bound = dt.datetime | dt.timedelta | None

SERIES_KEYS = ["sensor_id", "location"]
# The date column by which a store of rows with this time is partitioned.
DATE_COLUMNS = {"event_time": "event_date", "window_end": "window_date"}
READING_FIELDS = METRICS + ["is_anomaly"]
ROLLUP_FIELDS_ALL = ROLLUP_DOUBLE_FIELDS + ROLLUP_INT_FIELDS


def as_utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def resolve_range(now: dt.datetime | None = None, start: Bound = None, stop: Bound = None,
                  default_span: dt.timedelta = DEFAULT_RANGE) -> tuple[dt.datetime, dt.datetime]:
    """Absolute (start, stop) from instants or offsets relative to ``now``.

    ``stop`` defaults to now and ``start`` to ``now - default_span``.
    """
    now = as_utc(now or DEFAULT_NOW)

    def bound(b: Bound, default: dt.datetime) -> dt.datetime:
        if b is None:
            return default
        if isinstance(b, dt.timedelta):
            return now + b
        return as_utc(b)

    return bound(start, now - default_span), bound(stop, now)


def time_range(df: DataFrame, start: dt.datetime, stop: dt.datetime, time_col: str = "event_time") -> DataFrame:
    """Rows with ``start <= time < stop``.

    The bounds are literals, so the predicate reaches the Parquet scan; if the
    rows have the date column of a partitioned store, whole partitions outside
    the range are skipped as well.
    """
    t = F.col(time_col)
    out = df.filter((t >= F.lit(as_utc(start))) & (t < F.lit(as_utc(stop))))
    date_col = DATE_COLUMNS.get(time_col)
    if date_col in df.columns:
        last = as_utc(stop) - dt.timedelta(microseconds=1)
        out = out.filter(F.col(date_col).between(F.lit(as_utc(start).date()), F.lit(last.date())))
    return out


def resolve_points(points: DataFrame) -> DataFrame:
    """Current value of each stored reading point (newest batch, then write offset)."""
    return latest_per_key(points, POINT_KEY, POINT_VERSION)


def resolve_rollups(rollups: DataFrame) -> DataFrame:
    """Final statistics per (location, window_end): the latest emitting batch wins."""
    return latest_per_key(rollups, ROLLUP_KEY, ["batch_id"])


def points_in_range(points: DataFrame, start: dt.datetime, stop: dt.datetime) -> DataFrame:
    """Resolved points in ``[start, stop)``.

    The point key contains the time, so filtering before resolving gives the
    same rows and lets the range reach the scan.
    """
    return resolve_points(time_range(points, start, stop))


def _double_fields(names: list[str]) -> list[Column]:
    return [F.col(n).cast("double").alias(n) for n in names]


def to_series(points: DataFrame | None, rollups: DataFrame | None) -> DataFrame:
    """Long rows (measurement, sensor_id, location, field, time, value).

    Seven rows per reading point and eight per rollup point; integer fields
    are widened to double; null values produce no row.
    """
    parts = []
    if points is not None:
        wide = points.select(
            F.lit(READING_MEASUREMENT).alias("measurement"), "sensor_id", "location",
            F.col("event_time").alias("time"), *_double_fields(READING_FIELDS),
        )
        parts.append(wide.unpivot(["measurement", "sensor_id", "location", "time"], READING_FIELDS,
                                  "field", "value"))
    if rollups is not None:
        wide = rollups.select(
            F.lit(ROLLUP_MEASUREMENT).alias("measurement"), F.lit(None).cast("string").alias("sensor_id"),
            "location", F.col("window_end").alias("time"), *_double_fields(ROLLUP_FIELDS_ALL),
        )
        parts.append(wide.unpivot(["measurement", "sensor_id", "location", "time"], ROLLUP_FIELDS_ALL,
                                  "field", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull()).select(
        "measurement", "sensor_id", "location", "field", "time", "value")


def select_series(points: DataFrame, rollups: DataFrame, measurement: str = READING_MEASUREMENT,
                  field: str = "temperature") -> DataFrame:
    """Series rows (sensor_id, location, time, value) of one measurement and field.

    Reads only that field's column of the wide table. An unknown measurement
    or field gives no rows.
    """
    schema = "sensor_id string, location string, time timestamp, value double"
    if measurement == READING_MEASUREMENT and field in READING_FIELDS:
        out = points.select("sensor_id", "location", F.col("event_time").alias("time"),
                            F.col(field).cast("double").alias("value"))
    elif measurement == ROLLUP_MEASUREMENT and field in ROLLUP_FIELDS_ALL:
        out = rollups.select(F.lit(None).cast("string").alias("sensor_id"), "location",
                             F.col("window_end").alias("time"), F.col(field).cast("double").alias("value"))
    else:
        return points.sparkSession.createDataFrame([], schema)
    return out.filter(F.col("value").isNotNull())


def series_count(points: DataFrame, field: str = "temperature", keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Points per series whose field is not null."""
    return points.groupBy(*keys).agg(F.count(field).alias("point_count"))


def series_sum(points: DataFrame, field: str = "is_anomaly", keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Sum of a field per series, as a double (NaN propagates)."""
    return points.groupBy(*keys).agg(F.sum(F.col(field).cast("double")).alias("total"))


def series_mean(points: DataFrame, field: str = "temperature", keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Mean of a field over all points of each series (not a mean of means)."""
    return points.groupBy(*keys).agg(F.avg(F.col(field).cast("double")).alias("mean_value"))


def duration_text(every: dt.timedelta) -> str:
    micros = int(round(every.total_seconds() * 1_000_000))
    if micros <= 0:
        raise ValueError("bucket size must be positive")
    return f"{micros} microseconds"


def downsample_many(points: DataFrame, fields: list[str], every: dt.timedelta, stop: dt.datetime,
                    keys: list[str] = SERIES_KEYS, time_col: str = "event_time") -> DataFrame:
    """Bucket means of several fields from one scan and one aggregation.

    Buckets are ``[k*every, (k+1)*every)`` from the epoch; empty buckets are
    omitted; ``time`` is the bucket end, or ``stop`` if that is earlier.
    Returns one column per field.
    """
    bucket = F.window(F.col(time_col), duration_text(every)).alias("bucket")
    agg = points.groupBy(*keys, bucket).agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in fields])
    return agg.select(*keys, F.least(F.col("bucket.end"), F.lit(as_utc(stop))).alias("time"), *fields)


def downsample(points: DataFrame, field: str, every: dt.timedelta, stop: dt.datetime,
               keys: list[str] = SERIES_KEYS, time_col: str = "event_time") -> DataFrame:
    """Mean of one field per series and bucket: (keys..., time, value)."""
    out = downsample_many(points, [field], every, stop, keys, time_col)
    return out.withColumnRenamed(field, "value")


def last_value(value: Column, time: Column) -> Column:
    """Value at the latest time whose value is not null (a later null never hides it)."""
    return F.max_by(value, F.when(value.isNotNull(), time))


def series_summary(series: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Legend reducers over bucket values: mean, max, min, sum and last."""
    v = F.col("value")
    return series.groupBy(*keys).agg(
        F.avg(v).alias("mean_value"),
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
        F.sum(v).alias("sum_value"),
        last_value(v, F.col("time")).alias("last_value"),
    )


def last_not_null(df: DataFrame, field: str, keys: list[str], time_col: str) -> DataFrame:
    """Latest non-null value of a field per key, with its time."""
    v = F.col(field).cast("double")
    t = F.when(v.isNotNull(), F.col(time_col))
    return (
        df.groupBy(*keys)
        .agg(F.max(t).alias("time"), F.max_by(v, t).alias("value"))
        .filter(F.col("time").isNotNull())
    )


def named_results(results: dict[str, DataFrame], name_col: str = "result") -> DataFrame:
    """Label each result with its name and return them together."""
    out = None
    for name, df in results.items():
        labelled = df.select(F.lit(name).alias(name_col), *df.columns)
        out = labelled if out is None else out.unionByName(labelled)
    if out is None:
        raise ValueError("no results")
    return out


def unpivot_named(wide: DataFrame, names: dict[str, str], ids: list[str], name_col: str = "result",
                  value_col: str = "value") -> DataFrame:
    """Wide per-field columns -> one row per (name, ids...), from a single scan.

    ``names`` maps each output name to its column. Equivalent to
    ``named_results`` over one result per column, without scanning twice.
    """
    pairs = F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(c).cast(T.DoubleType()).alias(value_col))
        for n, c in names.items()
    ])
    return wide.select(*ids, F.inline(pairs)).select(name_col, *ids, value_col)
