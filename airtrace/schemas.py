"""Schemas, field lists and the default parameters of the telemetry model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The reading as a sensor sends it: eleven nullable fields, all optional.
READING_FIELDS = [
    ("sensor_id", T.StringType()),
    ("location", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timestamp", T.StringType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("co2_ppm", T.DoubleType()),
    ("pm2_5", T.DoubleType()),
    ("pm10", T.DoubleType()),
    ("aqi", T.DoubleType()),
]
READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])
READING_COLUMNS = [n for n, _ in READING_FIELDS]

# The six measured values stored for every reading point, in stored order.
METRICS = ["temperature", "humidity", "co2_ppm", "pm2_5", "pm10", "aqi"]

# The message log as a stream source delivers it (Kafka-compatible columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_offset", T.LongType(), False),
        T.StructField("topic_partition", T.IntegerType(), False),
        T.StructField("message_key", T.BinaryType(), True),
        T.StructField("message_value", T.BinaryType(), True),
        T.StructField("broker_time", T.TimestampType(), False),
    ]
)
MESSAGE_ID = ["topic_partition", "message_offset"]
# Arrival order of the log: later broker time, then partition, then offset.
ARRIVAL_ORDER = ["broker_time", "topic_partition", "message_offset"]

# Stored reading points (measurement sensor_reading).
POINT_KEY = ["sensor_id", "location", "event_time"]
POINT_COLUMNS = POINT_KEY + METRICS + ["is_anomaly"]
POINT_VERSION = ["batch_id", "write_offset"]
POINT_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in METRICS]
    + [
        T.StructField("is_anomaly", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("write_offset", T.LongType()),
    ]
)

# What tells the versions of a stored point apart, newest first: the arrival of
# its message, then the batch that wrote it. Rows of stores that kept no arrival
# columns have nulls there and count as older.
VERSION_ORDER = [*ARRIVAL_ORDER, "batch_id", "write_offset"]

# Stored window statistics (measurement sensor_aggregation).
ROLLUP_KEY = ["location", "window_end"]
ROLLUP_DOUBLE_FIELDS = [
    "avg_temperature",
    "avg_humidity",
    "avg_co2_ppm",
    "avg_aqi",
    "max_temperature",
    "min_temperature",
]
ROLLUP_INT_FIELDS = ["anomaly_count", "reading_count"]
ROLLUP_FIELDS = ROLLUP_DOUBLE_FIELDS + ROLLUP_INT_FIELDS
ROLLUP_COLUMNS = ROLLUP_KEY + ROLLUP_FIELDS
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in ROLLUP_DOUBLE_FIELDS]
    + [T.StructField(f, T.LongType()) for f in ROLLUP_INT_FIELDS]
    + [T.StructField("batch_id", T.LongType())]
)

# Measurement names of the time-series store.
READING_MEASUREMENT = "sensor_reading"
ROLLUP_MEASUREMENT = "sensor_aggregation"

# Location stored when a reading carries none.
UNKNOWN_LOCATION = "unknown"

# Sliding windows of the rollup: 60 s long, sliding by 30 s, 2 min watermark.
WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WATERMARK_DELAY = "2 minutes"

# Store retention period.
RETENTION = dt.timedelta(days=7)

# Default "now" of the bundled tables; queries take it as a parameter.
DEFAULT_NOW = dt.datetime(2024, 5, 14, 0, 0, 0, tzinfo=dt.timezone.utc)

# Default dashboard range and bucket size.
DEFAULT_RANGE = dt.timedelta(minutes=15)
DEFAULT_EVERY = dt.timedelta(seconds=30)
