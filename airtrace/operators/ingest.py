"""Ingest: message log -> decoded, timed, flagged readings -> stored points.

The pipeline is the same for batch and streaming input:

``decode_messages`` (fields and event time) -> ``require_sensor_id`` ->
``flag_anomalies`` -> ``default_location`` -> ``store_defaults``.

Zero-filling of missing metrics happens only at the store boundary
(``store_defaults``): anomaly flags and window statistics see the values as
sent, with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrace.functions.decode import is_json_object, parse_event_time, parse_reading, reading_field
from airtrace.functions.rules import AnomalyRule, anomaly_flag
from airtrace.operators.latest import latest_per_key
from airtrace.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_ID,
    METRICS,
    POINT_COLUMNS,
    POINT_KEY,
    READING_COLUMNS,
    UNKNOWN_LOCATION,
)

_PARSED = "__parsed"
_DECODED = "__decoded"
#: Messages that one task keeps or compares at most, on average.
PART_ROWS = 250_000


def distinct_messages(df: DataFrame, log_rows: int = 0) -> DataFrame:
    """One row per (topic_partition, message_offset).

    Rows equal in those two columns are copies of one message (replayed log
    segments repeat whole rows), so every column derived from a message is
    equal across its copies and a plain ``distinct`` keeps exactly one row
    per id. Apply it to the narrowest frame that still carries the id, so the
    shuffle moves only those columns.

    Copies are rare, so rows are dealt out by id before they are compared: no
    task collects all messages of its part of the log. There are several parts
    for each core, and more for a log of many rows (``log_rows``). This bounds the
    memory of this step and of the aggregation that often follows in the same task.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism,
                -(-log_rows // PART_ROWS))
    return df.repartition(parts, *MESSAGE_ID).distinct()


def decode_messages(messages: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Decode each message value into the eleven reading fields.

    Adds ``message_key`` as text, ``decodable`` (the value is one UTF-8 JSON
    object), the reading fields (all null when not decodable) and
    ``event_time`` parsed from ``timestamp``. ``keep`` lists the log columns
    carried along (default: id and broker time) and ``fields`` the reading fields
    to decode (default: all, and ``event_time``).

    The decoded fields pass through a generator (``inline`` over a
    one-element array). Filters on them therefore stay above the decode
    instead of being pushed below it with the parse copied into the filter,
    so each message is parsed once however many filters follow. The fields
    are computed in a projection below it, because Spark compiles those,
    while it interprets a generator's own expressions row by row.
    """
    keep = ["topic_partition", "message_offset", "broker_time"] if keep is None else keep
    text = F.col("__text")
    parsed = F.col(_PARSED)
    decodable = is_json_object(text, parsed)
    event_time = [] if fields else [F.when(decodable, parse_event_time(parsed["value"]["timestamp"])).alias("event_time")]
    decoded = F.struct(
        decodable.alias("decodable"),
        *[F.when(decodable, reading_field(text, parsed, c)).alias(c) for c in fields or READING_COLUMNS],
        *event_time,
    )
    return (
        messages.select(
            *keep,
            F.col("message_key").cast("string").alias("message_key"),
            F.col("message_value").cast("string").alias("__text"),
        )
        .withColumn(_PARSED, parse_reading(text, fields))
        .withColumn(_DECODED, decoded)
        .select(*keep, "message_key", F.inline(F.array(_DECODED)))
    )


def require_sensor_id(decoded: DataFrame) -> DataFrame:
    """Keep readings whose sensor_id field is present and not null.

    Undecodable values have a null id, so they are dropped too; an empty or
    numeric id is kept as its text.
    """
    return decoded.filter(F.col("sensor_id").isNotNull())


def flag_anomalies(readings: DataFrame, rules: list[AnomalyRule] | None = None) -> DataFrame:
    """Add the three-valued ``is_anomaly`` flag (see ``rules.anomaly_flag``)."""
    return readings.withColumn("is_anomaly", anomaly_flag(rules))


def default_location(readings: DataFrame) -> DataFrame:
    """A null or empty location becomes 'unknown'; other values are kept as sent."""
    loc = F.col("location")
    return readings.withColumn(
        "location", F.when(loc.isNull() | (loc == ""), F.lit(UNKNOWN_LOCATION)).otherwise(loc)
    )


def store_defaults(readings: DataFrame) -> DataFrame:
    """Write-time defaults: null metrics -> 0.0 (NaN kept), flag -> 1/0."""
    filled = default_location(readings)
    return filled.select(
        *[c for c in filled.columns if c not in METRICS and c != "is_anomaly"],
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in METRICS],
        F.when(F.col("is_anomaly"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("is_anomaly"),
    )


READING_OUTPUT = ["message_key", "sensor_id", "location", "latitude", "longitude", "event_time",
                  *METRICS, "is_anomaly"]


def timed_readings(
    messages: DataFrame,
    rules: list[AnomalyRule] | None = None,
    dedupe: bool = True,
    keep: list[str] | None = None,
    columns: list[str] | None = None,
    log_rows: int = 0,
) -> DataFrame:
    """Readings ingest keeps, before the latest-write rule.

    Decoded, with a sensor id and a valid event time, location defaulted and
    the anomaly flag as a nullable boolean. ``keep`` names the log columns
    carried along and ``columns`` the reading columns returned (default: all).
    With ``dedupe`` each message id counts once (needed wherever readings are
    counted); the de-duplication shuffles only the selected columns, in more parts
    if ``log_rows`` says that the log is long.
    """
    keep = ["topic_partition", "message_offset", "broker_time"] if keep is None else keep
    columns = READING_OUTPUT if columns is None else columns
    decoded = require_sensor_id(decode_messages(messages, keep=keep))
    timed = decoded.filter(F.col("event_time").isNotNull())
    flagged = default_location(flag_anomalies(timed, rules))
    out = flagged.select(*keep, *columns)
    return distinct_messages(out, log_rows) if dedupe else out


def ingest_readings(messages: DataFrame, rules: list[AnomalyRule] | None = None) -> DataFrame:
    """The stored readings table: one row per (sensor_id, location, event_time).

    The message with the greatest (broker_time, topic_partition,
    message_offset) wins, as the store overwrites a point written again.
    Copies of one message share that ordering, so the same resolution also
    collapses them; no separate de-duplication shuffle is needed.
    """
    kept = timed_readings(messages, rules, dedupe=False)
    latest = latest_per_key(kept, POINT_KEY, ARRIVAL_ORDER)
    return store_defaults(latest).select(*POINT_COLUMNS)


def reject_reason() -> Column:
    """Why a decoded message is not stored (null when it is stored).

    'undecodable' (value is not one JSON object), 'no_sensor_id' (field null
    or absent), 'no_event_time' (timestamp missing or not ISO-8601).
    """
    return (
        F.when(~F.col("decodable"), F.lit("undecodable"))
        .when(F.col("sensor_id").isNull(), F.lit("no_sensor_id"))
        .when(F.col("event_time").isNull(), F.lit("no_event_time"))
    )


def reject_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages that are not stored, with their reason and raw value."""
    return decoded.select("topic_partition", "message_offset", "broker_time", "message_value",
                          reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message ingest does not store, with the first reason.

    'undecodable' (value is not one JSON object), 'no_sensor_id' (field null
    or absent), 'no_event_time' (timestamp missing or not ISO-8601).
    """
    decoded = decode_messages(messages, keep=["topic_partition", "message_offset", "broker_time", "message_value"])
    return distinct_messages(reject_rows(decoded))
