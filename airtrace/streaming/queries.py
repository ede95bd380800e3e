"""Structured Streaming queries of the telemetry job.

Sources deliver the message log (``MESSAGE_SCHEMA``): a Kafka topic in
production, or Parquet message files for replay, backfill and tests. Every
query keeps its offsets (and state) in its own checkpoint folder and writes
through ``foreachBatch`` into Parquet tables partitioned by a date and by the
micro-batch id, with dynamic partition overwrite. A batch that runs again
after a failure therefore replaces exactly its own partitions: output is
idempotent and the queries resume after a stop without losing or repeating
rows. Readers resolve the appended versions (``read_*`` functions).

* ``start_ingest``: every valid reading stored once however late (no
  watermark), rejects beside it, points written per batch logged.
* ``start_rollup``: sliding-window statistics as state under a watermark,
  emitted as running totals in update mode to a change log.
* ``start_alerts``, ``start_enrichment``, ``start_rejects``: stateless
  side streams.
* ``start_late_side_output``: readings the rollup ignored as late.
* ``run_telemetry_job``: one parsed stream feeding ingest and rollup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from airtrace.functions.rules import AnomalyRule, anomaly_flag, broken_rule_ids
from airtrace.operators import ingest as ops
from airtrace.operators.latest import latest_per_key
from airtrace.operators.registry import REGISTRY_COLUMNS, registry_view
from airtrace.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    METRICS,
    POINT_COLUMNS,
    POINT_KEY,
    ROLLUP_COLUMNS,
    ROLLUP_KEY,
    WATERMARK_DELAY,
    WINDOW_LENGTH,
    WINDOW_SLIDE,
)

READINGS_TRIGGER = {"processingTime": "5 seconds"}

# Schemas of the tables the streams write (for reading before any batch wrote).
_METRIC_COLS = ", ".join(f"{m} double" for m in METRICS)
READINGS_LOG_SCHEMA = (f"sensor_id string, location string, event_time timestamp, {_METRIC_COLS}, "
                       "is_anomaly bigint, broker_time timestamp, topic_partition int, message_offset bigint")
REJECTS_SCHEMA = ("topic_partition int, message_offset bigint, broker_time timestamp, message_value binary, "
                  "reason string")
ROLLUPS_LOG_SCHEMA = ("location string, window_end timestamp, avg_temperature double, avg_humidity double, "
                      "avg_co2_ppm double, avg_aqi double, max_temperature double, min_temperature double, "
                      "anomaly_count bigint, reading_count bigint, batch_id bigint")
ALERTS_SCHEMA = ("topic_partition int, message_offset bigint, sensor_id string, location string, "
                 "event_time timestamp, temperature double, humidity double, co2_ppm double, pm2_5 double, "
                 "aqi double, rule_ids array<bigint>")
ENRICHED_SCHEMA = ("topic_partition int, message_offset bigint, sensor_id string, sent_location string, "
                   "registry_location string, latitude double, longitude double, model string, is_active boolean")
LATE_SCHEMA = ("topic_partition int, message_offset bigint, sensor_id string, location string, "
               "event_time timestamp, broker_time timestamp, watermark timestamp, "
               "ignored_window_ends array<timestamp>")
BATCH_LOG_SCHEMA = "query string, batch_id bigint, measure string, value bigint"
ROLLUP_TRIGGER = {"processingTime": "30 seconds"}
#: Called with the session and the id of a batch once it is stored. If it fails, the batch runs again after a restart.
AfterBatch = Callable[[SparkSession, int], None]
#: Batch id of corrected windows in the rollup change log, above any batch of the stream.
RESTATED = 1 << 62
#: While this is on, Spark judges late rows by the watermark of one batch before.
STATEFUL_CHAINS = "spark.sql.streaming.statefulOperator.allowMultiple"


# --- sources ------------------------------------------------------------------

def message_files(spark: SparkSession, path: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of Parquet files with a fixed schema.

    Files are taken in arrival (modification-time) order; with
    ``max_files_per_trigger`` each micro-batch reads at most that many files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                   max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """The message log read from a Kafka topic (needs the Kafka connector).

    Lost offsets (expired segments) do not fail the query. ``min_partitions``
    splits large offset ranges so a batch uses more tasks than the topic
    has partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("message_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
        F.col("timestamp").alias("broker_time"),
    )


# --- shared sink plumbing -------------------------------------------------------

@dataclass
class StreamPaths:
    """Folders of one streaming job: its tables and its checkpoints."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def rollups(self) -> str:
        return f"{self.root}/window_rollups"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"

    @property
    def late(self) -> str:
        return f"{self.root}/late_readings"

    @property
    def batch_log(self) -> str:
        return f"{self.root}/batch_log"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by a stream, or an empty one if no batch wrote any row yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def _trigger(writer, trigger: dict):
    return writer.trigger(**trigger)


# --- raw readings ---------------------------------------------------------------


def read_readings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The stored readings: latest message per point by (broker_time, partition, offset)."""
    log = _read(spark, paths.readings, READINGS_LOG_SCHEMA)
    return latest_per_key(log, POINT_KEY, ARRIVAL_ORDER).select(*POINT_COLUMNS)


def read_rejects(spark: SparkSession, paths: StreamPaths, quarantine: bool = False) -> DataFrame:
    """Distinct rejected messages with their reason, as the ingest or the quarantine stream stored them."""
    return _read(spark, paths.quarantine if quarantine else paths.rejects, REJECTS_SCHEMA).dropDuplicates(MESSAGE_ID).select(
        "topic_partition", "message_offset", "broker_time", "message_value", "reason")


# --- window rollup --------------------------------------------------------------

def _seconds(duration: str) -> float:
    value, unit = duration.split()
    return float(value) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60}[unit]


def read_rollups(spark: SparkSession, paths: StreamPaths, restated: bool = True) -> DataFrame:
    """Final window statistics: the latest emitting batch per (location, window_end).

    Without ``restated`` as the stream left them, before any correction.
    """
    log = _read(spark, paths.rollups, ROLLUPS_LOG_SCHEMA)
    log = log if restated else log.filter(F.col("batch_id") < RESTATED)
    return latest_per_key(log, ROLLUP_KEY, ["batch_id"]).select(*ROLLUP_COLUMNS)


# --- side streams ----------------------------------------------------------------


def read_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read(spark, paths.alerts, ALERTS_SCHEMA).dropDuplicates(MESSAGE_ID).select(
        "topic_partition", "message_offset", "sensor_id", "location", "event_time", "temperature",
        "humidity", "co2_ppm", "pm2_5", "aqi", "rule_ids")


def read_enriched(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read(spark, paths.enriched, ENRICHED_SCHEMA).dropDuplicates(MESSAGE_ID).select(
        "topic_partition", "message_offset", "sensor_id", "sent_location", *REGISTRY_COLUMNS)


def _greatest_event_before(spark: SparkSession, log_path: str, query: str, batch_id: int) -> int | None:
    """The greatest event time (epoch microseconds) that earlier batches have logged."""
    log = _read(spark, log_path, BATCH_LOG_SCHEMA).filter((F.col("query") == query) & (F.col("batch_id") < batch_id))
    return log.filter("measure = 'max_event_us'").agg(F.max("value")).first()[0]


def read_late(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read(spark, paths.late, LATE_SCHEMA).dropDuplicates(MESSAGE_ID).select(
        "topic_partition", "message_offset", "sensor_id", "location", "event_time", "broker_time",
        "watermark", "ignored_window_ends")


def read_batch_log(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read(spark, paths.batch_log, BATCH_LOG_SCHEMA).select("query", "batch_id", "measure", "value")


# --- the job ----------------------------------------------------------------------


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until each query has processed all input (availableNow queries stop)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

