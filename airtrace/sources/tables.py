"""Readers for the message log and the stored tables.

Each table lives at ``<base>/<name>.parquet`` (a file or a folder of files).
Readers return lazy DataFrames; filters and column selections applied later
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "sensor_messages"
ARCHIVE = "message_archive"
REGISTRY = "sensor_registry"
READING_POINTS = "reading_points"
WINDOW_ROLLUPS = "window_rollups"
THRESHOLD_RULES = "threshold_rules"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A Parquet row group is never split, so a log stored as a few large row
    groups would be decoded (the CPU-heavy step) by a few tasks. Such a scan
    is redistributed round-robin; a large log, whose scan already has at
    least ``min_partitions`` partitions, is left as it is.
    """
    if df.isStreaming:
        return df
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The raw message log: message_offset, topic_partition, message_key, message_value, broker_time."""
    return spread(read_table(spark, base, MESSAGES))


def message_count(spark: SparkSession, base: str) -> int:
    """Rows of the raw message log, which Spark takes from the Parquet footers."""
    return read_table(spark, base, MESSAGES).count()


def message_archive(spark: SparkSession, base: str) -> DataFrame:
    """An archived message log: the columns of the log and ``archive_file``, which rises with broker time."""
    return read_table(spark, base, ARCHIVE)


def registry(spark: SparkSession, base: str) -> DataFrame:
    """One row per registered sensor."""
    return read_table(spark, base, REGISTRY)


def reading_points(spark: SparkSession, base: str) -> DataFrame:
    """Stored reading points, every written version."""
    return read_table(spark, base, READING_POINTS)


def window_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Change log of per-location window statistics, every emitted version."""
    return read_table(spark, base, WINDOW_ROLLUPS)


def threshold_rules(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly rules, dashboard bands and labels (configuration)."""
    return read_table(spark, base, THRESHOLD_RULES)
