"""Export of a running telemetry job to an outside database, as line protocol.

Each micro-batch is stored first. Its stored rows are then sent: the batch's newest
value of each reading point, and the current totals of every window that it changed.
If a delivery fails, so does the batch; when the job starts again from its checkpoint,
the same batch is stored over itself and sent again. A database that keeps the last
line of each point therefore ends up with every point, whatever failed in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrace.functions.lineproto import field_texts, line_time, tag_value
from airtrace.operators.latest import latest_per_key
from airtrace.plans.store import reading_lines, rollup_lines
from airtrace.schemas import (
    ARRIVAL_ORDER, POINT_KEY, READING_MEASUREMENT, ROLLUP_MEASUREMENT)
from airtrace.sources.delivery import LineTarget, deliver
from airtrace.streaming import queries as sq


def _stored_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What one batch wrote to a table partitioned by date and batch, if anything."""
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/*/batch_id={batch_id}")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None


def start_export(messages: DataFrame, paths: sq.StreamPaths, target: LineTarget, readings_trigger: dict | None = None,
                 rollup_trigger: dict | None = None, chunk: int = 5000) -> list[StreamingQuery]:
    """The queries of the telemetry job, each of whose batches is also sent to ``target``.

    Deliveries are named ``<measurement>-<batch id>``. Both queries keep their own checkpoints.
    """
    def send_readings(spark: SparkSession, batch_id: int) -> None:
        stored = _stored_batch(spark, paths.readings, batch_id)
        if stored is not None:
            deliver(reading_lines(latest_per_key(stored, POINT_KEY, ARRIVAL_ORDER)), target, f"{READING_MEASUREMENT}-{batch_id}", chunk)

    def send_rollups(spark: SparkSession, batch_id: int) -> None:
        stored = _stored_batch(spark, paths.rollups, batch_id)
        if stored is not None:
            deliver(rollup_lines(stored), target, f"{ROLLUP_MEASUREMENT}-{batch_id}", chunk)

    return [sq.start_ingest(messages, paths, readings_trigger, after=send_readings),
            sq.start_rollup(messages, paths, rollup_trigger, after=send_rollups)]


def drain_with_restarts(start: Callable[[], list[StreamingQuery]], restarts: int = 3) -> None:
    """Run queries over all available input, and start them again from their checkpoints when one fails."""
    for left in reversed(range(restarts + 1)):
        running = start()
        try:
            sq.drain(running)
            return
        except StreamingQueryException:
            for query in running:
                query.stop()
            if not left:
                raise


def read_delivered_points(spark: SparkSession, folder: str) -> DataFrame:
    """What a database would hold after the deliveries that a ``FolderTarget`` kept: one row per point and field.

    Of the lines for one point, that of the latest batch counts. sensor_id is null
    for window statistics, and an empty tag is an empty string.
    """
    text, file = F.col("value"), F.col("_metadata.file_path")
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        text, F.regexp_extract(text, r"^(\w+)[, ]", 1).alias("measurement"),
        F.regexp_extract(file, r"-(\d+)/[^/]*$", 1).cast("bigint").alias("batch_id"))
    tags = lines.select(
        "measurement", F.when(F.col("measurement") == READING_MEASUREMENT, tag_value(text, "sensor_id")).alias("sensor_id"),
        tag_value(text, "location").alias("location"), line_time(text).alias("time"), "batch_id", "value")
    latest = latest_per_key(tags, ["measurement", "sensor_id", "location", "time"], ["batch_id"])
    fields = latest.select("measurement", "sensor_id", "location", "time", F.explode(field_texts(text)).alias("field", "text"))
    return fields.select("measurement", "sensor_id", "location", "field", "time", F.col("text").cast("double").alias("value"))
