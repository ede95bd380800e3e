"""Replay of an archived message log, and correction of the windows that lost late readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrace.functions.rules import AnomalyRule
from airtrace.operators import ingest as ops
from airtrace.operators.windows import assign_window_ends, rollup_aggregates
from airtrace.schemas import MESSAGE_SCHEMA, ROLLUP_COLUMNS, ROLLUP_KEY
from airtrace.sources import store
from airtrace.streaming import queries as sq

#: A batch without data would only evict state, which the next file's batch does as well.
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

Starter = Callable[[DataFrame, sq.StreamPaths, dict], StreamingQuery]


def replay_archive(archive: DataFrame, folder: str, paths: sq.StreamPaths, starters: list[Starter]) -> None:
    """Run streams over an archive, each value of ``archive_file`` as one micro-batch, in ascending order.

    An archive file's messages are added to ``folder``, and all streams take
    them up and stop before the next file's arrive. In between, offsets, state
    and watermark are kept by the checkpoints alone. The list of file numbers
    is all that reaches the driver.
    """
    spark = archive.sparkSession
    numbers = [r[0] for r in archive.select("archive_file").distinct().orderBy("archive_file").collect()]
    before = spark.conf.get(IDLE_BATCHES)
    spark.conf.set(IDLE_BATCHES, "false")
    try:
        for number in numbers:
            archive.filter(F.col("archive_file").eqNullSafe(number)).select(*MESSAGE_SCHEMA.names).write.mode(
                "append").parquet(folder)
            arrived = sq.message_files(spark, folder)
            sq.drain([start(arrived, paths, {"availableNow": True}) for start in starters])
    finally:
        spark.conf.set(IDLE_BATCHES, before)


def restate_windows(messages: DataFrame, paths: sq.StreamPaths, rules: list[AnomalyRule] | None = None) -> DataFrame:
    """Recompute each window that the late side output lists, from all readings of ``messages``.

    The corrections go to the rollup change log under a batch id above all of
    the stream's, so ``read_rollups`` returns them from then on; running this
    again replaces them. Returns them with ``streamed_count``, the readings that
    the stream had counted (0 for a window that it never emitted).
    """
    spark = messages.sparkSession
    late = sq.read_late(spark, paths).select(
        "location", F.explode("ignored_window_ends").alias("window_end")).distinct()
    readings = ops.timed_readings(
        messages, rules, keep=["topic_partition", "message_offset"],
        columns=["location", "event_time", "temperature", "humidity", "co2_ppm", "aqi", "is_anomaly"])
    whole = assign_window_ends(readings).join(late, ROLLUP_KEY, "left_semi").groupBy(*ROLLUP_KEY).agg(*rollup_aggregates())
    store.write_batch(whole.select(*ROLLUP_COLUMNS), paths.rollups, sq.RESTATED, "window_end", "window_date")
    streamed = sq.read_rollups(spark, paths, restated=False).select(*ROLLUP_KEY, F.col("reading_count").alias("streamed"))
    return sq.read_rollups(spark, paths).join(late, ROLLUP_KEY, "left_semi").join(streamed, ROLLUP_KEY, "left").select(
        *ROLLUP_COLUMNS, F.coalesce("streamed", F.lit(0)).cast("bigint").alias("streamed_count")
    ).filter("streamed_count < reading_count")
