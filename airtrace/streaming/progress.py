"""What running queries report about themselves: progress of each batch, and the windows they still keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from airtrace.sources import store
from airtrace.streaming import queries as sq

PROGRESS_SCHEMA = ("query string, batch_id bigint, started timestamp, duration_ms bigint, rows_in bigint, "
                   "rows_dropped_late bigint, state_rows bigint, state_bytes bigint")


class ProgressLog(StreamingQueryListener):
    """Stores a row for each batch of the session's named queries below ``path``.

    Register it with ``spark.streams.addListener``. Spark calls it outside the
    batches, so a slow write delays none. A batch that ran again replaces its row.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if not progress.name:
            return
        total = lambda measure: sum(getattr(operator, measure) for operator in progress.stateOperators)
        row = (progress.name, progress.batchId, progress.timestamp, progress.durationMs.get("triggerExecution", 0),
               progress.numInputRows, total("numRowsDroppedByWatermark"), total("numRowsTotal"), total("memoryUsedBytes"))
        rows = self.spark.createDataFrame([row], PROGRESS_SCHEMA.replace("started timestamp", "started string"))
        store.overwrite_partitions(rows.withColumn("started", rows.started.cast("timestamp")), self.path, ["query", "batch_id"])

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """The stored progress of all batches."""
    names = [field.split()[0] for field in PROGRESS_SCHEMA.split(", ")]
    return sq._read(spark, path, PROGRESS_SCHEMA).select(*names)


def open_windows(spark: SparkSession, paths: sq.StreamPaths, name: str = "rollup") -> DataFrame:
    """(location, window_end) of the windows that the rollup keeps as state, as its last finished batch left them."""
    checkpoint = paths.checkpoint(name)
    operators = spark.read.format("state-metadata").load(checkpoint).filter("operatorName = 'stateStoreSave'")
    return spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).load(checkpoint).select("key.*")
