"""Latest-write resolution: one row per key, the newest version winning.

The time-series store overwrites a point written again at the same key, and
the stream sinks append every version; readers resolve versions with this
operator. It shuffles once on the key (keys are high-cardinality, so no single
task receives a hot group) and keeps rank 1, which Spark plans as a
partial group limit before the shuffle and a final one after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], newest_first: list[str]) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``newest_first`` tuple.

    Exact repeats of a row collapse to one row. All columns are kept.
    """
    rank = "__version_rank"
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in newest_first])
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)
