"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtrace.session import new_work_dir

#: Words are runs of characters other than the six ASCII spaces.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
#: How many words a task may remember results for, and how long they may be: some 40 MB at most.
REMEMBERED, LONGEST_REMEMBERED = 1 << 17, 64


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage, so that what several later steps read is computed once
    and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null. Builds no array of the words."""
    marks = F.translate(F.regexp_replace(text, WORD, "x"), SPACE_CHARS, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def map_slices(
    df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, rows: int = 500,
) -> DataFrame:
    """``df.mapInPandas`` with at most ``rows`` rows at a time.

    Spark hands over batches of 10,000 rows. Only a slice of them becomes Python
    objects at once here, which bounds a task's memory where texts are long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(i, rows).to_pandas() for batch in batches for i in range(0, len(batch), rows))
        for made in function(slices):
            yield pa.RecordBatch.from_pandas(made, arrow_schema, preserve_index=False)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(run, schema)
