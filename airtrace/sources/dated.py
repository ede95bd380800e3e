"""Stored tables whose dates are replaced while others read them.

A table is a folder with the rows under ``dates/change=<id>/<date column>=<date>/``
and, under ``list/``, one small file per version that names the change holding
each date's current rows. A job writes its rows as a new change, which nobody reads
yet, and then publishes a list; readers take the newest list. So a reader sees the
old rows of all dates or the new ones, and what it is reading is never removed.

Changes and lists that are no longer current stay until the owner of the storage
removes them (``unused_folders`` names the former). Run one writing job at a time: a
job whose list is outdated when it publishes fails and leaves the table as it is.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.sources.store import with_date

LIST_SCHEMA = "version bigint, changes map<string,string>"


@dataclass(frozen=True)
class Dates:
    """What one version of the list says: the change that holds each date."""

    path: str
    date_col: str
    version: int
    changes: dict[dt.date, str]


def current(spark: SparkSession, path: str, date_col: str) -> Dates:
    """The newest list of the table at ``path``; version 0 without dates if nothing was published."""
    try:
        # Only the names of the lists are read here.
        newest = _files(spark, f"{path}/list", "*.json").agg(F.max("path")).first()[0]
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        newest = None
    if newest is None:
        return Dates(path, date_col, 0, {})
    row = spark.read.schema(LIST_SCHEMA).json(newest).first()
    return Dates(path, date_col, row["version"], {dt.date.fromisoformat(day): c for day, c in (row["changes"] or {}).items()})


def read(spark: SparkSession, dates: Dates, schema: str, only: Iterable[dt.date] | None = None) -> DataFrame:
    """The rows of all dates, or of some, with the date column. Other folders are neither listed nor read."""
    wanted = set(dates.changes if only is None else only)
    folders = [f"{dates.path}/dates/change={change}/{dates.date_col}={day}" for day, change in dates.changes.items() if day in wanted]
    whole = f"{schema}, {dates.date_col} date"
    if not folders:
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).option("basePath", f"{dates.path}/dates").parquet(*folders).drop("change")


def replace(rows: DataFrame, dates: Dates, time_col: str, drop: Iterable[dt.date] = ()) -> None:
    """Publish ``rows`` as the new content of their dates, and take the dates of ``drop`` from the list.

    ``dates`` is the list that the job has read; if another was published since, the
    job fails and changes nothing. A date of ``drop`` that has rows is replaced. All
    other dates stay as they are.
    """
    spark, change = rows.sparkSession, uuid.uuid4().hex
    folder = f"{dates.path}/dates/change={change}"
    with_date(rows, time_col, dates.date_col).write.mode("errorifexists").partitionBy(dates.date_col).parquet(folder)
    written = spark.read.schema(f"{dates.date_col} date").parquet(folder).select(dates.date_col).distinct().collect()
    _publish(spark, dates, drop, {row[0]: change for row in written})


def drop(spark: SparkSession, dates: Dates, days: Iterable[dt.date]) -> None:
    """Take days from the list. Their rows are neither read nor written."""
    days = set(days) & set(dates.changes)
    if days:
        _publish(spark, dates, days, {})


def unused_folders(spark: SparkSession, dates: Dates) -> list[str]:
    """Folders with rows that the list does not name, for the owner of the storage to remove."""
    parts = [F.regexp_extract("path", r"^(.*/change=(\w+)/\w+=([0-9-]+))/", i).alias(f"p{i}") for i in (1, 2, 3)]
    folders = _files(spark, f"{dates.path}/dates", "*.parquet").select(*parts).distinct().collect()
    return sorted(folder for folder, change, day in folders if dates.changes.get(dt.date.fromisoformat(day)) != change)


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The paths of the files below a folder, whose content is not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", pattern).load(folder).select("path")


def _publish(spark: SparkSession, dates: Dates, drop: Iterable[dt.date], new: dict[dt.date, str]) -> None:
    changes = {day: change for day, change in dates.changes.items() if day not in set(drop)} | new
    row = [(dates.version + 1, {str(day): change for day, change in changes.items()})]
    spark.createDataFrame(row, LIST_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{dates.path}/list/version={dates.version + 1:012d}")
