"""Tags, fields and times read back from line-protocol text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airtrace.functions.lineproto import field_texts, field_value, line, line_time, tag_value


def test_lines_read_back(spark):
    # Made-up values with every character that needs an escape.
    tags = ["plain", "a b,c=d", "back\\slash\\", "\\n is no line break", "two\nlines\r\n\tand a tab", ",x=1 y=2", "é🙂", "", None]
    times = [dt.datetime(2024, 5, 6, 1, 2, 3, 456789), dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    rows = [(tag, value, time) for tag in tags for value in (1.5e-9, float("nan"), None) for time in times]
    points = spark.createDataFrame(rows, "tag string, v double, t timestamp")
    text = line("m", [("x", F.col("tag"))], [("y", F.col("v"))], [("n", F.lit(7))], F.col("t"))
    found = points.withColumn("line", text).select(
        "*", tag_value(F.col("line"), "x").alias("tag_read"), field_value(F.col("line"), "y").cast("double").alias("v_read"),
        field_value(F.col("line"), "n").alias("n_read"), line_time(F.col("line")).alias("t_read")).collect()
    for r in found:
        assert not set("\n\r\t") & set(r["line"])
        assert r["tag_read"] == (r["tag"] or "")
        assert r["v_read"] == (1.5e-9 if r["v"] == 1.5e-9 else None)
        assert (r["n_read"], r["t_read"]) == ("7", r["t"])


def test_all_fields_of_a_line(spark):
    # The lines are made up for the test.
    lines = spark.createDataFrame([(r"m,x=a\ b\,y\=1 v=1.5E-7,n=-12i -5",), ("m n=3i 7",)], "line string")
    assert [r[0] for r in lines.select(field_texts(F.col("line"))).collect()] == [{"v": "1.5E-7", "n": "-12"}, {"n": "3"}]
