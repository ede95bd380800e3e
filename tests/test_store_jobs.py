"""Jobs that write the stored tables: compaction, retention, merge and exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airtrace.plans import store
from airtrace.sources import dated
from comparing import rows_match

NOW = dt.datetime(2024, 5, 14, tzinfo=dt.timezone.utc)


def rows(df, columns=None):
    return [tuple(r) for r in df.select(*(columns or store.STORED_POINT_COLUMNS)).collect()]


ALL = dt.timedelta(days=10_000)


def test_expiry_drops_whole_dates_and_rewrites_only_the_straddling_one(spark, data_root, tmp_path):
    base, path = f"{data_root}/sf0.001", str(tmp_path / "store")
    store.compact_store(spark.read.parquet(f"{base}/reading_points.parquet"), path, keep=ALL)
    before = dated.current(spark, path, "event_date")
    reader, expected = store.read_store(spark, path), rows(store.compact_reading_points(spark, base))
    cutoff = dt.datetime(2024, 5, 9, 12, tzinfo=dt.timezone.utc)
    store.expire_store(spark, path, cutoff + dt.timedelta(days=7))
    after = dated.current(spark, path, "event_date")
    assert min(before.changes) < cutoff.date() == min(after.changes)
    assert {d for d in after.changes if after.changes[d] != before.changes[d]} == {cutoff.date()}
    ok, why = rows_match(rows(store.read_store(spark, path)), [r for r in expected if r[2].replace(tzinfo=dt.timezone.utc) >= cutoff])
    assert ok, why
    # A reader that began before the job still finds every row it saw.
    ok, why = rows_match(rows(reader), expected)
    assert ok, why
    assert len(dated.unused_folders(spark, after)) == len([d for d in before.changes if d <= cutoff.date()])
    # When all dates are expired, none is read and none is left.
    store.expire_store(spark, path, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert dated.current(spark, path, "event_date").changes == {} and store.read_store(spark, path).count() == 0


def test_a_job_with_an_outdated_list_changes_nothing(spark, data_root, tmp_path):
    path = str(tmp_path / "store")
    points = spark.read.parquet(f"{data_root}/sf0.001/reading_points.parquet")
    outdated = dated.current(spark, path, "event_date")
    store.compact_store(points, path, keep=ALL)
    current = dated.current(spark, path, "event_date")
    with pytest.raises(AnalysisException):
        dated.replace(points.limit(5), outdated, "event_time")
    assert dated.current(spark, path, "event_date") == current


def test_lines_are_written_and_sent_in_chunks(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    lines = store.export_line_protocol(spark, base)
    out = str(tmp_path / "lines")
    store.write_lines(lines, out)
    text = spark.read.text(out)
    assert text.count() == lines.count()
    sink = str(tmp_path / "sent")

    def writer(chunk: list[str]) -> None:
        import os
        import uuid

        os.makedirs(sink, exist_ok=True)
        assert len(chunk) <= 100
        with open(os.path.join(sink, uuid.uuid4().hex), "w") as f:
            f.write("\n".join(chunk))

    store.send_lines(lines, writer, chunk_size=100)
    import os

    sent = []
    for name in os.listdir(sink):
        with open(os.path.join(sink, name)) as f:
            sent.extend(f.read().split("\n"))
    assert sorted(sent) == sorted(r["line"] for r in lines.collect())


def test_messages_written_for_replay(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    out = str(tmp_path / "messages")
    store.write_messages(store.encode_messages(spark, base), out)
    assert spark.read.parquet(out).count() == store.compact_reading_points(spark, base).count()


def test_rollup_lines_cover_every_window(spark, data_root):
    base = f"{data_root}/sf0.001"
    lines = store.export_rollup_lines(spark, base).collect()
    assert len(lines) == store.compact_window_rollups(spark, base).count()
    assert all(r["line"].startswith("sensor_aggregation") and " reading_count=" not in r["line"] for r in lines)
    assert all("reading_count=" in r["line"] and r["line"].rsplit(" ", 1)[1].isdigit() for r in lines)


def test_compact_dates_rewrites_only_those(spark, data_root, tmp_path):
    base, path = f"{data_root}/odd", str(tmp_path / "store")
    points = store.with_versions(spark.read.parquet(f"{base}/reading_points.parquet"))
    dated.replace(points, dated.current(spark, path, "event_date"), "event_time")
    before, day = dated.current(spark, path, "event_date"), dt.date(2024, 5, 13)
    store.compact_dates(spark, path, [day])
    after = dated.current(spark, path, "event_date")
    assert {d for d in after.changes if after.changes[d] != before.changes[d]} == {day}
    got = store.read_store(spark, path).filter(F.col("event_date") == F.lit(day))
    expected = store.compact_reading_points(spark, base).filter(F.to_date("event_time") == F.lit(day))
    ok, why = rows_match(rows(got), rows(expected))
    assert ok, why
    assert store.read_store(spark, path).filter(F.col("event_date") != F.lit(day)).count() == points.filter(
        F.to_date("event_time") != F.lit(day)).count()
