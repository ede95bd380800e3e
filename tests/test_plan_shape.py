"""The physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import re
from airtrace.plans import dashboard, quality, store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", plan)


def test_registry_join_is_broadcast(spark, data_root):
    plan = plan_of(quality.attach_registry(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_compaction_shuffles_once_on_the_point_key(spark, data_root):
    plan = plan_of(store.compact_reading_points(spark, f"{data_root}/sf0.001"))
    assert exchanges(plan) == ["hashpartitioning"]
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_resolves_store_and_batch_in_one_shuffle(spark, data_root):
    plan = plan_of(store.merge_readings_into_store(spark, f"{data_root}/sf0.001"))
    assert "Join" not in plan
    assert exchanges(plan).count("hashpartitioning") == 1


def test_stat_panels_scan_the_points_once(spark, data_root):
    plan = plan_of(dashboard.stat_values(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 1


def test_late_readings_decode_the_log_once(spark, data_root):
    # Without adaptive execution, the plan shows before the run which shuffles are used again.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(quality.late_readings(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_readings_from_the_registered_place_are_not_shuffled(spark, data_root):
    above, below = re.split(r"Exchange hashpartitioning\(topic_partition#\d+, message_offset#\d+L, \d+\)",
                            plan_of(quality.location_mismatch(spark, f"{data_root}/sf0.001")))
    assert "LeftSemi" in below and "LeftSemi" not in above
