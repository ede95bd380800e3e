"""Anomaly rules, colour bands, labels, the derived index and clamping."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from airtrace.functions import rules
from airtrace.functions.scalar import clamp_and_round_metric, derive_aqi
from airtrace.schemas import METRICS

NAN = float("nan")


def flag_of(spark, **values):
    row = {m: values.get(m, 0.0 if m != "co2_ppm" else 400.0) for m in METRICS}
    for k, v in values.items():
        row[k] = v
    df = spark.createDataFrame([tuple(row[m] for m in METRICS)], ", ".join(f"{m} double" for m in METRICS))
    return df.select(rules.anomaly_flag().alias("f")).first()["f"]


@pytest.mark.parametrize("metric, limit", [("temperature", 38.0), ("temperature", -5.0), ("humidity", 92.0),
                                           ("co2_ppm", 1000.0), ("pm2_5", 50.0), ("aqi", 150.0)])
def test_value_on_a_limit_does_not_fire(spark, metric, limit):
    assert flag_of(spark, **{metric: limit}) is False


@pytest.mark.parametrize("metric, value", [("temperature", 38.01), ("temperature", -5.01), ("humidity", 92.01),
                                           ("co2_ppm", 1000.01), ("pm2_5", 50.01), ("aqi", 150.01)])
def test_value_past_a_limit_fires(spark, metric, value):
    assert flag_of(spark, **{metric: value}) is True


def test_three_valued_flag(spark):
    assert flag_of(spark, pm10=9999.0) is False
    assert flag_of(spark, temperature=None) is None
    assert flag_of(spark, temperature=None, aqi=151.0) is True
    assert flag_of(spark, temperature=NAN) is True


def test_rules_from_table_match_defaults(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/threshold_rules.parquet")
    assert rules.anomaly_rules_from(table) == rules.DEFAULT_ANOMALY_RULES
    assert rules.label_ranges_from(table) == rules.DEFAULT_LABELS
    for panel in rules.DEFAULT_BANDS:
        assert rules.band_steps_from(table, panel) == rules.default_band_steps(panel)


def test_broken_rule_ids(spark):
    df = spark.createDataFrame([(39.0, 95.0, 400.0, 60.0, 0.0, 10.0)], ", ".join(f"{m} double" for m in METRICS))
    assert df.select(rules.broken_rule_ids().alias("r")).first()["r"] == [100, 102, 104]


@pytest.mark.parametrize("value, color", [(49.9, "green"), (50.0, "yellow"), (100.0, "orange"), (150.0, "red"),
                                          (-3.0, "green"), (NAN, "red"), (None, None)])
def test_aqi_band(spark, value, color):
    _, steps = rules.default_band_steps("current_aqi")
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(rules.band(F.col("v"), steps).alias("b")).first()["b"] == color


@pytest.mark.parametrize("value, label", [(50.0, "good"), (50.5, None), (51.0, "moderate"), (101.0, "unhealthy"),
                                          (501.0, None), (0.0, "good"), (-1.0, None), (NAN, None), (None, None)])
def test_aqi_label(spark, value, label):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(rules.range_label(F.col("v")).alias("l")).first()["l"] == label


def test_overlapping_labels_prefer_smallest_rule_id(spark):
    ranges = [rules.LabelRange(2, 0.0, 10.0, "second"), rules.LabelRange(1, 5.0, 20.0, "first")]
    df = spark.createDataFrame([(7.0,), (3.0,)], "v double")
    got = [r["l"] for r in df.select(rules.range_label(F.col("v"), ranges).alias("l")).collect()]
    assert got == ["first", "second"]


@pytest.mark.parametrize("pm, aqi", [(0.0, 0.0), (11.8, 50.0), (35.41, 150.0), (35.42, 150.1), (50.0, 211.9),
                                     (200.0, 500.0), (None, None)])
def test_derive_aqi(spark, pm, aqi):
    df = spark.createDataFrame([(pm,)], "pm2_5 double")
    assert df.select(derive_aqi(F.col("pm2_5")).alias("a")).first()["a"] == aqi


def test_derive_aqi_keeps_nan(spark):
    df = spark.createDataFrame([(NAN,)], "pm2_5 double")
    assert math.isnan(df.select(derive_aqi(F.col("pm2_5")).alias("a")).first()["a"])


@pytest.mark.parametrize("metric, value, expected", [
    ("humidity", 104.0, 100.0), ("humidity", -1.0, 0.0), ("humidity", 55.555, 55.56),
    ("co2_ppm", 250.0, 300.0), ("co2_ppm", 420.25, 420.3), ("pm2_5", -2.0, 0.0), ("pm10", -2.0, 0.0),
    ("temperature", 2.675, 2.68), ("temperature", -2.675, -2.68), ("temperature", None, None),
])
def test_clamp_and_round(spark, metric, value, expected):
    df = spark.createDataFrame([(value,)], f"{metric} double")
    assert df.select(clamp_and_round_metric(metric)).first()[0] == expected


def test_clamp_keeps_nan(spark):
    df = spark.createDataFrame([(NAN,)], "humidity double")
    assert math.isnan(df.select(clamp_and_round_metric("humidity")).first()[0])
