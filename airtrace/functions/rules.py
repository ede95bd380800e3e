"""Threshold rules: anomaly flags, dashboard colour bands and value labels.

Rules are small configuration. They come either from the defaults below or
from a ``threshold_rules`` table (``rule_id, rule_set, panel, metric,
comparison, lower_value, upper_value, color, label``), which is read once per
query on the driver, checked for size, and compiled into one column
expression, so the per-row work stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AnomalyRule:
    rule_id: int
    metric: str
    comparison: str  # '>' or '<', strict
    limit: float


@dataclass(frozen=True)
class BandStep:
    lower: float | None  # None for the base band, which holds every smaller value
    color: str


@dataclass(frozen=True)
class LabelRange:
    rule_id: int
    lower: float
    upper: float
    label: str


# Anomaly rules of the ingest job: (metric, comparison, limit), strict.
DEFAULT_ANOMALY_RULES = [
    AnomalyRule(100, "temperature", ">", 38.0),
    AnomalyRule(101, "temperature", "<", -5.0),
    AnomalyRule(102, "humidity", ">", 92.0),
    AnomalyRule(103, "co2_ppm", ">", 1000.0),
    AnomalyRule(104, "pm2_5", ">", 50.0),
    AnomalyRule(105, "aqi", ">", 150.0),
]

# Dashboard colour steps per panel: (panel, metric, [(lower_value, color)]).
DEFAULT_BANDS = {
    "total_readings": ("temperature", [(None, "blue")]),
    "total_anomalies": ("is_anomaly", [(None, "green"), (5.0, "orange"), (20.0, "red")]),
    "current_temperature": (
        "temperature",
        [(None, "blue"), (10.0, "green"), (30.0, "orange"), (38.0, "red")],
    ),
    "current_aqi": ("aqi", [(None, "green"), (50.0, "yellow"), (100.0, "orange"), (150.0, "red")]),
    "temperature_series": ("temperature", [(None, "green"), (38.0, "red")]),
    "humidity_series": ("humidity", [(None, "green"), (92.0, "red")]),
    "co2_series": ("co2_ppm", [(None, "green"), (700.0, "orange"), (1000.0, "red")]),
    "aqi_series": ("aqi", [(None, "green"), (50.0, "yellow"), (100.0, "orange"), (150.0, "red")]),
    "particulate_series": ("pm2_5", [(None, "green"), (35.0, "orange"), (50.0, "red")]),
    "anomalies_by_location": ("anomaly_count", [(None, "green"), (1.0, "red")]),
}

# Air-quality labels of the current_aqi panel: closed ranges (inclusive ends).
DEFAULT_LABELS = [
    LabelRange(134, 0.0, 50.0, "good"),
    LabelRange(135, 51.0, 100.0, "moderate"),
    LabelRange(136, 101.0, 500.0, "unhealthy"),
]

# Upper bound on the rule rows read to the driver; the table is configuration.
MAX_RULE_ROWS = 10_000


@dataclass(frozen=True)
class RuleSet:
    """All rules of a threshold_rules table, read to the driver once."""

    anomaly: list[AnomalyRule]
    bands: dict[str, tuple[str, list[BandStep]]]
    labels: list[LabelRange]

    def band_steps(self, panel: str) -> tuple[str, list[BandStep]]:
        if panel not in self.bands:
            raise ValueError(f"no band rules for panel {panel!r}")
        return self.bands[panel]


def load_rules(rules: DataFrame) -> RuleSet:
    """Read a threshold_rules table (configuration, size-checked) into a RuleSet."""
    rows = rules.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"more than {MAX_RULE_ROWS} rule rows; not configuration")
    rows = sorted(rows, key=lambda r: r["rule_id"])
    anomaly, labels, bands = [], [], {}
    for r in rows:
        if r["rule_set"] == "anomaly":
            if r["comparison"] not in (">", "<"):
                raise ValueError(f"anomaly rule {r['rule_id']}: comparison {r['comparison']!r}")
            anomaly.append(AnomalyRule(int(r["rule_id"]), r["metric"], r["comparison"], float(r["lower_value"])))
        elif r["rule_set"] == "label":
            labels.append(LabelRange(int(r["rule_id"]), float(r["lower_value"]), float(r["upper_value"]), r["label"]))
        elif r["rule_set"] == "band":
            lower = None if r["lower_value"] is None else float(r["lower_value"])
            _, steps = bands.setdefault(r["panel"], (r["metric"], []))
            steps.append(BandStep(lower, r["color"]))
    return RuleSet(anomaly, bands, labels)


def anomaly_rules_from(rules: DataFrame) -> list[AnomalyRule]:
    """The 'anomaly' rules of a threshold_rules table, by rule id."""
    return load_rules(rules.filter(F.col("rule_set") == "anomaly")).anomaly


def band_steps_from(rules: DataFrame, panel: str) -> tuple[str, list[BandStep]]:
    """(metric, steps) of a panel's 'band' rules."""
    selected = rules.filter((F.col("rule_set") == "band") & (F.col("panel") == panel))
    return load_rules(selected).band_steps(panel)


def label_ranges_from(rules: DataFrame) -> list[LabelRange]:
    """The 'label' ranges of a threshold_rules table, by rule id."""
    return load_rules(rules.filter(F.col("rule_set") == "label")).labels


def default_band_steps(panel: str) -> tuple[str, list[BandStep]]:
    metric, steps = DEFAULT_BANDS[panel]
    return metric, [BandStep(lo, color) for lo, color in steps]


def rule_holds(rule: AnomalyRule) -> Column:
    """Strict comparison of one rule; null when the metric is null.

    Spark orders NaN above every number, so NaN breaks a '>' rule and never
    a '<' rule.
    """
    value = F.col(rule.metric)
    return value > F.lit(rule.limit) if rule.comparison == ">" else value < F.lit(rule.limit)


def anomaly_flag(rules: list[AnomalyRule] | None = None) -> Column:
    """OR of all rules with SQL three-valued logic.

    True if any rule holds; otherwise null if a ruled metric is null;
    otherwise false.
    """
    rules = DEFAULT_ANOMALY_RULES if rules is None else rules
    if not rules:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [rule_holds(r) for r in rules])


def broken_rule_ids(rules: list[AnomalyRule] | None = None) -> Column:
    """Ascending array of the ids of the rules that hold."""
    rules = sorted(DEFAULT_ANOMALY_RULES if rules is None else rules, key=lambda r: r.rule_id)
    ids = [F.when(rule_holds(r), F.lit(r.rule_id)) for r in rules]
    return F.filter(F.array(*ids), lambda x: x.isNotNull()).cast("array<bigint>")


def band(value: Column, steps: list[BandStep]) -> Column:
    """Colour of the step with the greatest lower limit <= value.

    A value on a limit takes that step; the base step (no limit) holds every
    smaller value; NaN is above every step; null gives null.
    """
    limited = sorted((s for s in steps if s.lower is not None), key=lambda s: s.lower, reverse=True)
    base = [s for s in steps if s.lower is None]
    expr = None
    for s in limited:
        cond = value >= F.lit(s.lower)
        expr = F.when(cond, F.lit(s.color)) if expr is None else expr.when(cond, F.lit(s.color))
    fallback = F.lit(base[0].color) if base else F.lit(None).cast("string")
    if expr is None:
        return F.when(value.isNotNull(), fallback)
    return F.when(value.isNotNull(), expr.otherwise(fallback))


def range_label(value: Column, ranges: list[LabelRange] | None = None) -> Column:
    """Label of the closed range holding the value, smallest rule id first.

    Values in a gap or outside every range, null and NaN give null.
    """
    ranges = sorted(DEFAULT_LABELS if ranges is None else ranges, key=lambda r: r.rule_id)
    expr = None
    for r in ranges:
        cond = (value >= F.lit(r.lower)) & (value <= F.lit(r.upper))
        expr = F.when(cond, F.lit(r.label)) if expr is None else expr.when(cond, F.lit(r.label))
    return expr if expr is not None else F.lit(None).cast("string")
