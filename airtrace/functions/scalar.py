"""Scalar helpers for sensor values: derived index, clamping and rounding.

Spark's ``round`` on a double rounds half away from zero on the shortest
decimal text of the value, which is the rounding the sensors' values follow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Simplified air-quality index: a straight line through PM2.5 35.4 -> 150,
# capped at 500, rounded to one decimal.
AQI_LINE_PM25 = 35.4
AQI_LINE_VALUE = 150.0
AQI_CAP = 500.0


def _keep_nan(value: Column, result: Column) -> Column:
    # Spark's least/greatest treat NaN as the largest value; null and NaN
    # inputs are passed through unchanged instead.
    return F.when(value.isNull(), F.lit(None).cast("double")).when(F.isnan(value), value).otherwise(result)


def derive_aqi(pm2_5: Column) -> Column:
    """round(min(500, pm2_5 / 35.4 * 150), 1); null stays null, NaN stays NaN."""
    line = pm2_5 / F.lit(AQI_LINE_PM25) * F.lit(AQI_LINE_VALUE)
    return _keep_nan(pm2_5, F.round(F.least(F.lit(AQI_CAP), line), 1))


def clamp_round(value: Column, low: float | None, high: float | None, digits: int) -> Column:
    """Limit a value to [low, high] (either side optional), then round."""
    out = value
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    return _keep_nan(value, F.round(out, digits))


# Physical range and rounding per metric: (low, high, digits).
METRIC_LIMITS = {
    "temperature": (None, None, 2),
    "humidity": (0.0, 100.0, 2),
    "co2_ppm": (300.0, None, 1),
    "pm2_5": (0.0, None, 2),
    "pm10": (0.0, None, 2),
}


def clamp_and_round_metric(name: str) -> Column:
    low, high, digits = METRIC_LIMITS[name]
    return clamp_round(F.col(name), low, high, digits).alias(name)
