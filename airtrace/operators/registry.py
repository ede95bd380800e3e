"""Joins of readings to the sensor registry (a dimension table)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["registry_location", "latitude", "longitude", "model", "is_active"]


def registry_view(registry: DataFrame) -> DataFrame:
    """Registry columns as the joins expose them (its location renamed)."""
    return registry.select(
        "sensor_id", F.col("location").alias("registry_location"), "latitude", "longitude",
        "installed_at", "model", "firmware", "is_active")


def attach_registry(readings: DataFrame, registry: DataFrame, registry_columns: list[str] | None = None,
                    how: str = "left") -> DataFrame:
    """Add registry columns to each reading by exactly equal sensor_id.

    With ``how='left'`` a reading without a registry row is kept with null
    registry columns. ``registry`` may be the raw registry table or an
    already renamed view. Spark broadcasts the registry if it is small enough,
    by its size in bytes, and else splits a hot sensor's partition.
    """
    reg = registry_view(registry) if "registry_location" not in registry.columns else registry
    cols = REGISTRY_COLUMNS if registry_columns is None else registry_columns
    reg = reg.select("sensor_id", *cols)
    return readings.join(reg, "sensor_id", how)
