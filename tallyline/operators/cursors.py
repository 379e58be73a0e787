"""Load cursors: one JSON settings row per workflow in a small settings table."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import SETTINGS

# Starting points of an empty workflow: id cursors start below every id, time
# cursors at the start of 2022, page offsets at 0.
ID_CURSOR_START = -1
TIME_CURSOR_START = "2022-01-01 00:00:00.000000"
OFFSET_CURSOR_START = 0


def read_settings(settings: DataFrame | None, workflow_key: str) -> dict[str, Any]:
    """The stored settings of one workflow, or an empty dict (a point lookup on the key)."""
    if settings is None:
        return {}
    rows = settings.where(F.col("workflow_key") == workflow_key).select("workflow_settings").limit(1).collect()
    return json.loads(rows[0][0]) if rows else {}


def read_cursor(settings: DataFrame | None, workflow_key: str, name: str, default: Any) -> Any:
    """One cursor value of a workflow, or ``default`` when the workflow has never run."""
    return read_settings(settings, workflow_key).get(name, default)


def settings_rows(spark: SparkSession, values: dict[str, dict[str, Any]]) -> DataFrame:
    """Settings rows from ``{workflow_key: settings}``, as literals that need no Python worker."""
    rows = [F.struct(F.lit(k), F.lit(json.dumps(v, sort_keys=True))) for k, v in values.items()]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)).alias(*SETTINGS.fieldNames()))


def save_cursor(settings: DataFrame | None, spark: SparkSession, workflow_key: str,
                cursor: dict[str, Any]) -> DataFrame:
    """The settings table with one workflow's settings replaced; it has a row per workflow, so one task writes it."""
    rows = settings_rows(spark, {workflow_key: cursor})
    if settings is not None:
        rows = settings.where(F.col("workflow_key") != workflow_key).unionByName(rows)
    return rows.coalesce(1)
