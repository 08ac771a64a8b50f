"""Stability reports as one JSON document per run period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentkit.operators.report import REPORT_SCHEMA


def report_path(root: str, run_period: str) -> str:
    return f"{root}/stability_reports/stability_report_{run_period.replace(' ', '_')}.json"


def save_report(report: DataFrame, root: str, run_period: str) -> str:
    """Write the one-row report as one JSON document (nulls written, flags as an object keyed by cluster)."""
    path = report_path(root, run_period)
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def load_report(spark: SparkSession, root: str, run_period: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(report_path(root, run_period))
