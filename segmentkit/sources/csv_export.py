"""The shop's comma-separated invoice export, and the dated segment export for the business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.sources.csv_records import csv_records
from segmentkit.tables import RAW_SCHEMA

# Columns of the business export, in order; absent ones are left out.
EXPORT_COLUMNS = (
    ("CustomerID", "string"),
    ("Recency", "bigint"),
    ("Frequency", "bigint"),
    ("Monetary", "double"),
    ("R_Score", "int"),
    ("F_Score", "int"),
    ("M_Score", "int"),
    ("RFM_Score", "int"),
    ("RFM_Segment", "string"),
    ("Cluster_KMeans", "int"),
    ("Cluster_GMM", "int"),
)

# Options that keep quoted text intact both ways: doubled quotes inside quoted
# fields, no trimming of surrounding white space, nulls as empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_invoice_csv(spark: SparkSession, path: str, schema: str = RAW_SCHEMA, encoding: str = "ISO-8859-1", multiline: bool = True) -> DataFrame:
    """Read the shop's invoice export with a declared schema; many tasks share a large file.

    Quoted fields may hold commas, doubled quotes, tabs and, with ``multiline``, line breaks. Raw id spellings
    (``17850.0``, ``NA``) stay as text. Exports without line breaks in fields are read once instead of twice
    if ``multiline`` is off.
    """
    if not multiline:
        return spark.read.options(**_CSV_OPTIONS).option("encoding", encoding).schema(schema).csv(path)
    fields = {name: value for name, value in _CSV_OPTIONS.items() if name != "header"} | {"multiLine": "true"}
    return csv_records(spark, path, encoding).select(F.from_csv("record", schema, fields).alias("line")).select("line.*")


def write_invoice_csv(lines: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """Write invoice lines in the export layout (quoted where needed, nulls empty)."""
    lines.write.mode("overwrite").options(**_CSV_OPTIONS).option("encoding", encoding).csv(path)


def export_columns(segments: DataFrame) -> list[str]:
    present = set(segments.columns)
    return [c for c, _ in EXPORT_COLUMNS if c in present]


def export_segments(segments: DataFrame, root: str, run_period: str) -> str:
    """Write scored, clustered customers as a headed CSV folder for the run period (replaced on rerun)."""
    path = f"{root}/segment_exports/segments_{run_period}"
    segments.select(*export_columns(segments)).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_segment_export(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read an export back with its declared types."""
    types = dict(EXPORT_COLUMNS)
    names = columns or [c for c, _ in EXPORT_COLUMNS]
    schema = ", ".join(f"{c} {types[c]}" for c in names)
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def segment_export_round_trip(segments: DataFrame, root: str, run_period: str) -> DataFrame:
    cols = export_columns(segments)
    path = export_segments(segments, root, run_period)
    return read_segment_export(segments.sparkSession, path, cols).select(*[F.col(c) for c in cols])


# Reference SQL (DuckDB): the export of the stored baseline reads back as its columns.
SEGMENT_EXPORT_SQL = """
SELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, RFM_Score, RFM_Segment, Cluster_KMeans, Cluster_GMM
FROM segment_baseline
"""
