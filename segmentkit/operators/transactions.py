"""Cleaning raw invoice lines into purchase lines, and data-quality summaries.

Cleaning keeps a line when it has a customer id and a positive quantity, then
writes the canonical id, parses the invoice time and adds the line value.  All
of it is one narrow stage: filters and projections that Catalyst pushes to the
Parquet scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.dates import parse_invoice_time
from segmentkit.functions.ids import canonical_customer_id, id_is_missing
from segmentkit.functions.numeric import exact_sum


def drop_anonymous(lines: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """Keep lines that carry a customer id (raw id text unchanged)."""
    return lines.where(~id_is_missing(F.col(id_col)))


def drop_returns(lines: DataFrame, qty_col: str = "Quantity") -> DataFrame:
    """Keep lines with a positive quantity; returns, zero and missing quantities go."""
    return lines.where(F.col(qty_col) > 0)


def normalize_customer_ids(lines: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """Each distinct raw id spelling with its canonical id (``raw_id, customer_id``)."""
    raw = lines.select(F.col(id_col).alias("raw_id")).distinct()
    return raw.select("raw_id", canonical_customer_id(F.col("raw_id")).alias("customer_id"))


def parse_invoice_dates(lines: DataFrame, date_col: str = "InvoiceDate") -> DataFrame:
    """Each distinct invoice time text with its parsed timestamp (``InvoiceDate, invoice_ts``)."""
    texts = lines.select(F.col(date_col).alias("InvoiceDate")).distinct()
    return texts.select("InvoiceDate", parse_invoice_time(F.col("InvoiceDate")).alias("invoice_ts"))


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``TotalPrice = Quantity * UnitPrice`` (double; null when a factor is null)."""
    return lines.withColumn("TotalPrice", F.col("Quantity").cast("double") * F.col("UnitPrice"))


def keep_condition():
    """The row filter of cleaning: a customer id is present and the quantity is positive."""
    return ~id_is_missing(F.col("CustomerID")) & (F.col("Quantity") > 0)


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Clean purchase lines: known customer, positive quantity, canonical id, parsed time, line value.

    Returns are dropped, never netted; repeated lines stay; other columns pass through.
    Invoice times that are timestamps already stay as they are.
    """
    return _read_texts(lines.where(keep_condition())).withColumn("TotalPrice", F.col("Quantity").cast("double") * F.col("UnitPrice"))


def _read_texts(kept: DataFrame) -> DataFrame:
    """``kept`` with canonical ids and parsed invoice times."""
    parsed = dict(kept.dtypes)["InvoiceDate"] == "timestamp_ntz"
    time = F.col("InvoiceDate") if parsed else parse_invoice_time(F.col("InvoiceDate"))
    return kept.withColumns({"CustomerID": canonical_customer_id(F.col("CustomerID")), "InvoiceDate": time})


def clean_invoices(lines: DataFrame) -> DataFrame:
    """The clean purchase lines summed up: ``CustomerID, InvoiceNo, InvoiceDate, money``, one row per invoice, time and id spelling.

    Keeps the lines that ``clean_transactions`` keeps. Ids and times are read after summing, once per invoice instead of once per line.
    """
    kept = lines.where(keep_condition())
    return _read_texts(kept.groupBy("CustomerID", "InvoiceNo", "InvoiceDate").agg(exact_sum(F.col("Quantity"), F.col("UnitPrice")).alias("money")))


def quality_report(lines: DataFrame) -> DataFrame:
    """The data summary and the cleaning counts of the raw lines, in one pass.

    Different customers are counted exactly: lines are counted per customer first, in hash tables, so no task sorts its lines
    and only one row per task and customer is shuffled.
    """
    ts = parse_invoice_time(F.col("InvoiceDate"))
    grouped = lines.groupBy(canonical_customer_id(F.col("CustomerID")).alias("customer")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(id_is_missing(F.col("CustomerID"))).alias("missing_customer_ids"),
        F.count_if(F.col("Quantity") < 0).alias("negative_quantities"),
        F.min(ts).alias("date_min"),
        F.max(ts).alias("date_max"),
        F.count_if(keep_condition()).alias("rows_after"),
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    report = grouped.agg(
        *map(total, ("total_rows", "missing_customer_ids", "negative_quantities")), F.count("customer").alias("unique_customers"),
        F.min("date_min").alias("date_min"), F.max("date_max").alias("date_max"), total("rows_after"),
    )
    return report.withColumn("rows_removed", F.col("total_rows") - F.col("rows_after"))


def data_summary(lines: DataFrame) -> DataFrame:
    """One-row quality summary of raw lines before cleaning.

    Counts rows, missing ids, negative quantities and distinct canonical ids, and gives the earliest and
    latest parsed invoice time (compared as times, not as text).
    """
    return quality_report(lines).drop("rows_after", "rows_removed")


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """Rows before and after cleaning, and how many cleaning removed, in one pass."""
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(keep_condition()).alias("rows_after"),
    )
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


# Reference SQL (DuckDB) over the raw table, stating what cleaning returns.
MISSING_ID_SQL = (
    "(CustomerID IS NULL OR regexp_replace(CustomerID, '^\\s+|\\s+$', '', 'g') "
    "IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>'))"
)
CANONICAL_ID_SQL = (
    "CASE WHEN {missing} THEN NULL ELSE CAST(CAST(trunc(CAST(regexp_replace(CustomerID, '^\\s+|\\s+$', '', 'g') "
    "AS DECIMAL(38,12))) AS HUGEINT) AS VARCHAR) END"
).format(missing=MISSING_ID_SQL)
PARSED_DATE_SQL = (
    "CASE WHEN InvoiceDate IS NULL THEN NULL "
    "WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$') "
    "THEN strptime(InvoiceDate, '%m/%d/%Y %H:%M') "
    "ELSE strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END"
)
CLEAN_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity,
       {PARSED_DATE_SQL} AS InvoiceDate, UnitPrice,
       {CANONICAL_ID_SQL} AS CustomerID, Country,
       CAST(Quantity AS DOUBLE) * UnitPrice AS TotalPrice,
       CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,4)) AS exact_value
FROM retail_lines
WHERE NOT {MISSING_ID_SQL} AND Quantity > 0
"""

DROP_ANONYMOUS_SQL = f"SELECT * FROM retail_lines WHERE NOT {MISSING_ID_SQL}"
DROP_RETURNS_SQL = "SELECT * FROM retail_lines WHERE Quantity > 0"
NORMALIZE_CUSTOMER_ID_SQL = (
    f"SELECT raw_id, customer_id FROM (SELECT DISTINCT CustomerID AS raw_id, {CANONICAL_ID_SQL} AS customer_id FROM retail_lines)"
)
PARSE_INVOICE_DATE_SQL = f"SELECT DISTINCT InvoiceDate, {PARSED_DATE_SQL} AS invoice_ts FROM retail_lines"
LINE_TOTAL_SQL = "SELECT *, CAST(Quantity AS DOUBLE) * UnitPrice AS TotalPrice FROM retail_lines"
CLEAN_TRANSACTIONS_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, TotalPrice
FROM ({CLEAN_LINES_SQL})
"""
DATA_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE {MISSING_ID_SQL}) AS missing_customer_ids,
       count(*) FILTER (WHERE Quantity < 0) AS negative_quantities,
       count(DISTINCT {CANONICAL_ID_SQL}) AS unique_customers,
       min({PARSED_DATE_SQL}) AS date_min,
       max({PARSED_DATE_SQL}) AS date_max
FROM retail_lines
"""
CLEANING_COUNTS_SQL = f"""
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE NOT {MISSING_ID_SQL} AND Quantity > 0) AS rows_after,
       count(*) - count(*) FILTER (WHERE NOT {MISSING_ID_SQL} AND Quantity > 0) AS rows_removed
FROM retail_lines
"""
