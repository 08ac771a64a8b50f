"""Recency / Frequency / Monetary features per customer.

One ``groupBy(CustomerID)`` over clean lines yields the latest purchase, the
distinct invoice count and the exact money sum.  Spark aggregates partially in
each task first (for the distinct count, per customer and invoice), so a
customer holding a third of all lines still reaches the final aggregate as one
partial row per task.  The snapshot is a scalar subquery over that small
per-customer result (stored), not a second scan of the lines.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.functions.dates import whole_days_between
from segmentkit.functions.numeric import exact_line_value, round_half_even
from segmentkit.operators.selection import positions_at
from segmentkit.operators.transactions import CLEAN_LINES_SQL
from segmentkit.store import cut_lineage

def one_day():
    return F.expr("INTERVAL 1 DAY")


def customer_aggregates(clean: DataFrame) -> DataFrame:
    """Per customer: latest purchase, distinct invoices and exact spend (decimal), from clean lines or ``clean_invoices``."""
    value = F.col("money") if "money" in clean.columns else exact_line_value(F.col("Quantity"), F.col("UnitPrice"))
    return clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_purchase"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,4)").alias("money"),
    )


def snapshot_of(per_customer: DataFrame) -> Column:
    """Scalar: latest clean purchase plus exactly one day; fails when there is none."""
    latest = per_customer.agg(F.max("last_purchase")).scalar()
    return F.when(latest.isNull(), F.raise_error(F.lit("no clean invoice lines: no snapshot date")).cast("timestamp_ntz")).otherwise(
        latest + one_day()
    )


def snapshot_date(clean: DataFrame) -> DataFrame:
    """One row: the latest clean purchase and the snapshot (one day later, same time of day)."""
    latest = clean.agg(F.max("InvoiceDate").alias("latest_purchase"))
    return latest.select(
        "latest_purchase",
        F.when(F.col("latest_purchase").isNull(), F.raise_error(F.lit("no clean invoice lines: no snapshot date")).cast("timestamp_ntz"))
        .otherwise(F.col("latest_purchase") + one_day())
        .alias("snapshot"),
    )


def compute_rfm(clean: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """The RFM table: one row per customer with ``Recency, Frequency, Monetary``.

    ``clean`` holds clean lines or, much faster, ``clean_invoices``. ``snapshot`` defaults to the latest clean purchase plus one day.  An explicit
    snapshot does not filter later lines (pass the period's lines for that).
    """
    per_customer = customer_aggregates(clean)
    if snapshot is None:
        # The snapshot subquery needs only the latest purchase, so column pruning
        # would give it its own aggregate and a second pass over the lines; the
        # stored per-customer table (one row per customer) serves both.  A cached
        # one would outlive the job and hide files that replace the lines later.
        per_customer = cut_lineage(per_customer)
    return customer_features(per_customer, snapshot)


def customer_features(per_customer: DataFrame, snapshot: Column | None = None, keep: tuple[Column, ...] = ()) -> DataFrame:
    """The RFM table from each customer's ``last_purchase``, ``Frequency`` and ``money``, followed by the columns in ``keep``."""
    snap = snapshot_of(per_customer) if snapshot is None else snapshot
    return per_customer.select(
        "CustomerID",
        whole_days_between(F.col("last_purchase"), snap).alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.col("money").cast("double").alias("Monetary"),
        *keep,
    )


def rfm_diagnostics(scored: DataFrame, approximate_medians: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row of descriptive statistics of the (scored) RFM table, rounded half to even at 2 decimals.

    Counts and means come from one aggregate.  Exact medians are found by counting (see ``selection``);
    ``approximate_medians`` uses ``percentile_approx`` instead (rank error about
    1/``accuracy``, bounded memory) and leaves out the score mean.
    """
    stats = [F.count(F.lit(1)).alias("rfm_customers")]
    for feature in ("Recency", "Frequency", "Monetary"):
        stats.append(round_half_even(F.avg(feature), 2).alias(f"{feature.lower()}_mean"))
        if approximate_medians:
            med = F.percentile_approx(F.col(feature).cast("double"), 0.5, accuracy)
            stats.append(round_half_even(med, 2).alias(f"{feature.lower()}_median"))
    if not approximate_medians:
        stats.append(round_half_even(F.avg("RFM_Score"), 2).alias("rfm_score_mean"))
    row = scored.agg(*stats)
    if approximate_medians:
        return row.select(
            "rfm_customers", *[c for f in ("recency", "frequency", "monetary") for c in (f"{f}_mean", f"{f}_median")]
        )
    stored = scored.select("Recency", "Frequency", "Monetary").persist()
    n = stored.count()
    middle = {(n - 1) // 2, n // 2} if n else set()
    found = positions_at(stored, {f: middle for f in ("Recency", "Frequency", "Monetary")}) if n else {}
    stored.unpersist()
    medians = {f: sum(found[f][p].low for p in ((n - 1) // 2, n // 2)) / 2 if n else None for f in ("Recency", "Frequency", "Monetary")}
    return row.select(
        "rfm_customers",
        *[
            c
            for f in ("Recency", "Frequency", "Monetary")
            for c in (
                F.col(f"{f.lower()}_mean"),
                round_half_even(F.lit(medians[f]).cast("double"), 2).alias(f"{f.lower()}_median"),
            )
        ],
        "rfm_score_mean",
    )


def rfm_as_of_period_starts(clean: DataFrame, unit: str = "month", first_period: str | None = None, last_period: str | None = None) -> DataFrame:
    """RFM as it stood at the start of every period (``unit`` is "month" or "week"; snapshot = that midnight).

    Lines are reduced once to one row per customer and period; a running total
    per customer (one row per active period, so never a hot group) gives the
    state after each active period, and each state is fanned out to the
    period starts it holds for, up to the customer's next active period.
    Periods default to every period start after the first clean purchase's
    period up to the last one's period.
    """
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    bucket = F.to_date(F.date_trunc(unit, F.col("InvoiceDate")))
    money = F.sum(exact_line_value(F.col("Quantity"), F.col("UnitPrice")))
    invoices = clean.groupBy("CustomerID", "InvoiceNo", bucket.alias("bucket")).agg(F.max("InvoiceDate").alias("last_purchase"), money.alias("money"))
    # An invoice with lines in several periods counts in the first of them.
    first = F.min("bucket").over(Window.partitionBy("CustomerID", "InvoiceNo"))
    per_period = invoices.withColumn("is_new", F.col("InvoiceNo").isNotNull() & (F.col("bucket") == first)).groupBy("CustomerID", "bucket").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count_if("is_new").alias("invoices"),
        F.coalesce(F.sum("money"), F.lit(0)).cast("decimal(38,4)").alias("money"),
    )
    per_period = cut_lineage(per_period)  # serves the bounds and the result with one pass over the lines
    bounds = per_period.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    lo = F.to_date(F.lit(first_period)) if first_period else bounds.select(F.col("lo") + step).scalar()
    hi = F.to_date(F.lit(last_period)) if last_period else bounds.select("hi").scalar()
    by_customer = Window.partitionBy("CustomerID").orderBy("bucket")
    running = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_period.select(
        "CustomerID",
        "bucket",
        F.max("last_purchase").over(running).alias("last_purchase"),
        F.sum("invoices").over(running).alias("Frequency"),
        F.sum("money").over(running).alias("money"),
        F.lead("bucket").over(by_customer).alias("next_bucket"),
    )
    valid_from = F.greatest(F.col("bucket") + step, lo)
    valid_to = F.least(F.coalesce(F.col("next_bucket"), hi), hi)
    periods = state.where(valid_from <= valid_to).withColumn("period", F.explode(F.sequence(valid_from, valid_to, step)))
    period_ts = F.col("period").cast("timestamp_ntz")
    return periods.select(
        F.date_format("period", "yyyy-MM-dd").alias("run_period"),
        "CustomerID",
        whole_days_between(F.col("last_purchase"), period_ts).alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.col("money").cast("double").alias("Monetary"),
    )


def monthly_rfm_backfill(clean: DataFrame, first_period: str | None = None, last_period: str | None = None) -> DataFrame:
    """RFM as it stood at 00:00 on the first day of every month, for backfilling monthly training."""
    return rfm_as_of_period_starts(clean, "month", first_period, last_period)


# Reference SQL (DuckDB): the RFM table over the raw table.
RFM_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
per_customer AS (
  SELECT CustomerID, max(InvoiceDate) AS last_purchase, count(DISTINCT InvoiceNo) AS Frequency,
         coalesce(sum(exact_value), 0) AS money
  FROM clean GROUP BY CustomerID),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM per_customer)
SELECT CustomerID,
       CAST(floor((epoch(snapshot) - epoch(last_purchase)) / 86400) AS BIGINT) AS Recency,
       CAST(Frequency AS BIGINT) AS Frequency,
       CAST(money AS DOUBLE) AS Monetary
FROM per_customer, snap
"""
SNAPSHOT_DATE_SQL = f"""
SELECT max(InvoiceDate) AS latest_purchase, max(InvoiceDate) + INTERVAL 1 DAY AS snapshot
FROM ({CLEAN_LINES_SQL})
"""
RECENCY_SQL = f"SELECT CustomerID, Recency FROM ({RFM_SQL})"
FREQUENCY_SQL = f"SELECT CustomerID, Frequency FROM ({RFM_SQL})"
MONETARY_SQL = f"SELECT CustomerID, Monetary FROM ({RFM_SQL})"
MONTHLY_RFM_BACKFILL_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
periods AS (
  SELECT CAST(p AS TIMESTAMP) AS period
  FROM (SELECT date_trunc('month', min(InvoiceDate)) + INTERVAL 1 MONTH AS lo,
               date_trunc('month', max(InvoiceDate)) AS hi FROM clean) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(p))
SELECT strftime(period, '%Y-%m-%d') AS run_period, CustomerID,
       CAST(floor((epoch(period) - epoch(max(InvoiceDate))) / 86400) AS BIGINT) AS Recency,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
       CAST(coalesce(sum(exact_value), 0) AS DOUBLE) AS Monetary
FROM periods JOIN clean ON clean.InvoiceDate < periods.period
GROUP BY period, CustomerID
"""
RFM_DIAGNOSTICS_SQL_TEMPLATE = """
SELECT count(*) AS rfm_customers,
       round_even(avg(Recency) * 100, 0) / 100 AS recency_mean, round_even(median(Recency) * 100, 0) / 100 AS recency_median,
       round_even(avg(Frequency) * 100, 0) / 100 AS frequency_mean, round_even(median(Frequency) * 100, 0) / 100 AS frequency_median,
       round_even(avg(Monetary) * 100, 0) / 100 AS monetary_mean, round_even(median(Monetary) * 100, 0) / 100 AS monetary_median,
       round_even(avg(RFM_Score) * 100, 0) / 100 AS rfm_score_mean
FROM ({scored})
"""
