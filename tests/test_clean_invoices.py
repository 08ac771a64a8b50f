from pyspark.sql import functions as F

from segmentkit import jobs
from segmentkit.functions.numeric import exact_line_value
from segmentkit.operators.rfm import customer_aggregates
from segmentkit.operators.transactions import clean_invoices, clean_transactions
from segmentkit.tables import RAW_SCHEMA
from tests.helpers import rows_of

# Lines made up for these tests: odd spellings, parts of a cent, very large values and missing fields.
LINES = [
    ("1", "a", None, 3, "3/7/2023 9:05", 2.95, "17850.0", "x"),
    ("1", "a", None, 3, "2023-03-07 09:05:00", 2.95, " 17850", "x"),
    ("1", "b", None, 7, "3/7/2023 9:06", 0.0015, "17850", "x"),
    ("2", "b", None, 10**12, "3/8/2023 10:00", 123456.78, "17850", "x"),
    (None, "b", None, 1, "3/8/2023 10:00", -0.1, "17850", "x"),
    ("3", "b", None, 1, "3/8/2023 10:00", None, "12346", "x"),
    ("4", "b", None, -5, "no time", 1.0, "12346", "x"),
    ("5", "b", None, 5, "no time", 1.0, "NA", "x"),
]


def test_invoices_give_the_same_customers_as_lines(spark):
    lines = spark.createDataFrame(LINES, RAW_SCHEMA)
    found = customer_aggregates(clean_invoices(lines))
    assert rows_of(found.collect()) == rows_of(customer_aggregates(clean_transactions(lines)).collect())
    exact = lines.where("CustomerID like '%17850%'").agg(F.sum(exact_line_value(F.col("Quantity"), F.col("UnitPrice")))).first()[0]
    assert {r["CustomerID"]: r["money"] for r in found.collect()} == {"17850": exact, "12346": 0}


def test_times_are_read_once_per_invoice(spark, data_root):
    plan = clean_invoices(jobs.raw_lines(spark, str(data_root / "sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    summed, below = plan.split("\n+- ", 1)
    assert summed.startswith("Aggregate") and "unknown layout" in summed  # times are read from the sums
    assert "unknown layout" not in below
