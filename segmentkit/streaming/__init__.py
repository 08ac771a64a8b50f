"""Structured Streaming versions of cleaning, RFM and the data-quality summary.

State lives in Spark's checkpointed state store (aggregations and
de-duplication keyed by customer, invoice or id), so stopping and restarting
a query resumes without loss or double counting.  Update-mode results go
through ``foreachBatch`` into a table partitioned by batch id; a replayed
batch overwrites its own partition, which keeps the sink idempotent.  No
watermark is set: late lines are never dropped.
"""
