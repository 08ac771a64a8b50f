"""The weekly monitoring history: one record per run period.

History tables are appended to; a rerun of a period appends another record,
and the later one in storage order wins.  The history grows by one row per
week, so windows over it (ordered by period) handle a bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.settings import Thresholds
from segmentkit.tables import FILE_ORDER

HISTORY_FIELDS = ("run_period", "ari", "silhouette_current", "centroid_shift_mean", "overall_status")


def latest_per_period(history: DataFrame, order_col: str = FILE_ORDER) -> DataFrame:
    """One record per run_period: the last in storage order wins, all fields from it."""
    record = F.struct(*[F.col(c) for c in HISTORY_FIELDS[1:]])
    picked = history.groupBy("run_period").agg(F.max_by(record, F.col(order_col)).alias("_r"))
    return picked.select("run_period", *[F.col(f"_r.{c}").alias(c) for c in HISTORY_FIELDS[1:]])


def _by_period():
    return Window.orderBy(F.to_date("run_period"))


def previous_silhouette(history: DataFrame) -> DataFrame:
    """Per period: the latest strictly earlier non-null silhouette, else the period's own."""
    earlier = _by_period().rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("silhouette_current", ignorenulls=True).over(earlier)
    return history.select(
        "run_period", "silhouette_current", F.coalesce(prev, F.col("silhouette_current")).alias("silhouette_previous")
    )


def previous_silhouette_for(history: DataFrame, run_period: str) -> DataFrame:
    """One row ``silhouette_previous``: latest non-null silhouette strictly before ``run_period`` (may be null)."""
    before = history.where((F.to_date("run_period") < F.to_date(F.lit(run_period))) & F.col("silhouette_current").isNotNull())
    return before.agg(F.max_by("silhouette_current", F.to_date("run_period")).alias("silhouette_previous"))


def latest_run(history: DataFrame, run_period: str) -> DataFrame:
    """The record with the greatest period strictly before ``run_period`` (at most one row)."""
    before = history.where(F.to_date("run_period") < F.to_date(F.lit(run_period)))
    return before.orderBy(F.to_date("run_period").desc()).limit(1).select(*HISTORY_FIELDS)


def stability_trend(history: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """ARI and silhouette per period with threshold flags; no rows under two periods."""
    periods = history.select(F.count(F.lit(1))).scalar()
    return history.where(periods >= 2).select(
        "run_period",
        "ari",
        "silhouette_current",
        (F.col("ari") < t.ari_stable).alias("ari_below_warning"),
        (F.col("ari") < t.ari_warning).alias("ari_below_critical"),
        (F.col("silhouette_current") < t.good_silhouette).alias("silhouette_below_good"),
    )


# Reference SQL (DuckDB): the history with one record per period, later rows winning.
HISTORY_SCAN_SQL = """
SELECT run_period, ari, silhouette_current, centroid_shift_mean, overall_status FROM (
  SELECT *, row_number() OVER (PARTITION BY run_period ORDER BY _row DESC) AS _k
  FROM (SELECT *, row_number() OVER () AS _row FROM stability_history))
WHERE _k = 1
"""
PREVIOUS_SILHOUETTE_SQL = f"""
SELECT h.run_period, h.silhouette_current,
       coalesce((SELECT p.silhouette_current FROM ({HISTORY_SCAN_SQL}) p
                 WHERE CAST(p.run_period AS DATE) < CAST(h.run_period AS DATE) AND p.silhouette_current IS NOT NULL
                 ORDER BY CAST(p.run_period AS DATE) DESC LIMIT 1), h.silhouette_current) AS silhouette_previous
FROM ({HISTORY_SCAN_SQL}) h
"""
LATEST_RUN_SQL_TEMPLATE = """
SELECT * FROM ({history}) WHERE CAST(run_period AS DATE) < DATE '{period}'
ORDER BY CAST(run_period AS DATE) DESC LIMIT 1
"""
STABILITY_TREND_SQL = f"""
SELECT run_period, ari, silhouette_current, ari < 0.8 AS ari_below_warning, ari < 0.6 AS ari_below_critical,
       silhouette_current < 0.5 AS silhouette_below_good
FROM ({HISTORY_SCAN_SQL}) WHERE (SELECT count(*) FROM ({HISTORY_SCAN_SQL})) >= 2
"""
