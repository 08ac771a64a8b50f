"""Quintile scores of the RFM table, the segment code and the total score.

Scores follow exact global ranks: Recency and Monetary use ``rank`` (equal values share a
score), Frequency uses the position in (Frequency, CustomerID as binary text)
order, so equal frequencies can score differently. A score follows from comparing a row with
the four rows that end the fifths. These are found by counting (see ``selection``), so nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.operators.ranking import POS, lerp, linear_quantile_spots, quantile_positions, rank_globally
from segmentkit.operators.rfm import RFM_DIAGNOSTICS_SQL_TEMPLATE, RFM_SQL
from segmentkit.operators.selection import Span, ids_at, positions_at
from segmentkit.store import cut_lineage


class DuplicateQuintileEdges(ValueError):
    """Raised when a group of equal values covers a whole fifth, so quintile edges coincide."""


def _cut_positions(n: int) -> list[int]:
    """The last position of each of the first four fifths."""
    return [b * (n - 1) // 5 for b in range(1, 5)]


def _edge_positions(n: int) -> set[int]:
    return {p for low, high, _ in quantile_positions(n) for p in (low, high)}


def _check_edges(feature: str, n: int, found: dict[int, Span], allow_ties: bool) -> None:
    """Fails when one value fills a whole fifth, as the edges around it then coincide."""
    edges = quantile_positions(n)
    if not allow_ties and any(found[edges[j][0]].low == found[edges[j + 1][1]].low for j in range(5)):
        raise DuplicateQuintileEdges(f"{feature}: quintile edges coincide (a tie group covers a whole fifth)")


def _bins(rfm: DataFrame, features: tuple[str, ...], allow_ties: bool = False, n: int | None = None) -> dict[str, Column]:
    """The fifth, 1 to 5, of each feature: a row's bin follows from comparing it with the four rows that end the fifths.

    Equal values share a bin, but for Frequency, where the customer's id decides between them.
    """
    n = rfm.count() if n is None else n
    if n < 2:
        raise DuplicateQuintileEdges(f"{features[0]}: quintile scores need at least 2 customers, got {n}")
    found = positions_at(rfm, {f: _cut_positions(n) if f == "Frequency" else {*_edge_positions(n), *_cut_positions(n)} for f in features})
    bins = {}
    for feature in features:
        cuts = [found[feature][p].low for p in _cut_positions(n)]
        value = F.col(feature)
        if feature == "Frequency":
            ids = ids_at(rfm, feature, "CustomerID", found[feature])
            above = [(value > cut) | ((value == cut) & (F.col("CustomerID") > ids[p])) for cut, p in zip(cuts, _cut_positions(n), strict=True)]
        else:
            _check_edges(feature, n, found[feature], allow_ties)
            above = [value > cut for cut in cuts]
        bins[feature] = sum((a.cast("int") for a in above), F.lit(1)).cast("int")
    return bins


def recency_score(rfm: DataFrame, n: int | None = None, allow_ties: bool = False) -> DataFrame:
    """Add ``R_Score``: 6 - bin of the Recency rank, so the most recent buyers score 5."""
    return rfm.withColumn("R_Score", F.lit(6) - _bins(rfm, ("Recency",), allow_ties, n)["Recency"])


def frequency_rank(rfm: DataFrame, n: int | None = None) -> DataFrame:
    """Add ``frequency_rank``: 1-based position by Frequency, then CustomerID as binary text."""
    ranked = rank_globally(rfm, ["Frequency", "CustomerID"], n=n)
    return ranked.df.select(*rfm.columns, (F.col(POS) + 1).alias("frequency_rank"))


def frequency_score(rfm: DataFrame, n: int | None = None) -> DataFrame:
    """Add ``F_Score``: bin of the tie-broken frequency position."""
    return rfm.withColumn("F_Score", _bins(rfm, ("Frequency",), n=n)["Frequency"])


def monetary_score(rfm: DataFrame, n: int | None = None, allow_ties: bool = False) -> DataFrame:
    """Add ``M_Score``: bin of the Monetary rank, 5 for the biggest spenders."""
    return rfm.withColumn("M_Score", _bins(rfm, ("Monetary",), allow_ties, n)["Monetary"])


def segment_code(r: str = "R_Score", f: str = "F_Score", m: str = "M_Score"):
    """The three score digits in R, F, M order, such as "545"."""
    return F.concat(F.col(r).cast("string"), F.col(f).cast("string"), F.col(m).cast("string"))


def total_score(r: str = "R_Score", f: str = "F_Score", m: str = "M_Score"):
    return (F.col(r) + F.col(f) + F.col(m)).cast("int")


def score_rfm(rfm: DataFrame, allow_ties: bool = False) -> DataFrame:
    """Scored customers: RFM plus R/F/M scores, the segment code and the total score.

    Fails when there are fewer than 2 customers or when Recency or Monetary
    quintile edges coincide; ``allow_ties`` lets tied groups share their bin instead.
    """
    bins = _bins(rfm, ("Recency", "Frequency", "Monetary"), allow_ties)
    scored = rfm.withColumns({"R_Score": F.lit(6) - bins["Recency"], "F_Score": bins["Frequency"], "M_Score": bins["Monetary"]})
    return scored.select(
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        F.col("R_Score").cast("int"),
        F.col("F_Score").cast("int"),
        F.col("M_Score").cast("int"),
        segment_code().alias("RFM_Segment"),
        total_score().alias("RFM_Score"),
    )


def segments_by_period(rfm: DataFrame) -> DataFrame:
    """``run_period, CustomerID, segment``: every period's customers scored among themselves; coinciding edges are allowed."""
    stored = cut_lineage(rfm)
    counts = stored.groupBy("run_period").count().orderBy("run_period").collect()  # one row per period
    places, before = {}, 0
    for period, n in counts:
        places[period] = [before + b * (n - 1) // 5 for b in range(1, 5)]
        before += n
    wanted = sorted({p for found in places.values() for p in found})
    cuts = {}
    for feature in ("Recency", "Frequency", "Monetary"):
        ranked = rank_globally(stored.select("run_period", feature, "CustomerID"), ["run_period", feature, "CustomerID"], n=before)
        cuts[feature] = {r[POS]: (r[feature], r["CustomerID"]) for r in ranked.df.where(F.col(POS).isin(wanted)).collect()}
    rows = [(period, *([cuts[f][p] for p in found] for f in cuts)) for period, found in places.items()]
    key = "array<struct<value:{}, id:string>>"
    table = stored.sparkSession.createDataFrame(rows, f"run_period string, r {key.format('bigint')}, f {key.format('bigint')}, m {key.format('double')}")

    def bin_of(cut: str, feature: str, with_id: bool = False):
        below = F.filter(cut, lambda c: (c["value"] < F.col(feature)) | (F.lit(with_id) & (c["value"] == F.col(feature)) & (c["id"] < F.col("CustomerID"))))
        return F.size(below) + 1

    digits = (F.lit(6) - bin_of("r", "Recency"), bin_of("f", "Frequency", True), bin_of("m", "Monetary"))
    return stored.join(F.broadcast(table), "run_period").select("run_period", "CustomerID", F.concat(*(d.cast("string") for d in digits)).alias("segment"))


def monthly_migration(segments: DataFrame) -> DataFrame:
    """How many customers moved from one segment to another in each month (null: had none the month before)."""
    last = F.lag(F.struct("run_period", "segment")).over(Window.partitionBy("CustomerID").orderBy("run_period"))
    month_before = F.date_format(F.add_months(F.to_date("run_period"), -1), "yyyy-MM-dd")
    moves = segments.withColumn("last", last).select(
        "run_period", F.when(F.col("last.run_period") == month_before, F.col("last.segment")).alias("from_segment"), F.col("segment").alias("to_segment")
    )
    return moves.groupBy("run_period", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def quintile_edge_report(rfm: DataFrame) -> DataFrame:
    """Per feature (Recency, Frequency_rank, Monetary): n, the six quintile edges and duplicates.

    Returns rows even when edges coincide; this is the check ``score_rfm`` applies.
    """
    n = rfm.count()
    spots = linear_quantile_spots(n) if n else []
    wanted = {p for low, high, _ in spots for p in (low, high)}
    found = positions_at(rfm, {f: wanted for f in ("Recency", "Monetary")}) if n else {}
    values = {f: {p: s.low for p, s in spans.items()} for f, spans in found.items()} | {"Frequency_rank": {p: p + 1.0 for p in wanted}}
    rows = []
    for feature in ("Recency", "Frequency_rank", "Monetary"):
        edges = [lerp(values[feature][low], values[feature][high], share) for low, high, share in spots]
        rows.append((feature, n, edges, n < 2 or any(a == b for a, b in zip(edges, edges[1:], strict=False))))
    return rfm.sparkSession.createDataFrame(rows, "feature string, n bigint, edges array<double>, duplicate_edges boolean")


def segment_summary(scored: DataFrame) -> DataFrame:
    """Per RFM segment: customers, exact total spend and mean Recency."""
    return scored.groupBy("RFM_Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("Monetary").cast("decimal(38,4)")).cast("double").alias("monetary_sum"),
        F.avg("Recency").alias("avg_recency"),
    )


def check_segment_codes(segments: DataFrame) -> DataFrame:
    """Rebuild the segment code from stored scores and compare with the stored one."""
    code = segment_code()
    return segments.select("CustomerID", code.alias("code"), F.coalesce(code == F.col("RFM_Segment"), F.lit(False)).alias("matches"))


def check_total_scores(segments: DataFrame) -> DataFrame:
    """Rebuild the total score from stored scores and compare with the stored one."""
    total = total_score()
    return segments.select("CustomerID", total.alias("total"), F.coalesce(total == F.col("RFM_Score"), F.lit(False)).alias("matches"))


# Reference SQL (DuckDB).  Scores come from quantile edges with right-closed
# bins (the quantile-cut definition), not from the rank formula used above.
_BIN = "CASE WHEN {x} <= e[2] THEN 1 WHEN {x} <= e[3] THEN 2 WHEN {x} <= e[4] THEN 3 WHEN {x} <= e[5] THEN 4 ELSE 5 END"
RFM_SCORES_SQL = f"""
WITH rfm AS ({RFM_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY Frequency, CustomerID) AS frank FROM rfm),
edges AS (
  SELECT quantile_cont(Recency, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS re,
         quantile_cont(frank, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS fe,
         quantile_cont(Monetary, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS me
  FROM ranked),
scored AS (
  SELECT CustomerID, Recency, Frequency, Monetary,
         CAST(6 - ({_BIN.replace('e[', 're[').format(x='Recency')}) AS INTEGER) AS R_Score,
         CAST(({_BIN.replace('e[', 'fe[').format(x='frank')}) AS INTEGER) AS F_Score,
         CAST(({_BIN.replace('e[', 'me[').format(x='Monetary')}) AS INTEGER) AS M_Score
  FROM ranked, edges)
SELECT *, CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Segment,
       CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score
FROM scored
"""
FREQUENCY_RANK_SQL = f"""
SELECT CustomerID, Frequency, row_number() OVER (ORDER BY Frequency, CustomerID) AS frequency_rank FROM ({RFM_SQL})
"""
R_SCORE_SQL = f"SELECT CustomerID, Recency, R_Score FROM ({RFM_SCORES_SQL})"
F_SCORE_SQL = f"SELECT CustomerID, Frequency, F_Score FROM ({RFM_SCORES_SQL})"
M_SCORE_SQL = f"SELECT CustomerID, Monetary, M_Score FROM ({RFM_SCORES_SQL})"
RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT RFM_Segment, count(*) AS customers, CAST(sum(CAST(Monetary AS DECIMAL(38,4))) AS DOUBLE) AS monetary_sum,
       avg(Recency) AS avg_recency
FROM ({RFM_SCORES_SQL}) GROUP BY RFM_Segment
"""
RFM_SEGMENT_CODE_SQL = """
SELECT CustomerID, CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS code,
       coalesce(CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) = RFM_Segment, false) AS matches
FROM segment_baseline
"""
RFM_TOTAL_SCORE_SQL = """
SELECT CustomerID, CAST(R_Score + F_Score + M_Score AS INTEGER) AS total,
       coalesce(R_Score + F_Score + M_Score = RFM_Score, false) AS matches
FROM segment_baseline
"""
RFM_DIAGNOSTICS_SQL = RFM_DIAGNOSTICS_SQL_TEMPLATE.format(scored=RFM_SCORES_SQL)
QUINTILE_EDGE_CHECK_SQL = f"""
WITH rfm AS ({RFM_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY Frequency, CustomerID) AS frank FROM rfm),
e AS (
  SELECT count(*) AS n,
         quantile_cont(Recency, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS re,
         quantile_cont(frank, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS fe,
         quantile_cont(Monetary, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS me
  FROM ranked)
SELECT feature, n, CAST(edges AS DOUBLE[]) AS edges,
       n < 2 OR edges[1] = edges[2] OR edges[2] = edges[3] OR edges[3] = edges[4] OR edges[4] = edges[5] OR edges[5] = edges[6] AS duplicate_edges
FROM (SELECT 'Recency' AS feature, n, re AS edges FROM e
      UNION ALL SELECT 'Frequency_rank', n, fe FROM e
      UNION ALL SELECT 'Monetary', n, me FROM e)
"""
