"""Exact global ranks over customers without a single-partition window.

A global ``row_number`` or ``rank`` window has no partition key, so Spark would
pull every customer into one task.  Instead:

1. range-partition on the full sort key (value, then customer id, which is
   unique, so even a value held by a third of all customers is split across
   partitions) and sort within partitions;
2. one pass per partition numbers rows locally and marks where each tie group
   starts (pandas on Arrow batches, inside the task);
3. the per-partition statistics (one row per partition, a bounded table) give
   each partition's offset and resolve tie groups that continue from earlier
   partitions; that small table is broadcast back.

The locally numbered rows are checkpointed first, so that the statistics and the final rows come from the
same sampled range boundaries even if executors are lost and work is redone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from segmentkit.functions.shipping import ship_with_tasks
from segmentkit.store import cut_lineage

ship_with_tasks(__name__)

POS = "_pos"  # 0-based global position in the total order
GROUP_START = "_group_start"  # 0-based position of the first row of the row's tie group


@dataclass
class Ranked:
    """Rows with ``_pos`` and ``_group_start`` columns, and the row count."""

    df: DataFrame
    n: int


def _local_numbering(tie_cols: list[str]):
    def number(batches):
        pos = 0
        start = 0
        previous = None
        for pdf in batches:
            m = len(pdf)
            if m == 0:
                yield pdf.assign(_lpos=np.empty(0, np.int64), _lstart=np.empty(0, np.int64))
                continue
            new_group = np.zeros(m, dtype=bool)
            for c in tie_cols:
                values = pdf[c].to_numpy()
                differs = np.empty(m, dtype=bool)
                differs[1:] = values[1:] != values[:-1]
                differs[0] = True if previous is None else bool(values[0] != previous[c])
                new_group |= differs
            idx = pos + np.arange(m, dtype=np.int64)
            starts = np.where(new_group, idx, -1)
            if not new_group[0]:
                starts[0] = start
            starts = np.maximum.accumulate(starts)
            start = int(starts[-1])
            previous = {c: pdf[c].iloc[-1] for c in tie_cols}
            pos += m
            yield pdf.assign(_lpos=idx, _lstart=starts)

    return number


def _same(a, b) -> bool:
    return all(x == y for x, y in zip(a, b))


def _partition_offsets(local: DataFrame, tie_cols: list[str]) -> list[tuple[int, int, int]]:
    """(partition, offset, global start of its first tie group) from one statistics row per partition."""
    first_key = F.struct(*[F.col(c) for c in tie_cols])
    stats = (
        local.groupBy("_pid")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min_by(first_key, F.col("_lpos")).alias("first_key"),
            F.max_by(first_key, F.col("_lpos")).alias("last_key"),
            F.max_by(F.col("_lstart"), F.col("_lpos")).alias("last_lstart"),
        )
        .orderBy("_pid")
        .collect()  # one row per partition: bounded by the partition count
    )
    rows = []
    offset = 0
    prev_last = None
    prev_last_start = None
    for st in stats:
        first_start = offset
        if prev_last is not None and _same(st["first_key"], prev_last):
            first_start = prev_last_start
        last_start = first_start if st["last_lstart"] == 0 else offset + st["last_lstart"]
        rows.append((st["_pid"], offset, first_start))
        prev_last, prev_last_start = st["last_key"], last_start
        offset += st["cnt"]
    return rows or [(0, 0, 0)]


def rank_globally(
    df: DataFrame,
    order_cols: list[str],
    tie_cols: list[str] | None = None,
    n: int | None = None,
    partitions: int | None = None,
) -> Ranked:
    """Add the global position (``_pos``) and tie-group start (``_group_start``).

    ``order_cols`` must form a total order (end with a unique key).  Rows with
    equal ``tie_cols`` form a tie group; ``_group_start + 1`` is then the SQL
    ``rank()`` and ``_pos + 1`` the ``row_number()``.
    """
    tie_cols = list(tie_cols or order_cols)
    spark = df.sparkSession
    if n is None:
        n = df.count()
    parts = partitions or max(2, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    schema = StructType(ordered.schema.fields + [StructField("_lpos", LongType()), StructField("_lstart", LongType())])
    local = ordered.mapInPandas(_local_numbering(tie_cols), schema)
    # Range boundaries are sampled, and statistics and final rows must see the same partitions.
    local = cut_lineage(local)
    rows = _partition_offsets(local, tie_cols)
    offsets = spark.createDataFrame(
        pd.DataFrame(rows, columns=["_pid", "_offset", "_first_start"]).astype("int64"), "_pid int, _offset bigint, _first_start bigint"
    )
    ranked = local.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_lpos")).alias(POS),
        F.when(F.col("_lstart") == 0, F.col("_first_start")).otherwise(F.col("_offset") + F.col("_lstart")).alias(GROUP_START),
    )
    return Ranked(ranked, n)


def quantile_positions(n: int) -> list[tuple[int, int, float]]:
    """For each quintile edge q = j/5: (floor position, ceil position, fraction) of q(n-1)."""
    out = []
    for j in range(6):
        num = j * (n - 1)
        lo, rem = divmod(num, 5)
        hi = lo + (1 if rem else 0)
        out.append((lo, hi, rem / 5.0))
    return out


def values_at_positions(ranked: Ranked, value_col: str, positions: set[int]) -> dict[int, float]:
    """Values of ``value_col`` at a few global positions (a bounded, tiny collect)."""
    if not positions:
        return {}
    rows = ranked.df.where(F.col(POS).isin(sorted(positions))).select(POS, value_col).collect()
    return {r[0]: r[1] for r in rows}


def linear_quantile_spots(n: int) -> list[tuple[int, int, float]]:
    """Floor and next position and fraction of q(n-1) for q in 0, 0.2, .., 1, in floating point.

    This is the linear quantile method of NumPy and pandas: the position is
    computed in binary floating point, so edges agree with them to the last bit.
    """
    spots = []
    for q in np.linspace(0.0, 1.0, 6):
        virtual = q * (n - 1)
        lo = int(np.floor(virtual))
        hi = min(lo + 1, n - 1)
        spots.append((lo, hi, float(virtual - lo)))
    return spots


def lerp(a: float, b: float, t: float) -> float:
    diff = b - a
    return b - diff * (1.0 - t) if t >= 0.5 else a + diff * t


def quintile_edges(ranked: Ranked, value_col: str) -> tuple[list[float], bool, bool]:
    """Quintile edges by linear interpolation, and two duplicate-edge tests.

    Returns (edges, consecutive edges equal, a tie group covers a whole fifth).
    The last test is exact integer logic on positions: a group spanning 0-based
    positions lo..hi with 5*lo <= (n-1)*j and 5*hi >= (n-1)*(j+1) exists exactly
    when the values at floor(j(n-1)/5) and ceil((j+1)(n-1)/5) are equal.
    """
    n = ranked.n
    if n == 0:
        return [], True, True
    exact = quantile_positions(n)
    linear = linear_quantile_spots(n)
    needed = {p for lo, hi, _ in exact for p in (lo, hi)} | {p for lo, hi, _ in linear for p in (lo, hi)}
    values = values_at_positions(ranked, value_col, needed)
    edges = [lerp(float(values[lo]), float(values[hi]), t) for lo, hi, t in linear]
    consecutive_equal = any(edges[j] == edges[j + 1] for j in range(5))
    covers_fifth = n < 2 or any(values[exact[j][0]] == values[exact[j + 1][1]] for j in range(5))
    return edges, consecutive_equal, covers_fifth


def exact_median(df: DataFrame, value_col: str, key_col: str = "CustomerID", n: int | None = None) -> float | None:
    """Exact median of a column: the middle value, or the mean of the two middle values.

    Uses the distributed global order, so no task holds more than one range
    partition of values.
    """
    ranked = rank_globally(df.select(key_col, value_col), [value_col, key_col], n=n)
    if ranked.n == 0:
        return None
    lo, hi = (ranked.n - 1) // 2, ranked.n // 2
    values = values_at_positions(ranked, value_col, {lo, hi})
    return (float(values[lo]) + float(values[hi])) / 2.0
