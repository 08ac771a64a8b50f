"""Quintile binning on global ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quintile_bin(rank: Column, n: Column | int) -> Column:
    """Bin 1..5 of a 1-based rank among n rows: max(1, ceil(5(r-1)/(n-1))).

    This is quantile binning with linearly interpolated edges and right-closed
    bins (the minimum falls in bin 1), reduced to integer arithmetic.  Both
    operands stay far below 2**53, so the double quotient floors exactly.
    """
    n_col = n if isinstance(n, Column) else F.lit(n)
    numerator = F.lit(5) * (rank.cast("bigint") - 1) + n_col - 2
    return F.greatest(F.lit(1), F.floor(numerator / (n_col - 1)).cast("int"))
