"""Rounding and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices carry at most two decimals; four keep any rounding out of the sum.
MONEY_DECIMAL = "decimal(18,4)"


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, as NumPy and pandas round frames.

    ``rint`` on the scaled value rounds ties to even; Spark's ``round`` rounds
    ties away from zero and ``bround`` works on the decimal text, so they can
    differ from the binary-floating-point result.  NaN becomes null first.
    """
    scale = float(10**digits)
    value = F.nanvl(col.cast("double"), F.lit(None).cast("double"))
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def exact_line_value(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price as an exact decimal, so sums do not depend on row order."""
    return quantity.cast("decimal(20,0)") * unit_price.cast(MONEY_DECIMAL)


def exact_sum(quantity: Column, unit_price: Column) -> Column:
    """Aggregate: the sum of ``exact_line_value``; null when no line has a value.

    Usual lines are added up as whole cents, which is much faster than decimals. Prices with parts of a cent and very
    large values are added as decimals.
    """
    cents = F.rint(unit_price * 100)
    usual = (cents / 100 == unit_price) & (F.abs(quantity * cents) < 1e10)  # so a sum of 900 million lines fits
    whole = F.sum(F.when(usual, quantity * cents.cast("bigint"))).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")
    rest = F.sum(F.when(~usual, exact_line_value(quantity, unit_price)))
    both = F.coalesce(whole, F.lit(0)).cast("decimal(38,4)") + F.coalesce(rest, F.lit(0)).cast("decimal(38,4)")
    return F.when(whole.isNotNull() | rest.isNotNull(), both.cast("decimal(38,4)"))


def nan_to_null(col: Column) -> Column:
    """Turn NaN into null: in Spark ``NaN >= x`` is true, which would pass a threshold."""
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))
