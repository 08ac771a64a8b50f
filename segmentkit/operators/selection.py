"""Finds the values at given positions of a column's ascending order without sorting the column.

Every position has a span of values that its value lies in. Each round draws approximate quantiles from
the spans and then counts, exactly, how many rows lie below and at them; that narrows every span to a small share of
its rows. All columns and positions share the passes. Spans of few rows are settled by their values'
counts, and a value that many rows have is found as soon as it is drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLLECTED_ROWS = 10_000
ACCURACY = 10_000
PREFIX_STEP = 3


@dataclass(frozen=True)
class Span:
    """The value sought is at least ``low`` and at most ``high``; ``below`` rows are less than ``low`` and ``inside`` rows lie in the span."""

    low: float
    high: float
    below: int
    inside: int

    def narrowed(self, position: int, value: float, less: int, up_to: int) -> Span:
        """What is left when ``less`` rows are less than ``value`` and ``up_to`` rows are not more."""
        if position < less:
            return replace(self, high=min(self.high, math.nextafter(value, -math.inf)), inside=min(self.below + self.inside, less) - self.below)
        if position >= up_to:
            end, below = self.below + self.inside, max(self.below, up_to)
            return replace(self, low=max(self.low, math.nextafter(value, math.inf)), below=below, inside=end - below)
        return Span(value, value, less, up_to - less)


def positions_at(df: DataFrame, positions: dict[str, Iterable[int]], most: int = COLLECTED_ROWS, accuracy: int = ACCURACY) -> dict[str, dict[int, Span]]:
    """For each column and 0-based position the value there, as a span of that value alone.

    ``most`` bounds the rows that reach the driver for a span. Columns are numeric without nulls; whole numbers must stay below 2**53.
    """
    columns = list(positions)
    value = {c: F.col(c).cast("double") for c in columns}
    first = df.agg(F.count(F.lit(1)), *(f(value[c]) for c in columns for f in (F.min, F.max))).first()
    spans = {(c, p): Span(first[1 + 2 * i], first[2 + 2 * i], 0, first[0]) for i, c in enumerate(columns) for p in positions[c]}
    while wide := {key: s for key, s in spans.items() if s.inside > most and s.low < s.high}:
        shares: dict[tuple[str, Span], set[float]] = {}
        for (c, p), s in wide.items():
            at = (p - s.below + 0.5) / s.inside
            shares.setdefault((c, s), set()).update(min(1.0, max(0.0, at + d / accuracy)) for d in (-2, 2))
        drawn = df.agg(*(F.percentile_approx(F.when(value[c].between(s.low, s.high), value[c]), sorted(at), accuracy) for (c, s), at in shares.items())).first()
        marks = [(c, s, v) for (c, s), found in zip(shares, drawn, strict=True) for v in sorted(set(found))]
        counts = df.agg(*(F.count_if(test) for c, _, v in marks for test in (value[c] < v, value[c] <= v))).first()
        for (c, p), s in wide.items():
            for i, (column, span, v) in enumerate(marks):
                if (column, span) == (c, s):
                    spans[c, p] = spans[c, p].narrowed(p, v, counts[2 * i], counts[2 * i + 1])
    open_spans = {(c, s) for (c, _), s in spans.items() if s.low < s.high}
    held: dict[str, list[tuple[float, int]]] = {c: [] for c in columns}
    if open_spans:
        cells = F.explode(F.array(*(F.struct(F.lit(i).alias("column"), value[c].alias("value")) for i, c in enumerate(columns))))
        inside = reduce(lambda a, b: a | b, ((F.col("cell.column") == columns.index(c)) & F.col("cell.value").between(s.low, s.high) for c, s in open_spans))
        for i, v, n in df.select(cells.alias("cell")).where(inside).groupBy("cell.column", "cell.value").count().collect():
            held[columns[i]].append((v, n))
    for (c, p), s in spans.items():
        below = s.below
        for v, n in sorted(held[c]) if s.low < s.high else ():
            if s.low <= v <= s.high:
                if p < below + n:
                    spans[c, p] = Span(v, v, below, n)
                    break
                below += n
    return {c: {p: spans[c, p] for p in positions[c]} for c in columns}


def ids_at(df: DataFrame, column: str, key: str, spans: dict[int, Span], most: int = COLLECTED_ROWS, step: int = PREFIX_STEP) -> dict[int, str]:
    """For each position, in the order of ``column`` and then of the text ``key`` by its bytes, the key there.

    ``spans`` is what ``positions_at`` found for ``column``. Where many rows share a value, their keys are counted by ever longer beginnings.
    """
    value, text = F.col(column).cast("double"), F.col(key)
    starts = {p: ("", s.below, s.inside) for p, s in spans.items()}

    def among(chosen: Iterable[int]) -> DataFrame:
        groups = {(spans[p].low, starts[p][0]) for p in chosen}
        return df.where(reduce(lambda a, b: a | b, ((value == v) & text.startswith(start) for v, start in groups), F.lit(False)))

    while wide := [p for p, (start, _, count) in starts.items() if count > most]:
        length = max(len(starts[p][0]) for p in wide) + step
        rows = sorted(among(wide).groupBy(value, F.substring(text, 1, length)).count().collect(), key=lambda r: r[1].encode())
        for p in wide:
            start, below, _ = starts[p]
            for v, prefix, count in rows:
                if v == spans[p].low and prefix.startswith(start):
                    if p < below + count:
                        starts[p] = (prefix, below, count if len(prefix) == length else 1)
                        break
                    below += count
    rows = sorted(among(starts).select(value, text).collect(), key=lambda r: r[1].encode())
    return {p: [k for v, k in rows if v == spans[p].low and k.startswith(start)][p - below] for p, (start, below, _) in starts.items()}
