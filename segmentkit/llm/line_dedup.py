"""Removes lines that a site repeats on many of its pages, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RATIO = 0.02
MIN_PAGES = 2
EDGE_CHARACTERS = 24
SALTS = 32


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _trimmed(text: Column) -> Column:
    """The non-blank lines, without outer white space."""
    return F.transform(F.filter(_lines(text), lambda line: F.trim(line) != ""), lambda line: F.trim(line))


def _line_hashes(text: Column) -> Column:
    """Hashes of the distinct non-blank lines."""
    return F.array_distinct(F.transform(_trimmed(text), lambda line: F.xxhash64(line)))


def _line_marks(text: Column) -> Column:
    """For every distinct non-blank line the hashes of all of it, of its start and of its end."""

    def marks(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("line"), F.xxhash64(F.left(line, F.lit(EDGE_CHARACTERS))).alias("start"), F.xxhash64(F.right(line, F.lit(EDGE_CHARACTERS))).alias("end"))

    return F.array_distinct(F.transform(_trimmed(text), marks))


def _with_host_lines(pages: DataFrame, found: DataFrame, salt: Column, host: str, salts: int) -> DataFrame:
    """Each page as a struct ``page``, with its host's ``lines``; a host's pages are spread over ``salts`` join keys."""
    spread = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    rows = pages.select(F.struct(*(pages[c] for c in pages.columns)).alias("page"), F.pmod(F.xxhash64(salt), F.lit(salts)).cast("int").alias("page_salt"))
    return rows.join(spread, F.col("page")[host].eqNullSafe(F.col("host")) & (F.col("page_salt") == F.col("salt")), "left")


def _frequent(counted: DataFrame, totals: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """The rows of ``host, ..., pages`` whose line stands on enough of its host's pages."""
    joined = counted.where(F.col("pages") >= min_pages).join(totals, F.col("host").eqNullSafe(F.col("total_host")))
    return joined.where(F.col("pages") > max_ratio * F.col("total"))


def boilerplate_lines(
    pages: DataFrame, text: str = "text", host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, salts: int = SALTS
) -> DataFrame:
    """The hashes of each host's boilerplate lines: one row ``(host, lines)`` per host that has any.

    A line is boilerplate if it stands on more than ``max_ratio`` of the host's pages, and on ``min_pages`` at least (by
    default two, as a line of one page is no repetition). Copies of a page count once. Pages without a line of their own don't count
    for their lines, so that a much-copied text does not become boilerplate: every line of such a page is frequent itself or an edited
    copy of a frequent line, with the same start or end. A host has fewer boilerplate lines than its mean number of
    lines per page divided by ``max_ratio``, however many pages it has.
    """
    plain = pages.select(pages[host].alias("host"), F.coalesce(pages[text], F.lit("")).alias("text"))
    distinct = plain.groupBy("host", F.xxhash64("text").alias("id")).agg(F.first(_line_marks(F.col("text"))).alias("marks"))
    # A page's row and its lines are counted in one pass: the null line stands for the page itself.
    nothing = F.array(F.lit(None).cast("struct<line:bigint,start:bigint,end:bigint>"))
    counted = distinct.select("host", F.explode(F.concat(nothing, "marks")).alias("mark")).groupBy("host", "mark").agg(F.count(F.lit(1)).alias("pages"))
    totals = counted.where("mark is null").select(F.col("host").alias("total_host"), F.col("pages").alias("total"))
    found = _frequent(counted.where("mark is not null"), totals, max_ratio, min_pages)
    known = found.groupBy("host").agg(*(F.collect_list(f"mark.{part}").alias(f"{part}s") for part in ("line", "start", "end")))

    joined = _with_host_lines(distinct, known, distinct["id"], "host", salts).where(F.col("lines").isNotNull())
    own = joined.where(F.exists("page.marks", lambda m: ~(F.array_contains("lines", m["line"]) | F.array_contains("starts", m["start"]) | F.array_contains("ends", m["end"]))))
    lines = own.select(F.col("page.host").alias("host"), F.explode(F.array_intersect("page.marks.line", "lines")).alias("line"))
    frequent = _frequent(lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")), totals, max_ratio, min_pages)
    return frequent.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate_lines(
    pages: DataFrame, text: str = "text", host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, salts: int = SALTS
) -> DataFrame:
    """The pages with boilerplate lines taken out of their text, and ``lines_removed`` appended.

    All columns and rows are kept. Null texts stay null, pages without a host form
    one host, blank lines stay. Each host's pages are spread over ``salts`` join
    keys, so no task gets a large site whole. An input column named
    ``lines_removed`` is replaced.
    """
    found = boilerplate_lines(pages, text, host, max_ratio, min_pages, salts)
    columns = [c for c in pages.columns if c != "lines_removed"]
    joined = _with_host_lines(pages.select(*(pages[c] for c in columns)), found, pages[text], host, salts)
    body, none = F.col("page")[text], F.array().cast("array<long>")
    bad = joined.select("page", F.when(body.isNull(), none).otherwise(F.array_intersect(_line_hashes(body), F.coalesce("lines", none))).alias("bad"))
    left = F.filter(_lines(body), lambda line: ~F.array_contains("bad", F.xxhash64(F.trim(line))))
    cleaned = F.when(F.size("bad") == 0, body).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.size("bad") == 0, 0).otherwise(F.size(_lines(body)) - F.size(left))
    return bad.select(*((cleaned if c == text else F.col("page")[c]).alias(c) for c in columns), removed.alias("lines_removed"))
