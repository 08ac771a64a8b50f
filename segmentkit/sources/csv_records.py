"""Cuts large comma-separated files into records in many tasks, although quoted fields may hold line breaks.

A line break ends a record where the number of quotes before it is even. Each split of a file counts its own
quotes first; adding them up in file order tells for every split whether it starts inside a quoted field. Then
each split is cut by itself. Only records that cross from one split to the next are put together afterwards, so no
other line is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.functions.shipping import ship_with_tasks
from segmentkit.store import cut_lineage

ship_with_tasks(__name__)

_PIECES = "split long, place int, opens boolean, record string"


def _cut(edges: bool, header: bool):
    """Per task: the whole records of its splits or, with ``edges``, the pieces of those that cross a split's edge.

    Lines of a split arrive in file order. A piece has place 0 at a split's start and 1 at its end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, crossing, held = None, 0, False, []

        def rows(records: pa.Array, place: int = 0, opens: bool = False) -> pa.RecordBatch:
            n = len(records)
            columns = [pa.array([split] * n, pa.int64()), pa.array([place] * n, pa.int32()), pa.array([opens] * n, pa.bool_()), records]
            return pa.RecordBatch.from_arrays(columns, ["split", "place", "opens", "record"])

        def unfinished() -> Iterator[pa.RecordBatch]:
            if edges and held:
                yield rows(pa.array(["\n".join(held)], pa.string()), 0 if crossing else 1, not crossing)

        for batch in batches:
            splits = batch.column("split").to_numpy()
            edge = [0, *(np.flatnonzero(np.diff(splits)) + 1).tolist(), len(splits)]
            for first, end in zip(edge[:-1], edge[1:], strict=True):
                if first == end:
                    continue
                lines = batch.column("line").slice(first, end - first)
                if splits[first] != split:
                    yield from unfinished()
                    started = batch.column("inside")[first].as_py()
                    if started is None:
                        raise RuntimeError("the files were split in another way than when their quotes were counted; read them again")
                    split, inside, crossing, held = int(splits[first]), started, started == 1, []
                    if header and batch.column("top")[first].as_py():
                        lines = lines.slice(1)
                if not len(lines):
                    continue
                odd = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) % 2
                after = (inside + np.cumsum(odd)) % 2
                before = np.concatenate([[inside], after[:-1]])
                inside = int(after[-1])
                whole = (before == 0) & (odd == 0)
                if not edges:
                    yield rows(lines.filter(pa.array(whole)))
                found = []
                for i in np.flatnonzero(~whole).tolist():
                    if edges or not crossing:
                        held.append(lines[i].as_py())
                    if after[i] == 0:
                        if crossing:
                            yield from unfinished()
                        elif not edges:
                            found.append("\n".join(held))
                        crossing, held = False, []
                if found:
                    yield rows(pa.array(found, pa.string()))
        yield from unfinished()

    return cut


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8", header: bool = True) -> DataFrame:
    """The records of all files under ``path`` as texts in one column ``record``, in no order; blank lines are left out.

    Fields that hold quotes must be quoted themselves, with the inner quotes doubled. With ``header``, the first
    line of each file is left out. Files are read twice, and a third time only if a record crosses two splits.
    What every task receives is one number per split, so a few bytes for each 128 MB by default.
    """
    text = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    lines = spark.read.option("lineSep", "\n").text(path).select(text.alias("line"), place.alias("at"), F.xxhash64(place).alias("split"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.groupBy("split", "at").agg((F.sum(quotes) % 2).alias("odd"))
    earlier = Window.partitionBy("at.file").orderBy("at.start").rowsBetween(Window.unboundedPreceding, -1)  # one row per split
    before = F.coalesce(F.sum("odd").over(earlier), F.lit(0))
    splits = cut_lineage(counted.select("split", "at", (before % 2).cast("int").alias("inside"), ((before + F.col("odd")) % 2).alias("open")))
    placed = lines.select("split", (F.col("at.start") == 0).alias("top"), "line").join(F.broadcast(splits.select("split", "inside")), "split", "left")
    records = placed.mapInArrow(_cut(False, header), _PIECES).select("record")
    if not splits.where("open = 1").isEmpty():
        pieces = placed.mapInArrow(_cut(True, header), _PIECES).join(splits.select("split", "at"), "split")
        so_far = Window.partitionBy("at.file").orderBy("at.start", "place")  # two rows per split at most
        numbered = pieces.withColumn("number", F.sum(F.col("opens").cast("int")).over(so_far))
        parts = F.array_sort(F.collect_list(F.struct("at.start", "place", "record")))
        joined = numbered.groupBy("at.file", "number").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
        records = records.unionByName(joined.select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
