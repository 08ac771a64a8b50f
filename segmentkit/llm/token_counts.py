"""Counts the tokens of each document in flat token files that have no index.

A file is a plain sequence of fixed-width token ids in which a separator ends each
document. Files are read in blocks by as many tasks as there are blocks; a document
that spans blocks is put together from the separators before it, by a prefix scan
over one short row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 16_000_000


def document_token_counts(spark: SparkSession, folder: str, separator: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, first_token, n_tokens`` for every document of the files in ``folder``.

    Token ids are little-endian unsigned integers of ``token_bytes`` bytes.
    ``document`` numbers a file's documents from 0, ``first_token`` is the position
    of its first token in the file, and ``n_tokens`` leaves the separator out. Documents do not
    continue in another file: what follows a file's last separator is one more
    document. Two separators in a row enclose an empty document; an empty file has none.
    """
    if block_bytes % token_bytes:
        raise ValueError("a block must hold whole tokens")
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length").where("length > 0")
    last = F.ceil(F.col("length") / block_bytes) - 1
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")).repartition("file", "block")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, length, block in batch.itertuples(index=False):
                if length % token_bytes:
                    raise ValueError(f"{file}: {length} bytes are not a whole number of tokens")
                system, path = fs.FileSystem.from_uri(file)
                start = block * block_bytes
                with system.open_input_file(path) as source:
                    tokens = np.frombuffer(source.read_at(min(block_bytes, length - start), start), f"<u{token_bytes}")
                ends = np.flatnonzero(tokens == separator) + start // token_bytes
                if start + block_bytes >= length and tokens[-1] != separator:
                    ends = np.append(ends, length // token_bytes)
                yield pd.DataFrame({"file": [file], "block": [block], "ends": [ends]})

    found = blocks.mapInPandas(scan, "file string, block long, ends array<long>").checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "block", F.size("ends").alias("count"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("end")).select(
        "file", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("documents"), F.coalesce(F.last("end", ignorenulls=True).over(before), F.lit(-1)).alias("end")
    )
    starts = F.transform(F.concat(F.array("end"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))), lambda end: end + 1)
    joined = found.where(F.size("ends") > 0).join(carried, ["file", "block"]).select("file", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("place", "span"))
    return joined.select("file", (F.col("documents") + F.col("place")).alias("document"), F.col("span.start").alias("first_token"), (F.col("span.end") - F.col("span.start")).alias("n_tokens"))
