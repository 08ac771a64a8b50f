"""Finds training documents that hold passages of benchmark items, also edited ones.

The share of an item that aligns with a document by the Smith-Waterman method is its
score. Only pairs that cannot reach the least score are left out before: those that
share too few pairs of adjacent words, or whose shared words lie too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.text import LOWER, hashes, ngram_hashes

MIN_SCORE = 0.6
ITEM_BLOCK = 20_000
MATCH, MISMATCH, GAP = 1.0, -0.5, 0.5

_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_PLAIN = LOWER.translate(bytes.maketrans(_SYMBOLS, b" " * len(_SYMBOLS)))


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words without ASCII punctuation and case."""
    return hashes(text.encode().translate(_PLAIN).split() if text else [])


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two word sequences, as a share of the item's words.

    An equal word counts 1, a replaced one -0.5, a missing or added one -0.5.
    """
    if not len(item) or not len(passage):
        return 0.0
    best, row = 0.0, np.zeros(len(passage) + 1)
    slope = GAP * np.arange(len(passage) + 1)
    for word in item:
        stepped = np.maximum(row - GAP, 0.0)
        np.maximum(stepped[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=stepped[1:])
        row = np.maximum.accumulate(stepped + slope) - slope
        best = max(best, float(row.max()))
    return best / len(item)


def _held(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks the values that stand in a sorted array, which must not be empty."""
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


class _Items:
    """A block of items with words, and the scores of those that a document holds.

    An alignment with m equal words and e others scores m - e / 2 and has m - e - 1
    pairs of adjacent equal words at least. For a share s of n words that makes
    (2s - 1)n - 1 pairs, and sn equal words where this is below one.
    """

    def __init__(self, items: list[np.ndarray], min_score: float):
        self.items, self.min_score = items, min_score
        lengths = np.array([len(item) for item in items])
        pairs = np.ceil((2 * min_score - 1) * lengths - 1 - 1e-9)
        sizes = np.where(pairs >= 1, 2, 1)
        self.needed = np.where(pairs >= 1, pairs, np.maximum(1, np.ceil(min_score * lengths - 1e-9)))
        self.sizes = np.unique(sizes).tolist()
        self.words = [np.unique(item) for item in items]
        self.pairs = [np.unique(ngram_hashes(item, 2)) for item in items]
        runs = [ngram_hashes(item, size) for item, size in zip(items, sizes.tolist(), strict=True)]
        values = np.concatenate(runs)
        order = np.argsort(values, kind="stable")
        self.owner = np.repeat(np.arange(len(items)), [len(r) for r in runs])[order]
        self.distinct, first = np.unique(values[order], return_index=True)
        self.edges = np.append(first, len(values))

    def candidates(self, document: np.ndarray) -> list[int]:
        """The items of which the document holds as many runs as the least score takes."""
        runs = np.concatenate([ngram_hashes(document, size) for size in self.sizes])
        at = np.minimum(np.searchsorted(self.distinct, runs), len(self.distinct) - 1)
        at = np.unique(at[self.distinct[at] == runs])
        counts = self.edges[at + 1] - self.edges[at]
        rows = np.repeat(self.edges[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owners, held = np.unique(self.owner[rows], return_counts=True)
        return owners[held >= self.needed[owners]].tolist()

    def bound(self, item: int, document: np.ndarray, pairs: np.ndarray) -> float:
        """A score in words that no alignment of the item with the document exceeds.

        A word that the item lacks costs 0.5, and so does the step between two words
        of the item that are not adjacent there.
        """
        known = _held(self.words[item], document)
        gain = np.where(known, MATCH, -GAP)
        if len(self.pairs[item]):
            gain[1:] -= GAP * (known[1:] & known[:-1] & ~_held(self.pairs[item], pairs))
        total = np.concatenate([[0.0], np.cumsum(gain)])
        return float((total[1:] - np.minimum.accumulate(total[:-1])).max()) + GAP

    def matches(self, document: np.ndarray) -> dict[int, float]:
        """The items that align with the document, with their scores."""
        scores, pairs = {}, ngram_hashes(document, 2)
        for item in self.candidates(document):
            if self.bound(item, document, pairs) >= self.min_score * len(self.items[item]) - 1e-9:
                score = align(self.items[item], document)
                if score >= self.min_score:
                    scores[item] = score
        return scores


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id``, ``score``.

    Every pair that scores ``min_score`` or more is found, whatever the edits. The
    benchmark is taken in blocks of at most ``item_block`` items, each sent to every
    task; the corpus is read once per block, and no document text is shuffled.
    Items and documents without words match nothing; repeated documents and items
    give one pair each per distinct ``(doc_id, item_id)``, with the best score.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates()
    blocks = max(1, -(-items.count() // item_block))
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).orderBy("item_id", "text").toPandas()
        pairs = _contaminated_by(documents, rows, min_score)
        found = pairs if found is None else found.unionByName(pairs)
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _contaminated_by(documents: DataFrame, rows: pd.DataFrame, min_score: float) -> DataFrame:
    worded = [(i, w) for i, w in zip(rows["item_id"].tolist(), map(plain_words, rows["text"]), strict=True) if len(w)]
    ids, items = [i for i, _ in worded], _Items([w for _, w in worded], min_score) if worded else None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [
                (doc, ids[item], value)
                for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                for item, value in (items.matches(plain_words(text)).items() if items else ())
            ]
            yield pd.DataFrame(pairs, columns=["doc_id", "item_id", "score"])

    return documents.select("doc_id", "text").where("doc_id is not null and text is not null").mapInPandas(score, "doc_id long, item_id long, score double")
