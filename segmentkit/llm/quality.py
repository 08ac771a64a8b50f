"""Grades documents with an ordinal regression on hashed text, trained on graded examples.

The model is a cumulative link model: one score per text, the sum of the weights
of its features, is compared with ordered thresholds, and
``P(grade <= k) = sigmoid(threshold[k] - score)``. All grades share the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.text import LOWER, hashes

FEATURE_BITS = 20
TRAINING_ROWS = 10_000
KEEP_PROBABILITY = 0.5
TOXIC, POOR, GOOD = 0, 1, 2

_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_TO_SPACES = bytes.maketrans(_SYMBOLS, b" " * len(_SYMBOLS))
_WORD_SYMBOLS = LOWER.translate(_TO_SPACES)
_SHAPES = 6
_BINS = 16
_STEMS = (6, 7)
_COMMON = 25


def features(text: str | None) -> np.ndarray:
    """The distinct feature numbers of a text: its hashed words without punctuation, their stems, frequent symbols, and six binned shares.

    A stem is the start of a word, which its inflected forms share. A symbol is
    frequent if there is one for every 25 words. The shares
    (symbols, capitals, digits, repeated words, words equal to the one before, and
    mean word length) take the lowest feature numbers and describe what a text looks like.
    """
    data = (text or "").encode()
    found = data.translate(_WORD_SYMBOLS).split()
    distinct = set(found)
    letters = len(data) or 1
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=128) if data else np.zeros(128, np.int64)
    shares = (
        codes[list(_SYMBOLS)].sum() / letters * 2,
        codes[65:91].sum() / letters,
        codes[48:58].sum() / letters,
        1 - len(distinct) / max(1, len(found)),
        sum(map(bytes.__eq__, found, found[1:])) / max(1, len(found)),
        min(1.0, letters / max(1, len(found)) / 32),
    )
    shape = [i * _BINS + min(_BINS - 1, int(share * _BINS)) for i, share in enumerate(shares)]
    stems = {b"%d %s" % (size, word[:size]) for size in _STEMS for word in distinct if len(word) >= size}
    common = {b"%c" % c for c in _SYMBOLS if codes[c] * _COMMON > len(found)}
    named = hashes([*distinct, *stems, *common]) % np.uint64(2**FEATURE_BITS - _SHAPES * _BINS) + np.uint64(_SHAPES * _BINS)
    return np.unique(np.concatenate([np.array(shape, np.int32), named.astype(np.int32)]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature number (absent features weigh nothing) and ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """The sum of the weights of the given features."""
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        return float(self.weights[at[self.features[at] == found]].sum()) if len(self.features) else 0.0

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities that the grade is above 0, above 1 and so on."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit(rows: list[np.ndarray], grades: np.ndarray, levels: int, min_rows: int | None = None, penalty: float = 3e-4, passes: int = 200) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, so that only telling features keep a weight.

    ``grades`` run from 0 to ``levels - 1``. Features of fewer than ``min_rows``
    training rows (by default one in five hundred, and four at least) are left out. Without rows every grade is equally likely.
    """
    start = np.log(np.arange(1, levels) / np.arange(levels - 1, 0, -1))
    if not rows:
        return OrdinalModel(np.empty(0, np.int32), np.empty(0), start)
    min_rows = min_rows or max(4, len(rows) // 500)
    held = np.zeros(2**FEATURE_BITS, np.int32)
    for row in rows:
        held[row] += 1
    names = np.flatnonzero(held >= min_rows).astype(np.int32)
    number = np.full(2**FEATURE_BITS, -1, np.int32)
    number[names] = np.arange(len(names))
    kept = [column[column >= 0] for column in (number[row] for row in rows)]
    column, owner = np.concatenate(kept), np.repeat(np.arange(len(rows), dtype=np.int32), [len(k) for k in kept])
    share = np.clip(np.cumsum(np.bincount(grades, minlength=levels))[:-1] / len(grades), 1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(np.log(share / (1 - share)) + 1e-3 * np.arange(levels - 1))
    weights, speed, bounds_speed = np.zeros(len(names)), np.full(len(names), 1e-8), np.full(levels - 1, 1e-8)
    for _ in range(passes):
        scores = np.bincount(owner, weights[column], len(rows))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _sigmoid(edges[grades + 1] - scores), _sigmoid(edges[grades] - scores)
        chance = np.maximum(upper - lower, 1e-12)
        gradient = np.bincount(column, (1 - upper - lower)[owner], len(names)) / len(rows)
        speed += gradient**2
        step = 0.5 / np.sqrt(speed)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        rise = np.bincount(grades, upper * (1 - upper) / chance, levels)[:-1] - np.bincount(grades, lower * (1 - lower) / chance, levels)[1:]
        bounds_speed += (rise / len(rows)) ** 2
        thresholds = np.maximum.accumulate(thresholds + 0.2 * rise / len(rows) / np.sqrt(bounds_speed))
    telling = weights != 0
    return OrdinalModel(names[telling], weights[telling], thresholds)


def fit_quality_model(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Trains on at most ``training_rows`` labelled documents, chosen by a hash of their id.

    Toxic texts have grade 0, other poor texts 1 and good texts 2. Labels without
    a quality or a document, and repeated labels of a document after the first in
    order of grade, are not used. Only feature numbers of the chosen texts reach the driver.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, POOR)
    graded = labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"], "features": [features(t).tobytes() for t in batch["text"]]})

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInPandas(extract, "doc_id long, grade int, features binary").toPandas().sort_values(["doc_id", "features"])
    return fit([np.frombuffer(f, np.int32) for f in rows["features"]], rows["grade"].to_numpy(np.int64), 3)


def grade_documents(documents: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """All columns of ``documents`` with ``expected_grade`` and ``good_probability`` (the chance of the top grade) appended.

    Null texts are graded as empty ones. Input columns with those two names are replaced.
    """
    columns = [c for c in documents.columns if c not in ("expected_grade", "good_probability")]

    @F.pandas_udf("expected_grade double, good_probability double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        tails = model.tails(np.array([model.score(features(t)) for t in texts], float))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "good_probability": tails[:, -1]})

    rows = documents.select(*(documents[c] for c in columns), graded(documents[text]).alias("expected_grade"))
    last = F.col("expected_grade")
    return rows.select(*(F.col(f"`{c}`") for c in columns), last["expected_grade"].alias("expected_grade"), last["good_probability"].alias("good_probability"))
