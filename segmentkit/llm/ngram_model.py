"""Scores texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts the word pairs. Each task packs the pairs of its texts into arrays, one
per shard, so a shuffled row holds thousands of pairs; a shard adds up equal pairs
and stores them as sorted arrays of hashes. Workers map these files into memory and
find the pairs of a text by binary search. The files must lie in a folder that every
machine mounts at the same path.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.hash_files import mapped, mounted_folder, packed, shard_of, store, unpacked
from segmentkit.llm.text import hashes, mixed, words

SHARD_BYTES = 12_000_000
CHUNK_TOKENS = 400_000
START, END = np.uint64(1), np.uint64(2)
_STATS = ("tokens", "left", "total", "once", "twice", "more")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mixed(before * _MULTIPLIER + word)


def _chunks(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts with about CHUNK_TOKENS tokens: first text, tokens per text, the token before each token, and the tokens."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append(np.append(hashes(words(text)), END))
        size += len(parts[-1])
        if size >= CHUNK_TOKENS or i == len(texts) - 1:
            word, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
            before = np.concatenate([[START], word[:-1]]).astype(np.uint64)
            before[np.cumsum(lengths)[:-1]] = START
            yield first, lengths, before, word
            first, parts, size = i + 1, [], 0


def _discounts(counts: np.ndarray) -> np.ndarray:
    """The amounts taken off counts of 0, 1, 2 and 3 or more, from how many n-grams occur 1, 2, 3 and 4 times.

    Without enough n-grams of a count to estimate its discount, half the count is taken.
    """
    n1, n2 = float(counts[0]), float(counts[1])
    share = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    off = [0.0]
    for k in (1, 2, 3):
        estimate = k - (k + 1) * share * counts[k] / counts[k - 1] if counts[k - 1] and counts[k] else k / 2
        off.append(float(estimate) if 0 < estimate <= k else k / 2)
    return np.array(off)


def _times(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


@dataclass(frozen=True)
class PairModel:
    """A trained model: its folder, number of shards, training tokens and distinct tokens, and discounts of pairs and words."""

    folder: str
    shards: int
    train_tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_mass: float

    def _file(self, kind: str, shard: int) -> np.ndarray:
        return mapped(os.path.join(self.folder, f"{kind}-{shard}.npy"))

    def _look_up(self, values: np.ndarray, once: str, keys: str, data: str, default: np.ndarray) -> np.ndarray:
        """Rows of the data files by hash; ``default`` for hashes in the file ``once``, zeros for unknown ones. ``values`` ascend."""
        found = np.zeros((len(values), len(default)), np.int64)
        edges = np.searchsorted(shard_of(values, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[shard], edges[shard + 1])
            for kind in (once, keys):
                known = self._file(kind, shard)
                if len(known):
                    at = np.minimum(np.searchsorted(known, values[part]), len(known) - 1)
                    hit = known[at] == values[part]
                    found[part][hit] = default if kind == once else self._file(data, shard)[at[hit]]
        return found

    def score(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its count in training, and its log10 probability after the token before it."""
        known, place = np.unique(np.concatenate([before, word]), return_inverse=True)
        stats = self._look_up(known, "word-once", "word", "word-stats", np.array([1, 1, 1, 1, 0, 0]))
        context, own = stats[place[: len(before)]], stats[place[len(before) :]]
        pair, place = np.unique(_pair_hashes(before, word), return_inverse=True)
        count = self._look_up(pair, "pair-once", "pair", "pair-count", np.array([1]))[place, 0]
        left, total = own[:, 1], context[:, 2]
        lower = (left - self.word_discounts[np.minimum(left, 3)] + self.word_mass / (self.vocabulary + 1)) / max(1, self.pairs) if self.pairs else np.ones(len(word))
        mass = context[:, 3:] @ self.pair_discounts[1:]
        chance = np.where(total > 0, (count - self.pair_discounts[np.minimum(count, 3)] + mass * lower) / np.maximum(total, 1), lower)
        return own[:, 0], np.log10(chance)


def train(texts: DataFrame, folder: str) -> PairModel:
    """Counts the words and word pairs of the column ``text`` and stores them in ``folder``.

    A text is its words and one end token; null texts count as empty. Pairs go to
    shards by their own hash, so frequent words do not weigh on one task, and what
    is gathered for a word is one row per shard at most.
    """
    folder = mounted_folder(folder)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, -(-size // SHARD_BYTES))

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, before, word in _chunks(batch["text"]):
                key, first, count = np.unique(_pair_hashes(before, word), return_index=True, return_counts=True)
                # In the order of the first word, equal hashes follow each other and shrink when the shuffle compresses them.
                order = np.argsort(before[first], kind="stable")
                first = first[order]
                yield packed(shard_of(key[order], shards), before[first], word[first], count[order].astype(np.uint64))

    def add_pairs(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        before, word, counts = unpacked(rows["data"], 3)
        pair, first, place = np.unique(_pair_hashes(before, word), return_index=True, return_inverse=True)
        count = np.bincount(place, counts).astype(np.int64)
        before, word = before[first], word[first]
        store(folder, f"pair-once-{key[0]}", pair[count == 1])
        store(folder, f"pair-{key[0]}", pair[count > 1])
        store(folder, f"pair-count-{key[0]}", count[count > 1][:, None])
        known, place = np.unique(np.concatenate([before, word]), return_inverse=True)
        context, own = place[: len(before)], place[len(before) :]
        sums = [(own, count), (own, None), (context, count), *((context, level) for level in (count == 1, count == 2, count > 2))]
        stats = [np.bincount(at, weight, len(known)).astype(np.uint64) for at, weight in sums]
        summary = pd.DataFrame({"shard": [-1], "data": [np.array([len(pair), *_times(count)], np.uint64).tobytes()]})
        return pd.concat([packed(shard_of(known, shards), known, *stats), summary])

    def add_words(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return pd.DataFrame({"kind": ["pairs"], "counts": [np.array([0, *(int(c.sum()) for c in unpacked(rows["data"], 5))])]})
        columns = unpacked(rows["data"], 1 + len(_STATS))
        known, place = np.unique(columns[0], return_inverse=True)
        stats = np.stack([np.bincount(place, c, len(known)).astype(np.int64) for c in columns[1:]], axis=1)
        once = (stats == [1, 1, 1, 1, 0, 0]).all(axis=1)
        store(folder, f"word-once-{key[0]}", known[once])
        store(folder, f"word-{key[0]}", known[~once])
        store(folder, f"word-stats-{key[0]}", stats[~once])
        left = stats[:, 1]
        more = left[left > 2]
        return pd.DataFrame({"kind": ["words"], "counts": [np.array([stats[:, 0].sum(), (stats[:, 0] > 0).sum(), *_times(left), len(more)])]})

    for shard in range(shards):
        for kind in ("pair-once", "pair", "word-once", "word"):
            store(folder, f"{kind}-{shard}", np.empty(0, np.uint64))
    rows_by_shard = texts.select("text").mapInPandas(pairs, "shard long, data binary").groupBy("shard").applyInPandas(add_pairs, "shard long, data binary")
    rows = rows_by_shard.groupBy("shard").applyInPandas(add_words, "kind string, counts array<long>").collect()
    by_kind = {kind: np.sum([r["counts"] for r in rows if r["kind"] == kind] or [[0] * 7], axis=0) for kind in ("pairs", "words")}
    pair_off, word_off = _discounts(by_kind["pairs"][2:6]), _discounts(by_kind["words"][2:6])
    tokens, vocabulary, one, two, _, _, more = by_kind["words"].tolist()
    mass = float(np.dot([one, two, more], word_off[1:]))
    return PairModel(folder, shards, tokens, vocabulary, int(by_kind["pairs"][1]), pair_off, word_off, mass)


def score_texts(documents: DataFrame, model: PairModel) -> DataFrame:
    """Scores the column ``text`` of documents with ``doc_id`` and ``held_out``; one row per document.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single words with half a count added to each, ``n_known`` the number of tokens
    seen in training. Null texts count as empty and consist of the end token alone.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, lengths, before, word in _chunks(batch["text"]):
                counts, chance = model.score(before, word)
                base = np.log10((counts + 0.5) / (model.train_tokens + 0.5 * (model.vocabulary + 1)))
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                rows = batch.iloc[first : first + len(lengths)]
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].to_numpy(),
                        "held_out": rows["held_out"].to_numpy(),
                        "n_tokens": lengths,
                        "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                        "train_tokens": model.train_tokens,
                        "base_score": np.add.reduceat(base, starts),
                        "score": np.add.reduceat(chance, starts),
                    }
                )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return documents.select("doc_id", "held_out", "text").mapInPandas(score, schema)
