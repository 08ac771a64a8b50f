"""Removes text that occurs more than once in a corpus, to the byte, with suffix arrays.

Every string of MATCH bytes has an anchor: the run of ANCHOR bytes in it with the smallest hash,
which depends on the string alone. Strings can only be equal if their anchors are, so anchors
that occur once settle most of the corpus. Around the others, a suffix array puts the text after
the anchors in order; strings are equal if the text before their anchors is equal and the text
after them is adjacent in that order with a long enough common prefix. Strings of anchors that
occur very often are told apart by their own hashes instead, which spread over all tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.hash_files import mapped, mounted_folder, packed, shard_of, store, unpacked
from segmentkit.llm.text import mixed

MATCH = 400
ANCHOR = 128
PIECE = 100
SHARD_BYTES = 12_000_000
BUCKET_BYTES = 3_000_000
HOT = 2000
SENT_HASHES = 2_000_000
_REACH = MATCH - ANCHOR
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(text: list[int]) -> list[int]:
    """The suffixes of a sequence of non-negative integers in lexicographic order, in linear time.

    Suffixes are first grouped by their longest prefix that is a Lyndon word. Groups are
    taken in descending order: each suffix points to the previous suffix of a smaller group, and suffixes that are
    pointed to move to new groups above their own, the more pointers the higher.
    The order within groups then follows from going through the result from the start.
    """
    text = [*(c + 1 for c in text), 0]
    size = len(text)
    order = sorted(range(size), key=text.__getitem__)
    place, start = [0] * size, [0] * size
    for i, suffix in enumerate(order):
        place[suffix] = i
        start[suffix] = start[order[i - 1]] if i and text[order[i - 1]] == text[suffix] else i
    end_of = {start[suffix]: i + 1 for i, suffix in enumerate(order)}
    previous = [-1] * size
    high = size
    while high > 0:
        low = start[order[high - 1]]
        pointers: dict[int, int] = {}
        for suffix in sorted(order[low:high]):
            before = suffix - 1
            while before >= 0 and start[before] >= low:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                pointers[before] = pointers.get(before, 0) + 1
        by_count: dict[int, dict[int, list[int]]] = {}
        for suffix, count in pointers.items():
            by_count.setdefault(count, {}).setdefault(start[suffix], []).append(suffix)
        for count in sorted(by_count, reverse=True):
            for group, moved in by_count[count].items():
                end = end_of[group]
                new = end - len(moved)
                for at, suffix in zip(range(new, end), moved, strict=True):
                    other, old = order[at], place[suffix]
                    order[old], place[other] = other, old
                    order[at], place[suffix] = suffix, at
                if new > group:
                    end_of[group], end_of[new] = new, end
                    for suffix in moved:
                        start[suffix] = new
        high = low
    free = {group: group for group in set(start)}
    result, placed = [-1] * size, [False] * size
    result[0], placed[size - 1] = size - 1, True
    for i in range(size):
        suffix = result[i] - 1
        while suffix >= 0 and not placed[suffix]:
            group = start[suffix]
            result[free[group]], placed[suffix] = suffix, True
            free[group] += 1
            suffix = previous[suffix]
    return result[1:]


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` bytes, a power of two."""
    values, width = data.astype(np.uint64) + np.uint64(1), 1
    with np.errstate(over="ignore"):
        while width < size:
            values = mixed(values[:-width] * _MULTIPLIER + values[width:]) if width == size // 2 else values[:-width] * _MULTIPLIER**np.uint64(width) + values[width:]
            width *= 2
    return values


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in every window of ``width`` values."""
    span, low = 1, values
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    return np.minimum(low[: len(values) - width + 1], low[width - span :]) if span < width else low


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's strings: their hashes and places, and the first and last string that each one is for.

    Of equal hashes in a string the first counts.
    """
    if len(data) < MATCH:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, none
    runs = _run_hashes(data, ANCHOR)
    mask = np.uint64((1 << max(24, len(runs).bit_length())) - 1)
    place = (_lowest((runs & ~mask) | np.arange(len(runs), dtype=np.uint64), _REACH + 1) & mask).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return runs[place[first]], place[first], first, np.append(first[1:], len(place)) - 1


def _contexts(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each anchor the _REACH bytes before it and the MATCH bytes from it on; zeros beyond the text."""
    padded = np.concatenate([np.zeros(_REACH, np.uint8), data, np.zeros(MATCH, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, _REACH + MATCH)[place]


def repeated_starts(anchor: np.ndarray, context: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    """Marks the strings that occur more than once: for each anchor (row) and distance of the string's start before it (column).

    Strings start from ``nearest`` to ``farthest`` bytes before their anchor; every such string must lie within its text.
    """
    after = np.ascontiguousarray(context[:, _REACH:])
    own, kind = _distinct(after)
    after = after[own]
    _, pieces = np.unique(after.view(f"V{PIECE}"), return_inverse=True)
    steps = MATCH // PIECE + 1
    sequence = np.zeros((len(after), steps), np.int64)
    sequence[:, :-1] = pieces.reshape(len(after), -1) + 1
    order = np.array(suffix_array(sequence.ravel().tolist()))
    order = order[order % steps == 0] // steps
    differs = after[order[1:]] != after[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), MATCH)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    rank = rank[kind]
    found = np.zeros((len(anchor), _REACH + 1), bool)
    before = anchor.copy()
    for distance in range(_REACH + 1):
        if distance:
            with np.errstate(over="ignore"):
                before = (before ^ (before >> np.uint64(29))) * _MULTIPLIER + context[:, _REACH - distance]
        rows = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        # Texts after the anchor that share MATCH - distance bytes are neighbours, without a shorter common prefix between them.
        block = np.concatenate([[0], np.cumsum(common < MATCH - distance)])[rank[rows]].astype(np.uint64)
        with np.errstate(over="ignore"):
            _, same, counts = np.unique(mixed(mixed(before[rows]) + block), return_inverse=True, return_counts=True)
        found[rows, distance] = counts[same] > 1
    return found


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each kind of row, and every row's kind."""
    sums = np.zeros(len(rows), np.uint64)
    with np.errstate(over="ignore"):
        for column in np.ascontiguousarray(rows).view(np.uint64).T:
            sums = mixed(sums * _MULTIPLIER + column)
    _, first, kind = np.unique(sums, return_index=True, return_inverse=True)
    return first, kind


def _without_copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each kind of anchor and text around it, and the spans ``doc_id, start, end`` of those that occur more than once.

    Much-copied documents thus send each anchor once per task.
    """
    first, kind = _distinct(np.concatenate([rows[:, :8], rows[:, 24:]], axis=1))
    copied = np.ascontiguousarray(rows[np.bincount(kind)[kind] > 1, 8:40]).view(np.int64)
    return rows[first], np.stack([copied[:, 0], copied[:, 1] - copied[:, 3], copied[:, 1] - copied[:, 2] + MATCH], axis=1)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for every string of MATCH bytes of a text that has any, from the two runs of 256 bytes that cover it."""
    runs = _run_hashes(data, 256)
    with np.errstate(over="ignore"):
        return mixed(runs[: len(data) - MATCH + 1] * _MULTIPLIER + runs[MATCH - 256 :])


def _starts(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``first`` to ``last``."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _store_repeated(texts: DataFrame, folder: str, name: str, shards: int, hashes: Callable[[np.ndarray], np.ndarray], hot: int) -> int:
    """Stores the hashes that occur more than once in the texts, and apart those that occur more than ``hot`` times; returns how many these are."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, ready = [], 0
            for i, text in enumerate(batch["text"]):
                parts.append(hashes(_bytes(text)))
                ready += len(parts[-1])
                if ready > SENT_HASHES or ready and i == len(batch) - 1:
                    found, counts = np.unique(np.concatenate(parts), return_counts=True)
                    yield packed(shard_of(found, shards), found, counts.astype(np.uint64))
                    parts, ready = [], 0

    def keep(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        sent, counts = unpacked(rows["data"], 2)
        found, kind = np.unique(sent, return_inverse=True)
        total = np.bincount(kind, weights=counts)
        store(folder, f"{name}-{key[0]}", found[total > 1])
        store(folder, f"hot-{name}-{key[0]}", found[total > hot])
        return pd.DataFrame({"hot": [int((total > hot).sum())]})

    for shard in range(shards):
        store(folder, f"{name}-{shard}", np.empty(0, np.uint64))
        store(folder, f"hot-{name}-{shard}", np.empty(0, np.uint64))
    sent = texts.select("text").mapInPandas(send, "shard long, data binary")
    return sent.groupBy("shard").applyInPandas(keep, "hot long").agg(F.sum("hot")).first()[0] or 0


def _stored(folder: str, name: str, shards: int, found: np.ndarray) -> np.ndarray:
    """Marks the hashes that are stored under a name."""
    hit, shard_ids = np.zeros(len(found), bool), shard_of(found, shards)
    for shard in np.unique(shard_ids).tolist():
        known, rows = mapped(os.path.join(folder, f"{name}-{shard}.npy")), np.flatnonzero(shard_ids == shard)
        if len(known):
            hit[rows] = known[np.minimum(np.searchsorted(known, found[rows]), len(known) - 1)] == found[rows]
    return hit


def repeated_spans(documents: DataFrame, folder: str, hot: int = HOT) -> DataFrame:
    """``doc_id, start, end`` of bytes covered by strings of MATCH bytes that also start elsewhere; spans may overlap.

    ``folder`` is a new folder that all machines mount; it takes the hashes of anchors that occur more than once,
    and of such strings around anchors that occur more than ``hot`` times.
    """
    folder = mounted_folder(folder)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = max(8, -(-size // SHARD_BYTES)), max(8, -(-size // BUCKET_BYTES))
    owned = documents.where("doc_id is not null").select("doc_id", "text")
    any_hot = _store_repeated(owned, folder, "anchors", shards, lambda data: anchors(data)[0], hot) > 0

    def hot_strings(data: np.ndarray) -> np.ndarray:
        found, _, first, last = anchors(data)
        often = _stored(folder, "hot-anchors", shards, found)
        return _string_hashes(data)[_starts(first[often], last[often])] if often.any() else np.empty(0, np.uint64)

    if any_hot:
        _store_repeated(owned, folder, "strings", 4 * shards, hot_strings, hot)

    def hot_spans(doc: int, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        starts = _starts(first, last)
        starts = starts[_stored(folder, "strings", 4 * shards, _string_hashes(data)[starts])]
        edge = np.flatnonzero(np.diff(starts) != 1)
        low, high = starts[np.append(0, edge + 1)] if len(starts) else starts, starts[np.append(edge, -1)] if len(starts) else starts
        return np.stack([np.full(len(low), doc), low, high + MATCH], axis=1)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, ready, spans = [], 0, []
            for i, (doc, text) in enumerate(zip(batch["doc_id"], batch["text"], strict=True)):
                data = _bytes(text)
                found, place, first, last = anchors(data)
                kept = np.flatnonzero(_stored(folder, "anchors", shards, found))
                if any_hot and len(kept):
                    often = _stored(folder, "hot-anchors", shards, found[kept])
                    if often.any():
                        spans.append(hot_spans(doc, data, first[kept[often]], last[kept[often]]))
                        kept = kept[~often]
                if len(kept):
                    numbers = np.stack([found[kept].view(np.int64), np.full(len(kept), doc), place[kept], place[kept] - last[kept], place[kept] - first[kept]], axis=1)
                    parts.append(np.concatenate([numbers.view(np.uint8), _contexts(data, place[kept])], axis=1))
                    ready += len(kept)
                if parts and (ready > 20_000 or i == len(batch) - 1):
                    rows, copied = _without_copies(np.concatenate(parts))
                    if len(copied):
                        yield pd.DataFrame({"bucket": [-1 - int(copied[0, 0]) % buckets], "data": [copied.tobytes()]})
                    bucket = (np.ascontiguousarray(rows[:, :8]).view(np.uint64)[:, 0] % np.uint64(buckets)).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    used, starts = np.unique(bucket[order], return_index=True)
                    yield pd.DataFrame({"bucket": used, "data": [part.tobytes() for part in np.split(rows[order], starts[1:])]})
                    parts, ready = [], 0
            if spans:
                yield pd.DataFrame({"bucket": [-1 - int(batch["doc_id"].iloc[0]) % buckets], "data": [np.concatenate(spans).tobytes()]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"][0] < 0:
            return pd.DataFrame(np.concatenate([np.frombuffer(d, np.int64).reshape(-1, 3) for d in rows["data"]]), columns=["doc_id", "start", "end"])
        table = np.concatenate([np.frombuffer(d, np.uint8).reshape(-1, 40 + _REACH + MATCH) for d in rows["data"]])
        anchor, doc, place, nearest, farthest = np.ascontiguousarray(table[:, :40]).view(np.int64).T
        found = repeated_starts(anchor.view(np.uint64), table[:, 40:], nearest, farthest)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1] - 1
        return pd.DataFrame({"doc_id": doc[row], "start": place[row] - high, "end": place[row] - low + MATCH})

    sent = owned.mapInPandas(send, "bucket long, data binary")
    return sent.groupBy("bucket").applyInPandas(compare, "doc_id long, start long, end long")


def removal_digests(documents: DataFrame, folder: str, hot: int = HOT) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every document with its repeated text taken out.

    ``n_spans`` counts the maximal runs of removed bytes; the digest is that of the
    bytes left. Null texts count as empty. Ids must be unique.
    """
    spans = repeated_spans(documents, folder, hot).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    spans = spans.select("doc_id", F.transform("spans", lambda s: s["start"]).alias("starts"), F.transform("spans", lambda s: s["end"]).alias("ends"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts, ends in batch[["doc_id", "text", "starts", "ends"]].itertuples(index=False):
                data, change = _bytes(text), np.zeros(len(_bytes(text)) + 1, np.int64)
                if starts is not None:
                    np.add.at(change, starts, 1)
                    np.add.at(change, ends, -1)
                gone = np.cumsum(change)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc, len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
