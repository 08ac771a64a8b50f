"""Aligns the tokens that two tokenizers make of the same texts, and counts which tokens correspond.

Both tokenizers cover the same bytes. Where a token of each ends at the same byte, the text can be cut: the
tokens between two cuts form a group, and each token of one side in it is linked with each of the other.

Neither tokenizer joins a space to the visible character before it, so both end a token there. Long texts are cut into pieces
at such spaces, which bounds the memory; only a text without spaces is worked on whole.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.bpe import codec
from segmentkit.llm.word_cache import WordCache

PIECE = 100_000
SLICE = 256
BROADCAST_PAIRS = 1_000_000
LONG_GROUP = 64
_WHITE = "\t-\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_SPACES = re.compile(f"[{_WHITE}] | $")
_UNUSUAL = re.compile(rf"▁|[{_WHITE}]\Z")
_WORD_START = re.compile(f"(?<=[^{_WHITE}]) ")


def common_ends(first: list[int], second: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each sequence lie before each place where both end one; ``first`` and ``second`` are the tokens' ends."""
    left, right = dict(zip(first, range(1, len(first) + 1), strict=True)), dict(zip(second, range(1, len(second) + 1), strict=True))
    shared = sorted(left.keys() & right.keys())
    return tuple(np.fromiter(map(side.__getitem__, shared), np.int64, len(shared)) for side in (left, right))


def pieces_of(text: str | None, size: int = PIECE) -> list[str]:
    """A text with a space in front, cut before the first space after every ``size`` characters that follows a visible one; none for null and empty."""
    if not text:
        return []
    text, parts, start = f" {text}", [], 0
    while len(text) - start > size and (cut := _WORD_START.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different pair once, with the sum of its times."""
    order = np.argsort(pairs, kind="stable")
    pairs, times = pairs[order], times[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.add.reduceat(times, starts) if len(starts) else times


class TokenAligner:
    """Aligns a byte-level tokenizer (a vocabulary file for ``bpe.codec``) with a SentencePiece model that adds a space in front."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.bytes = codec(byte_vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{piece_model}: some pieces span words")
        self.size = len(names)
        self.spellings = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.lengths = [np.array([*map(len, tokens)], np.int64) for tokens in (self.bytes.tokens, self.spellings)]
        self.words = WordCache(self._encode_words)
        # How an id is written: before another id of its side, and as the last one of its group.
        both = len(self.bytes.tokens), self.size
        self.written = [f"{i}{mark}" for count, marks in zip(both, (",|", ",;"), strict=True) for mark in marks for i in range(count)]

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids of a text that begins with a space, which the piece model adds itself."""
        return self.bytes.encode(text, special=False).astype(np.int64), np.array(self.pieces.encode(text[1:]) or [self.pieces.piece_to_id("▁")], np.int64)

    def _encode_words(self, words: list[str]) -> Iterator[tuple[tuple[bytes, bytes], int]]:
        """Both sides' ids of each word with a space in front. Words that end visibly are encoded as one text, which is cut there."""
        joined = [w for w in words if not _UNUSUAL.search(w)]
        ends = np.cumsum([len(w.encode()) + 1 for w in joined], dtype=np.int64)
        sides = []
        for ids, sizes in zip(self._encode("".join(f" {w}" for w in joined)) if joined else (), self.lengths, strict=False):
            data, cuts = ids.tobytes(), [0, *((np.searchsorted(np.cumsum(sizes[ids]), ends) + 1) * 8).tolist()]
            sides.append([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
        known = dict(zip(joined, zip(*sides, strict=True), strict=True))
        for word in words:
            found = known.get(word) or tuple(ids.tobytes() for ids in self._encode(f" {word}"))
            yield found, len(found[0]) + len(found[1]) + 120

    def _ids(self, piece: str) -> tuple[np.ndarray, np.ndarray]:
        if _SPACES.search(piece):
            return self._encode(piece)
        return tuple(np.frombuffer(b"".join(side), np.int64) for side in zip(*self.words(piece[1:].split(" ")), strict=True))

    def align(self, piece: str) -> tuple[tuple[int, int, int, int], str, np.ndarray, np.ndarray] | None:
        """Numbers of tokens, groups and links, the groups as text, the different links and how often each occurs.

        None if the pieces don't spell the text.
        """
        first, second = self._ids(piece)
        if b"".join(map(self.spellings.__getitem__, second.tolist())) != piece.encode():
            return None
        a, b = common_ends(*(np.cumsum(sizes[ids]).tolist() for sizes, ids in zip(self.lengths, (first, second), strict=True)))
        left, right = np.diff(a, prepend=0), np.diff(b, prepend=0)
        links = left * right
        # Ids in the order in which they are written: a group's byte-level ones, then its pieces.
        marks = np.empty(len(first) + len(second), np.int64)
        groups = [np.repeat(np.arange(len(a)), side) for side in (left, right)]
        marks[np.arange(len(first)) + (b - right)[groups[0]]] = first
        marks[np.arange(len(second)) + a[groups[1]]] = second + 2 * len(self.bytes.tokens)
        marks[a + b - right - 1] += len(self.bytes.tokens)
        marks[a + b - 1] += self.size
        text = "".join(map(self.written.__getitem__, marks.tolist()))
        short = links <= LONG_GROUP
        group = np.repeat(np.flatnonzero(short), links[short])
        place = np.arange(len(group)) - np.repeat(np.cumsum(links[short]) - links[short], links[short])
        pairs = [first[(a - left)[group] + place // right[group]] * self.size + second[(b - right)[group] + place % right[group]]]
        times = [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(~short):  # links of long groups are counted, not written out
            (x, often), (y, also) = (np.unique(ids[end - n : end], return_counts=True) for ids, end, n in ((first, a[g], left[g]), (second, b[g], right[g])))
            pairs.append((x[:, None] * self.size + y).ravel())
            times.append((often[:, None] * also).ravel())
        return (len(first), len(second), len(a), int(links.sum())), text, *_summed(np.concatenate(pairs), np.concatenate(times))

    def align_text(self, text: str | None) -> tuple[tuple[int, int, int, int], str, np.ndarray, np.ndarray]:
        """The same for a whole text of any length, with a digest in place of the groups' text.

        Texts that are null, empty or not spelled by both tokenizers have no tokens and an empty digest.
        """
        written, found = sha256(), []
        for piece in pieces_of(text):
            aligned = self.align(piece)
            if aligned is None:
                found = []
                break
            sizes, groups, *links = aligned
            written.update((";" if found else "").encode() + groups[:-1].encode())
            found.append((sizes, *links))
        if not found:
            return (0, 0, 0, 0), "", np.empty(0, np.int64), np.empty(0, np.int64)
        sizes, pairs, times = zip(*found, strict=True)
        links = _summed(np.concatenate(pairs), np.concatenate(times)) if len(found) > 1 else (pairs[0], times[0])
        return tuple(map(sum, zip(*sizes, strict=True))), written.hexdigest(), *links


@functools.lru_cache(maxsize=2)
def aligner(byte_vocabulary: str, piece_model: str) -> TokenAligner:
    """The aligner of two vocabulary files, loaded once per process."""
    return TokenAligner(byte_vocabulary, piece_model)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def align_texts(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """The columns of ``_ALIGNED`` for every row: numbers of tokens (byte-level ones are a, pieces are b), groups and links, and the different links.

    A link in ``pairs`` is the byte-level id times the number of pieces, plus the piece's id; ``times`` says how often the text has it.
    ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not spelled by both
    tokenizers have no tokens, and an empty string for the digest. Other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_vocabulary, piece_model)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                sizes, digests, *links = zip(*(own.align_text(text.as_py()) for text in rows.column("text")), strict=True)
                ends = pa.array(np.cumsum([0, *map(len, links[0])]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(column))) for column in links]
                numbers = [pa.array(column, pa.int64()) for column in zip(*sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *numbers, pa.array(digests), *lists], [c.split()[0] for c in _ALIGNED.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)


def link_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """``pair, docs, best`` for every different link: how many texts have it, and whether no other link of its byte-level id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    token = F.expr(f"pair div {pieces}")
    highest = counts.groupBy(token.alias("token")).agg(F.max("docs").alias("highest"))
    return counts.join(highest, token == F.col("token")).select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))


def alignment_profile(documents: DataFrame, folder: str, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How each text's links compare with those of all texts.

    Returns the columns of ``align_texts`` without the links, and ``n_best``, how many of a text's links are the most frequent ones of their
    byte-level id (ties included), and ``count_sum``, the sum over its links of how many texts have them. Rows with equal ids count
    one by one. The links are stored in ``folder``, a new one within reach of all machines.
    """
    spark = documents.sparkSession
    align_texts(documents, byte_vocabulary, piece_model).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    link_counts(texts, aligner(byte_vocabulary, piece_model).size).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    if links.count() <= BROADCAST_PAIRS:
        links = F.broadcast(links)
    held = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = held.join(links, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    joined = texts.drop("pairs", "times").join(sums, "row", "left")
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
