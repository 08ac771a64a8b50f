"""Byte-pair encoding and decoding of whole texts with a tokenizer's vocabulary file.

Some pairs of bytes stand side by side inside no token of the vocabulary. No merge
can ever join them, so a text may be cut between them: the fragments are encoded
one by one and their token ids concatenated, which keeps the work on a fragment
small however long a text or an unbroken run of characters is.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAGMENT_BYTES = 2048
SLICE_CHARACTERS = 500_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts as the vocabulary file's own tokenizer does, without adding special tokens.

    Special tokens written out in a text are recognised. The file must describe a
    byte-level tokenizer whose ids follow the order of its merges.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        if described["normalizer"] or any(t[k] for t in described["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized")):
            raise ValueError(f"{path}: normalisation and stripping tokens are not supported")
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(*ranks.values(), *self.special.values()) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        together = np.zeros(1 << 16, bool)
        for token in ranks:
            codes = np.frombuffer(token, np.uint8).astype(np.uint16)
            together[(codes[:-1] << 8) | codes[1:]] = True
        # A cut must also leave the split into words alone: none after white space, before an apostrophe or inside a character.
        pairs = np.arange(1 << 16)
        left, right = pairs >> 8, pairs & 255
        ascii_visible = (left > 32) & (left < 127)
        self.forced = ~together & ascii_visible & (right != ord("'")) & ((right < 128) | (right >= 192))
        self.pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def fragments(self, text: str, size: int = FRAGMENT_BYTES) -> list[str]:
        """The text cut at the first forced boundary after every ``size`` bytes."""
        data = text.encode()
        if len(data) <= size:
            return [text]
        codes = np.frombuffer(data, np.uint8).astype(np.uint16)
        cuts = np.flatnonzero(self.forced[(codes[:-1] << 8) | codes[1:]]) + 1
        parts, start = [], 0
        while (at := np.searchsorted(cuts, start + size)) < len(cuts):
            parts.append(data[start : cuts[at]].decode())
            start = int(cuts[at])
        return [*parts, data[start:].decode()]

    def _encode_plain(self, text: str, size: int) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(part), np.uint32) for part in self.fragments(text, size)]

    def encode(self, text: str | None, size: int = FRAGMENT_BYTES, special: bool = True) -> np.ndarray:
        """The token ids of a text; none for null. Without ``special``, special tokens written out in the text are ordinary text."""
        if not text:
            return np.empty(0, np.uint32)
        parts, start = [], 0
        for match in self.pattern.finditer(text) if special and self.pattern else ():
            parts += [*self._encode_plain(text[start : match.start()], size), np.array([self.special[match[0]]], np.uint32)]
            start = match.end()
        return np.concatenate([*parts, *self._encode_plain(text[start:], size)]).astype(np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens written out; malformed bytes become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once per process."""
    return BytePairCodec(path)


def slices(sizes: np.ndarray, most: int = SLICE_CHARACTERS) -> Iterator[slice]:
    """Cuts rows of these sizes into runs of about ``most`` in sum; a larger row is a run of its own."""
    starts = np.unique(np.floor_divide(np.cumsum(sizes) - sizes, most), return_index=True)[1].tolist()
    yield from map(slice, starts, [*starts[1:], len(sizes)])


def encode_texts(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """All columns of ``documents`` with ``token_ids`` (array of int) appended; null texts have none.

    ``vocabulary`` is a file that every machine has at the same path. An input
    column named ``token_ids`` is replaced. Ids are passed on for a few texts at a time, so a worker never
    holds those of a whole batch.
    """
    columns = [c for c in documents.columns if c != "token_ids"]

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(vocabulary)
        for texts in batches:
            for part in slices(texts.str.len().fillna(0).to_numpy()):
                yield pd.Series([own.encode(t).astype(np.int32) for t in texts.iloc[part]], dtype=object)

    return documents.select(*(documents[c] for c in columns), encoded(documents[text]).alias("token_ids"))


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """For each document the number of its tokens and SHA-256 digests of its ids and of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers, texts as UTF-8. Null texts count as empty.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = own.encode(text)
                rows.append((doc, len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInPandas(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
