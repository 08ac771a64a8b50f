"""Stores a corpus as token ids in packed files and reads any part of them back.

Every id takes as many bits as the largest id of the vocabulary needs. A file holds

* blocks of equally many ids (a multiple of 8), each packed on its own, the last one filled up with zeros;
* the index: document ids, a flag for null ids, the place of each document's first id (and the
  end of the last), and the byte offset of each block (and the end of the last);
* a tail with the number of documents, ids and blocks, the ids of a block, the bits of an id, and a mark.

Integers are little-endian, 8 bytes wide (flags: 1 byte). The bits of packed ids run from the highest to the lowest.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmentkit.llm.bpe import byte_symbols
from segmentkit.llm.word_cache import HELD_BYTES, WordCache

BLOCK_IDS = 8192
READ_IDS = 1_000_000
SLICE_BYTES = 8_000_000
_MARK = 0x31534B4E45544B50
_TAIL = 6 * 8
_WIDE = re.compile(rb"[\xc4-\xff]")  # the first byte of a character from U+0100 on


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, end to end."""
    spread = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(spread[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """The ids of whole packed blocks."""
    spread = np.zeros((len(data) * 8 // bits, 32), np.uint8)
    spread[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8)).reshape(-1, bits)
    return np.packbits(spread).view(">u4").astype(np.uint32)


class PackedWriter:
    """Appends documents to a packed file; memory does not grow with their ids."""

    def __init__(self, sink, bits: int, block_ids: int = BLOCK_IDS):
        if block_ids % 8:
            raise ValueError("a block must fill whole bytes")
        self.sink, self.bits, self.block = sink, bits, block_ids
        self.rest = np.empty(0, np.uint32)
        self.documents, self.sizes, self.offsets = [], [np.zeros(1, np.int64)], [0]

    def _write(self, ids: np.ndarray) -> None:
        self.sink.write(pack(ids, self.bits))
        size = self.block * self.bits // 8
        self.offsets += range(self.offsets[-1] + size, self.offsets[-1] + len(ids) // self.block * size + 1, size)

    def append(self, documents: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> None:
        """Adds documents by their ids, their numbers of token ids, and these ids end to end."""
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"an id needs more than {self.bits} bits")
        self.documents += documents
        self.sizes.append(sizes)
        ids = np.concatenate([self.rest, ids])
        whole, step = len(ids) // self.block * self.block, max(1, READ_IDS // self.block) * self.block
        for start in range(0, whole, step):
            self._write(ids[start : min(start + step, whole)])
        self.rest = ids[whole:].copy()

    def finish(self) -> tuple[int, int]:
        """Writes the last block, the index and the tail; returns the number of documents and of ids."""
        if len(self.rest):
            self._write(np.pad(self.rest, (0, self.block - len(self.rest))))
        starts = np.cumsum(np.concatenate(self.sizes), dtype=np.int64)
        missing = np.array([d is None for d in self.documents], np.uint8)
        for column in (np.array([d or 0 for d in self.documents], "<i8"), missing, starts.astype("<i8"), np.array(self.offsets, "<i8")):
            self.sink.write(column.tobytes())
        self.sink.write(np.array([len(missing), starts[-1], len(self.offsets) - 1, self.block, self.bits, _MARK], "<i8").tobytes())
        return len(missing), int(starts[-1])


class PackedFile:
    """Random access to a packed file at a path that pyarrow's file systems reach."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.source = system.open_input_file(place)
        length = self.source.size()
        documents, self.ids, blocks, self.block, self.bits, mark = map(int, np.frombuffer(self.source.read_at(_TAIL, length - _TAIL), "<i8"))
        if mark != _MARK:
            raise ValueError(f"{path}: not a file of packed token ids")
        size = documents * 17 + 8 + (blocks + 1) * 8
        index = self.source.read_at(size, length - _TAIL - size)
        self.missing = np.frombuffer(index, np.uint8, documents, documents * 8).astype(bool)
        self.documents = np.frombuffer(index, "<i8", documents)
        self.starts = np.frombuffer(index, "<i8", documents + 1, documents * 9)
        self.offsets = np.frombuffer(index, "<i8", blocks + 1, documents * 17 + 8)

    def read(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from the id at place ``first``; reads only the blocks that hold them."""
        if count <= 0:
            return np.empty(0, np.uint32)
        low, high = first // self.block, (first + count - 1) // self.block + 1
        data = self.source.read_at(int(self.offsets[high] - self.offsets[low]), int(self.offsets[low]))
        return unpack(data, self.bits)[first - low * self.block :][:count]

    def __enter__(self) -> PackedFile:
        return self

    def __exit__(self, *_) -> None:
        self.source.close()


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, for tokenizers that lower letters anyway: with A-Z in lower case, fewer of them differ.

    A text that may hold a special token stays as it is, as these are told apart by case.
    """
    texts = pc.fill_null(texts, "")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts)))


def encode_slice(texts: pa.Array, encode: WordCache, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, each text's followed by ``end``, and how many each text has."""
    words = split_words(texts)
    distinct = words.flatten().dictionary_encode()
    known = encode(distinct.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
    found = pa.array(known, pa.large_binary()).take(distinct.indices)
    starts = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) // 4 if len(found) else np.zeros(1, np.int64)
    last = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = starts[last]
    ids = np.frombuffer(found.buffers()[2], np.uint32, int(starts[-1])) if starts[-1] else np.empty(0, np.uint32)
    return np.insert(ids, ends, np.uint32(end)), np.diff(ends, prepend=0) + 1


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``most`` bytes of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(sizes // most)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in pairwise(cuts) if b > a)


class WordEncoder:
    """The token ids of single words, by a tokenizer that drops white space, so that a text's ids are those of its words.

    The library's calls for a whole text cost more than the encoding of a word, so words are normalised and split
    as the tokenizer does, and each different part is encoded once by its model; only words with a special token
    written out go through the whole tokenizer.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        described = json.loads(self.tokenizer.to_str())
        steps = described["normalizer"].get("normalizers", [described["normalizer"]])
        split, to_bytes = described["pre_tokenizer"]["pretokenizers"]
        usual = {(s["type"], s.get("content")) for s in steps} == {("NFC", None), ("Replace", " "), ("Lowercase", None)}
        if not usual or (split["behavior"], split["invert"], to_bytes["type"], to_bytes["add_prefix_space"], to_bytes["use_regex"]) != ("Removed", True, "ByteLevel", False, False):
            raise ValueError(f"{vocabulary}: only tokenizers that normalise letters and drop white space are supported")
        self.parts = regex.compile(split["pattern"]["Regex"])
        self.symbols = {b: c for c, b in byte_symbols().items()}
        if any("<" not in t["content"] for t in described["added_tokens"]):
            raise ValueError(f"{vocabulary}: special tokens without < are not supported")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in described["added_tokens"]) or r"(?!)")
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.known_parts = WordCache(self._encode_parts, HELD_BYTES // 2)

    def _encode_parts(self, parts: list[str]) -> Iterator[tuple[bytes, int]]:
        # No part holds a line break, so all are turned into the model's symbols as one text.
        symbols = "\n".join(parts).encode().decode("latin-1").translate(self.symbols).split(self.symbols[ord("\n")])
        for part in symbols:
            ids = array("I", [token.id for token in self.model.tokenize(part)]).tobytes()
            yield ids, len(ids)

    def _encode_plain(self, words: list[bytes], latin: bool) -> Iterator[bytes]:
        """The ids of words without special tokens and zero bytes: all are split as one text, with a zero byte after each.

        Characters below U+0100 have no other composed form and one lower-case letter each, so they need no normaliser.
        """
        text = b"".join([word + b" \0 " for word in words]).decode()
        parts = self.parts.findall(text.lower() if latin else self.tokenizer.normalizer.normalize_str(text))
        split = pa.array(parts, pa.string()).dictionary_encode()
        distinct = split.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = self.known_parts([part for part in distinct if part != "\0"])
        if len(found) < len(distinct):
            found.insert(distinct.index("\0"), b"")
        places = split.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(sizes[places])[places == distinct.index("\0")].tolist() if words else []
        ids = b"".join([found[place] for place in places.tolist()])
        return (ids[a:b] for a, b in pairwise([0, *ends]))

    def __call__(self, words: list[bytes]) -> Iterator[tuple[bytes, int]]:
        """Each word's ids as the bytes of unsigned 32-bit integers, and the number of these bytes."""
        odd = {word for word in words if b"\0" in word or b"<" in word and self.special.search(word.decode())}
        wide = {word for word in words if _WIDE.search(word)} - odd
        latin = self._encode_plain([word for word in words if word not in odd and word not in wide], latin=True)
        others = self._encode_plain([word for word in words if word in wide], latin=False)
        for word in words:
            if word in odd:
                ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
            else:
                ids = next(others if word in wide else latin)
            yield ids, len(ids)


@functools.lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> tuple[WordCache, int]:
    """Looks up the ids of words, and the bits that an id needs; loaded once per process."""
    encoder = WordEncoder(vocabulary)
    return WordCache(encoder), encoder.bits


def write_packed(documents: DataFrame, folder: str, vocabulary: str, end: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encodes ``text`` of all documents and stores their ids in ascending order of ``doc_id``.

    Each document's ids are followed by the id ``end``; null and empty texts have that id only. Rows
    with a null id come first, rows with equal ids in the order of their texts' hashes. Returns one row per file in
    their order: ``part, file, documents, ids``. Other columns are ignored.

    Every task writes one file under a name of its own first, so repeated and killed tasks leave whole files only.
    """
    target = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bits = word_encoder(vocabulary)
        system, place = fs.FileSystem.from_uri(target)
        system.create_dir(place)
        part = TaskContext.get().partitionId()
        own, name = f"{place}/.{uuid.uuid4().hex}", f"part-{part:06d}.ids"
        with system.open_output_stream(own) as sink:
            writer = PackedWriter(sink, max(bits, end.bit_length()), block_ids)
            for batch in batches:
                for rows in slices(batch):
                    ids, sizes = encode_slice(rows.column("text"), encode, end)
                    writer.append(rows.column("doc_id").to_pylist(), sizes, ids)
            count, total = writer.finish()
        system.move(own, f"{place}/{name}")
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{target}/{name}"], "documents": [count], "ids": [total]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    # Stored, so that the files are written once and their list outlives lost executors.
    return ordered.mapInArrow(write, "part long, file string, documents long, ids long").checkpoint()


def document_checksums(files: DataFrame, read_ids: int = READ_IDS) -> DataFrame:
    """Reads packed files back: ``doc_id, start, n_tokens, ids_crc32`` for every document.

    ``start`` counts the ids of all documents before it in all files, ``ids_crc32`` is taken over its ids as
    little-endian unsigned 32-bit integers. ``files`` is what ``write_packed`` returns; no files give no rows. A task holds about
    ``read_ids`` ids at a time, however long a document is.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", "documents", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")).where("documents > 0")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, offset in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with PackedFile(file) as packed:
                    yield from _checksums(packed, offset, read_ids)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.repartition("file").mapInArrow(read, schema)


def _checksums(packed: PackedFile, offset: int, most: int) -> Iterator[pa.RecordBatch]:
    starts, first = packed.starts, 0
    while first < len(packed.documents):
        # As many whole documents as fit into one read; a longer document is read in parts.
        after = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        ids = packed.read(int(starts[first]), int(min(starts[after] - starts[first], most))).astype("<u4")
        places = starts[first : after + 1] - starts[first]
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]
        for more in range(int(starts[first]) + most, int(starts[after]), most):
            sums[0] = zlib.crc32(packed.read(more, min(most, int(starts[after]) - more)).astype("<u4"), sums[0])
        documents = pa.array(packed.documents[first:after], mask=packed.missing[first:after])
        columns = [documents, pa.array(starts[first:after] + offset), pa.array(np.diff(places)), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
        first = after
