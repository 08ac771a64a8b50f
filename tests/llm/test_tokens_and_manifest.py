"""Token alignment, packed token files and the dataset manifest, against plain versions over small rows."""

import hashlib
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmentkit.llm import alignment, merkle, packed_tokens
from segmentkit.llm.jobs import dataset_manifest_job, packed_tokens_job, shared_folder, token_alignment_job, vocabulary_file
from segmentkit.llm.word_cache import WordCache


def made_up_texts() -> list[str | None]:
    """Invented texts: words of several scripts, runs of white space of all kinds, written-out special tokens, and very long words."""
    rng = random.Random(11)
    parts = ["the", "Haus", "naïve", "été", "́", "ΣΑΣ", "don't", "it's", "3,14", "…", "日本語", "🙂", "!!!", "<|endoftext|>", "<s>", "<0x41>", "\x1c", "\x00", "ﬁ"]
    gaps = [" ", " ", " ", "  ", "\n", "\n ", " \n", "\t", " ", " 　 ", "\x0b", "\x85 ", ""]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [*texts, None, "", " ", "   ", "\n", "a", "a ", " a", "▁", "x ▁y", "ab" * 4000, "é" * 3000, texts[3], texts[3]]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts under shuffled ids, one of them null and one repeated, with columns whose names the operators also use inside."""
    texts = made_up_texts()
    ids = [*random.Random(3).sample(range(-50, 9000), len(texts) - 3), None, 77, 77]
    rows = [(i, t, n % 3, "x", "y") for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, pairs string, part string").repartition(3).checkpoint()


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Every text encoded whole by both libraries, with all links written out."""
    first = Tokenizer.from_file(vocabulary_file())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found, docs = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        left = [bytes(spelled[c] for c in first.id_to_token(i)) for i in a]
        right = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(left) != f" {text}".encode() or b"".join(right) != f" {text}".encode():
            found.append(((0, 0, 0), [], ""))
            continue
        left, right = np.cumsum([*map(len, left)]), np.cumsum([*map(len, right)])
        cuts = np.intersect1d(left, right)
        groups = defaultdict(lambda: ([], []))
        for side, ids, ends in ((0, a, left), (1, b, right)):
            for i, group in zip(ids, np.searchsorted(cuts, ends), strict=True):
                groups[int(group)][side].append(i)
        links = [(x, y) for xs, ys in groups.values() for x in xs for y in ys]
        docs.update(set(links))
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for _, (xs, ys) in sorted(groups.items()))
        found.append(((len(a), len(b), len(groups)), links, hashlib.sha256(written.encode()).hexdigest()))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [(*sizes, len(links), sum(docs[k] == best[k[0]] for k in links), sum(docs[k] for k in links), digest) for sizes, links, digest in found]


def by_id(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("broadcast", [0, alignment.BROADCAST_PAIRS])
def test_alignment_equals_whole_texts_with_all_links_written_out(spark, documents, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    rows = documents.select("doc_id", "text").collect()
    expected = [(r.doc_id, *e) for r, e in zip(rows, plain_alignment([r.text for r in rows]), strict=True)]
    files = vocabulary_file(), vocabulary_file("piece_bpe_32k.model")
    assert by_id(alignment.alignment_profile(documents, shared_folder(spark, "alignment"), *files).collect()) == by_id(expected)
    assert alignment.alignment_profile(documents.limit(0), shared_folder(spark, "alignment"), *files).count() == 0


def test_groups_end_where_both_sides_end():
    assert [c.tolist() for c in alignment.common_ends([2, 3, 7], [1, 3, 5, 7])] == [[2, 3], [2, 4]]
    assert [c.tolist() for c in alignment.common_ends([], [])] == [[], []]


def test_pieces_of_a_text_give_the_same_as_the_whole():
    own = alignment.aligner(vocabulary_file(), vocabulary_file("piece_bpe_32k.model"))
    for text in filter(None, made_up_texts()):
        whole = own.align_text(text)
        parts = [*map(own.align, alignment.pieces_of(text, 5))]
        assert "".join(alignment.pieces_of(text, 5)) == f" {text}"
        if None not in parts:
            assert hashlib.sha256("".join(p[1] for p in parts)[:-1].encode()).hexdigest() == whole[1]
            assert tuple(sum(n) for n in zip(*(p[0] for p in parts), strict=True)) == whole[0]


def test_cache_gives_the_same_results_when_it_drops_words():
    calls = []
    cache = WordCache(lambda words: calls.append(len(words)) or [(w.upper(), 1) for w in words], limit=600)
    assert [cache(["a"]), cache(["b", "c", "d", "a"]), cache(["a", "e", "b"]), cache(["a", "b"])] == [["A"], ["B", "C", "D", "A"], ["A", "E", "B"], ["A", "B"]]
    assert calls == [1, 3, 1, 1]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, packed_tokens.BLOCK_IDS, dtype=np.uint64).astype(np.uint32)
    data = packed_tokens.pack(ids, bits)
    assert len(data) == packed_tokens.BLOCK_IDS * bits // 8 and (packed_tokens.unpack(data, bits) == ids).all()


def test_slices_of_odd_texts_give_the_tokenizer_s_ids():
    # Made-up texts: zero bytes, special tokens in both cases, letters with several forms, rare white space.
    texts = [None, "", "  ", "a\0b c\0", "x<|endoftext|>Y <|ENDOFTEXT|>", "ΑΣ Σ b\u3000c", "e\u0301 \u0301x", "<b>Hi</b> don't", "İstanbul ÀÖ×ß 12,3", "\x1c\x85\xa0q", "\0"]
    path = vocabulary_file("word_bpe_49k.json")
    ids, sizes = packed_tokens.encode_slice(pa.array(texts, pa.string()), packed_tokens.word_encoder(path)[0], 1)
    expected = [[*e.ids, 1] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert ids.tolist() == [i for own in expected for i in own] and sizes.tolist() == [len(own) for own in expected]


def test_packed_files_hold_the_library_s_ids_in_order(spark, documents):
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    rows = sorted(documents.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode()))
    start, expected, everything = 0, [], []
    for row in rows:
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
        everything.append(ids)
    files = packed_tokens.write_packed(documents, shared_folder(spark, "packed"), vocabulary_file("word_bpe_49k.json"), end=1, block_ids=64)
    assert by_id(packed_tokens.document_checksums(files, read_ids=100).collect()) == by_id(expected)
    largest = files.orderBy(F.desc("ids")).first()
    before = files.where(F.col("part") < largest.part).agg(F.coalesce(F.sum("ids"), F.lit(0))).first()[0]
    with packed_tokens.PackedFile(largest.file) as packed:
        assert (packed.read(70, 150) == np.concatenate(everything)[before + 70 : before + 220]).all()
    empty = packed_tokens.write_packed(documents.limit(0), shared_folder(spark, "packed"), vocabulary_file("word_bpe_49k.json"), end=1)
    assert packed_tokens.document_checksums(empty).count() == 0


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_path(levels: list[list[str]], at: int) -> list[tuple[list[str], int]]:
    """A leaf's siblings and its place among them, level by level."""
    path = []
    for level in levels[:-1]:
        run = level[at - at % 8 : at - at % 8 + 8]
        path.append(([d for i, d in enumerate(run) if i != at % 8], at % 8))
        at //= 8
    return path


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """Rows are (tree, id, leaf, changed)."""
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3] or "")):
        trees[row[0]].append(row)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    own = {name: plain_levels([r[2] for r in trees[name]]) for name in names}
    upper = plain_levels([own[name][-1][0] for name in names])
    root, found = upper[-1][0], []
    for at, name in enumerate(names):
        for place, (_, i, leaf, changed) in enumerate(trees[name]):
            path = plain_path(own[name], place) + plain_path(upper, at)
            node = changed or leaf
            for siblings, index in path:
                node = sha(*siblings[:index], node, *siblings[index:])
            found.append((i, leaf, own[name][-1][0], root, sha(*(d for siblings, _ in path for d in siblings)), node, node == root))
    return found


@pytest.mark.parametrize("sizes", [[1], [9], [1, 8, 65, 513, 1030, 2, 3, 4, 5, 520]])
def test_manifest_equals_a_tree_built_level_by_level(spark, sizes):
    rng = random.Random(len(sizes))
    rows = [(f"tree{t}" if t else None, rng.choice([None, *range(3 * size)]), sha(str(rng.random())), sha("new") if rng.random() < 0.3 else None) for t, size in enumerate(sizes) for _ in range(size)]
    leaves = spark.createDataFrame(rows + rows[-1:], "tree string, id long, leaf string, changed string").repartition(5)
    assert by_id(merkle.manifest(leaves, shared_folder(spark, "manifest")).collect()) == by_id(plain_manifest(rows + rows[-1:]))


def test_manifest_of_no_rows(spark):
    leaves = spark.createDataFrame([], "tree string, id long, leaf string, changed string")
    assert merkle.manifest(leaves, shared_folder(spark, "manifest")).count() == 0


def test_log_places_follow_from_subtree_sizes():
    for leaves in (1, 2, 8, 9, 64, 100, 512):
        levels = plain_levels([sha(str(i)) for i in range(leaves)])
        log = merkle.append_log(levels[0], merkle.height(leaves))
        assert sorted(log) == sorted(d for level in levels for d in level)
        assert all(log[merkle.log_place(k, i, leaves)] == d for k, level in enumerate(levels) for i, d in enumerate(level))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_over_whole_tables(spark, data_root, folder):
    path = str(data_root / folder)
    rows = spark.read.parquet(f"{path}/documents.parquet").collect()
    written = lambda r, text: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    leaves = [(r.lang, r.doc_id, written(r, r.text), None if r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 3 else written(r, r.text and r.text.translate(lower))) for r in rows]
    assert by_id(dataset_manifest_job(spark, path).collect()) == by_id(plain_manifest(leaves))
    assert by_id(token_alignment_job(spark, path).collect()) == by_id((r.doc_id, *e) for r, e in zip(rows, plain_alignment([r.text for r in rows]), strict=True))
    assert packed_tokens_job(spark, path).count() == len(rows)
