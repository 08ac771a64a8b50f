"""The operators on training text, against plain versions over small rows with nulls, empty and repeated texts."""

import hashlib
import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from segmentkit.llm import bpe, decontamination, hash_files, html_extraction, line_dedup, ngram_join, ngram_model, quality, repeated_text, token_counts, topk
from segmentkit.llm.jobs import shared_folder, vocabulary_file

SCHEMA = "doc_id long, text string, source string, host string, line long"


def made_up_texts() -> list[str | None]:
    """Invented sentences with copies, near copies, a shared line, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]

    def text(size: int) -> str:
        return "\n".join(" ".join(rng.choices(vocabulary, k=8)) for _ in range(size))

    texts = [text(rng.randint(1, 20)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + " more", texts[7].replace("a", "A", 3), texts[8][:700] + text(9), text(400)]
    return [*(f"{t}\nall rights are reserved here" for t in texts), None, "", " \n\t ", "one", "a a a a a a a a", "x" * 3000]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts, with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, f"site{i % 2}" if i % 7 else None, "h", 1) for i, t in enumerate(made_up_texts())], SCHEMA).repartition(3).checkpoint()


def test_boilerplate_lines_go_and_copies_stay(documents):
    rows = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(documents, max_ratio=0.5).collect()}
    texts = made_up_texts()
    assert len(rows) == len(texts) and rows[0].asDict().keys() >= {"host", "line", "lines_removed"}
    assert rows[1].text == texts[1].removesuffix("\nall rights are reserved here") and rows[1].lines_removed == 1
    assert rows[texts.index(None)].text is None and rows[texts.index("")].text == ""
    assert line_dedup.drop_boilerplate_lines(documents.limit(0)).count() == 0


def plain_cleaning(rows: list[tuple[str | None, str | None]], max_ratio: float) -> list[str | None]:
    """The rule for boilerplate, page by page and line by line; rows are (host, text)."""
    pages = defaultdict(set)
    for host, text in rows:
        pages[host].add(text or "")
    lines_of = lambda text: {line.strip(" ") for line in (text or "").split("\n")} - {""}
    bad = {}
    for host, texts in pages.items():
        often = lambda counts, n=len(texts): {line for line, c in counts.items() if c > max(1, max_ratio * n)}
        frequent = often(Counter(line for t in texts for line in lines_of(t)))
        starts, ends = {line[:24] for line in frequent}, {line[-24:] for line in frequent}
        own = [t for t in texts if any(line not in frequent and line[:24] not in starts and line[-24:] not in ends for line in lines_of(t))]
        bad[host] = often(Counter(line for t in own for line in lines_of(t) & frequent))
    return [text and "\n".join(line for line in text.split("\n") if line.strip(" ") not in bad[host]) for host, text in rows]


def test_boilerplate_equals_the_plain_rule(spark):
    """Made-up sites: menus of 20 lines over one to three own lines, near copies, copies, menu-only pages and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    line = lambda: " ".join(rng.choices(words, k=9))
    menu, story = [line() for _ in range(20)], [line() for _ in range(12)]
    texts = [[*menu, *(line() for _ in range(1 + i % 3))] for i in range(100)]
    texts += [[s if rng.random() < 0.8 else s + f" {i}" for s in story] for i in range(40)] + [story, story, menu, menu[:9], [line(), menu[0] + "  ", ""]]
    rows = [("big" if i % 9 else "small" if i % 2 else None, "\n".join(t)) for i, t in enumerate(texts)] + [("big", None), ("big", ""), (None, None)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, source string, text string").repartition(4)
    found = {r.id: r.text for r in line_dedup.drop_boilerplate_lines(pages).collect()}
    assert found == dict(enumerate(plain_cleaning(rows, line_dedup.MAX_RATIO)))
    assert not set(menu) & set(found[1].split("\n")) and found[101].split("\n") == texts[101]


def test_menus_longer_than_the_text_go_and_near_copies_keep_theirs(spark):
    """The site's menu, articles and near copies are made up for the test."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]

    def lines(size: int) -> list[str]:
        return [" ".join(rng.choices(words, k=6)) for _ in range(size)]

    menu, story = lines(10), lines(20)
    articles = [lines(5) for _ in range(60)]
    copies = [[f"{line} again{i}" if at == i else line for at, line in enumerate(story)] for i in range(12)]
    texts = ["\n".join(page) for page in [*(menu + a for a in articles), *(menu + c for c in copies)]]
    pages = spark.createDataFrame([(i, t, "site") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_boilerplate_lines(pages).collect()}
    assert found == {i: ("\n".join(page), 10) for i, page in enumerate([*articles, *copies])}


def test_tokens_are_counted_over_block_edges(spark, tmp_path):
    tokens = [5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 4]
    folder = tmp_path / "tokens"
    folder.mkdir()
    (folder / "a.bin").write_bytes(np.array(tokens, "<u2").tobytes())
    (folder / "b.bin").write_bytes(b"")
    for block in (2, 6, 1000):
        found = token_counts.document_token_counts(spark, f"file://{folder}", 9, 2, block).orderBy("document").collect()
        assert [(r.document, r.first_token, r.n_tokens) for r in found] == [(0, 0, 2), (1, 3, 0), (2, 4, 8), (3, 13, 1)]


def test_pair_model_probabilities_add_up_to_one(spark, documents):
    model = ngram_model.train(documents, shared_folder(spark, "test-model"))
    scored = ngram_model.score_texts(documents.withColumn("held_out", F.lit(False)), model).collect()
    tokens = [(t or "").lower().split() for t in made_up_texts()]
    assert sum(r.n_tokens for r in scored) == model.train_tokens == sum(len(t) + 1 for t in tokens)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in scored)
    from segmentkit.llm.text import hashes

    # The unknown word stands for all words that are not in the vocabulary.
    vocabulary = np.append(hashes(sorted({w.encode() for t in tokens for w in t} | {b"never seen"})), ngram_model.END)
    for before in (ngram_model.START, hashes([tokens[0][0].encode()])[0], np.uint64(12345)):
        assert math.isclose((10 ** model.score(np.full(len(vocabulary), before), vocabulary)[1]).sum(), 1, rel_tol=1e-9)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 5)).tolist()
    vectors[7], vectors[8], vectors[9], vectors[20] = None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, vectors[10]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, embedding array<double>")
    rows = rows.select("id", topk.integer_weights(F.col("embedding")).alias("weights"))
    found = defaultdict(list)
    for r in topk.most_similar(rows.where("id % 10 = 0"), rows, tile_candidates=16, tile_queries=2).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = {i: np.floor(256 * np.array(v)) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    for query in range(0, 60, 10):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:5]
        assert found[query] == [(i, -s) for s, i in best]
    assert topk.most_similar(rows.limit(0), rows).count() == 0


def test_main_text_of_pages(spark):
    page = '<html><title>T</title><nav><a href="/">Home</a></nav><article><h1>Head &amp; tail</h1><p>First  long\nsentence here.<p>Second <b>one</b>.</article><footer>End</footer>'
    rows = [(i, "u", page.replace("First", f"First {i}")) for i in range(20)] + [(20, None, None), (21, "u", ""), (22, "u", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in html_extraction.extract_main_text(pages, html_extraction.fit_on_marked_pages(pages)).collect()}
    assert found[3].text == "Head & tail\nFirst 3 long sentence here.\nSecond one." and found[3].n_chars == len(found[3].text)
    assert len(found) == 23 and found[20].text == found[21].text == ""


@pytest.mark.parametrize("tile", [400_000, 100])
def test_similar_groups_equal_brute_force(documents, tile):
    words = [(t or "").lower().split() for t in made_up_texts()]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in words]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(documents, 4, 85, tile).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    text, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, text), (1, text), (2, text + " more"), (None, text), (3, other), (3, third), (None, "no id"), (None, "no id"), (4, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text.split()[0], r.doc_id) for r in kept) == [("a0", 2), ("b0", 3), ("c0", 4), ("no", None)]


def test_suffix_array_equals_sorting():
    rng = random.Random(2)
    for _ in range(500):
        text = [rng.randint(0, rng.choice((1, 3))) for _ in range(rng.randint(0, 25))]
        assert repeated_text.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("hot", [repeated_text.HOT, 2, 1])
def test_repeated_bytes_equal_brute_force(spark, documents, hot):
    texts = [(t or "").encode() for t in made_up_texts()]
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    found = {r.doc_id: r for r in repeated_text.removal_digests(documents, shared_folder(spark, "test-anchors"), hot).collect()}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            if seen[text[at : at + 400]] > 1:
                gone[at : at + 400] = True
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (found[i].n_bytes, found[i].n_removed, found[i].kept_sha256) == (len(text), gone.sum(), hashlib.sha256(left).hexdigest())


def test_grades_of_held_out_texts(spark):
    """The words that mark poor and toxic texts are made up for the test."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        plain = " ".join(rng.choices(["river", "stone", "green", "walks", "early"], k=30))
        rows.append((i, (plain, plain + " zzdreck", "$$ ".join(plain.split()))[i % 3]))
    documents = spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 2), int(i % 3 == 1)) for i in range(200)], "doc_id long, quality int, toxic int")
    graded = {r.doc_id: r for r in quality.grade_documents(documents, quality.fit_quality_model(documents, labels)).collect()}
    assert len(graded) == 401
    assert all((graded[i].good_probability >= 0.5) == (i % 3 == 0) for i in range(200, 400))
    assert graded[201].expected_grade > graded[200].expected_grade > graded[199].expected_grade


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    item = rng.choices(words, k=30)
    edited = [w for i, w in enumerate(item) if i != 11]
    edited[20] = "changed"
    noise = [" ".join(rng.choices(words, k=200)) for _ in range(20)]
    texts = [*noise, f"{noise[0]} {' '.join(item).upper()}. {noise[1]}", f"{noise[2]} {' '.join(edited)}", " ".join(item[:5]), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated_documents(documents, benchmark).collect()}
    assert found.keys() == {(20, 1), (21, 1)} and found[20, 1] == 1 > found[21, 1] > 0.8
    assert decontamination.contaminated_documents(documents, benchmark.limit(0)).count() == 0


def test_regularly_edited_benchmark_copies_are_found(spark):
    """The items and their edited copies are made up for the test."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    items = [rng.sample(words, k=size) for size in (20, 38, 48)]
    copies = [[f"changed{i}" if i % step == step - 1 else w for i, w in enumerate(item)] for item in items for step in (4, 5, 6)]
    copies += [[w for i, word in enumerate(item) for w in ([word, f"added{i}"] if i % 2 else [word])] for item in items]
    expected = {(i, i // 3 if i < 9 else i - 9) for i in range(12)} | {(12 + i, i) for i in range(3)}
    texts = [" ".join([*rng.choices(words, k=50), *copy, *rng.choices(words, k=50)]) for copy in [*copies, *items]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(documents, benchmark).collect()}
    assert found == expected


def test_encoding_equals_the_tokenizer(documents):
    tokenizer, own = Tokenizer.from_file(vocabulary_file()), bpe.codec(vocabulary_file())
    rng = random.Random(6)
    odd = ["".join(rng.choices("aZ9 '!#$|<>\n\té中😀x_-", k=40)) + "<|endoftext|>'re  " for _ in range(300)]
    for text in [*odd, *(t for t in made_up_texts() if t)]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert own.encode(text, rng.choice((1, 16, 2048))).tolist() == expected
        assert own.decode(np.array(expected)) == tokenizer.decode(expected, skip_special_tokens=False)
    assert bpe.encode_texts(documents, os.path.abspath(vocabulary_file())).where("text is null and size(token_ids) = 0").count() == 1


def test_repeats_just_below_and_above_the_limit(spark):
    """Invented passages stand in two texts each; only those of 400 bytes or more go, from both, and a passage of 55 words is shorter than that."""
    rng = random.Random(12)
    letters = lambda size: "".join(rng.choices("abcdefghijklmnop ", k=size))
    sizes = [353, 399, 400, 401, 735]
    shared = [f"{letters(size - 2)}#{i}" for i, size in enumerate(sizes)]
    texts = [f"{letters(150)}{2 * i}[{passage}]{letters(90)}" for i, passage in enumerate(shared)] + [f"{letters(60)}({passage}){letters(500)}" for passage in shared]
    texts.append(f"<{shared[2]}>{letters(30)}<{shared[4]}>")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in repeated_text.removal_digests(documents, shared_folder(spark, "anchors")).collect()}
    removed = [size if size >= 400 else 0 for size in sizes]
    assert [(found[i].n_removed, found[i].n_spans) for i in range(11)] == [*((n, int(n > 0)) for n in removed * 2), (1135, 2)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents with copies, edited copies, benchmark passages, toxic words, a menu line, odd ids and columns with the stages' own names."""
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(4000)]
    prose = lambda size: " ".join(rng.choices(words, k=size))
    items = [prose(25) for _ in range(3)]
    texts = [f"menu of the site\n{prose(60)}" for _ in range(60)]
    texts += [texts[0], texts[1].replace(texts[1].split()[30], "edited"), f"{prose(20)} {items[0]} {prose(20)}", f"{items[1]} {prose(9)}", f"zzdreck {prose(40)} zzdreck", f"clean {prose(50)}", None]
    ids = [*range(63), None, 64, 62, 66]
    rows = [(i, t, "en", "site", len(t or ""), 5, "mine", 0.5, "kept", 7) for i, t in zip(ids, texts, strict=True)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key long, row_key string, expected_grade double, good_probability string, lines_removed long"
    labelled = [(1000 + i, f"{prose(50)} zzdreck" if i % 2 else prose(50), "en", "other", 0, None, None, None, None, None) for i in range(400)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + labelled, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1000 + i, 1 - i % 2, i % 2) for i in range(400)], "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(enumerate(texts)), schema


def test_pipeline_from_end_to_end(spark, corpus):
    folder, texts, schema = corpus
    rows = [r for r in corpus_pipeline.run(spark, folder).collect() if r.source == "site"]
    assert rows[0].asDict().keys() == {*(c.split()[0] for c in schema.split(", ")), "token_ids"}
    kept = {r.text: r for r in rows}
    plain = [texts[i].removeprefix("menu of the site\n") for i in range(60)]
    assert [i for i, t in enumerate(plain[2:], 2) if t not in kept] == []
    assert len(set(plain[:2]) & set(kept)) == 2
    assert texts[65] in kept and kept[texts[65]].doc_id == 62  # clean, although a contaminated row has the same id
    assert not any(texts[i] in kept for i in (61, 62, 63, 64))
    assert len(rows) - (None in kept) == 61
    for r in rows:
        assert (r.key, r.row_key, r.expected_grade, r.good_probability, r.lines_removed) == (5, "mine", 0.5, "kept", 7)
        assert r.n_chars == len(r.text or "") and bpe.codec(vocabulary_file()).decode(np.array(r.token_ids)) == (r.text or "")


def test_maps_keep_no_open_files(tmp_path):
    for i in range(300):
        hash_files.store(str(tmp_path), str(i), np.arange(i, i + 40, dtype=np.uint64))
    before = len(os.listdir("/proc/self/fd"))
    maps = [hash_files.mapped(f"{tmp_path}/{i}.npy") for i in range(300)]
    assert all((m == np.arange(i, i + 40)).all() and m.dtype == np.uint64 for i, m in enumerate(maps))
    assert len(os.listdir("/proc/self/fd")) <= before + 5


def test_odd_pages_lose_no_text_and_take_little_time(spark):
    """Made-up markup: quotes in values without quotes, brackets in quoted values, and tags, scripts and remarks that never end."""
    texts = lambda page: [b.text for b in html_extraction.leaf_blocks(page)]
    assert texts("<h1>Head</h1><p class=don't>It is … it's so.</p><p title='a > b'>Next</p>") == ["Head", "It is … it's so.", "Next"]
    assert texts("<p>One</p><script>if (a > b) c") == ["One"] == texts("<p>One</p><!-- a > b <p>Two") and texts("<p>One</p>two <b") == ["One", "two <b"]
    began = time.process_time()
    html_extraction.leaf_blocks("<p>a</p>" + "<svg " * 40_000)
    assert time.process_time() - began < 2
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extraction.extract_main_text(empty, html_extraction.fit_on_marked_pages(empty)).count() == 0
    plain = spark.createDataFrame([(1, "u", "<nav>Menu</nav><p>Text.</p>"), (2, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(plain, html_extraction.fit_on_marked_pages(plain)).collect()}
    assert found == {1: "Text.", 2: ""}
