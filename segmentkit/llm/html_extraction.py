"""Extracts the main text of web pages with a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: runs of text without a block-level tag
inside. Each block is described by the tags above it and by its own text; the model
labels the whole sequence at once as main text or not, so that neighbours support
each other, and the most probable labelling is found by the Viterbi method.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 200

# Elements whose content is not text of the page.
_HIDDEN = "script|style|noscript|template|svg|iframe|select|textarea|title|object|canvas"
# Quotes enclose a value only right after its equals sign; elsewhere they are ordinary characters.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
_TAG = re.compile(
    rf"<!--.*?(?:-->|(?P<remark>\Z))|<(?P<hidden>{_HIDDEN})\b{_ATTRIBUTES}>.*?(?:</(?P=hidden)\s*>|(?P<rest>\Z))|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>|<[!?][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element of these kinds ends an open one of the same kind, as in HTML.
_SELF_ENDING = frozenset("p li dt dd tr td th option".split())
# Elements, and words in their class, id or role, that usually hold something other than the page's article.
_ASIDE = frozenset(
    "nav aside footer header form menu dialog ad ads advert advertisement banner breadcrumb comment comments cookie consent disqus login navigation newsletter notice pagination popup promo related reply share sidebar signup social sponsor subscribe toolbar widget".split()
)
_MAIN = frozenset(("article", "main"))


@dataclass(slots=True)
class Block:
    """A leaf block's text, the names of the elements around it, and how many of its characters are link text."""

    text: str
    around: tuple[str, ...]
    linked: int


@dataclass(slots=True)
class _Open:
    name: str
    names: tuple[str, ...] = field(default=())


def _attribute_names(attributes: str) -> tuple[str, ...]:
    found = (next(filter(None, match), "") for match in _NAMES.findall(attributes))
    return tuple(word for value in found for word in re.split(r"[\s_-]+", value.lower()) if word)


def leaf_blocks(page: str | None) -> list[Block]:
    """The page's non-empty leaf blocks in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    stack: list[_Open] = []
    parts: list[str] = []
    linked, in_link, at, source = 0, False, 0, page or ""

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(n for o in stack for n in (o.name, *o.names)), linked))
        parts.clear()
        linked = 0

    # No tag ends after the last closing bracket, so an unfinished one is not looked for again and again.
    for tag in _TAG.finditer(source, 0, source.rfind(">") + 1):
        if tag.start() > at:
            parts.append(source[at : tag.start()])
            linked += (tag.start() - at) * in_link
        at = tag.end() if tag["remark"] is None and tag["rest"] is None else len(source)
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            in_link = not tag["end"] if name == "a" else in_link
            continue
        if name == "br":
            parts.append(" ")
            continue
        finish()
        if tag["end"]:
            if any(o.name == name for o in stack):
                while stack.pop().name != name:
                    pass
        elif name not in _VOID:
            if name in _SELF_ENDING and stack and stack[-1].name == name:
                stack.pop()
            stack.append(_Open(name, _attribute_names(tag["attributes"]) if tag["attributes"] else ()))
    parts.append(source[at:])
    finish()
    return blocks


def block_features(block: Block) -> list[str]:
    """What the model knows of a block: the elements above it, its length, links and punctuation."""
    around, length = set(block.around), len(block.text)
    found = ["any", *(f"in {name}" for name in around), f"own {block.around[-1] if block.around else ''}", f"length {min(9, int(math.log2(length)))}"]
    if around & _ASIDE:
        found.append("aside")
    if around & _MAIN:
        found.append("main")
    found.append(f"linked {min(3, 4 * block.linked // length)}")
    found.append("sentence" if block.text[-1] in ".!?:\"'»”…" else "no sentence")
    return found


@dataclass(frozen=True)
class BlockModel:
    """Weights of each feature for the labels other (0) and main text (1), and of each step from label to label."""

    weights: dict[str, tuple[float, float]]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: list[Block]) -> list[int]:
        """The most probable sequence of labels."""
        (stay, enter), (leave, remain) = self.steps
        other = main = 0.0
        back: list[tuple[int, int]] = []
        for block in blocks:
            own = [self.weights.get(f, (0.0, 0.0)) for f in block_features(block)]
            from_other, from_main = (other, main) if back else (0.0, 0.0)
            first = not back
            to_other = (from_other + stay * (not first), from_main + leave * (not first))
            to_main = (from_other + enter * (not first), from_main + remain * (not first))
            back.append((int(to_other[1] > to_other[0]), int(to_main[1] > to_main[0])))
            other, main = max(to_other) + sum(w[0] for w in own), max(to_main) + sum(w[1] for w in own)
        labels, now = [], int(main > other)
        for choice in reversed(back):
            labels.append(now)
            now = choice[now]
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        """The blocks labelled as main text, one per line."""
        blocks = leaf_blocks(page)
        return "\n".join(b.text for b, label in zip(blocks, self.label(blocks), strict=True) if label)


def fit(pages: list[tuple[list[Block], list[int]]], passes: int = 100, penalty: float = 1e-3) -> BlockModel:
    """Maximum conditional likelihood of the labels of whole pages, by forward-backward sums over all pages at once.

    Without any labelled text, the model takes everything outside the usual asides for main text.
    """
    pages = [(blocks, labels) for blocks, labels in pages if blocks]
    if not pages:
        return BlockModel({"any": (0.0, 1.0), "aside": (2.0, 0.0)}, ((0.0, 0.0), (0.0, 0.0)))
    names: dict[str, int] = {}
    longest = max(len(blocks) for blocks, _ in pages)
    labels, present = np.zeros((len(pages), longest), np.int64), np.zeros((len(pages), longest), bool)
    cells, features = [], []
    for i, (blocks, own) in enumerate(pages):
        labels[i, : len(own)], present[i, : len(own)] = own, True
        for j, block in enumerate(blocks):
            for name in block_features(block):
                cells.append(i * longest + j)
                features.append(names.setdefault(name, len(names)))
    cell, feature = np.array(cells), np.array(features)
    weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    speeds = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    pairs = present[:, 1:]
    truth = np.eye(2)[labels] * present[:, :, None]
    true_steps = np.einsum("ija,ijb->ab", truth[:, :-1] * pairs[:, :, None], truth[:, 1:])
    for _ in range(passes):
        scores = np.stack([np.bincount(cell, weights[feature, k], labels.size).reshape(labels.shape) for k in (0, 1)], axis=2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for j in range(1, longest):
            carried = np.logaddexp(ahead[:, j - 1, 0, None] + steps[0], ahead[:, j - 1, 1, None] + steps[1])
            ahead[:, j] += np.where(present[:, j, None], carried, 0)
        for j in range(longest - 2, -1, -1):
            later = behind[:, j + 1] + scores[:, j + 1]
            behind[:, j] = np.where(present[:, j + 1, None], np.logaddexp(later[:, 0, None] + steps[:, 0], later[:, 1, None] + steps[:, 1]), 0)
        total = np.logaddexp(*np.moveaxis(ahead[:, 0] + behind[:, 0], 1, 0))[:, None, None]
        chance = np.exp(ahead + behind - total) * present[:, :, None]
        joint = np.exp(ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - total[..., None]) * pairs[:, :, None, None]
        wrong = (chance - truth).reshape(-1, 2)
        gradients = [np.stack([np.bincount(feature, wrong[cell, k], len(names)) for k in (0, 1)], axis=1) / len(pages) + penalty * weights, (joint.sum(axis=(0, 1)) - true_steps) / len(pages) + penalty * steps]
        for value, gradient, speed in zip((weights, steps), gradients, speeds, strict=True):
            speed += gradient**2
            value -= 0.3 * gradient / np.sqrt(speed)
    return BlockModel({name: (float(weights[i, 0]), float(weights[i, 1])) for name, i in names.items()}, tuple(map(tuple, steps.tolist())))


def own_labels(blocks: list[Block]) -> list[int] | None:
    """The labels that a page's own markup gives, or null if it doesn't mark its article.

    Main text stands in an ``article`` or ``main`` element and in no menu, notice,
    form or other aside.
    """
    if not any(_MAIN & set(b.around) for b in blocks):
        return None
    return [int(bool(_MAIN & set(b.around)) and not _ASIDE & set(b.around)) for b in blocks]


def remarked(blocks: list[Block], turn: int) -> list[Block]:
    """The same blocks as a site with other markup would have them: plain elements for the article, paragraphs in other kinds of asides."""
    kinds = sorted(_ASIDE)
    return [
        Block(b.text, (*("div" if n in _MAIN else n for n in b.around if n not in _ASIDE), *((kinds[(turn + i) % len(kinds)], "p") if _ASIDE & set(b.around) else ())), b.linked)
        for i, b in enumerate(blocks)
    ]


def fit_on_marked_pages(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> BlockModel:
    """Trains on at most ``training_pages`` pages that mark their article, chosen by a hash of their content.

    Each page is learned a second time with other markup, so that the model also
    reads pages of sites that mark their parts in other ways.
    """
    marked = pages.where(F.lower("html").rlike(r"<(article|main)\b")).select("html", F.xxhash64("html").alias("hash"))
    # Only the hashes are sorted, so the driver gets no more pages than are used.
    hashes = marked.select("hash").distinct().orderBy("hash").limit(training_pages)
    chosen = marked.join(F.broadcast(hashes), "hash").dropDuplicates(["hash"]).toPandas().sort_values("hash")
    labelled = [(blocks, own_labels(blocks)) for blocks in map(leaf_blocks, chosen["html"])]
    return fit([pair for i, (blocks, labels) in enumerate(labelled) if labels for pair in ((blocks, labels), (remarked(blocks, i), labels))])


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; pages that are null or have no main text get an empty text.

    Repeated rows stay, and an empty table gives no rows. Other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [model.main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
