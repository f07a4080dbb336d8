"""Extract the main text of web pages by labelling every text block in its document's context.

A page is cut into leaf blocks: stretches of text between block-level tags, each
with the path of tags above it. A bidirectional LSTM (``block_labeller``) reads
the blocks of a page in order, each as hashed tag-path and word features, and
decides for each whether it belongs to the article.

No hand-labelled pages are needed. Training pages are taken from the corpus
itself; containers whose names leave no doubt (``article``, ``nav``, ``footer``,
``comments``, ...) label their blocks. Each training page is also seen with its
containers renamed and with blocks of other pages around it, so the model learns
many layouts and has to use order, length and wording besides names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.llm.block_labeller import Items, Params, new_params, predict, train
from stemline.llm.words import word_blocks

TAG = re.compile(
    r"<!--.*?-->|<(script|style|template|noscript|textarea)\b[^>]*>.*?</\1\s*>"
    r"|(?P<unclosed>(?:<!--|<(?:script|style|template|noscript|textarea)\b[^>]*>).*)|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*>)|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br img".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag also closes an open tag of its row, if no container of the second list lies between.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",), "body": ("head",)}
CONTAINERS = frozenset("article aside blockquote body div dl footer form header main nav ol section table ul".split())

# Containers that leave no doubt, by tag or by a word of class, id or role.
MAIN = ("article", "main", "article-body", "content", "entry-content", "post-content", "story-body")
OTHER = ("nav", "footer", "aside", "form", "header", "head", "ad", "ads", "advert", "banner", "breadcrumb", "comment",
         "comments", "consent", "cookie", "login", "menu", "newsletter", "notice", "popup", "promo", "related", "search",
         "share", "sidebar", "sponsored", "subscribe", "toolbar", "widget")
TAGS = frozenset("article main nav footer aside form header head".split())

PATH_FEATURES, WORD_FEATURES = 1024, 512
WIDTHS, HIDDEN = (16, 4), 12
PADDED = 20_000  # blocks of a training batch, with all its pages as long as the longest


@dataclass
class Block:
    """Text between two block-level tags, the names above it (outermost first), and its characters in links."""

    text: str
    path: tuple[str, ...]
    linked: int


def blocks_of(html: str | None) -> list[Block]:
    """The non-empty leaf blocks of a page, in order; unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0
    path = None

    def flush():
        nonlocal parts, linked, path
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(text, path or (), linked))
        parts, linked, path = [], 0, None

    html = html or ""
    # No tag ends behind the last ">". Looking for tags there would search to the end of the page for each "<".
    last = html.rfind(">") + 1
    comment = html.find("<!--", last)
    end = len(html) if comment < 0 else comment
    for m in [*TAG.finditer(html, 0, last), None]:
        text = html[at:m.start() if m else end]
        if text:
            parts.append(text)
            if path is None and not text.isspace():
                path = tuple(name for _, names in stack for name in names)
            if any(tag == "a" for tag, _ in stack[-3:]):
                linked += len(text)
        if m is None:
            break
        at, tag = end if m["unclosed"] else m.end(), (m[4] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if m[3]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if tag in INLINE and stack[k][0] not in INLINE:
                    break
        elif tag not in EMPTY:
            for k in range(len(stack) - 1, -1, -1) if tag in CLOSES else ():
                if stack[k][0] in CLOSES[tag]:
                    del stack[k:]
                elif stack[k][0] in CONTAINERS:
                    break
            stack.append((tag, _names(tag, m[5])))
    flush()
    return blocks


@lru_cache(100_000)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = " ".join(next(filter(None, groups), "") for groups in NAMES.findall(attributes)).lower()
    return (f"<{tag}>", *found.split())


def certain_label(path: tuple[str, ...]) -> int | None:
    """1 or 0 if the innermost telling container is one of MAIN or OTHER, else None."""
    for name in reversed(path):
        bare = name.strip("<>")
        if bare in TAGS or not name.startswith("<"):
            if bare in MAIN or bare in OTHER:
                return int(bare in MAIN)
    return None


@lru_cache(100_000)
def _path_numbers(path: tuple[str, ...]) -> tuple[int, ...]:
    names = [*path, *(f"{a} {b}" for a, b in zip(path, path[1:])), f"leaf {path[-1] if path else ''}"]
    return tuple(crc32(n.encode()) % PATH_FEATURES for n in names)


def items_of(pages: list[list[Block]]) -> Items:
    """Features of the blocks of many pages."""
    blocks = [b for page in pages for b in page]
    paths = [_path_numbers(b.path) for b in blocks]
    words, counts = [], []
    for found in word_blocks(pa.array([b.text for b in blocks], pa.large_string()), lower=True):
        words.append((found.words % np.uint64(WORD_FEATURES)).astype(np.int64))
        counts.append(np.diff(found.starts))
    size = np.array([len(b.text) for b in blocks], float)
    linked = np.array([b.linked for b in blocks], float)
    return Items(
        np.array([len(page) for page in pages]),
        ((np.array([n for p in paths for n in p], np.int64), np.array([len(p) for p in paths], np.int64)),
         (np.concatenate([*words, np.array([], np.int64)]), np.concatenate([*counts, np.array([], np.int64)]))),
        np.stack([np.log1p(size) / 5, np.minimum(linked / np.maximum(size, 1), 1)], axis=1))


def _other_layout(rng: np.random.Generator, page: list[Block], labels: list[int], spare: list[str]):
    """The page with its containers renamed, and with other pages' text in boilerplate containers around and inside."""
    def wrapped(kinds):
        name = kinds[rng.integers(len(kinds))]
        outer = ("<html>", "<body>", *(("<div>", "wrapper") if rng.random() < 0.3 else ()))
        return (*outer, f"<{name}>") if name in TAGS and rng.random() < 0.7 else (*outer, "<div>", name)

    main, other, out = wrapped(MAIN), wrapped(OTHER), []
    for k, (block, label) in enumerate(zip(page, labels)):
        if rng.random() < (0.5 if k == 0 else 0.1):
            inside = main if label and rng.random() < 0.5 else ()
            path = (*inside, *wrapped(OTHER)[2 * bool(inside):], "<p>")
            for _ in range(rng.integers(1, 4)):
                out.append((Block(spare[rng.integers(len(spare))], path, 0), 0))
        if k and labels[k - 1] != label:
            other = wrapped(OTHER)
        leaf = block.path[-1:] if block.path and block.path[-1].startswith("<") else ("<p>",)
        out.append((Block(block.text, (*(main if label else other), *leaf), block.linked), label))
    return [b for b, _ in out], [label for _, label in out]


def fit_main_text(pages: DataFrame, html_col: str = "html", max_pages: int = 400, epochs: int = 12) -> Params:
    """Train the labeller on about ``max_pages`` whole pages, chosen by a hash of their content.

    Blocks without a certain label are taken as boilerplate if they lie outside every main container. Without a
    page that has a main container, the model is trained on made-up containers around the given texts alone.
    """
    rows = pages.select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("place")).where("html is not null")
    n = rows.count()
    if n > max_pages:  # hashes are spread evenly over all 64-bit integers
        rows = rows.where(F.col("place") < int(-2**63 + 2**64 * max_pages / n))
    found = [blocks_of(r.html) for r in sorted(rows.collect(), key=lambda r: (r.place, r.html))]
    found = [page for page in found if page]
    rng = np.random.default_rng(7)
    spare = [b.text for page in found for b in page][:5000] or ["text"]
    seen = []
    for page in found:
        labels = [certain_label(b.path) or 0 for b in page]
        if not any(labels):
            labels = [int(len(b.text) > 80 and not b.linked) for b in page]
        else:
            seen.append((page, labels))
        seen += [_other_layout(rng, page, labels, spare) for _ in range(2)]
    params = new_params(rng, (PATH_FEATURES, WORD_FEATURES), WIDTHS, 2, HIDDEN)
    batches, longest = [], 0
    for k in rng.permutation(len(seen)):
        longest = max(longest, len(seen[k][0]))
        if not batches or len(batches[-1]) == 32 or longest * (len(batches[-1]) + 1) > PADDED:
            batches.append([])
            longest = len(seen[k][0])
        batches[-1].append(seen[k])
    return train(params, [(items_of([p for p, _ in b]), np.array([x for _, ls in b for x in ls])) for b in batches], epochs)


def main_texts(pages: list[str | None], model: Params) -> list[str]:
    """The article blocks of each page, joined by line feeds."""
    blocks = [blocks_of(html) for html in pages]
    order = np.argsort([len(b) for b in blocks], kind="stable")  # pages of like length are padded together
    out = [""] * len(pages)
    at = 0
    while at < len(order):
        some = order[at:at + max(1, min(256, 20_000 // max(1, len(blocks[order[min(at + 255, len(order) - 1)]]))))]
        at += len(some)
        score = predict(model, items_of([blocks[k] for k in some]))
        start = 0
        for k in some:
            page = blocks[k]
            out[k] = "\n".join(b.text for b, s in zip(page, score[start:start + len(page)]) if s >= 0.5)
            start += len(page)
    return out


def extract_main_text(html: Column, model: Params) -> Column:
    """Main text of a column of pages; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 1000):
                texts += main_texts(batch[at:at + 1000].to_pylist(), model)
            yield pa.array(texts, pa.string())

    return extract(html)
