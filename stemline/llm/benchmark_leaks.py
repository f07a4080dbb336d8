"""Find test items that leaked into training texts: BM25 retrieval with block-max pruning, then a word-for-word check.

The test items form a small inverted index that travels with the function; every
passage of every training text is a query against it. An item's BM25 score is
divided by what the item scores against itself, so one threshold fits all items.

Most passages are ruled out without scoring an item:

* Terms that are common among the items and together can add at most ``SLACK``
  to any score are not looked up at first (the non-essential terms of WAND).
* Items lie in blocks. The index holds, per other term, the largest weight it has
  in each block. Only blocks whose sum of these bounds can reach the threshold are
  opened, and their items scored exactly.

Retrieved items count as leaks if enough word sequences of the question and of the
answer, an item's last line, occur in the passage. Short ones are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.llm.words import Block, word_blocks

K1, B = 1.2, 0.75
BLOCK = 4  # items per block
SLACK = 0.1
SEQUENCE = 5  # words of a sequence in the word-for-word check
LEAKS = pa.schema([("id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64()),
                   ("answer_overlap", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of stretches of an array, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _sequences(block: Block, start: int, end: int, size: int = SEQUENCE) -> np.ndarray:
    """Hashes of the distinct word sequences between two word positions; a shorter text is one sequence."""
    begin = np.arange(start, max(end - size, start) + 1)
    return np.unique(block.sequences()(begin, np.minimum(begin + size, end)))


def _part(block: Block, start: int, end: int) -> tuple[int, np.ndarray]:
    """Length and hashes of the sequences by which a part of an item is looked up."""
    return min(SEQUENCE, int(end - start)), _sequences(block, start, end)


@dataclass
class TestItems:
    """BM25 index over test items. Weights are shares of the item's score against itself."""

    __test__ = False

    ids: np.ndarray
    terms: np.ndarray  # hashes of all terms, in order
    items: list[tuple[np.ndarray, np.ndarray]]  # per item: its terms' numbers and weights
    sequences: list[list[tuple[int, np.ndarray]]]  # per item: of the whole text, of its last line, of what comes before
    bound_starts: np.ndarray  # per term: where its (block, largest weight) entries start; none for non-essential terms
    bound_blocks: np.ndarray
    bounds: np.ndarray
    passage: int  # words of a passage

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> TestItems:
        rows = sorted((i, t) for i, t in rows if i is not None and t and t.strip())
        words, sequences = [], []
        for lower in word_blocks(pa.array([t for _, t in rows], pa.string()), lower=True):
            for k in range(len(lower)):
                start, end = lower.starts[k:k + 2]
                last_line = rows[lower.first + k][1].strip().rpartition("\n")[2]
                n = next(iter(word_blocks(pa.array([last_line])))).starts[-1]
                words.append(lower.words[start:end])
                # A single line is question and answer at once.
                sequences.append([_part(lower, *ends) for ends in ((start, end), (end - n, end), (start, end - n if n < end - start else end))])
        terms, spread = np.unique(np.concatenate([*map(np.unique, words), np.array([], np.uint64)]), return_counts=True)
        rarity = np.log(1 + (len(rows) - spread + 0.5) / (spread + 0.5))
        average = np.mean([len(w) for w in words]) if words else 1
        items = []
        for w in words:
            found, count = np.unique(np.searchsorted(terms, w), return_counts=True)
            weight = rarity[found] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(w) / average))
            items.append((found, weight / weight.sum()))

        rank = np.empty(len(terms), int)
        rank[np.argsort(rarity, kind="stable")] = np.arange(len(terms))
        essential_from = len(terms)
        for found, weight in items:  # the first rank at which some item's common terms add up to more than SLACK
            order = np.argsort(rank[found])
            over = np.flatnonzero(np.cumsum(weight[order]) > SLACK)
            essential_from = min(essential_from, rank[found][order][over[0]])
        term = np.concatenate([*(f for f, _ in items), np.array([], int)])
        weight = np.concatenate([*(w for _, w in items), np.array([])])
        block = np.repeat(np.arange(len(items)) // BLOCK, [len(f) for f, _ in items])
        key = (term * (len(items) // BLOCK + 1) + block)[rank[term] >= essential_from]
        entry, at = np.unique(key, return_inverse=True)
        bounds = np.zeros(len(entry))
        np.maximum.at(bounds, at, weight[rank[term] >= essential_from])
        owner, blocks = np.divmod(entry, len(items) // BLOCK + 1)
        return cls(np.array([i for i, _ in rows], np.int64), terms, items, sequences,
                   np.searchsorted(owner, np.arange(len(terms) + 1)), blocks, bounds, 2 * max([50, *map(len, words)]))

    def _open_blocks(self, passage: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(passage, block) pairs whose bounds reach the least score; terms are distinct within a passage."""
        start, size = self.bound_starts[term], np.diff(self.bound_starts)[term]
        entry = _stretches(start, size)
        key = np.repeat(passage, size) * (len(self.ids) // BLOCK + 1) + self.bound_blocks[entry]
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        if not len(first):
            return first, first
        total = np.add.reduceat(self.bounds[entry][order], first)
        return np.divmod(key[order][first][total + SLACK >= least], len(self.ids) // BLOCK + 1)

    def search(self, block: Block, least_score: float) -> Iterator[tuple]:
        """(text, item, score, start, end) for every passage and item with at least this score."""
        at = np.minimum(np.searchsorted(self.terms, block.words), len(self.terms) - 1)
        term = np.where(self.terms[at] == block.words, at, -1)
        sizes = np.diff(block.starts)
        step = self.passage // 2
        count = np.where(sizes > 0, np.maximum(-(-(sizes - step) // step), 1), 0)
        text = np.repeat(np.arange(len(block)), count)
        start = block.starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * step
        end = np.minimum(start + self.passage, block.starts[text + 1])

        word = np.flatnonzero((term >= 0) & (np.diff(self.bound_starts)[term] > 0))
        from_, to = np.searchsorted(word, start), np.searchsorted(word, end)
        key = np.unique(np.repeat(np.arange(len(start)), to - from_) * len(self.terms) + term[word[_stretches(from_, to - from_)]])
        for passage, items in zip(*(x.tolist() for x in self._open_blocks(*np.divmod(key, len(self.terms)), least_score))):
            present = np.zeros(len(self.terms) + 1, bool)
            present[term[start[passage]:end[passage]]] = True  # unknown words (-1) fall on the last, unused place
            for item in range(items * BLOCK, min((items + 1) * BLOCK, len(self.ids))):
                found, weight = self.items[item]
                if (score := float(weight[present[found]].sum())) >= least_score:
                    yield int(text[passage]), item, score, int(start[passage]), int(end[passage])

    def leaks(self, block: Block, least_score: float, least_overlap: float) -> dict[tuple[int, int], tuple]:
        """Per (text, item) the passage with the largest overlap, if that is large enough."""
        best: dict[tuple[int, int], tuple] = {}
        for text, item, score, start, end in self.search(block, least_score):
            parts = self.sequences[item]
            there = {size: _sequences(block, start, end, size) for size in {size for size, _ in parts}}
            whole, answer, question = (float(np.isin(s, there[size]).mean()) for size, s in parts)
            found = (whole, score, answer, start - int(block.starts[text]), end - int(block.starts[text]))
            if min(whole, answer, question) >= least_overlap and found[:2] > best.get((text, item), (0, 0))[:2]:
                best[text, item] = found
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, least_overlap: float = 0.5,
               id_col: str = "doc_id", text_col: str = "text", max_items: int = 200_000) -> DataFrame:
    """One row per document and test item that leaked into it.

    Columns: the id, ``item_id``, ``score`` (BM25, as a share of the item's own), ``overlap`` and
    ``answer_overlap`` (shares of the 5-word sequences of the item and of its last line that the passage has; fewer
    words are one sequence), and the passage's ``start`` and ``end`` in words. Both, and the share of the lines before
    the last, are ``least_overlap`` or more. ``benchmark`` has ``item_id`` and ``text``; items without words
    match nothing. It is sent to every task, so more than ``max_items`` items are an error: pass them in parts.
    """
    rows = benchmark.select("item_id", "text").limit(max_items + 1).collect()
    if len(rows) > max_items:
        raise ValueError(f"more than {max_items} test items; search for them in parts")
    items = TestItems.build([tuple(r) for r in rows])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_pylist()
            for block in word_blocks(batch["text"], lower=True) if len(items.ids) else ():
                found = items.leaks(block, least_score, least_overlap)
                out = [(ids[block.first + t], int(items.ids[i]), score, whole, answer, start, end)
                       for (t, i), (whole, score, answer, start, end) in found.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), LEAKS)] if out else
                                                 [pa.array([], f.type) for f in LEAKS], schema=LEAKS)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(search, "id long, item_id long, score double, overlap double, answer_overlap double, "
                                     "start long, end long")
    return found.withColumnRenamed("id", id_col)
