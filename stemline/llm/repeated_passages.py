"""Remove passages that an earlier document already has, by level-wise doubling.

A window is a number of consecutive words of one document. Looking for repeats of
every window would shuffle one row per word of the corpus. Instead the search
starts at half the window's length and doubles it for what repeats there alone:

1. **Half length.** Each full window picks one half-length window in it by hash
   (the smallest, as in winnowing), so equal windows pick equally. Neighbouring
   windows mostly share their pick, which leaves about one row per 13 words for
   windows of 50. Picks found in one document only are dropped.
2. **Full length, in runs.** The windows that share a pick make up a run. A run
   whose whole text an earlier document has too is decided at once, so copies of
   any length and number cost one row per run.
3. **Full length, one by one.** Of what is left, only the earliest copy of each
   distinct run remains a candidate, and only where runs with the same pick
   differ (at the edges of a passage, around an edit). Their windows are compared
   one by one; then no candidate is left.

Frequent passages are counted before the shuffle and joined by keys whose other
side has one row, which Spark splits when they are skewed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.sources.tables import shared_copy
from stemline.llm.words import Block, word_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = pa.schema([("pick", pa.int64()), ("run", pa.int64()), ("run2", pa.int64()), ("id", pa.int64()),
                  ("start", pa.int32()), ("windows", pa.int32())])
WINDOWS = pa.schema([("hash", pa.int64()), ("hash2", pa.int64()), ("id", pa.int64()), ("start", pa.int32())])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value among each ``width`` consecutive ones, by doubling the width covered."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        covered += step
    return at


def _window_starts(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window in the block that lies within one text, and the text of each."""
    sizes = np.maximum(np.diff(block.starts) - window + 1, 0)
    text = np.repeat(np.arange(len(block)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + block.starts[text], text


def _runs(block: Block, ids: np.ndarray, window: int) -> pa.RecordBatch | None:
    starts, text = _window_starts(block, window)
    if not len(starts):
        return None
    half = window // 2
    hashes, hashes2 = block.sequences(), block.sequences(1)
    every = np.arange(len(block.words) - half + 1)
    picks = hashes(every, every + half)
    pick = _smallest(picks, window - half + 1)[starts]
    first = np.flatnonzero(np.diff(pick, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    begin, end, offset = starts[first], starts[last] + window, (pick[first] - starts[first]).astype(np.uint64)
    columns = (picks[pick[first]], hashes(begin, end) + offset, hashes2(begin, end) + offset)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c.view(np.int64)) for c in columns), pa.array(ids[block.first + text[first]]),
         pa.array((begin - block.starts[text[first]]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
        schema=RUNS)


def _windows(block: Block, ids: np.ndarray, runs: list, window: int) -> pa.RecordBatch:
    """Every window of the given runs (start, windows) of each text."""
    mine = [(k, r["start"], r["windows"]) for k in range(len(block)) for r in runs[block.first + k]]
    text, start, n = np.array(mine, np.int64).reshape(-1, 3).T
    text, start = np.repeat(text, n), np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin = start + block.starts[text]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(block.sequences(b)(begin, begin + window).view(np.int64)) for b in (0, 1)),
         pa.array(ids[block.first + text]), pa.array(start.astype(np.int32))], schema=WINDOWS)


def repeated_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word spans that a document with a smaller id has too: one row (id, spans) per document that has any.

    ``spans`` holds (start, end) word positions, end exclusive, in order and without overlap. Ids are integers.
    Rows with a null id are left out; rows with equal ids count as one document. A passage repeated only within
    its own document is no repeat. ``window`` is 2 or more.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for block in word_blocks(batch["text"]):
                if (found := _runs(block, ids, window)) is not None:
                    yield found

    def open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch["id"].to_numpy(), batch["runs"].to_pylist()
            for block in word_blocks(batch["text"]):
                yield _windows(block, ids, runs, window)

    runs = texts.mapInArrow(find_runs, "pick long, run long, run2 long, id long, start int, windows int")
    shared = (runs.groupBy("pick").agg(F.min("id").alias("least"), F.max("id").alias("most"))
              .where("least < most").select("pick"))
    runs = shared_copy(runs.join(shared_copy(shared), "pick"))

    kinds = shared_copy(runs.groupBy("pick", "run", "run2").agg(F.min("id").alias("first_id")))
    runs = runs.join(kinds, ["pick", "run", "run2"])
    decided = runs.where("id > first_id").select("id", "start", (F.col("start") + F.col("windows") - 1).alias("last"))

    several = kinds.groupBy("pick").count().where("count > 1").select("pick")
    candidates = (runs.where("id = first_id").join(several, "pick").groupBy("id")
                  .agg(F.collect_list(F.struct("start", "windows")).alias("runs")))
    windows = shared_copy(texts.join(candidates, "id").mapInArrow(open_runs, "hash long, hash2 long, id long, start int"))
    firsts = (windows.groupBy("hash", "hash2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
              .where("first_id < last_id"))
    single = windows.join(firsts, ["hash", "hash2"]).where("id > first_id").select("id", "start", F.col("start").alias("last"))

    spans = decided.union(single).groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "last"))).alias("spans"))
    return spans.select(F.col("id").alias(id_col), _joined(F.col("spans"), window).alias("spans"))


def _joined(spans, window: int):
    """Union of the word ranges that sorted (start, last window) pairs cover."""

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def union(arrays: pa.Array) -> pa.Array:
        out = []
        for spans in arrays:
            start, last = np.array([(s["start"], s["last"]) for s in spans.as_py()]).reshape(-1, 2).T
            end = np.maximum.accumulate(last + window)
            new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            stop = end[np.append(new[1:] - 1, len(end) - 1)]
            out.append([{"start": int(s), "end": int(e)} for s, e in zip(start[new], stop)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return union(spans)


def without_spans(text: str | None, spans: list[dict] | None) -> tuple[int, int, str]:
    """Number of words, number of removed words, and the kept words joined by one space."""
    words = WORD.findall(text or "")
    kept, at = [], 0
    for span in spans or ():
        kept += words[at:span["start"]]
        at = span["end"]
    kept += words[at:]
    return len(words), len(words) - len(kept), " ".join(kept)


def remove_repeated(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document (id, n_words, n_removed, kept) without the words that ``repeated_spans`` finds.

    ``kept`` holds the remaining words joined by one space; it is empty for null and empty texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [without_spans(t.as_py(), s.as_py()) for t, s in zip(batch["text"], batch["spans"])]
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    spans = repeated_spans(docs, window, id_col, text_col).select(F.col(id_col).alias("id"), "spans")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    cut_texts = texts.join(spans, "id", "left").mapInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return cut_texts.withColumnRenamed("id", id_col)
