"""Document fingerprints by Order MinHash: alike for texts that few edits turn into each other.

A text is a sequence of k-mers (k consecutive words), each numbered by how often
it occurred before, so repeats count. Every one of a fingerprint's slots has its
own hash order; it selects the smallest k-mers of the text by that order, puts
them back into text order and hashes the tuple. Two texts agree in a slot if they
share those k-mers *and* have them in the same order, which sets this apart from
a plain MinHash: moving passages around changes the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stemline.llm.words import Block, mix, word_blocks

SLOTS, WORDS, CHOSEN = 64, 2, 2
DIGITS = 4  # hexadecimal digits of a slot
SLICE_BYTES = 3 << 20  # text of a batch that is worked on at once; a row with more is worked on by itself
PLACE_BITS = np.uint64(28)  # for the position of a k-mer in its text; the rest orders the k-mers
SEEDS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**64, (2, SLOTS), np.uint64) | np.uint64(1)


def _kmers(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the occurrence-numbered k-mers of every text, and where each text's begin; a short text is one k-mer."""
    sizes = np.diff(block.starts)
    counts = np.where(sizes > 0, np.maximum(sizes - WORDS + 1, 1), 0)
    begins = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(block)), counts)
    start = np.arange(counts.sum()) - begins[text] + block.starts[text]
    kmers = block.sequences()(start, np.minimum(start + WORDS, block.starts[text + 1]))
    own = mix(kmers + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # equal only within a text
    order = np.argsort(own, kind="stable")
    same = np.append(False, own[order[1:]] == own[order[:-1]])[:len(own)]
    place = np.arange(len(own))
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return mix(kmers ^ mix(occurrence)), np.append(begins, counts.sum())


def _slots(block: Block) -> np.ndarray:
    """One row of slot values per text; zeros for a text without words."""
    kmers, begins = _kmers(block)
    out = np.zeros((len(block), SLOTS), np.uint64)
    some = np.flatnonzero(np.diff(begins))
    if not len(some):
        return out
    begin, sizes = begins[some], np.diff(begins)[some]
    place = np.arange(len(kmers), dtype=np.uint64) - np.repeat(begin, sizes).astype(np.uint64)
    none = np.uint64(2**64 - 1)
    for slot, (flip, factor) in enumerate(SEEDS.T):
        order = (((kmers ^ flip) * factor) >> PLACE_BITS << PLACE_BITS) | place
        chosen = []
        for _ in range(CHOSEN):
            least = np.minimum.reduceat(order, begin)
            at = (least & np.uint64(2**28 - 1)).astype(np.int64)
            chosen.append(np.where(least == none, -1, at))
            order[begin + at * (least != none)] = none
        value = np.full(len(some), slot + 1, np.uint64)
        for at in np.sort(chosen, axis=0):  # back in text order; -1 where the text has no further k-mer
            value = np.where(at < 0, value, mix(value + kmers[begin + np.maximum(at, 0)]))
        out[some, slot] = value
    return out


def fingerprints_of(texts: pa.Array) -> list[str]:
    """Fingerprint of each text: the slots in hexadecimal, one after another."""
    out = []
    for block in word_blocks(texts):
        values = (_slots(block) >> np.uint64(64 - 4 * DIGITS)).astype(">u2")
        joined = values.tobytes().hex()
        width = SLOTS * DIGITS
        out += [joined[k:k + width] for k in range(0, len(joined), width)]
    return out


def _slices(columns: tuple[pa.Array, ...]) -> Iterator[list[pa.Array]]:
    """Consecutive rows of the columns with at most about SLICE_BYTES of text; an empty batch is one slice."""
    sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    ends = np.cumsum(sizes)
    first = last = 0
    while first < len(ends) or not last:
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, "right")))
        yield [c.slice(first, last - first) for c in columns]
        first = last


def fingerprint_columns(*columns: pa.Array) -> pa.Array:
    """Row by row, the fingerprints of the columns' texts; equal texts of a slice are worked on once."""
    out = []
    for part in _slices(columns):
        coded = pa.chunked_array([c.cast(pa.large_string()) for c in part]).combine_chunks()
        coded = coded.fill_null("").dictionary_encode()
        found = pa.array(fingerprints_of(coded.dictionary), pa.string()).take(coded.indices)
        rows, n = len(part[0]), len(part)
        turned = np.arange(rows * n).reshape(n, rows).T.ravel()  # column by column to row by row
        out.append(pa.ListArray.from_arrays(np.arange(0, rows * n + 1, n, dtype=np.int32), found.take(pa.array(turned))))
    return pa.concat_arrays(out)


def fingerprints(*texts: Column) -> Column:
    """Fingerprints of one or more text columns, as an array in their order.

    Texts with equal words have equal fingerprints; null and empty texts count as texts without words. A text
    that occurs several times in nearby rows, in any of the columns, is worked on once.
    """

    @F.arrow_udf("array<string>")
    def find(*columns: pa.Array) -> pa.Array:
        return fingerprint_columns(*columns)

    return find(*texts)


def likeness(one: Column, other: Column) -> Column:
    """Share of slots (0 to 1) in which two fingerprints agree; it falls as the edit distance grows."""
    def slot(fingerprint, k):
        return F.substring(fingerprint, k * DIGITS + 1, F.lit(DIGITS))

    same = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda k: slot(one, k) == slot(other, k))
    return F.size(same) / F.lit(float(SLOTS))
