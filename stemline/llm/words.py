"""Hashes of the words and word sequences of many texts at once, straight from Arrow buffers.

A word is a longest run without ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return). Hashes have 64 bits; they depend on the words
alone, so equal sequences hash alike in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once. The work arrays take some 60 times as much memory; a longer text is a block of its own.
BLOCK_BYTES = 1_000_000

SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BYTE_VALUES = np.random.Generator(np.random.PCG64(5)).integers(0, 2**64, 256, np.uint64)
BASES = tuple(int(x) | 1 for x in np.random.Generator(np.random.PCG64(6)).integers(2**62, 2**64, 2, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


@dataclass
class Block:
    """Words of consecutive texts: text ``first + k`` has words ``starts[k]`` to ``starts[k + 1]``."""

    first: int
    starts: np.ndarray
    words: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def sequences(self, base: int = 0) -> Sequences:
        return Sequences(self.words, BASES[base])


class Sequences:
    """Hashes of any word sequences of a block, each found in constant time."""

    def __init__(self, words: np.ndarray, base: int):
        up = powers(base, len(words))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up, out=self.sums[1:])
        self.down = powers(pow(base, -1, 2**64), len(words) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def _word_hashes(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in the bytes, and the number of words before each text start."""
    ink = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # where a word that reaches this far must end
    cut[text_starts] = True
    cut[1:][~ink] = True
    starts = np.flatnonzero(ink & cut[:-1])
    ends = np.flatnonzero(ink & np.append(cut[1:-1] | ~ink[1:], True)) + 1
    sizes = ends - starts
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = BYTE_VALUES[data[ink]] * powers(BASES[0], int(sizes.max(initial=0)))[within]
    words = np.add.reduceat(values, np.cumsum(sizes) - sizes) if len(sizes) else np.array([], np.uint64)
    return mix(words + sizes.astype(np.uint64)), np.searchsorted(starts, text_starts)


def word_blocks(texts: pa.Array, lower: bool = False) -> Iterator[Block]:
    """The words of a string array in blocks of whole texts; a null text has no words. ``lower`` folds A to Z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.array([], np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        words, starts = _word_hashes(LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first])
        yield Block(first, starts, words)
        first = last
