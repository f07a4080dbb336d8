"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are cut into pieces (words, numbers, runs of signs or space) that no merge
crosses. The distinct pieces of a partition's batch lie in one array of symbols,
and an index maps each merge rank to all positions where its pair occurs. Ranks
are applied in ascending order, each at all its positions at once; a merge only
touches its neighbours, whose new pairs join the lists of their own ranks. No
new pair ranks below the merge that made it, so one pass gives what merging each
word by itself would.

``load_vocabulary`` reads a tokenizer file on the driver. Its content goes to
the tasks with the function, so executors need no copy of the file.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How this family of vocabularies cuts a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text encoded at once; a longer text is encoded by itself.
SLICE_BYTES = 6 << 20

# Bytes of encoded pieces kept from slice to slice; beyond it, the store is emptied and refilled.
MAX_KEPT_BYTES = 8 << 20

# Texts decoded at once.
ROWS_AT_ONCE = 1000

# Bytes of pieces merged together; their symbols and index take about 100 times as much.
BYTES_AT_ONCE = 1 << 20


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merges by rank and special tokens of one tokenizer file."""

    tokens: tuple[bytes, ...]
    merges: np.ndarray  # rows (left id, right id, merged id) by rank
    special: dict[str, int]

    @cached_property
    def byte_ids(self) -> np.ndarray:
        ids = {token: k for k, token in enumerate(self.tokens) if len(token) == 1}
        return np.array([ids[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pair keys in order, and the rank of each."""
        keys = self.merges[:, 0] * len(self.tokens) + self.merges[:, 1]
        order = np.argsort(keys)
        return keys[order], order

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or -1; a negative symbol pairs with nothing."""
        keys, ranks = self.pairs
        wanted = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (left >= 0) & (right >= 0), ranks[at], -1)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the tokenizers JSON format."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    signs, model = _byte_signs(), content["model"]
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    tokens = [b""] * (1 + max([*model["vocab"].values(), *special.values()]))
    for token, k in model["vocab"].items():
        tokens[k] = token.encode() if token in special else bytes(signs[c] for c in token)
    for token, k in special.items():
        tokens[k] = token.encode()
    ids = model["vocab"]
    split = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in split], np.int64).reshape(-1, 3)
    made = np.full(len(tokens), -1)
    made[merges[::-1, 2]] = np.arange(len(merges))[::-1]
    if (made[merges[:, :2]].max(axis=1, initial=-1) >= np.arange(len(merges))).any():
        raise ValueError(f"{path}: a merge uses a token that a later merge makes")
    return Vocabulary(tuple(tokens), merges, special)


def encode_pieces(pieces: list[str | tuple], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, by merging them together in rank order, and the number of ids of each piece."""
    special = {k: vocabulary.special[p[1]] for k, p in enumerate(pieces) if isinstance(p, tuple)}
    encoded = ["?" if k in special else p for k, p in enumerate(pieces)] if special else pieces
    data = np.frombuffer("\0".join([*encoded, ""]).encode(), np.uint8)
    lengths = np.fromiter((len(p.encode()) for p in encoded), np.int64, len(pieces))
    ends = np.cumsum(lengths + 1) - 1  # each piece ends in a gap, which pairs with nothing
    symbols = vocabulary.byte_ids[data]
    symbols[ends] = -1
    symbols[ends[list(special)] - 1] = list(special.values())
    following, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def note(at: np.ndarray) -> None:
        """Add positions whose pair is new to the list of its rank."""
        at = at[following[at] < len(symbols)]
        ranks = vocabulary.ranks(symbols[at], symbols[following[at]])
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, some in zip(ranks[starts].tolist(), np.split(at, starts[1:])):
            if rank not in places:
                places[rank] = []
                heapq.heappush(active, rank)
            places[rank].append(some)

    note(np.arange(len(symbols), dtype=np.int32))
    while active:
        rank = heapq.heappop(active)
        left, right, merged = vocabulary.merges[rank]
        at = places.pop(rank)
        at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
        at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
        if left == right and len(at) > 1:  # in a run of equal symbols, every other pair merges, from the left
            chained = np.concatenate([[False], following[at[:-1]] == at[1:]])
            run_start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        if not len(at):
            continue
        gone = following[at]
        symbols[at], symbols[gone] = merged, -2
        following[at] = following[gone]
        inner = following[at] < len(symbols)
        before[following[at][inner]] = at[inner]
        ahead = before[at]
        note(np.concatenate([at, np.setdiff1d(ahead[ahead >= 0], at)]))
    kept = symbols >= 0
    return symbols[kept].astype(np.int32), np.add.reduceat(kept, ends - lengths, dtype=np.int64)


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        return n


def _slices(batch: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of a batch with at most about SLICE_BYTES."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def _groups(pieces: Iterator[str | tuple]) -> Iterator[list[str | tuple]]:
    """Pieces in groups of about BYTES_AT_ONCE."""
    group, size = [], 0
    for piece in pieces:
        group.append(piece)
        size += len(piece) + 1
        if size >= BYTES_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_batches(batches: Iterator[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Token ids of each text, in slices of the batches; none for null and empty texts."""
    find = regex.compile(PIECES).findall
    special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
    numbers, ids, sizes = _Numbers(), np.array([], np.int32), np.array([], np.int64)
    kept = 0
    for part in (part for batch in batches for part in _slices(batch)):
        if kept > MAX_KEPT_BYTES:
            numbers, ids, sizes, kept = _Numbers(), np.array([], np.int32), np.array([], np.int64), 0
        texts = []
        for text in part:
            text, pieces = text.as_py() or "", []
            if vocabulary.special and special.search(text):
                for k, part in enumerate(special.split(text)):
                    pieces += [("special", part)] if k % 2 else find(part)
            else:
                pieces = find(text)
            texts.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
        new = [(ids, sizes)]
        for group in _groups(islice(numbers, len(sizes), None)):
            new.append(encode_pieces(group, vocabulary))
            kept += sum(map(len, group))
        ids, sizes = map(np.concatenate, zip(*new))
        starts = np.cumsum(sizes) - sizes
        out = [_gather(ids, starts[text], sizes[text]) for text in texts]
        offsets = np.cumsum([0, *map(len, out)]).astype(np.int32)
        yield pa.ListArray.from_arrays(offsets, np.concatenate(out) if out else np.array([], np.int32))


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given stretches of an array, one after another."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column (array<int>); an empty array for null and empty texts.

    Special tokens written out in a text become their own ids; none are added.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(batches, vocabulary)

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that a column of token ids stands for, special tokens included; empty for null and no ids.

    Bytes that are no valid UTF-8, as when a sequence is cut within a character,
    become U+FFFD. An id outside the vocabulary is an error.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        sizes = np.fromiter(map(len, vocabulary.tokens), np.int64, len(vocabulary.tokens))
        starts = np.cumsum(sizes) - sizes
        for part in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE)):
            out = []
            for x in part:
                found = x.values.to_numpy() if x.is_valid else np.array([], np.int32)
                out.append(_gather(token_bytes, starts[found], sizes[found]).tobytes().decode(errors="replace"))
            yield pa.array(out, pa.string())

    return text(ids)
