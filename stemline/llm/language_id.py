"""The language of a text, from averaged embeddings of its subwords.

Subwords are short byte sequences within a word or reaching over one of its ends. Each is hashed to a
bucket that has an embedding; a text is the average of its subwords' embeddings, and a
linear softmax turns that into a probability per language. Embeddings and softmax are
trained together by stochastic gradient descent. Texts kept out of the training set the
scale of the scores and the score below which a prediction is rejected.

After training, embedding and softmax are multiplied into one small table, so
scoring a text means adding up a few numbers per subword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
HAS_LETTER = r"\p{L}"

BUCKETS, SIZES = 1 << 14, (3, 4)
FACTOR = np.uint32(0x9E3779B1)

# Bytes handled at once; the work arrays take some 40 times as much. A longer text is handled by itself, in stretches.
BLOCK_BYTES = 1 << 20

# Letters keep their value, and every other ASCII character is a gap. Characters beyond ASCII count as letters.
LETTER = np.where(np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)]), np.arange(256), 0).astype(np.uint8)


def _subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every subword in the bytes, and where it starts."""
    signs = LETTER[data].astype(np.uint32)
    found, places = [], []
    for size in SIZES:
        n = len(signs) - size + 1
        if n <= 0:
            continue
        within = signs[1:n + 1] > 0
        code = signs[:n].copy()
        for k in range(1, size):
            code = code * np.uint32(257) + signs[k:k + n]
            if k < size - 1:
                within &= signs[k:k + n] > 0
        at = np.flatnonzero(within)
        found.append((((code[at] + np.uint32(size)) * FACTOR) >> np.uint32(18)).astype(np.int32))
        places.append(at)
    return np.concatenate(found or [np.array([], np.int32)]), np.concatenate(places or [np.array([], np.int64)])


def _text_blocks(texts: pa.Array):
    """(number of the first text, bytes, start of each text) for blocks of texts, lower-cased and between spaces.

    Long texts come in several blocks that overlap, so that every subword lies in exactly one.
    """
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spaced = pc.binary_join_element_wise(space, lower, space, nothing)
    if not len(spaced):
        return
    _, offsets, data = spaced.buffers()
    offsets = np.frombuffer(offsets, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(data, np.uint8)
    first = 0
    while first < len(spaced):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        begin, end = int(offsets[first]), int(offsets[last])
        for at in range(begin, end, 2 * BLOCK_BYTES):
            yield first, data[at:min(at + 2 * BLOCK_BYTES + max(SIZES) - 1, end)], offsets[first:last] - at, 2 * BLOCK_BYTES
        first = last


def subword_sums(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the table's rows over the subwords of each text, and the number of subwords."""
    sums, counts = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts), np.int64)
    for first, data, starts, stretch in _text_blocks(texts):
        bucket, place = _subwords(data)
        bucket, place = bucket[place < stretch], place[place < stretch]
        text = np.searchsorted(starts, place, "right") - 1
        n = len(starts)
        counts[first:first + n] += np.bincount(text, minlength=n)
        for k in range(table.shape[1]):
            sums[first:first + n, k] += np.bincount(text, table[bucket, k], n)
    return sums, counts


def subword_counts(text: Column) -> Column:
    """The buckets of a text's subwords and how often each occurs, as struct<bucket, n> of arrays."""

    @F.arrow_udf("struct<bucket: array<int>, n: array<float>>")
    def count(texts: pa.Array) -> pa.Array:
        buckets, numbers = [], []
        for k in range(len(texts)):
            total = np.zeros(BUCKETS, np.int64)
            for _, data, _, stretch in _text_blocks(texts.slice(k, 1)):
                bucket, place = _subwords(data)
                total += np.bincount(bucket[place < stretch], minlength=BUCKETS)
            buckets.append(np.flatnonzero(total).astype(np.int32))
            numbers.append(total[buckets[-1]].astype(np.float32))
        return pa.StructArray.from_arrays(
            [pa.array(buckets, pa.list_(pa.int32())), pa.array(numbers, pa.list_(pa.float32()))], ["bucket", "n"])

    return count(text)


@dataclass(frozen=True)
class LanguageModel:
    """What each bucket adds for each language, the score scale, and the score below which texts are rejected."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    scale: float
    least_score: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language, one row per text."""
        sums, counts = subword_sums(texts, self.table)
        return _softmax(self.scale * (sums / np.maximum(counts, 1)[:, None] + self.bias))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(buckets: list, weights: list, label: np.ndarray, n_labels: int, dimensions: int, epochs: int,
           rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent on embeddings, softmax and bias, one text at a time; classes weigh the same."""
    rng = np.random.default_rng(7)
    embedding = rng.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions
    output, bias = np.zeros((dimensions, n_labels)), np.zeros(n_labels)
    class_weight = len(label) / (n_labels * np.maximum(np.bincount(label, minlength=n_labels), 1))
    steps, done = epochs * len(label), 0
    for _ in range(epochs):
        for k in rng.permutation(len(label)):
            hidden = weights[k] @ embedding[buckets[k]]
            error = _softmax(hidden @ output + bias)
            error[label[k]] -= 1
            step = rate * (1 - done / steps) * min(class_weight[label[k]], 10)
            change = output @ error
            output -= step * np.outer(hidden, error)
            bias -= 0.01 * step * error
            # The average spreads a text's error over its subwords; scaled by their number, common ones learn in time.
            embedding[buckets[k]] -= step * np.outer(weights[k] / weights[k].max(), change)
            done += 1
    return embedding @ output, bias


def _fit_scale(logits: np.ndarray, label: np.ndarray) -> float:
    """The factor on the logits under which the true labels are likeliest."""
    def loss(scale):
        return -np.log(np.maximum(_softmax(scale * logits)[np.arange(len(label)), label], 1e-12)).mean()

    return min(np.geomspace(0.1, 20, 60).tolist(), key=loss)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = 3_000,
                  dimensions: int = 16, epochs: int = 8, rate: float = 0.5, rejected_share: float = 0.01) -> LanguageModel:
    """Learn the languages from labelled texts.

    Trains on about ``max_texts`` whole texts, as many of each language as there are, chosen by a hash of the text; a
    fifth of them only calibrates. ``rejected_share`` is the share of right predictions that may be rejected. Rows
    without a text, a letter or a language are left out, equal texts count once. Without any rows the model knows
    no language and calls every text unknown.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER)).withColumn("place", F.xxhash64("text")))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("place").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 0.0)
    languages = tuple(sorted(sizes))
    chosen = F.lit(False)
    for lang, n in sizes.items():  # hashes are spread evenly over all 64-bit integers
        limit = min(2**63 - 1, int(-2**63 + 2**64 * max_texts / (len(sizes) * n)))
        chosen = chosen | ((F.col("lang") == lang) & (F.col("place") <= limit))
    table = (rows.where(chosen).dropDuplicates(["place", "lang"]).select("place", "lang", subword_counts(F.col("text")).alias("s"))
             .select("place", "lang", "s.*").toArrow().combine_chunks().sort_by([("place", "ascending"), ("lang", "ascending")]))
    label = np.searchsorted(np.array(languages, object), np.array(table["lang"].to_pylist(), object))
    buckets = [b.values.to_numpy() for b in table["bucket"]]
    weights = [n.values.to_numpy() / max(n.values.to_numpy().sum(), 1) for n in table["n"]]
    used = np.array([k for k, b in enumerate(buckets) if len(b)], np.int64)
    calibrates = used[table["place"].to_numpy()[used] % 5 == 0]
    learns = np.setdiff1d(used, calibrates) if len(used) > len(calibrates) else used
    scores, bias = _train([buckets[k] for k in learns], [weights[k] for k in learns], label[learns], len(languages),
                          dimensions, epochs, rate)
    if not len(calibrates):
        return LanguageModel(languages, scores, bias, 1.0, 0.0)
    logits = np.array([weights[k] @ scores[buckets[k]] for k in calibrates]) + bias
    scale = _fit_scale(logits, label[calibrates])
    p = _softmax(scale * logits)
    right = p.max(axis=1)[p.argmax(axis=1) == label[calibrates]]
    return LanguageModel(languages, scores, bias, scale, float(np.quantile(right, rejected_share)) if len(right) else 0.0)


def detect_language(text: Column, model: LanguageModel) -> Column:
    """The likeliest language of a text as struct<lang, score, rejected>.

    ``rejected`` marks scores that are lower than those of nearly all texts in a known language. A null text and one
    without a letter are of language ``und`` with score 0, and rejected.
    """

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def detect(texts: pa.Array, readable: pa.Array) -> pa.Array:
        known = readable.to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
        p = model.scores(texts)
        names = np.append(np.array(model.languages, object), UNKNOWN)
        score = np.where(known, p.max(axis=1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(known, p.argmax(axis=1), -1)], pa.string()), pa.array(score),
             pa.array(~known | (score < model.least_score))], ["lang", "score", "rejected"])

    return detect(text, F.coalesce(text.rlike(HAS_LETTER), F.lit(False)))
