"""Toxicity scores from a word classifier that is trained not to react to whom a text mentions.

A logistic regression over word presence learns from labelled texts. Besides the
labels it sees counterfactuals: each labelled sentence that names a group is
taken again with another group, and with a neutral word, in its place. A change
of score between the two is penalised, so a word like "immigrants" cannot carry
the blame for the insults that surround it in the training data.

Words enter the model only if their link with the label is too strong to be
chance, which keeps it small enough to travel with the scoring function.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.sources.tables import shared_copy

WORDS = re.compile(r"[^\W\d_]+")
SENTENCES = re.compile(r"[^.!?\n]+")

# Terms that can stand for each other in a sentence; the last of each group is neutral.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("black", "white", "asian", "african", "latino", "arab", "local"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "single"),
    ("women", "men", "immigrants", "refugees", "people"),
    ("woman", "man", "immigrant", "refugee", "person"),
    ("disabled", "blind", "deaf", "old", "young", "other"),
)
SWAPS = {term: group for group in IDENTITY_TERMS for term in group}


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds that each known word adds, and those of a text without any."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & WORDS.findall((text or "").lower())
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in sorted(found)))))


def _distinct_words(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(WORDS.findall((t.as_py() or "").lower()))) for t in texts], pa.list_(pa.string()))

    return words(text)


def _identity_sentences(text: Column) -> Column:
    """The identity terms of each sentence that names a group."""

    @F.arrow_udf("array<array<string>>")
    def sentences(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            found = (SWAPS.keys() & WORDS.findall(s) for s in SENTENCES.findall((text.as_py() or "").lower()))
            out.append([sorted(terms) for terms in found if terms])
        return pa.array(out, pa.list_(pa.list_(pa.string())))

    return sentences(text)


def _places(text: Column, column: dict[str, int]) -> Column:
    """The columns of the known words in a text."""

    @F.arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        found = (column.keys() & WORDS.findall((t.as_py() or "").lower()) for t in texts)
        return pa.array([sorted(column[w] for w in words) for words in found], pa.list_(pa.int32()))

    return places(text)


def _evidence(hits: Column, rows: Column, label_rows: int, all_rows: int) -> Column:
    """Likelihood ratio statistic of word presence against the label: hits of rows with the word carry the label."""
    def term(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    share = label_rows / all_rows
    absent, absent_hits = all_rows - rows, label_rows - hits
    return 2 * (term(hits, rows * share) + term(rows - hits, rows * (1 - share))
                + term(absent_hits, absent * share) + term(absent - absent_hits, absent * (1 - share)))


def _swap_differences(sentences: list[tuple[list[str], int]], column: dict[str, int]) -> np.ndarray:
    """Feature changes when a sentence's identity terms are replaced, as a matrix of summed squares.

    Takes the identity terms of sentences, and how many sentences have just these.
    """
    total = np.zeros((len(column), len(column)))
    for words, n in sentences:
        for term in words:
            for other in (o for o in SWAPS[term] if o not in words):
                change = np.zeros(len(column))
                change[[column[w] for w in (term,) if w in column]] = 1
                change[[column[w] for w in (other,) if w in column]] = -1
                used = np.flatnonzero(change)
                total[np.ix_(used, used)] += n * np.outer(change[used], change[used])
    return total


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000,
                 swap_penalty: float = 10.0, shrinkage: float = 0.1, min_evidence: float = 24.0) -> ToxicityModel:
    """Train on at most about ``max_rows`` labelled rows, chosen by a hash of their text.

    Rows without a text or label are left out and equal texts count once. A word enters the model with a likelihood
    ratio statistic of ``min_evidence`` (24: one in a million by chance). Spark finds these words, so the driver
    receives no others, however long the texts are.
    ``swap_penalty`` weighs a squared score change under a swap of identity terms against one row's loss.
    Without rows of both labels, every text gets the same score, below 0.5 unless most rows are toxic.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
            .where("text is not null and label in (0, 1)").withColumn("place", F.xxhash64("text")))
    n = rows.count()
    if n > max_rows:  # hashes are spread evenly over all 64-bit integers
        rows = rows.where(F.col("place") < int(-2**63 + 2**64 * max_rows / n))
    sample = shared_copy(rows.groupBy("place").agg(F.min(F.struct("label", "text")).alias("r")).select("place", "r.*"))
    size = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    bias = float(np.log((size.toxic + 1) / (size.n - size.toxic + 2)))
    if not 0 < size.toxic < size.n:
        return ToxicityModel({}, bias)

    words = (sample.select("label", F.explode(_distinct_words(F.col("text"))).alias("word"))
             .groupBy("word").agg(F.count("*").alias("rows"), F.sum("label").alias("hits")))
    telling = _evidence(F.col("hits"), F.col("rows"), size.toxic, size.n) >= min_evidence
    chosen = words.where(telling | F.col("word").isin(list(SWAPS))).select("word").collect()
    column = {word: k for k, word in enumerate(sorted(r.word for r in chosen))}
    sentences = (sample.select(F.explode(_identity_sentences(F.col("text"))).alias("terms")).groupBy("terms").count().collect())

    table = sample.select("place", "label", _places(F.col("text"), column).alias("words")).toArrow().combine_chunks().sort_by("place")
    label, found = table["label"].to_numpy().astype(float), table["words"].combine_chunks()
    x = np.zeros((len(label), len(column) + 1), np.float32)
    x[np.repeat(np.arange(len(label)), np.diff(found.offsets.to_numpy())), found.flatten().to_numpy()] = 1
    x[:, -1] = 1
    penalty = np.diag([shrinkage] * len(column) + [1e-6])
    penalty[:-1, :-1] += swap_penalty * _swap_differences([(r["terms"], r["count"]) for r in sentences], column)
    return _newton(x, label, penalty, bias, column)


def _newton(x: np.ndarray, label: np.ndarray, penalty: np.ndarray, bias: float, column: dict) -> ToxicityModel:
    """Minimise the log loss plus half the quadratic penalty."""
    w = np.append(np.zeros(x.shape[1] - 1), bias)

    def loss(w):
        z = x @ w
        return np.logaddexp(0, z).sum() - label @ z + w @ penalty @ w / 2

    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        curve = penalty.copy()
        for at in range(0, len(x), 1000):
            some = x[at:at + 1000]
            curve += (some.T * (p * (1 - p))[at:at + 1000]) @ some
        step = np.linalg.solve(curve, x.T @ (p - label) + penalty @ w)
        size = 1.0
        while size > 1e-4 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return ToxicityModel({name: float(w[c]) for name, c in column.items()}, float(w[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; null and empty texts get the score of a text without known words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
