"""Whitened embeddings: uncorrelated components of unit variance, and how unusual each vector is.

Corpora repeat vectors, and repeats would bend a covariance towards the most copied
texts. So equal vectors are grouped first. Every distinct vector enters the covariance
with a weight, its number of copies or one, is whitened once, and its result is joined
back to all its rows. Vectors are rounded to whole numbers before grouping, which makes
equality and the distances from the mean exact.

A distinct vector travels as the bytes of its numbers, so that Spark can group and join on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.sources.tables import shared_copy, small_side

# Components that explain a smaller share of the variance than this are rounding noise.
LEAST_SHARE = 1e-12

# Scaled entries beyond this, the largest double within 64 bits, count as this.
LARGEST = 2.0**63 - 1024


@dataclass(frozen=True)
class Whitening:
    """Mean and leading components of the distinct vectors; ``total`` is the exact sum of their ``n`` vectors."""

    n: int
    total: np.ndarray
    weight: float
    mean: np.ndarray
    components: np.ndarray  # one per column, divided by its standard deviation
    explained: np.ndarray


def vector_key(vector: Column, width: int, scale: float) -> Column:
    """The bytes of floor(scale * vector), ``width`` numbers of 16 bits, or of 64 if one needs more.

    Null for a null vector and for one that holds a null or an entry that is not finite. A shorter vector counts as
    ending in zeros.
    """

    @F.arrow_udf("binary")
    def key(vectors: pa.Array) -> pa.Array:
        vectors = vectors.cast(pa.list_(pa.float64()))
        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        flat = vectors.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
        row = np.repeat(np.arange(len(vectors)), sizes)
        bad = vectors.is_null().to_numpy(zero_copy_only=False).copy()
        bad[row[~np.isfinite(flat)]] = True
        x = np.zeros((len(vectors), width), np.int64)
        good = ~bad[row]
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        x[row[good], place[good]] = np.clip(np.floor(scale * flat[good]), -LARGEST, LARGEST).astype(np.int64)
        small = (np.abs(x) < 2**15).all(axis=1)
        short = x.astype("<i2")
        return pa.array([None if b else (s if few else v).tobytes()
                         for b, few, s, v in zip(bad, small, short, x)], pa.binary())

    return key(vector)


def _numbers(keys: pa.Array, width: int) -> np.ndarray:
    """The vectors that keys stand for, one per row."""
    rows = [np.frombuffer(k, "<i2" if len(k) == 2 * width else "<i8") for k in keys.to_pylist()]
    return np.array(rows, np.int64).reshape(len(rows), width)


def _summed(df: DataFrame, sums, width: int) -> np.ndarray:
    """Rows of partial sums (place, value) that ``sums`` makes of each partition, added up by Spark."""
    kind = "long" if sums.whole else "double"
    parts = df.mapInArrow(sums, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    table = parts.toArrow()
    out = np.zeros(width, np.int64 if sums.whole else np.float64)
    out[table["place"].to_numpy()] = table["value"].to_numpy()
    return out


def _partial_sums(of_batch, whole: bool):
    """A function for ``mapInArrow`` that adds up an array over all batches of a partition."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of_batch(batch) for batch in batches if len(batch)), np.zeros(1, np.int64 if whole else np.float64))
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(total.size), pa.int32()), "value": total.ravel()})

    sums.whole = whole
    return sums


def fit_whitening(distinct: DataFrame, width: int, components: int, by_copies: bool = False) -> Whitening:
    """Learn the whitening from distinct vectors (x, copies), each weighing one or as many as it has copies.

    Two passes: the mean first, then the covariance of the centred vectors.
    """
    def weights(batch):
        return batch["copies"].to_numpy() if by_copies else np.ones(len(batch), np.int64)

    def totals(batch):
        x, w = _numbers(batch["x"], width), weights(batch)
        return np.concatenate([x.sum(axis=0), w @ x, [len(x), w.sum()]])

    found = _summed(distinct, _partial_sums(totals, True), 2 * width + 2)
    n, weight = int(found[-2]), float(found[-1])
    mean = found[width:2 * width] / max(weight, 1)

    def products(batch):
        x = _numbers(batch["x"], width) - mean
        return ((x.T * weights(batch)) @ x).ravel()

    covariance = _summed(distinct, _partial_sums(products, False), width**2).reshape(width, width) / max(weight, 1)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_SHARE * max(np.trace(covariance), LEAST_SHARE)]
    return Whitening(n, found[:width], weight, mean, vectors[:, order] / np.sqrt(values[order]),
                     values[order] / np.trace(covariance) if len(order) else values[order])


def _deviation(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Exact sum of (n * x - total)**2 per row; null where it needs more than 64 bits.

    64-bit arithmetic wraps around, so a result that fits is right even if a step on the way does not fit.
    """
    size = ((n * x.astype(float) - total) ** 2).sum(axis=1)
    exact = ((n * x - total) ** 2).sum(axis=1)
    return [int(e) if s < 2**63 * (1 - 1e-9) else None for e, s in zip(exact, size)]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           scale: float = 256.0, by_copies: bool = False) -> DataFrame:
    """Whitened components of every vector, one row per vector and component.

    Returns the id, ``component`` (1 has the largest variance), ``n`` distinct vectors, ``deviation`` (squared
    distance from the mean, times n squared), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest deviation of the whitened covariance from the identity. Vectors that are null or
    hold nulls or entries that are not finite are left out, and so are components along which the vectors do not
    differ. Rows that share a vector get equal values; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col), F.col(vector_col).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.select(id_col, vector_key(F.col("vector"), max(width, 1), scale).alias("x")).where("x is not null")
    distinct = shared_copy(rows.groupBy("x").agg(F.count("*").alias("copies")))
    width = max(width, 1)
    fit = fit_whitening(distinct, width, components, by_copies)
    kept = len(fit.explained)

    def white(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _numbers(batch["x"], width)
            values = (x - fit.mean) @ fit.components
            yield pa.RecordBatch.from_pydict({
                "x": batch["x"], "copies": batch["copies"], "deviation": pa.array(_deviation(x, fit.n, fit.total), pa.int64()),
                "whitened": pa.array(list(values), pa.list_(pa.float64()))})

    whitened = shared_copy(distinct.mapInArrow(white, "x binary, copies long, deviation long, whitened array<double>"))

    def products(batch):
        w = batch["whitened"].flatten().to_numpy().reshape(-1, kept)
        weights = batch["copies"].to_numpy() if by_copies else np.ones(len(w))
        return np.append((w.T * weights) @ w, weights @ w)

    error = 0.0
    if kept:
        sums = _summed(whitened, _partial_sums(products, False), kept**2 + kept) / fit.weight
        mean = sums[kept**2:]
        error = float(np.abs(sums[:kept**2].reshape(kept, kept) - np.outer(mean, mean) - np.eye(kept)).max())
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return (rows.join(small_side(whitened.drop("copies")), "x")
            .select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(id_col, (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
