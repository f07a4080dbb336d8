"""Fingerprints: equal for equal texts, closer for fewer edits, and sensitive to order."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from stemline.llm import order_minhash
from stemline.llm.order_minhash import SLOTS, fingerprints, fingerprints_of, likeness


def share(a, b):
    return sum(a[k:k + 4] == b[k:k + 4] for k in range(0, len(a), 4)) / SLOTS


def test_likeness_falls_with_edits():
    rng = random.Random(7)
    means = []
    for edits in (0, 4, 20, 100, 300):
        shares = []
        for _ in range(15):
            words = [str(rng.randrange(1000)) for _ in range(300)]
            other = list(words)
            for k in rng.sample(range(300), edits):
                other[k] = "edit" + str(k)
            shares.append(share(*fingerprints_of(pa.array([" ".join(words), " ".join(other)]))))
        means.append(sum(shares) / len(shares))
    assert means[0] == 1 and means[-1] < 0.02 and means == sorted(means, reverse=True)


def test_moved_passages_lower_the_likeness():
    words = [f"w{k}" for k in range(400)]
    plain, moved = fingerprints_of(pa.array([" ".join(words), " ".join(words[200:] + words[:200])]))
    assert 0.3 < share(plain, moved) < 0.7  # a MinHash of the same k-mers would give 0.99


def test_repeats_count():
    once, twice = fingerprints_of(pa.array(["a b c d e f", "a b c d e f a b c d e f"]))
    assert share(once, twice) < 1


def test_columns_and_odd_rows(spark):
    rows = [(None, "a"), ("", "a b c"), ("x " * 40_000, "x"), ("a b c", "a b  c"), ("a b c", "a b  c")]
    df = spark.createDataFrame(rows, "text string, other string").coalesce(1)
    out = df.select(fingerprints(F.col("text"), F.col("other")).alias("f")).select("f", likeness(F.col("f")[0], F.col("f")[1]).alias("near")).collect()
    assert out[0].f[0] == out[1].f[0] and out[3].near == out[4].near == 1.0 and out[0].near == 0.0
    assert [r.f for r in out] == [fingerprints_of(pa.array(list(r))) for r in rows]
    assert df.limit(0).select(fingerprints(F.col("text"))).count() == 0


def test_texts_at_once_do_not_grow_with_the_batch(monkeypatch):
    texts = [f"{k} " * 5000 for k in range(1000, 2000)]
    columns = pa.array(texts), pa.array(texts[1:] + [None])
    sizes = []

    def noted(part):
        sizes.append(part.nbytes)
        return fingerprints_of(part)

    monkeypatch.setattr(order_minhash, "fingerprints_of", noted)
    found = order_minhash.fingerprint_columns(*columns)
    assert max(sizes) < 4e6 < sum(c.nbytes for c in columns) / 10
    assert len(found) == len(texts)
    for k in (0, 500, 999):
        assert found[k].as_py() == fingerprints_of(pa.array([c[k].as_py() for c in columns]))
