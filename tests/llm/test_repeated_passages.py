"""Repeated passages against a brute-force search over all windows."""

import random

import pytest
from pyspark.sql import functions as F

from stemline.llm.repeated_passages import WORD, remove_repeated


def brute_force(docs, window):
    first = {}
    for i, text in docs:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, text in docs:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def made_up_docs(rng, n, vocabulary, longest):
    """Texts that share passages, with copies, edited copies, repeats within a text and odd white space."""
    passages = [[rng.choice(vocabulary) for _ in range(rng.randrange(1, longest))] for _ in range(12)]
    texts = []
    for _ in range(n):
        words = [w for _ in range(rng.randrange(5)) for w in rng.choice(passages)]
        words += [rng.choice(vocabulary) for _ in range(rng.randrange(longest))]
        if texts and rng.random() < 0.4:
            words = WORD.findall(rng.choice(texts))
            if words and rng.random() < 0.6:
                words[rng.randrange(len(words))] = "edit"
        texts.append(rng.choice([" ", "\n", "\t \r\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize("window,words,longest", [(4, 3, 14), (5, 30, 20), (50, 400, 140)])
def test_equals_brute_force(spark, window, words, longest):
    rng = random.Random(window)
    texts = made_up_docs(rng, 150, [f"wé{k}" for k in range(words)], longest) + [None, "", " \n", "x y"]
    ids = rng.sample(range(10_000), len(texts))
    docs = list(zip(ids, texts))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r) for r in remove_repeated(df, window).collect())
    assert got == brute_force(docs, window)


def test_clashing_names_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    df = df.withColumns({"pick": F.lit("a"), "id": F.lit("b"), "start": F.lit(None).cast("int"), "spans": F.lit(0)})
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated(df).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert remove_repeated(df.limit(0)).count() == 0
