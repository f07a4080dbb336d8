"""Groups of similar documents against comparing all pairs."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stemline.llm import similar_documents as module
from stemline.llm.components import connected_components
from stemline.llm.similar_documents import similar_documents


def groups_by_links(nodes, links):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {n: root(n) for n in nodes}


def brute_force(docs):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = groups_by_links(sets, links)
    count = Counter(i for link in links for i in link)
    return sorted((i, len(sets[i]), group[i], count[i]) for i in sets)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k:k + rng.randrange(2)] = [f"e{rng.randrange(99)}"] * rng.randrange(2)
    return words


@pytest.mark.parametrize("frequent,pivots,part", [(64, 6, 1 << 18), (3, 2, 700), (1, 1, 300)])
def test_equals_all_pairs(spark, monkeypatch, frequent, pivots, part):
    """Also with bounds so low that small data takes every path."""
    monkeypatch.setattr(module, "FREQUENT", frequent)
    monkeypatch.setattr(module, "PIVOTS", pivots)
    monkeypatch.setattr(module, "PART", part)
    rng = random.Random(13)
    common = [f"c{k}" for k in range(12)]  # a passage in many documents
    texts = [None, "", " ", "A b", "a B", "x"]
    for n in (3, 6, 12, 40, 150):
        for _ in range(12):
            base = [f"w{rng.randrange(500)}" for _ in range(n)]
            base = base + common if rng.random() < 0.7 else base
            texts += [" ".join(edited(rng, base, rng.choice([0, 1, 1, 2, 3, 5]))) for _ in range(rng.randrange(1, 7))]
    docs = list(zip(rng.sample(range(100_000), len(texts)), texts))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert sorted(tuple(r) for r in similar_documents(df).collect()) == brute_force(docs)


def test_sets_with_common_passages_are_listed_only_as_far_as_needed(spark, monkeypatch):
    """Documents that are made of common passages by a quarter find their partners without listing all their shingles."""
    monkeypatch.setattr(module, "FREQUENT", 3)
    copies, kept = [], module.shared_copy
    monkeypatch.setattr(module, "shared_copy", lambda df: copies.append(kept(df)) or copies[-1])
    rng = random.Random(15)
    passages = [[f"p{k}c{w}" for w in range(20)] for k in range(12)]
    texts = []
    for _ in range(30):
        words = sum(rng.sample(passages, 3), []) + [f"w{rng.randrange(10**6)}" for _ in range(120)]
        texts += [" ".join(words), " ".join(words[:-9] + [f"w{rng.randrange(10**6)}" for _ in range(9)])]
    docs = list(enumerate(texts))
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs)
    listed = max(c.where("place >= n div 4").count() for c in copies if {"shingle", "group", "place"} <= set(c.columns))
    assert 0 < listed < sum(n for _, n, _, _ in brute_force(docs)) / 4


def test_links_within_a_group(spark):
    """The ends of a chain are in one group, but not linked; a copy counts as a document of its own."""
    words = [f"w{k}" for k in range(104)]
    texts = [" ".join(words), " ".join(words[:92]), " ".join(words[12:]), " ".join(words[12:]).upper()]
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r.component_id, r.doc_id, r.n_links) for r in found.collect()) == [(0, 0, 3), (0, 1, 1), (0, 2, 2), (0, 3, 2)]


def test_clashing_names_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (3, "A b c d e f"), (None, "a b")], "doc_id long, text string")
    df = df.withColumns({c: F.lit("x") for c in ("id", "set", "n", "group", "component")})
    assert sorted((r.doc_id or 0, r.component_id) for r in similar_documents(df).collect()) == [(0, None), (3, 3), (5, 3), (5, 3)]
    assert similar_documents(df.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    rng = random.Random(14)
    names = rng.sample(range(10_000), 300)
    links = [(a, b) for a, b in zip(names[:200], names[1:200])] + [(rng.choice(names[200:]), rng.choice(names[200:])) for _ in range(60)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = groups_by_links({n for ab in links if ab[0] != ab[1] for n in ab}, links)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and dict(rows) == expected
