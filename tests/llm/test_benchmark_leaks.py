"""Leaked test items: pruned retrieval against scoring every item, and planted leaks. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stemline.llm.benchmark_leaks import TestItems, find_leaks
from stemline.llm.words import word_blocks


def text(rng, n, vocabulary=3000):
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(8)
    return [(k, text(rng, rng.randrange(8, 60)) + rng.choice(["", "\nthe answer"])) for k in range(100)]


def test_pruning_loses_nothing(items):
    rng = random.Random(9)
    index = TestItems.build(items)
    docs = [text(rng, rng.randrange(400)) for _ in range(60)]
    docs += [" ".join(rng.sample(t.split(), int(len(t.split()) * rng.uniform(0.3, 1)))) + " " + text(rng, 90) for _, t in items]
    for block in word_blocks(pa.array(docs), lower=True):
        got = {(s, i): score for _, i, score, s, _ in index.search(block, 0.4)}
        expected, step = {}, index.passage // 2
        for t in range(len(block)):
            begin, end = block.starts[t:t + 2]
            for start in range(begin, max(end - step, begin + 1), step):
                there = set(block.words[start:min(start + index.passage, end)].tolist())
                for i, (terms, weight) in enumerate(index.items):
                    score = sum(w for h, w in zip(index.terms[terms].tolist(), weight) if h in there)
                    if score >= 0.4:
                        expected[start, i] = score
        assert got.keys() == expected.keys() and len(got) > 50
        assert np.allclose([got[k] for k in expected], list(expected.values()))


def test_question_and_answer_are_both_needed(spark):
    rng = random.Random(15)
    question, answer, short = text(rng, 30), "the right answer", "who wrote it"
    before, after = text(rng, 60), text(rng, 60)
    docs = [f"{before} {question} {answer} {after}", f"{before} {question} {after}", f"{before} {answer} {after}",
            f"{before} {short} {after}", f"{before} it wrote who {after}"]
    found = find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                       spark.createDataFrame([(0, f"{question}\n{answer}"), (1, short)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.overlap, r.answer_overlap) for r in found.collect()) == [(0, 0, 1, 1), (3, 1, 1, 1)]


def test_planted_leaks_and_odd_rows(spark, items):
    rng = random.Random(10)
    docs = [(k, text(rng, 300) + "\n" + t.upper() + " " + text(rng, 100)) for k, t in items]
    docs += [(1000 + k, text(rng, 500)) for k in range(100)] + [(2000, None), (2001, ""), (2002, items[0][1]), (2002, items[0][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "'x' as id", "0 as score")
    tests = spark.createDataFrame([*items, (100, None), (101, ""), (None, "w")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in find_leaks(df, tests).collect())
    assert found == sorted([*((k, k) for k, _ in items), (2002, 0), (2002, 0)])
    assert find_leaks(df, tests.limit(0)).count() == 0 and find_leaks(df.limit(0), tests).count() == 0
    with pytest.raises(ValueError):
        find_leaks(df, tests, max_items=5)
