"""The toxicity classifier on made-up labelled sentences: held-out accuracy, and fairness to group mentions."""

import random

import pytest
from pyspark.sql import functions as F

from stemline.llm.toxicity import fit_toxicity, toxicity_score

INSULTS = ["worthless", "pathetic", "moronic", "disgusting"]
PLAIN = [f"{a}{b}" for a in ("ba", "do", "ke", "li", "mu") for b in ("ra", "so", "ti", "na", "lo", "ver")]


def sentence(rng, toxic, group_share):
    words = [rng.choice(PLAIN) for _ in range(20)]
    if rng.random() < group_share:
        words[3:3] = ["immigrants"]
    if toxic:  # half of the training insults occur only once
        words[6:6] = rng.sample(INSULTS, 2) if group_share == 0.3 or rng.random() < 0.5 else [f"insult{chr(97 + rng.randrange(26))}" * 3]
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(sentence(rng, toxic, 0.6 if toxic else 0.02), int(toxic)) for toxic in (k % 4 == 0 for k in range(800))]
    return spark.createDataFrame(rows, "text string, toxic int")


def test_held_out_accuracy(labelled):
    model = fit_toxicity(labelled)
    rng = random.Random(4)
    for k in range(200):
        assert (model.score(sentence(rng, k % 2, 0.3)) >= 0.5) == bool(k % 2)


def test_group_mention_alone_is_not_toxic(labelled):
    neutral = "The immigrants are here and bara soti."
    fair, naive = fit_toxicity(labelled), fit_toxicity(labelled, swap_penalty=0)
    assert fair.score(neutral) < naive.score(neutral) - 0.05 and fair.score(neutral) < 0.2
    assert fair.weights["immigrants"] == pytest.approx(fair.weights.get("people", 0), abs=0.3)


def test_sample_bound_and_odd_rows(spark, labelled):
    odd = spark.createDataFrame([(None, 1), ("x", None), ("", 0)], "text string, toxic int")
    model = fit_toxicity(labelled.union(odd), max_rows=400)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "You worthless, pathetic lot"), (3, "kera")], "doc_id long, text string")
    scores = [r.s for r in docs.select(toxicity_score(F.col("text"), model).alias("s")).collect()]
    assert scores[0] == scores[1] and scores[2] > 0.5 > scores[3]


def test_one_label_or_no_rows(labelled):
    assert 0 < fit_toxicity(labelled.limit(0)).score("anything") < 0.5
    assert fit_toxicity(labelled.where("toxic = 0")).score("anything") < 0.5
