"""Language detection on made-up languages: held-out accuracy, odd texts, and subwords against a plain loop."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stemline.llm import language_id as li

SYLLABLES = {"aa": ["ka", "lu", "mi", "to"], "bb": ["sch", "ein", "ur", "ge"], "cc": ["ño", "que", "ci", "lla"]}


def text(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [(text(rng, lang), lang) for lang in SYLLABLES for _ in range({"aa": 300, "bb": 60, "cc": 60}[lang])]
    odd = [(None, "aa"), ("kalu", None), ("", "bb"), ("123", "dd")]
    return li.fit_languages(spark.createDataFrame(rows + odd + rows[:1] * 200, "text string, lang string"))


def test_held_out_accuracy(spark, model):
    rng = random.Random(6)
    rows = [(lang, text(rng, lang, words)) for lang in SYLLABLES for words in (5, 30, 300) for _ in range(30)]
    found = spark.createDataFrame(rows, "lang string, text string").select("lang", li.detect_language(F.col("text"), model).alias("d"))
    right = [r.lang == r.d.lang for r in found.collect()]
    assert model.languages == ("aa", "bb", "cc") and np.mean(right) > 0.97


def test_odd_texts(spark, model):
    texts = [None, "", " 12 ... \n", "KALUMITO  kalu", "kalumito kalu", "ж", "kalu mito " * 400_000]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    got = [r.d for r in df.orderBy("k").select(li.detect_language(F.col("text"), model).alias("d")).collect()]
    assert [d.lang for d in got[:3]] == ["und"] * 3 and all(d.rejected and d.score == 0 for d in got[:3])
    assert got[3].lang == got[4].lang == got[6].lang == "aa" and got[3].score == got[4].score
    assert got[5].lang in model.languages and all(0 <= d.score <= 1 for d in got)


def test_no_labelled_texts(spark):
    model = li.fit_languages(spark.createDataFrame([(None, "aa")], "text string, lang string"))
    df = spark.createDataFrame([("some words",)], "text string")
    assert df.select(li.detect_language(F.col("text"), model).alias("d")).first().d.lang == "und"


def test_subwords_do_not_depend_on_blocks(monkeypatch):
    """Every stretch of three or four signs whose inner ones are letters counts once, however the text is cut."""
    rng = random.Random(7)
    texts = ["".join(rng.choices("abé ß.1\n", k=k)) for k in (0, 1, 2, 7, 500, 3)]
    counts = []
    for t in texts:
        signs = [b if chr(b).isalpha() or b > 127 else 0 for b in f" {t.lower()} ".encode()]
        counts.append(sum(all(signs[k + 1:k + n - 1]) for n in (3, 4) for k in range(len(signs) - n + 1)))
    table = np.random.default_rng(1).normal(size=(li.BUCKETS, 2))
    whole = li.subword_sums(pa.array(texts), table)
    monkeypatch.setattr(li, "BLOCK_BYTES", 50)
    cut = li.subword_sums(pa.array(texts), table)
    assert whole[1].tolist() == cut[1].tolist() == counts and np.allclose(whole[0], cut[0])
