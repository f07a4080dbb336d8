"""The pipeline on a small made-up corpus in which each stage has something to decide."""

import random

import pytest

import corpus_pipeline
from stemline.llm.byte_bpe import decode, load_vocabulary
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(15)
    root = str(tmp_path_factory.mktemp("corpus"))

    def prose(n=60):
        return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(40)) for _ in range(n))

    item = prose(20)
    texts = {k: prose() + (" you worthless idiot" if k < 60 else "") for k in range(200)}
    texts |= {200: texts[100], 201: texts[101] + " more", 202: f"{prose()}\n{item}", 203: "mail me@example.com now", 204: None, 205: ""}
    docs = [(k, t, "en", "made up", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(k, 1, int(k < 60)) for k in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_each_decision_takes_effect(spark, corpus):
    root, texts = corpus
    out = corpus_pipeline.run(spark, root)
    rows = {r.doc_id: r for r in out.select("*", decode(F.col("ids"), load_vocabulary(
        f"{corpus_pipeline.os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")).alias("text")).collect()}
    assert set(rows) == {*range(60, 200), 203, 204, 205}
    assert rows[203].text == "mail [EMAIL] now" and rows[150].text == texts[150] and rows[204].n_tokens == 0


def test_stages_keep_the_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), corpus[0]).columns == docs.columns, name
