"""Source divergence against its reference SQL, on made-up texts and on whole documents."""

import random

import duckdb
import pytest

from stemline.llm import source_divergence as sd

COLUMNS = "doc_id long, text string, lang string, source string, term string, n int"


def by_sql(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(sd.SOURCE_DIVERGENCE_SQL).fetchall())


def made_up_documents():
    """Texts with the same terms in many forms, and documents without text, language, source or terms."""
    rng = random.Random(1)
    forms = ["Rose", "rose,", "ROSE-rose", "ÉTÉ", "été", "tulip", "tulip.tulip", "x1y", " lily", "42", "--", "moss fern"]
    rows = []
    for k in range(300):
        text = " \t\n".join(rng.choices(forms, k=rng.choice([1, 3, 30])))
        rows.append((k, text, rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "é", None]), "clash", 1))
    rare = [(1000, "rose", "la", "only", None, None), (1001, "12 3", "la", "silent", None, None), (1002, None, "xx", "a", None, None)]
    return rows + rare + [(1003, "rose " * 50_000, "en", "long", "clash", 2), (1004, "", "en", "empty", None, None)]


@pytest.mark.parametrize("block_bytes", [1 << 24, 100])
def test_made_up_documents(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(sd, "BLOCK_BYTES", block_bytes)
    spark.createDataFrame(made_up_documents(), COLUMNS).repartition(5).write.parquet(f"{tmp_path}/d")
    got = sd.source_divergence(spark.read.parquet(f"{tmp_path}/d"))
    assert sorted(map(tuple, got.collect())) == by_sql(f"{tmp_path}/d/*.parquet")


def test_whole_documents(spark, sf001):
    path = f"{sf001}/documents.parquet"
    assert sorted(map(tuple, sd.source_divergence(spark.read.parquet(path)).collect())) == by_sql(path)


def test_no_documents(spark):
    assert sd.source_divergence(spark.createDataFrame([], COLUMNS)).collect() == []
