"""Encoding against the tokenizers library with the same vocabulary, and the round trip."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stemline.llm.byte_bpe import decode, encode, encode_batches, load_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(PATH)


def test_equals_library_on_random_texts(vocabulary):
    rng = random.Random(2)
    pieces = ["the", " the", "hello world", "aaaaaaa", "!!!!!!!", " ", "  ", "\n", "\t", "\r\n", "'s", "'LL", "é", "ß",
              "日本語", "🙂", "\x85", "\x1c", "​", " ", "123", "4567", "<|endoftext|>", "<|endof", "_", "\0",
              "Ññ", "supercalifragilistic", "'", "　", "İ", "x" * 50]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(3000)]
    library = Tokenizer.from_file(PATH)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = [x for b in encode_batches(iter([pa.array(texts[:1000]), pa.array(texts[1000:])]), vocabulary)
           for x in b.to_pylist()]
    assert got == expected


def test_round_trip_and_odd_rows(spark, vocabulary):
    texts = [None, "", "a", "a", "Grüße, 世界 🙂\n\n  end ", "long " * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = df.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    back = ids.select("doc_id", decode(F.col("ids"), vocabulary).alias("text")).orderBy("doc_id").collect()
    assert [r.text for r in back] == [t or "" for t in texts]
    assert df.limit(0).select(encode(F.col("text"), vocabulary)).count() == 0


def test_cut_character_becomes_replacement(spark, vocabulary):
    ids = next(encode_batches(iter([pa.array(["🙂"])]), vocabulary)).to_pylist()[0]
    df = spark.createDataFrame([(ids[:1],), (None,)], "ids array<int>")
    assert [r[0] for r in df.select(decode(F.col("ids"), vocabulary)).collect()] == ["�", ""]
