"""Clean a document table for language-model training, stage by stage.

Every stage reads the rows that the stage before it kept and writes its own as
Parquet. All but the last return the columns of ``documents``; the last returns
the token ids of the cleaned texts.

1. **toxicity**: documents that the classifier calls toxic go.
2. **near duplicates**: of each group of similar documents, the smallest id stays.
3. **benchmark leaks**: documents that contain test items go.
4. **personal data**: e-mail addresses, cards and the like are masked in the texts.
5. **tokens**: texts are encoded with the byte-level BPE vocabulary in TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.llm.benchmark_leaks import find_leaks
from stemline.llm.byte_bpe import encode, load_vocabulary
from stemline.llm.personal_data import mask_personal_data
from stemline.llm.similar_documents import similar_documents
from stemline.sources.tables import shared_copy
from stemline.llm.toxicity import fit_toxicity, toxicity_score
from stemline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half; the classifier learns from all labelled ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of similar ones."""
    others = similar_documents(docs, count_links=False).where("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    leaked = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked in the text and ``n_chars`` counted anew."""
    masked = docs.withColumn("text", mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_documents),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each on the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = shared_copy(stage(spark, docs, sf_dir))
    return docs
