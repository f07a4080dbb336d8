"""Corpus jobs: each applies one operator to its whole table, as (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.llm.benchmark_leaks import find_leaks
from stemline.llm.byte_bpe import decode, encode, load_vocabulary
from stemline.llm.language_id import detect_language, fit_languages
from stemline.llm.licence_scan import find_licences, fit_licences
from stemline.llm.main_text import extract_main_text, fit_main_text
from stemline.llm.personal_data import find_personal_data
from stemline.llm.repeated_passages import remove_repeated
from stemline.llm.similar_documents import similar_documents
from stemline.llm.source_divergence import source_divergence
from stemline.llm.toxicity import fit_toxicity, toxicity_score
from stemline.llm.url_filter import fit_url_filter, matching_rule, url_host, url_path
from stemline.llm.whitening import whiten
from stemline.sources.tables import read_table

# Verdicts for parts of the web whose worth is known; the learned filter judges the rest.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of e-mail addresses, IPs, cards and phones, and where all personal data lies."""
    base = ("email", "ip", "card", "phone")
    found = read_table(spark, tables_dir, "documents").select(
        "doc_id", find_personal_data(F.col("text")).alias("found"))

    def count(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def token_report(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of its token ids and of the text decoded from them.

    ``vocabulary_path`` is a byte-level BPE file; without it, ``byte_bpe_50k.json`` in the TOKENIZER_DIR folder.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = load_vocabulary(path)
    ids = read_table(spark, tables_dir, "documents").select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in 50-word passages of earlier documents, and a digest of the rest."""
    cut = remove_repeated(read_table(spark, tables_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that holds a licence notice, with the licence's family."""
    docs = read_table(spark, tables_dir, "documents")
    return find_licences(docs, fit_licences(docs))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labelled documents is held out from training to judge it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's address: by the longest rule that fits, else by what the ruled addresses teach."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), URL_RULES))
    blocking = [rule for rule, verdict in URL_RULES.items() if verdict == "block"]
    labelled = ruled.where("rule is not null").select("url", F.col("rule").isin(blocking).cast("int").alias("label"))
    judged = fit_url_filter(labelled).judge(ruled, F.col("url"))
    by_rule = F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow")
    by_model = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with its score, overlap and place."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, forms and other surroundings."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html"), fit_main_text(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of distinct five-word shingles, its group of near copies, and how many are similar to it."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four leading components of every embedding, scaled to unit variance over the distinct ones."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's wording differs from the other sources of its language, and which terms it overuses."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by its text alone; a quarter of the documents is held out from training to judge it."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
