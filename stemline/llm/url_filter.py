"""Allow or block web addresses: by host and path rules, and by a learned lexical classifier beyond them.

Gradient-boosted trees judge an address by how it is written: its length, path
depth, share of digits, entropy, number of parameters and hyphens, and how often
addresses with the same domain ending were blocked among the labelled ones.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log2
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Domain endings share this many counters, so their statistics have a fixed size.
ENDINGS = 4096


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's. ``rules`` maps each rule to its
    verdict; it becomes part of the query plan, so it should hold at most some hundred entries.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _ending(host: str, labels: int) -> int:
    return crc32(".".join(host.split(".")[-labels:]).encode()) % ENDINGS


def lexical_features(url: str | None, host: str, path: str, blocked: dict[int, float]) -> list[float]:
    """Length, path depth, digit ratio, entropy, parameters, hyphens, host labels, and the endings' blocked shares."""
    url = url or ""
    n = max(len(url), 1)
    entropy = -sum(c / n * log2(c / n) for c in Counter(url).values())
    query = url.partition("#")[0].partition("?")[2]
    return [float(len(url)), float(path.count("/")), sum(c.isdigit() for c in url) / n, entropy,
            float(sum(bool(p) for p in query.split("&"))), float(host.count("-")), float(host.count(".")),
            float(len(host)), *(blocked.get(_ending(host, k), 0.5) for k in (1, 2))]


def _features(url: Column, blocked: dict[int, float]) -> Column:
    @F.arrow_udf("array<double>")
    def features(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist())
        return pa.array([lexical_features(*row, blocked) for row in rows], pa.list_(pa.float64()))

    return array_to_vector(features(url, url_host(url), url_path(url)))


@dataclass
class UrlFilter:
    """Trained trees with the ending statistics they use. Without trees, every address gets ``default``."""

    trees: GBTClassificationModel | None
    blocked: dict[int, float]
    default: int = 0

    def judge(self, urls: DataFrame, url: Column, verdict_col: str = "blocked") -> DataFrame:
        """The rows with a column that is 1 for addresses to block, else 0; null addresses count as empty ones."""
        if self.trees is None:
            return urls.withColumn(verdict_col, F.lit(self.default))
        self.trees.setFeaturesCol("_features").setPredictionCol("_blocked").setProbabilityCol("").setRawPredictionCol("")
        judged = self.trees.transform(urls.withColumn("_features", _features(url, self.blocked)))
        return judged.withColumn(verdict_col, F.col("_blocked").cast("int")).drop("_features", "_blocked")


def fit_url_filter(labelled: DataFrame, url_col: str = "url", label_col: str = "label", max_rows: int = 20_000,
                   trees: int = 15, depth: int = 4) -> UrlFilter:
    """Train on about ``max_rows`` labelled addresses (1: block, 0: allow), chosen by a hash of the address.

    Endings are counted over all labelled rows. Rows without address or label are left out. If only one label
    occurs, the filter gives it to everything; without any row it allows everything.
    """
    rows = labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("int").alias("label")).dropna()

    @F.arrow_udf("array<int>")
    def endings(hosts: pa.Array) -> pa.Array:
        return pa.array([[_ending(h, 1), _ending(h, 2)] for h in hosts.to_pylist()], pa.list_(pa.int32()))

    ended = rows.select("label", F.explode(endings(url_host(F.col("url")))).alias("ending"))
    counts = ended.groupBy("ending").agg(F.sum("label").alias("blocked"), F.count("*").alias("n")).collect()
    blocked = {r.ending: (r.blocked + 1) / (r.n + 2) for r in counts}
    labels = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(labels) < 2:
        return UrlFilter(None, blocked, next(iter(labels), 0))
    n = sum(labels.values())
    if n > max_rows:  # hashes are spread evenly over all 64-bit integers
        rows = rows.where(F.xxhash64("url") < int(-2**63 + 2**64 * max_rows / n))
    sample = rows.select("label", _features(F.col("url"), blocked).alias("features")).repartition(2).persist()
    try:
        fitted = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, seed=1, cacheNodeIds=False).fit(sample)
    finally:
        sample.unpersist()
    return UrlFilter(fitted, blocked)
