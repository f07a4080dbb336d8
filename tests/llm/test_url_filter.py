"""Address parsing and rules against plain Python, and the classifier's held-out accuracy. All addresses are made up."""

import random

import pytest
from pyspark.sql import functions as F

from stemline.llm.url_filter import fit_url_filter, matching_rule, url_host, url_path

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:cut], rest[cut:]
    return "".join(c.lower() if c.isascii() else c for c in host), rest[:min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]


def rule_of(host, path):
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return max(fits, key=len, default=None)


def test_parts_and_rules_equal_plain_python(spark):
    rng = random.Random(5)
    pieces = ["http", "://", "a.", "example", ".net", ".com", ".org", "/en/", "/de/", "/fr/", "?", "#", "x=://", "Ä", "B.", "\n", "net"]
    urls = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(9))) for _ in range(3000))]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    for r in df.withColumn("rule", matching_rule(F.col("h"), F.col("p"), RULES)).collect():
        assert ((r.h, r.p), r.rule) == (parts(r.url), rule_of(*parts(r.url))), r.url


def made_up(rng, bad):
    host = f"{'win-' * rng.randrange(1, 3) if bad else ''}{rng.choice('abcde')}{rng.randrange(10**6) if bad else ''}.{'biz' if bad else 'org'}"
    return f"http://{host}/{'/'.join('pq' for _ in range(rng.randrange(1, 4)))}{'?a=1&b=2' * bad}"


def test_held_out_accuracy_and_odd_tables(spark):
    rng = random.Random(6)
    rows = [(made_up(rng, k % 2), k % 2) for k in range(600)]
    df = spark.createDataFrame([*rows, (None, 1), ("x", None)], "url string, label int")
    held_out = spark.createDataFrame([(made_up(rng, k % 2), k % 2) for k in range(200)], "url string, label int")
    judged = fit_url_filter(df, max_rows=400, trees=5, depth=3).judge(held_out, F.col("url"))
    assert judged.where("blocked = label").count() >= 196
    assert judged.columns == ["url", "label", "blocked"]
    null = spark.createDataFrame([(None,)], "url string")
    assert fit_url_filter(df.limit(0)).judge(null, F.col("url")).first().blocked == 0
    assert fit_url_filter(df.where("label = 1")).judge(null, F.col("url")).first().blocked == 1
