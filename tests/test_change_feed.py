"""Keyed tables in buckets, and predictions kept current from a change feed."""

import pytest
from pyspark.sql import functions as F

from stemline.operators.classifiers import fit_pipeline
from stemline.operators.keyed import upsert
from stemline.plans.keyed import specimen_updates, specimens
from stemline.plans.landed import observations, usable_rows
from stemline.sources.buckets import create_bucket_table, merge_into_buckets, read_bucket_table
from stemline.streaming.change_feed import PREDICTIONS, score_changes
from stemline.workspace import newest_text


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    root = f"{tmp_path}/t"
    first = spark.createDataFrame([(k, 1, f"a{k}") for k in range(50)], "id long, seq long, v string")
    create_bucket_table(first, root, ["id"], ["seq"], buckets=16)

    def folders():
        import json
        return json.loads(newest_text(spark, root, "list-")[1])["folders"]

    before = folders()
    change = spark.createDataFrame([(7, 2, "new"), (7, 3, None), (8, 0, "old")], first.schema)
    merge_into_buckets(change, root)
    assert 1 <= len(folders().items() - before.items()) <= 2 and len(before) > 4
    want = {(k, 1, f"a{k}") for k in range(50) if k != 7} | {(7, 3, None)}
    assert {tuple(r) for r in read_bucket_table(spark, root).collect()} == want
    merge_into_buckets(change, root)  # as when a micro-batch runs twice
    merge_into_buckets(change.limit(0), root)
    assert {tuple(r) for r in read_bucket_table(spark, root).collect()} == want


def test_failed_merge_leaves_the_table(spark, tmp_path):
    root = f"{tmp_path}/t"
    df = spark.createDataFrame([(1, 1)], "id long, seq long")
    create_bucket_table(df, root, ["id"], ["seq"])
    with pytest.raises(Exception):
        merge_into_buckets(df.select("id", F.raise_error(F.lit("broken")).cast("long").alias("seq")), root)
    assert rows(read_bucket_table(spark, root)) == [(1, 1)]
    with pytest.raises(FileNotFoundError):
        read_bucket_table(spark, f"{tmp_path}/none")


@pytest.fixture(scope="module")
def model(spark, sf001):
    return fit_pipeline(usable_rows(observations(spark, sf001)), "DecisionTree")


@pytest.mark.parametrize("files", [1, 4])
def test_predictions_follow_the_feed(spark, sf001, model, tmp_path, files):
    """However the feed is cut, the result describes the upserted table, and a restart changes nothing."""
    current, feed = specimens(spark, sf001), specimen_updates(spark, sf001)
    feed.repartition(files).write.parquet(f"{tmp_path}/feed")

    def run():
        stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/feed")
        score_changes(current, stream, model, f"{tmp_path}/t", f"{tmp_path}/c").awaitTermination()
        return read_bucket_table(spark, f"{tmp_path}/t").select(*PREDICTIONS)

    got = run()
    table = upsert(current, feed)
    assert rows(got.select("id", "seq", "label")) == rows(table.select("id", "seq", "flower"))
    sizes = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    usable = F.forall(F.array(*sizes), lambda x: x.isNotNull() & ~F.isnan(x) & (x >= 0))
    scored = got.where("predicted_label is not null")
    assert rows(scored.select("id")) == rows(table.where(usable).select("id"))
    known = scored.where(F.col("label").isin("pallida", "sibirica", "tectorum", "lacustris"))
    assert known.where("label = predicted_label").count() >= 0.85 * known.count()
    before = rows(got)
    assert rows(run()) == before


def test_small_feed_does_not_move_the_table(spark, sf001):
    """Only the feed is shuffled: the current table is read, filtered and kept where it is."""
    plan = upsert(specimens(spark, sf001), specimen_updates(spark, sf001).limit(5))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
