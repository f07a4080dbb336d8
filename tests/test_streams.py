"""Streaming laws: restarts add nothing, replays change nothing, streams equal tables."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stemline.sources.messages import MESSAGE_SCHEMA, read_messages
from stemline.streaming import ingest, scoring


@pytest.fixture(scope="module")
def feed(spark, sf001):
    """The message log split into several files, so a stream sees several micro-batches."""
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(os.path.join(sf001, "messages.parquet"))
    log.repartition(4, "kafka_partition").write.parquet(f"{d}/feed")
    return f"{d}/feed", log


def _stream(spark, path, **opts):
    return read_messages(spark, "parquet", path=path, maxFilesPerTrigger=1, **opts)


def test_landing_restart_adds_nothing(spark, feed):
    path, log = feed
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = ingest.ingest_stream(_stream(spark, path), f"{d}/landed", f"{d}/ck")
    q.awaitTermination(600)
    first = spark.read.parquet(f"{d}/landed")
    n1 = first.count()
    assert n1 == log.where(F.col("value").rlike(r"\S")).count()
    assert first.select("batch_id").distinct().count() > 1
    q2 = ingest.ingest_stream(_stream(spark, path), f"{d}/landed", f"{d}/ck")
    q2.awaitTermination(600)
    assert spark.read.parquet(f"{d}/landed").count() == n1
    # A new checkpoint would restart batch ids over the old batches: refused.
    with pytest.raises(FileExistsError):
        ingest.ingest_stream(_stream(spark, path), f"{d}/landed", f"{d}/other-ck")


def test_landing_keeps_no_copy_of_a_batch(spark, monkeypatch):
    """Batches are parsed as they are written, and those without any payload write nothing."""
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up payloads: missing and blank ones in one file; a reading that comes twice, a corrupt one and a missing one in another.
    for name, values in {"a": [None, " "], "b": ['{"flower": "x"}', '{"flower": "x"}', "{", None]}.items():
        rows = [("t", 0, 1, None, value, None) for value in values]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{d}/feed/{name}")
    ingest.ingest_stream(_stream(spark, f"{d}/feed/*"), f"{d}/landed", f"{d}/ck").awaitTermination()
    landed = spark.read.parquet(f"{d}/landed")
    assert sorted((r.value, r.flower, r._corrupt_record) for r in landed.collect()) == [
        ("{", None, "{"), ('{"flower": "x"}', "x", None), ('{"flower": "x"}', "x", None)]
    assert landed.select("batch_id").distinct().count() == 1 and not kept


def test_replayed_batch_rewrites_its_own_partition(spark):
    from stemline.streaming.batches import partition_writer

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    w = partition_writer(f"{d}/t")
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    w(rows, 0)
    w(rows, 1)
    w(rows, 1)
    assert spark.read.parquet(f"{d}/t").count() == 4


def test_keyed_ingest_needs_table_and_is_idempotent(spark, feed):
    path, log = feed
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError):
        ingest.ingest_keyed(_stream(spark, path), f"{d}/table", f"{d}/ck")
    ingest.create_keyed_table(spark, f"{d}/table")
    ingest.ingest_keyed(_stream(spark, path), f"{d}/table", f"{d}/ck").awaitTermination(600)
    t1 = ingest.read_keyed_table(spark, f"{d}/table")
    n = t1.count()
    assert n == t1.select("row_id").distinct().count()
    # The whole stream again, from a fresh checkpoint, into the same table: nothing changes.
    ingest.ingest_keyed(_stream(spark, path), f"{d}/table", f"{d}/ck2").awaitTermination(600)
    t2 = ingest.read_keyed_table(spark, f"{d}/table")
    assert t2.count() == n and t2.exceptAll(t1).count() == 0


def test_stream_scoring_equals_table_scoring(spark, feed, sf001):
    from stemline.operators.classifiers import fit_pipeline
    from stemline.plans.landed import observations, usable_rows

    path, log = feed
    model = fit_pipeline(usable_rows(observations(spark, sf001)), "NaiveBayes")
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scoring.score_stream(_stream(spark, path), model, f"{d}/out", f"{d}/ck").awaitTermination(600)
    streamed = spark.read.parquet(f"{d}/out").select("topic", "kafka_partition", "msg_offset", "predicted_label")
    table = scoring.scored_messages(log, model).select("topic", "kafka_partition", "msg_offset", "predicted_label")
    assert streamed.count() == table.count()
    assert streamed.exceptAll(table).count() == 0


def test_accuracy_per_batch_laws(spark, feed, sf001):
    from stemline.operators.classifiers import fit_pipeline
    from stemline.plans.landed import observations, usable_rows

    path, log = feed
    model = fit_pipeline(usable_rows(observations(spark, sf001)), "NaiveBayes")
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scoring.accuracy_per_batch(_stream(spark, path), model, f"{d}/m", f"{d}/ck").awaitTermination(600)
    m = spark.read.parquet(f"{d}/m").collect()
    assert len(m) > 1 and all(r.n_rows > 0 for r in m)
    whole = scoring.scored_messages(log, model).where(F.col("label").isNotNull())
    n = whole.count()
    acc = whole.agg(F.avg((F.col("label") == F.col("predicted_label")).cast("int"))).first()[0]
    assert sum(r.n_rows for r in m) == n
    assert abs(sum(r.n_rows * r.accuracy for r in m) / n - acc) < 1e-12
    assert all(abs(r.accuracy + r.error_rate - 1) < 1e-12 for r in m)


def test_topic_subscription_is_a_union(spark, sf001):
    from stemline.plans.streams import read_message_stream

    a = read_message_stream(spark, sf001, topics=" specimen.readings ,")
    b = read_message_stream(spark, sf001, topics="specimen.readings.lab")
    ab = read_message_stream(spark, sf001, topics="specimen.readings,specimen.readings.lab")
    assert ab.count() == a.count() + b.count() > 0
    assert ab.exceptAll(a.unionByName(b)).count() == 0


def test_window_counts_accept_six_hours_of_lateness(spark):
    """Rows up to six hours behind the newest time seen still count in their window.

    Spark guarantees this direction only: rows later than the bound may be
    dropped, but a row for a window that never had state can still count.
    """
    import datetime as dt
    import time

    from stemline.streaming.windows import open_windows, volume_per_window

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2026, 3, 2)

    def msg(off, key, hours):
        # Made-up message envelopes; only topic, key and time matter here.
        return ("topic-a", 0, off, key, "{}", t + dt.timedelta(hours=hours))

    first = [msg(1, "s1", 1.0), msg(2, "s2", 1.05), msg(3, "s1", 12.0)]
    second = [msg(4, "s3", 6.55), msg(6, "s1", 12.1)]
    spark.createDataFrame(first, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{d}/feed/a")
    time.sleep(1.1)
    spark.createDataFrame(second, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{d}/feed/b")
    stream = read_messages(spark, "parquet", path=f"{d}/feed/*", maxFilesPerTrigger=1)
    volume_per_window(stream, f"{d}/final", f"{d}/ck").awaitTermination(600)
    final = spark.read.parquet(f"{d}/final").select("topic", "window_start", "n_rows", "n_stations")
    assert [r.window_start.hour for r in final.collect()] == [1]    # final once the watermark passed it
    rows = final.unionByName(open_windows(spark, f"{d}/ck")).collect()
    got = {(r.window_start.hour, r.window_start.minute): (r.n_rows, r.n_stations) for r in rows}
    assert got[(6, 30)] == (1, 1)       # 5.45 h behind the newest time seen: counted
    assert got[(12, 0)] == (2, 1)       # both batches update the same window
    assert got[(1, 0)] == (2, 2)
    assert len(got) == 3


def test_hours_are_emitted_once_final_and_open_hours_come_from_state(spark, sf001):
    import datetime as dt
    import json
    import time

    from stemline.operators.classifiers import fit_pipeline
    from stemline.plans.landed import observations, usable_rows

    model = fit_pipeline(usable_rows(observations(spark, sf001)), "NaiveBayes")
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2026, 3, 2)

    def msg(off, hours):
        # Made-up reading; the label is one the model knows.
        value = json.dumps({"SepalLength": 5.1, "PetalLength": 1.4, "SepalWidth": 3.5, "PetalWidth": 0.2,
                            "flower": "sibirica"})
        return ("topic-a", 0, off, "s1", value, t + dt.timedelta(hours=hours))

    spark.createDataFrame([msg(1, 1.0), msg(2, 1.2), msg(3, 12.0)], MESSAGE_SCHEMA).coalesce(1) \
        .write.parquet(f"{d}/feed/a")
    time.sleep(1.1)
    spark.createDataFrame([msg(4, 6.5), msg(5, 12.1)], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{d}/feed/b")
    stream = read_messages(spark, "parquet", path=f"{d}/feed/*", maxFilesPerTrigger=1)
    scoring.hourly_accuracy(stream, model, f"{d}/final", f"{d}/ck").awaitTermination(600)
    final = [(r.window_start.hour, r.n_rows) for r in spark.read.parquet(f"{d}/final").collect()]
    assert final == [(1, 2)]                      # written once, when the watermark passed 02:00
    still_open = sorted((r.window_start.hour, r.n_rows) for r in scoring.open_hours(spark, f"{d}/ck").collect())
    assert still_open == [(6, 1), (12, 2)]        # within six hours of the newest message


def test_batch_table_replays_and_other_writers(spark):
    from stemline.streaming.batches import batch_table_writer, create_table, read_batches, read_newest_batch

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    w = batch_table_writer(root, writer="ck-a")
    with pytest.raises(FileNotFoundError):
        w(spark.createDataFrame([(0,)], "x int"), 0)
    create_table(spark, root, "x int")
    assert read_batches(spark, root).count() == read_newest_batch(spark, root).count() == 0
    for b in range(3):
        w(spark.createDataFrame([(b,)], "x int"), b)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/rows/*/batch=[01]/*.parquet")}
    w(spark.createDataFrame([(2,)], "x int"), 2)           # a replayed batch replaces its earlier attempt
    batch_table_writer(root, writer="ck-b")(spark.createDataFrame([(9,)], "x int"), 0)   # ids restart at 0
    assert sorted(r.x for r in read_batches(spark, root).collect()) == [0, 1, 2, 9]
    assert [r.x for r in read_newest_batch(spark, root).collect()] == [9]
    assert before == {f: os.path.getmtime(f) for f in before} and len(before) == 2   # other batches are not rewritten


def test_many_batches_equal_one(spark, feed):
    from stemline.streaming.windows import latest_per_station, read_latest_per_station

    path, _ = feed
    results = []
    for files in (1, 100):
        d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        stream = read_messages(spark, "parquet", path=path, maxFilesPerTrigger=files)
        latest_per_station(stream, f"{d}/table", f"{d}/ck").awaitTermination(600)
        results.append(sorted(map(repr, read_latest_per_station(spark, f"{d}/table").collect())))
    assert results[0] == results[1] and results[0]


def test_late_message_never_replaces_newer_reading(spark):
    import datetime as dt
    import json
    import time

    from stemline.streaming.windows import latest_per_station, read_latest_per_station

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2026, 3, 2)

    def msg(off, key, hours, length):
        # Made-up readings; SepalLength tells the copies apart.
        value = json.dumps({"SepalLength": length, "PetalLength": 1.0, "SepalWidth": 1.0, "PetalWidth": 1.0})
        return ("topic-a", 0, off, key, value, t + dt.timedelta(hours=hours))

    spark.createDataFrame([msg(1, "s1", 5.0, 1.1), msg(2, "s2", 1.0, 2.1)], MESSAGE_SCHEMA).coalesce(1) \
        .write.parquet(f"{d}/feed/a")
    time.sleep(1.1)
    spark.createDataFrame([msg(3, "s1", 4.0, 9.9), msg(4, "s2", 2.0, 2.2), msg(5, "s3", 0.5, "bad")],
                          MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{d}/feed/b")
    stream = read_messages(spark, "parquet", path=f"{d}/feed/*", maxFilesPerTrigger=1)
    latest_per_station(stream, f"{d}/table", f"{d}/ck").awaitTermination(600)
    got = {r.msg_key: (r.msg_offset, r.SepalLength) for r in read_latest_per_station(spark, f"{d}/table").collect()}
    assert got["s1"] == (1, 1.1)      # the later-arriving but older reading did not win
    assert got["s2"] == (4, 2.2)      # a newer reading in a later batch did
    assert got["s3"] == (5, None)     # a parsed reading with a non-numeric measurement still counts


def test_running_totals_across_batches_equal_whole_log(spark, feed, sf001):
    from stemline.operators.classifiers import fit_pipeline
    from stemline.plans.landed import observations, usable_rows
    from stemline.streaming.batches import read_newest_batch

    path, log = feed
    model = fit_pipeline(usable_rows(observations(spark, sf001)), "NaiveBayes")
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scoring.cumulative_accuracy(_stream(spark, path), model, f"{d}/table", f"{d}/ck").awaitTermination(600)
    got = {r.topic: (r.n_rows, r.n_correct) for r in read_newest_batch(spark, f"{d}/table").collect()}
    whole = scoring.scored_messages(log, model).where(F.col("label").isNotNull())
    want = {r.topic: (r.n, r.c) for r in whole.groupBy("topic").agg(
        F.count("*").alias("n"), F.sum((F.col("label") == F.col("predicted_label")).cast("int")).alias("c")).collect()}
    assert got == want


def test_declared_schema_lands_every_field(spark, sf001):
    from stemline.plans import streams

    names = [c for c in streams.LANDED_MESSAGE_COLUMNS]
    landed = streams.ingest_messages_with_declared_schema(spark, sf001)
    usual = streams.ingest_messages_to_landed_table(spark, sf001)
    assert landed.select(*names).exceptAll(usual.select(*names)).count() == 0 and landed.count() == usual.count()
    assert dict(landed.dtypes)["device"] == "struct<fw:string,battery:double>"
    found = landed.agg(*[F.count(c).alias(c) for c in ("note", "device", "reading_no")]).first()
    assert min(found) > 0


def test_declared_fields_take_their_kind_only(spark):
    from pyspark.sql.types import StructType

    from stemline.operators.records import parse_messages

    schema = StructType.fromDDL("n bigint, d struct<a:string,b:double>")
    values = {'{"n":12}': (12, None), '{"n":1.0}': (None, None), '{"n":"3"}': (None, None), '{"n":99999999999999999999}': (None, None),
              '{"d":{"a":"x","b":"2.5"}}': (None, ("x", 2.5)), '{"d":{}}': (None, (None, None)), '{"d":[1]}': (None, None), '{"N":1}': (None, None)}
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r.value: (r.n, r.d and tuple(r.d)) for r in parse_messages(df, schema=schema).collect()} == values


def test_two_other_features_are_landed_trained_on_and_scored(spark):
    """Made-up readings with fields of their own: height tells the labels apart."""
    import json

    from pyspark.sql.types import StructType

    from stemline.operators.classifiers import fit_pipeline

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("t", 0, k, "s", json.dumps({"height": k % 2 + k / 1000, "width": 1.0, "flower": "ab"[k % 2]}), None) for k in range(200)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{d}/feed")
    schema = StructType.fromDDL("height double, width double, flower string")
    ingest.ingest_stream(_stream(spark, f"{d}/feed"), f"{d}/landed", f"{d}/ck", schema=schema).awaitTermination()
    model = fit_pipeline(spark.read.parquet(f"{d}/landed"), "DecisionTree", features=("height", "width"))
    scoring.score_stream(_stream(spark, f"{d}/feed"), model, f"{d}/scored", f"{d}/ck2").awaitTermination()
    scored = spark.read.parquet(f"{d}/scored")
    assert scored.count() == scored.where("label = predicted_label").count() == 200


def test_chosen_features_and_scoring_laws(spark, sf001):
    from stemline.plans import streams

    known = F.col("label").isin("pallida", "sibirica", "tectorum", "lacustris")
    right = F.avg((F.col("label") == F.col("predicted_label")).cast("int"))
    assert streams.score_stream_with_chosen_features(spark, sf001).where(known).agg(right).first()[0] >= 0.8
    scored = streams.score_message_stream(spark, sf001)
    assert scored.where(known).agg(right).first()[0] >= 0.9
    assert streams.score_stream_with_chosen_features(
        spark, sf001, ("PetalLength", "PetalWidth", "SepalLength", "SepalWidth")).exceptAll(scored).count() == 0
    whole = streams.land_train_score_end_to_end(spark, sf001).first()
    assert whole.n_landed > whole.n_trained > 0 < whole.n_scored and whole.accuracy >= 0.9
