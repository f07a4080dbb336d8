"""Laws of table jobs whose output SQL cannot pin down: generation, sampling, sketches, round trips."""

import math
import os
import re
import tempfile

from pyspark.sql import functions as F

from stemline.plans import generation, keyed, landed, messages
from stemline.sources.tables import SHUFFLE_CLEANUP, shared_copy


def test_generated_readings_laws(spark, sf001):
    lists = {(r.flower, r.feature): set(r.vals) for r in spark.read.parquet(
        os.path.join(sf001, "value_lists.parquet")).collect()}
    df = generation.generate_labelled_readings(spark, sf001, n=12000, seed=7)
    rows = df.collect()
    assert len(rows) == 12000 and sorted(r.generated_no for r in rows) == list(range(12000))
    classes = sorted({f for f, _ in lists})
    counts = {}
    for r in rows:
        assert r.flower == classes[r.generated_no % len(classes)]
        for feat in ("SepalLength", "PetalLength", "SepalWidth", "PetalWidth"):
            assert r[feat] in lists[(r.flower, feat)]
            counts[(r.flower, feat, r[feat])] = counts.get((r.flower, feat, r[feat]), 0) + 1
    per_class = 12000 / len(classes)
    for (flower, feat), vals in lists.items():
        for v in vals:
            assert abs(counts.get((flower, feat, v), 0) / per_class - 1 / len(vals)) < 0.05
    again = generation.generate_labelled_readings(spark, sf001, n=12000, seed=7)
    assert again.exceptAll(df).count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = generation.generate_labelled_readings(spark, sf001, n=12000, seed=7).repartition(5)
        assert other.exceptAll(df).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _read_reading(spark, values):
    from stemline.operators.records import parse_messages

    return parse_messages(values)


def test_published_messages_round_trip(spark, sf001):
    pub = keyed.publish_specimens_as_messages(spark, sf001)
    back = _read_reading(spark, pub).select(
        F.col("msg_key").cast("long").alias("id"), "SepalLength", "SepalWidth", "PetalLength", "PetalWidth", "flower")
    src = spark.read.parquet(os.path.join(sf001, "specimens.parquet")).select(
        "id", F.col("sepal_length").alias("SepalLength"), F.col("sepal_width").alias("SepalWidth"),
        F.col("petal_length").alias("PetalLength"), F.col("petal_width").alias("PetalWidth"), "flower")
    assert back.count() == src.count()
    # exceptAll compares NaN as equal to NaN and null as equal to null.
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_generated_messages_parse_back(spark, sf001):
    pub = generation.generate_and_publish_readings(spark, sf001, n=500, seed=3)
    gen = generation.generate_labelled_readings(spark, sf001, n=500, seed=3)
    back = _read_reading(spark, pub).select("generated_no", "flower", "SepalLength", "PetalLength", "SepalWidth",
                                            "PetalWidth")
    assert back.exceptAll(gen).count() == 0
    assert pub.where(F.col("msg_key") != F.get_json_object("value", "$.flower")).count() == 0


def test_compaction_keeps_rows_and_is_idempotent(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = landed.compact_landed_folder(spark, sf001, target_file_bytes=20_000, output=out)
    assert once.exceptAll(src).count() == 0 and src.exceptAll(once).count() == 0
    assert once.schema == src.schema
    from stemline.sources.sinks import compact_folder, version_path

    v1 = version_path(out, 0)
    v2 = compact_folder(spark, v1, out, target_file_bytes=10**9)
    twice = spark.read.parquet(v2)
    assert twice.exceptAll(once).count() == 0 and twice.count() == once.count()
    files = [f for f in os.listdir(v2) if f.endswith(".parquet")]
    assert len(files) == 1


def test_stratified_sample_bounds(spark, sf001):
    obs = landed.observations(spark, sf001)
    fractions = {"pallida": 0.5, "sibirica": 0.2, "tectorum": 0.9}
    s1 = landed.stratified_sample(obs, fractions, seed=11)
    s2 = landed.stratified_sample(obs, fractions, seed=11)
    assert s1.exceptAll(s2).count() == 0 and s1.columns == obs.columns
    usable = landed.usable_rows(obs).groupBy("flower").count().collect()
    kept = {r.flower: r["count"] for r in s1.groupBy("flower").count().collect()}
    for r in usable:
        p = fractions.get(r.flower, 0.0)
        n = r["count"]
        assert abs(kept.get(r.flower, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_approx_stations_within_error(spark, sf001):
    est = {(r.topic, r.day): r for r in messages.approx_stations_per_day(spark, sf001).collect()}
    log = messages.message_log(spark, sf001)
    exact = log.groupBy("topic", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.count_distinct("msg_key").alias("d")).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r.topic, r.day)]
        assert e.n_rows == r.n
        assert abs(e.n_stations - r.d) <= (1 if r.d < 20 else 0.05 * r.d)


def test_quantiles_within_rank_error(spark, sf001):
    q = {(r.label, r.feature): r for r in landed.feature_quantiles_by_label(spark, sf001).collect()}
    usable = landed.usable_rows(landed.observations(spark, sf001)).collect()
    for (label, feature), r in q.items():
        vals = sorted(x[feature] for x in usable if x.flower == label)
        n = len(vals)
        assert r.n == n
        err = 0.01 * n + 1
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in vals
            # With tied values the target rank can fall inside a run of copies, so
            # the check is on the rank interval [values below v, values <= v].
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert below - err <= p * n <= upto + err


def test_snapshot_bounds(spark, sf001):
    cur = spark.read.parquet(os.path.join(sf001, "specimens.parquet"))
    early = keyed.keyed_snapshot_as_of(spark, sf001, as_of="2000-01-01 00:00:00")
    assert early.exceptAll(cur).count() == 0 and cur.exceptAll(early).count() == 0
    late = keyed.keyed_snapshot_as_of(spark, sf001, as_of="2100-01-01 00:00:00")
    full = keyed.upsert_specimen_updates(spark, sf001)
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0


def test_upsert_applied_twice_changes_nothing(spark, sf001):
    from stemline.operators.keyed import upsert

    cur = spark.read.parquet(os.path.join(sf001, "specimens.parquet"))
    upd = spark.read.parquet(os.path.join(sf001, "specimen_updates.parquet"))
    once = upsert(cur, upd)
    twice = upsert(once, upd)
    assert twice.exceptAll(once).count() == 0 and once.count() == once.select("id").distinct().count()


def test_declared_schema_parse_and_inference(spark, sf001):
    from stemline.operators.profile import infer_struct
    from stemline.operators.records import parse_json

    log = messages.message_log(spark, sf001)
    st = infer_struct(log)
    assert "SepalLength" in st.fieldNames() and "sepalLength" not in st.fieldNames()
    parsed = parse_json(log.where(F.col("value").isNotNull()), st)
    assert parsed.where(F.col("_corrupt_record").isNotNull()).count() > 0
    assert set(st.fieldNames()) <= set(parsed.columns)


def test_score_table_on_keyed_rows(spark, sf001):
    from stemline.config import KEYED_TO_PAYLOAD
    from stemline.operators.classifiers import fit_pipeline, score_table

    model = fit_pipeline(landed.usable_rows(landed.observations(spark, sf001)), "DecisionTree")
    pred, metrics = score_table(spark.read.parquet(os.path.join(sf001, "specimens.parquet")), model, KEYED_TO_PAYLOAD)
    m = metrics.first()
    ref = keyed.score_keyed_table(spark, sf001).first()
    assert m.n_rows == ref.n_rows and m.accuracy >= 0.83


def test_landing_with_keyed_sink(spark, sf001):
    from stemline.sources.messages import message_table_stream
    from stemline.streaming import ingest

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest.create_keyed_table(spark, f"{d}/keyed")
    q = ingest.ingest_stream(message_table_stream(spark, sf001), f"{d}/landed", f"{d}/ck", keyed_sink=f"{d}/keyed")
    q.awaitTermination(600)
    landed_rows = spark.read.parquet(f"{d}/landed")
    table = ingest.read_keyed_table(spark, f"{d}/keyed")
    distinct_ok = landed_rows.where(F.col("_corrupt_record").isNull()).select(
        "topic", "kafka_partition", "msg_offset").distinct().count()
    assert table.count() == distinct_ok


def test_shared_copy_leaves_no_shuffle_files(spark):
    """Files that only served to compute a copy are gone once it is written, and the session's setting is as before."""
    def shuffle_files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {b for b in re.findall(r"shuffle_\d+_\d+_\d+", blocks.mkString(" "))}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    copy = shared_copy(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    assert shuffle_files() <= before and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert {r["count"] for r in copy.collect()} == {100}
