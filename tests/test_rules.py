"""Edge cases of the parsing and checking rules, on small rows built here."""

import math


from stemline.functions.text import number_from_text
from stemline.operators.records import parse_messages


def test_measurement_text(spark):
    texts = ["x", "", " 1.5 ", "1e2", "NaN", "6", "6.100e+00", "-1", "5,91", "n/a", None, "1.5d", "+.5", "\t7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_from_text("t")).collect()]
    want = [None, None, 1.5, 100.0, "nan", 6.0, 6.1, -1.0, None, None, None, None, 0.5, 7.0]
    norm = ["nan" if isinstance(g, float) and math.isnan(g) else g for g in got]
    assert norm == want


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    return {r["i"]: r for r in parse_messages(df).collect()}


def test_payload_parse_rules(spark):
    rows = _parse(spark, [
        '{"SepalLength":5.1,"PetalLength":"1.4","SepalWidth":3,"PetalWidth":null,"flower":"a"}',
        "{bad",
        '[{"SepalLength":1},{"SepalLength":2}]',
        '{"sepalLength":5.1,"flower":7}',
        '{"SepalLength":" 6.10 ","PetalLength":"n/a","SepalWidth":"NaN","PetalWidth":2.5e0,"flower":" b "}',
        '"just a string"',
        '  {"SepalLength":-1.0, "flower": null, "note": {"x": [1, 2]}}',
    ])
    r = rows[0]
    assert (r.SepalLength, r.PetalLength, r.SepalWidth, r.PetalWidth, r.flower) == (5.1, 1.4, 3.0, None, "a")
    assert r._corrupt_record is None
    assert rows[1]._corrupt_record == "{bad" and rows[1].SepalLength is None and rows[1].flower is None
    assert rows[2]._corrupt_record.startswith("[") and rows[2].SepalLength is None
    # Field names match exactly and a label must be a JSON string.
    assert rows[3].SepalLength is None and rows[3].flower is None and rows[3]._corrupt_record is None
    r = rows[4]
    assert r.SepalLength == 6.1 and r.PetalLength is None and math.isnan(r.SepalWidth) and r.PetalWidth == 2.5
    assert r.flower == " b "
    assert rows[5]._corrupt_record == '"just a string"'
    assert rows[6].SepalLength == -1.0 and rows[6].flower is None and rows[6]._corrupt_record is None


def test_message_reasons_first_failure_wins(spark):
    from stemline.plans.messages import with_reasons

    values = [None, "   ", "PING", '{"SepalLength":1}', '{"SepalLength":1,"PetalLength":1,"SepalWidth":1,'
              '"PetalWidth":-2,"flower":"a"}', '{"SepalLength":1,"PetalLength":1,"SepalWidth":1,"PetalWidth":1}',
              '{"SepalLength":1,"PetalLength":1,"SepalWidth":1,"PetalWidth":1,"flower":"a"}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = [r.reason for r in with_reasons(df).orderBy("i").collect()]
    assert got == ["null_value", "blank_value", "not_one_object", "missing_measurement", "bad_measurement",
                   "missing_label", None]


def test_label_dictionary_order(spark):
    from stemline.operators.features import label_dictionary

    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "flower string")
    got = [(r.label, r.label_index) for r in label_dictionary(df).orderBy("label_index").collect()]
    assert got == [("c", 0), ("a", 1), ("b", 2)]
    nums = spark.createDataFrame([("2",), ("10",)], "flower string")
    assert [r.label for r in label_dictionary(nums).orderBy("label_index").collect()] == ["10", "2"]


def test_category_codes_put_zero_first(spark):
    from stemline.operators.features import categorical_codes

    vals = [[-1.0, 1.0], [0.0, 2.0], [5.0, 3.0], [7.0, 4.0], [7.0, 5.0]]
    df = spark.createDataFrame([(v,) for v in vals], "features array<double>")
    rows = {r.slot: r for r in categorical_codes(df, slots=("a", "b")).collect()}
    assert rows[0].categorical and rows[0].codes == [0.0, -1.0, 5.0, 7.0] and rows[0].n_distinct == 4
    assert not rows[1].categorical and rows[1].codes == [] and rows[1].n_distinct == 5


def test_upsert_latest_update_replaces_wholesale(spark):
    from stemline.operators.keyed import upsert

    cur = spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], "id long, seq long, v string")
    upd = spark.createDataFrame([(2, 1, "c"), (2, 2, None), (3, 1, "e"), (3, 1, "e")], "id long, seq long, v string")
    once = upsert(cur, upd)
    assert sorted(tuple(r) for r in once.collect()) == [(1, 0, "a"), (2, 2, None), (3, 1, "e")]
    twice = upsert(once, upd)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    # An update replaces the row even when its seq is older than the current one.
    stale = upsert(spark.createDataFrame([(1, 9, "new")], "id long, seq long, v string"),
                   spark.createDataFrame([(1, 3, "old")], "id long, seq long, v string"))
    assert [tuple(r) for r in stale.collect()] == [(1, 3, "old")]


def test_metrics_on_no_rows_are_null(spark):
    from stemline.operators.metrics import evaluate

    empty = spark.createDataFrame([], "flower string, predictedLabel string")
    r = evaluate(empty).first()
    assert r.n_rows == 0 and r.accuracy is None and r.error_rate is None


def test_precision_recall_counts_both_sides(spark):
    from stemline.operators.metrics import precision_recall

    pred = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "flower string, predictedLabel string")
    rows = {r.label: r for r in precision_recall(pred).collect()}
    assert (rows["a"].n_true, rows["a"].n_predicted, rows["a"].n_correct) == (2, 1, 1)
    assert rows["b"].precision == 1 / 3 and rows["b"].recall == 1.0
    assert rows["c"].precision is None and rows["c"].recall == 0.0 and rows["c"].f1 is None


def test_offsets_across_blocks_match_brute_force(spark):
    """Gaps and late messages computed with tiny offset blocks equal a direct scan."""
    import datetime as dt

    from stemline.operators.offsets import late_messages, offset_gaps

    base = dt.datetime(2026, 3, 2)
    offs = [0, 1, 2, 5, 6, 7, 8, 13, 14, 15, 30, 31, 31, 32]
    secs = [0, 10, 20, 5, 40, 200, 30, 300, 100, 400, 50, 500, 500, 510]
    rows = [("t", 0, o, "k", "v", base + dt.timedelta(seconds=s)) for o, s in zip(offs, secs)]
    rows += [("t", 1, 100, None, None, base), ("u", 0, 7, "k", "v", base)]
    schema = "topic string, kafka_partition int, msg_offset long, msg_key string, value string, ts timestamp"
    log = spark.createDataFrame(rows, schema)
    gaps = sorted((r.gap_start, r.gap_end, r.gap_size) for r in offset_gaps(log, block=4).collect())
    assert gaps == [(3, 4, 2), (9, 12, 4), (16, 29, 14)]
    late = {r.msg_offset: r.lag_seconds for r in late_messages(log, 60.0, block=4).collect()}
    distinct = sorted(set(zip(offs, secs)))
    want = {}
    for i, (o, s) in enumerate(distinct):
        prev = max((t for _, t in distinct[:i]), default=None)
        if prev is not None and prev - s > 60:
            want[o] = float(prev - s)
    assert late == want


def test_stump_does_not_depend_on_bucketing(spark):
    import random

    from stemline.operators.stump import best_stump

    rng = random.Random(1)
    # Made-up readings with few distinct values, so small buckets hold several values each.
    rows = [(rng.choice([1.0, 2.0, 2.5, 3.0, 4.0, 7.0]), rng.random() * 3, float(rng.randint(0, 3)), 1.0,
             rng.choice("abc")) for _ in range(300)]
    df = spark.createDataFrame(rows, "PetalLength double, PetalWidth double, SepalLength double, "
                                     "SepalWidth double, flower string")
    assert best_stump(df, buckets=2).first() == best_stump(df, buckets=256).first()


def test_exactly_one_json_object(spark):
    """Made-up payloads: text after the object makes it corrupt, a repeated field does not."""
    from stemline.operators.profile import infer_schema
    from stemline.operators.records import parse_messages

    good = '{"SepalLength":1.5,"flower":"x"}'
    bad = [good + " trailing", good + good, good + ",", good + "}", f"[{good}]", "{", "1", good + ',"note":2',
           good + ',"x"', good + ',"x"]', good + ',"__complete":1}']
    fine = [good, f"  {good}\n", '{"SepalLength":1.5,"flower":"x","note":1,"note":2}']
    df = spark.createDataFrame([(v,) for v in bad + fine], "value string")
    got = {r.value: (r.SepalLength, r.flower, r._corrupt_record) for r in parse_messages(df).collect()}
    assert got == {**{v: (None, None, v) for v in bad}, **{v: (1.5, "x", None) for v in fine}}
    assert {r.field: r.n_present for r in infer_schema(df).collect()} == {"SepalLength": 3, "flower": 3, "note": 1}


def test_integers_of_any_length_are_integers(spark):
    """Made-up payloads: digits without fraction or exponent are an integer, however many there are."""
    from stemline.operators.profile import infer_schema, type_drift

    values = {"9" * 40: "integer", "-" + "1" * 25: "integer", "1e2": "decimal", "2.0": "decimal", "3": "integer"}
    for text, kind in values.items():
        log = spark.createDataFrame([('{"flower":%s}' % text,)], "value string").selectExpr("*", "now() as ts")
        assert type_drift(log, ("flower",)).first().kind == kind
        assert infer_schema(log).first().spark_type == {"integer": "bigint", "decimal": "double"}[kind]


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    from stemline.plans.landed import observations, stratified_sample

    obs = observations(spark, sf001)
    one = stratified_sample(obs, 0.5, 7)
    other = stratified_sample(obs.repartition(7).unionByName(obs.limit(0)), 0.5, 7)
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0
    assert 0.45 < one.count() / stratified_sample(obs, 1.0, 7).count() < 0.55


def test_quarantine_keeps_the_text_that_failed(spark, sf001):
    import tempfile

    from stemline.plans.landed import validate_observations

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/q"
    validate_observations(spark, sf001, quarantine=out)
    texts = {v for r in spark.read.parquet(f"{out}/outcome=quarantined").select(
        "SepalLength", "PetalLength", "SepalWidth", "PetalWidth").collect() for v in r}
    assert "n/a" in texts and any(v and "," in v for v in texts)


def test_no_topics_read_nothing(spark, sf001):
    from stemline.sources.messages import read_message_log

    path = f"{sf001}/messages.parquet"
    assert read_message_log(spark, "parquet", topics=" , ", path=path).count() == 0
    assert read_message_log(spark, "parquet", path=path).count() > 0
