"""Property tests: each example is one batch of generated rows checked in a single Spark job."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stemline.functions.payload import encode_json
from stemline.functions.text import number_from_text
from stemline.operators.keyed import upsert
from stemline.operators.records import parse_messages

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if t == "NaN":
        return "nan"
    return float(t) if NUMBER.fullmatch(t) else None


number_texts = st.one_of(
    st.none(),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda x: f" {x!r} "),
    st.integers(-10**6, 10**6).map(str),
    st.text(alphabet=" \t0123456789.,eE+-naNx", max_size=8),
    st.sampled_from(["NaN", " NaN ", "n/a", "", "5,91", "1e2", ".5", "5.", "-0", "+3.0E-2"]),
)


@SETTINGS
@given(texts=st.lists(number_texts, min_size=1, max_size=150))
def test_number_rule_matches_its_statement(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", number_from_text("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        g = got[i]
        g = "nan" if isinstance(g, float) and math.isnan(g) else g
        assert g == expected_number(t), (t, g)


measure = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=0, max_value=1e6, allow_nan=False),
                    st.floats(allow_nan=False, allow_infinity=False))
# Label texts with quotes, backslashes, accents, control characters and padding (made up for the test).
label = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(['pa"llida', "a\\b", " tectorum ", "pallída"]))


@SETTINGS
@given(rows=st.lists(st.tuples(measure, measure, measure, measure, label), min_size=1, max_size=120))
def test_json_round_trip(spark, rows):
    cols = ("SepalLength", "PetalLength", "SepalWidth", "PetalWidth")
    schema = ", ".join(f"{c} double" for c in cols) + ", flower string"
    df = spark.createDataFrame(rows, schema).withColumn("i", F.monotonically_increasing_id())
    payload = {c: F.col(c) for c in (*cols, "flower")}
    msgs = df.select("i", encode_json(payload, numeric=cols).alias("value"))
    back = parse_messages(msgs).select("i", *cols, "flower", "_corrupt_record")
    assert back.where(F.col("_corrupt_record").isNotNull()).count() == 0
    assert back.drop("_corrupt_record").exceptAll(df.select("i", *cols, "flower")).count() == 0


keyed_rows = st.lists(st.tuples(st.integers(1, 8), st.integers(0, 5), st.one_of(st.none(), st.sampled_from("abc"))),
                      max_size=25)


@SETTINGS
@given(current=keyed_rows, updates=keyed_rows)
def test_upsert_matches_brute_force(spark, current, updates):
    cur = {}
    for k, s, v in current:
        cur.setdefault(k, (k, s, v))
    latest = {}
    for k, s, v in updates:
        if k not in latest or s > latest[k][1]:
            latest[k] = (k, s, v)
    # Rows equal in key and order are copies of one update.
    updates = [latest[k] if (k, s) == (k, latest[k][1]) else (k, s, v) for k, s, v in updates]
    expected = {**cur, **latest}
    schema = "id long, seq long, v string"
    got = upsert(spark.createDataFrame(list(cur.values()), schema), spark.createDataFrame(updates, schema))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected.values())
