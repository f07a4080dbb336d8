"""Recovering packed readings, folding labels, promoting models and publishing a stream of readings."""

import os
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from stemline.functions.text import folded_label
from stemline.operators.classifiers import classifier_stage
from stemline.operators.generate import generate_labelled, readings_as_messages
from stemline.operators.records import parse_messages, readings_in_arrays
from stemline.operators.serving import serving_model
from stemline.plans import generation, messages, models
from stemline.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_an_array_of_one_reads_like_its_object(spark, sf001):
    log = messages.message_log(spark, sf001).where("value rlike '^ *[{]'").select("value")
    alone = parse_messages(log).where("_corrupt_record is null").drop("_corrupt_record")
    packed = readings_in_arrays(alone.select(F.concat(F.lit(" ["), "value", F.lit("]\n")).alias("value")))
    fields = ["SepalLength", "PetalLength", "SepalWidth", "PetalWidth", "flower"]
    assert rows(packed.select(*fields)) == rows(alone.select(*fields))


def test_second_recovery_adds_nothing(spark, tmp_path):
    """Made-up messages: readings between other elements, arrays without any, copies, and damaged text."""
    values = ['[1,{"flower":"a"},null,{},[{}],"x",{"SepalLength":"2","note":[1]}]', "[]", "[1]", '[{"flower":"a"}', "text", '[{}],1']
    log = spark.createDataFrame([("t", 0, k, "s", v) for k, v in enumerate(values + values[:1])], "topic string, kafka_partition int, "
                                "msg_offset long, msg_key string, value string").withColumn("ts", F.timestamp_seconds(F.lit(0)))
    log = log.withColumn("msg_offset", F.col("msg_offset") % len(values))
    for _ in range(2):
        messages.recover_from_arrays(log, f"{tmp_path}/r", f"{tmp_path}/q")
        got = spark.read.parquet(f"{tmp_path}/r").select("msg_offset", "element_no", "SepalLength", "flower")
        assert rows(got) == [(0, 1, None, "a"), (0, 3, None, None), (0, 6, 2.0, None)]
        assert rows(spark.read.parquet(f"{tmp_path}/q").select("msg_offset")) == [(k,) for k in range(1, 6)]


def test_folding_every_letter(spark):
    """Composed and decomposed letters fold alike, without combining marks, and folding again changes nothing."""
    letters = [chr(c) for c in range(32, sys.maxunicode) if unicodedata.category(chr(c))[0] in "LM"]
    df = spark.createDataFrame([(x, unicodedata.normalize("NFD", x)) for x in letters], "a string, b string")
    folded = df.select("a", folded_label("a").alias("x"), folded_label("b").alias("y")).withColumn("again", folded_label("x"))
    assert folded.where("x <> again").count() == 0
    composed = folded.where(F.col("a").isin([x for x in letters if any(map(unicodedata.combining, unicodedata.normalize("NFD", x)))]))
    assert composed.where("x <> y").count() == 0 and composed.count() > 900
    assert folded.where(F.col("x").rlike(r"\p{M}")).count() == 0
    sample = spark.createDataFrame([(" PALLÍDA\t",), ("ệ Ǻ",)], "a string").select(folded_label("a"))
    assert [r[0] for r in sample.collect()] == ["pallida", "e a"]


def test_only_a_better_model_is_promoted(spark, sf001, tmp_path, monkeypatch):
    found = {r.model: r for r in models.promote_retrained_classifier(spark, sf001, root=f"{tmp_path}/m").collect()}
    assert set(found) == {"current", "retrained"} and found["current"].n_rows == found["retrained"].n_rows
    assert found["retrained"].n_train > found["current"].n_train and min(r.accuracy for r in found.values()) > 0.85
    better = found["retrained"].accuracy > found["current"].accuracy
    assert found["retrained"].serving == better and found["current"].serving != better
    assert serving_model(spark, f"{tmp_path}/m", "DecisionTree") is not None

    fit, sizes = models.fit_pipeline, []

    def fails_when_retraining(df, name, **params):
        sizes.append(df.count())
        if len(sizes) == 2:
            raise RuntimeError("stopped")
        return fit(df, name, maxDepth=2, **params)

    monkeypatch.setattr(models, "fit_pipeline", fails_when_retraining)
    with pytest.raises(RuntimeError):
        models.promote_retrained_classifier(spark, sf001, root=f"{tmp_path}/m")
    assert sizes[0] < sizes[1] and classifier_stage(serving_model(spark, f"{tmp_path}/m", "DecisionTree")).depth <= 2


def test_published_stream_equals_the_table(spark, sf001, tmp_path):
    """Small batches, a stop within one, and a later run with more readings give what one table would."""
    def publish(n, batch_rows):
        return rows(generation.publish_readings_continuously(spark, sf001, n, seed=3, run=f"{tmp_path}/r", batch_rows=batch_rows))

    lists = read_table(spark, sf001, "value_lists")

    def expected(n):
        return rows(readings_as_messages(generate_labelled(spark, lists, n, 3), number_field="reading_no"))

    assert publish(25, 10) == expected(25)
    assert publish(25, 10) == expected(25)
    last = max(int(f) for f in os.listdir(f"{tmp_path}/r/checkpoint/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if stopped before the end of the last batch
        os.rename(f"{tmp_path}/r/checkpoint/commits/{name}", f"{tmp_path}/{name}")
    assert publish(25, 10) == expected(25)
    assert publish(60, 1000) == expected(60)
