"""Landing all fields of a log by an inferred schema, and two tables from one stream."""

import json

from pyspark.sql import functions as F

from stemline.operators.inference import infer_payload_schema
from stemline.operators.records import whole_messages
from stemline.plans import streams
from stemline.sources.messages import MESSAGE_SCHEMA

# Made-up payloads: every field shows one rule of the inferred types.
PAYLOADS = [
    '{"i":1,"d":1,"big":99999999999999999999,"b":true,"mixed":1,"a":[1,2],"o":{"z":1,"y":{"q":"x"}},"none":null,"e":{},"f":2}',
    '{"i":-7,"d":2.5,"big":1,"b":null,"mixed":"text","a":[1.5,null],"o":{"z":"s","a b":[true]},"I":"upper","e":{},"f":2.0}',
    '{"i":3,"i":4,"mixed":{"k":[1]},"a":[]}', "{}", "[1]", "not json", '{"i":"x"},"note":2', " ", None,
]
TYPES = {
    "i": "bigint", "I": "string", "d": "double", "big": "double", "b": "boolean", "mixed": "string", "a": "array<double>",
    "o": "struct<a b:array<boolean>,y:struct<q:string>,z:string>", "none": "string", "e": "string", "f": "double",
}


def write_log(spark, folder, payloads):
    rows = [("t", k % 2, k, "s", value, None) for k, value in enumerate(payloads)]
    log = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    log.withColumn("ts", F.current_timestamp()).write.parquet(f"{folder}/messages.parquet")
    return log


def test_inferred_schema_holds_every_field(spark, tmp_path):
    log = write_log(spark, tmp_path, PAYLOADS)
    found = {r.field: (r.spark_type, r.n_landed) for r in streams.ingest_messages_with_inferred_schema(spark, str(tmp_path)).collect()}
    held = [dict(json.loads(p)) for p in PAYLOADS[:4]]
    assert found == {name: (kind, sum(p.get(name) is not None for p in held)) for name, kind in TYPES.items()}
    assert infer_payload_schema(log.orderBy(F.desc("msg_offset"))) == infer_payload_schema(log)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_landed_values_are_those_of_the_payload(spark):
    log = spark.createDataFrame([("t", 0, k, "s", p, None) for k, p in enumerate(PAYLOADS[1:3])], MESSAGE_SCHEMA)
    schema = infer_payload_schema(log.withColumn("value", F.regexp_replace("value", '"I":"upper",', "")))
    rows = [r.payload.asDict(True) for r in whole_messages(log, schema).orderBy("msg_offset").collect()]
    assert [r["i"] for r in rows] == [-7, 4] and [r["a"] for r in rows] == [[1.5, None], []]
    assert [r["mixed"] for r in rows] == ["text", '{"k":[1]}'] and rows[0]["o"] == {"a b": [True], "z": "s"}


def test_log_without_objects(spark, tmp_path):
    write_log(spark, tmp_path, ["[1]", "x", None])
    assert streams.ingest_messages_with_inferred_schema(spark, str(tmp_path)).count() == 0


def test_both_tables_hold_the_same_readings(spark, sf001):
    rows = streams.ingest_messages_to_both_tables(spark, sf001).collect()
    assert rows and all(r.n_messages == r.n_skipped + r.n_landed and r.n_missing == r.n_extra == 0 for r in rows)
    assert all(0 < r.n_keyed <= r.n_landed - r.n_corrupt for r in rows)


def test_comparison_finds_what_one_table_lacks(spark):
    log = spark.createDataFrame([("t", 0, k, "s", "{}", None) for k in range(4)] + [("t", 1, 0, "s", " ", None)], MESSAGE_SCHEMA)
    landed = log.where("kafka_partition = 0 and msg_offset < 3").withColumn("_corrupt_record", F.expr("if(msg_offset = 2, value, null)"))
    found = streams.compare_tables(log, landed, log.where("kafka_partition = 0 and msg_offset in (1, 2, 3)"))
    assert sorted(tuple(r) for r in found.collect()) == [("t", 0, 4, 0, 3, 1, 3, 1, 2), ("t", 1, 1, 1, 0, 0, 0, 0, 0)]
