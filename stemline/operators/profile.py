"""Profiles of message payloads and traffic: schema inference, type drift, labels, stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemline.config import LABEL, PAYLOAD_FEATURES
from stemline.functions.payload import (
    allow_repeated_fields,
    is_integer,
    is_object,
    kind_of,
    unwrapped,
    value_kind,
    wrapped,
)
from stemline.functions.text import folded_label, usable_measurement
from stemline.functions.time import utc_day
from stemline.operators.records import spread, unpivot_features


def object_payloads(log: DataFrame) -> DataFrame:
    """Message rows with the parsed payload as ``v`` and ``obj``, true when it is one JSON object.

    Rows are flagged rather than filtered: a filter on the parsed value would
    be pushed below the parse (and below ``spread``) and parse every payload
    twice.
    """
    allow_repeated_fields(log.sparkSession)
    parsed = spread(log).withColumn("w", wrapped("value")).withColumn("v", unwrapped(F.col("w"), "value")).drop("w")
    return parsed.withColumn("obj", is_object(F.col("v"), "value"))


def infer_schema(log: DataFrame) -> DataFrame:
    """One widened type per top-level payload field, with presence and JSON-null counts.

    Each object is exploded into its (field, value) pairs inside the JVM
    (``variant_explode``), every value is classed by kind, and one
    aggregation per field decides the type: bigint when all values are
    integers, double when all are numbers, struct when all are objects,
    string when any is a string, kinds are mixed or all are null.
    """
    spark = log.sparkSession
    objs = object_payloads(log).select("value", F.when(F.col("obj"), F.col("v")).alias("v"))
    pairs = spark.sql(
        "SELECT t.value AS raw, e.key AS field, e.value AS fv FROM {objs} t, LATERAL variant_explode(t.v) e",
        objs=objs,
    )
    k = kind_of(F.col("fv"))
    text = F.from_json(F.col("raw"), "map<string,string>")[F.col("field")]
    kind = (
        F.when(k == "VOID", F.lit("null"))
        .when(is_integer(k, text), F.lit("integer"))
        .when(k.isin("FLOAT", "DOUBLE") | k.startswith("DECIMAL"), F.lit("number"))
        .when(k == "STRING", F.lit("string"))
        .when(k.startswith("OBJECT"), F.lit("object"))
        .when(k == "BOOLEAN", F.lit("boolean"))
        .when(k.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )
    per = pairs.select("field", kind.alias("kind")).groupBy("field").agg(
        F.count("*").alias("n_present"),
        F.sum((F.col("kind") == "null").cast("int")).cast("bigint").alias("n_null"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
    )
    ks = F.col("kinds")
    only = lambda *names: (F.size(ks) > 0) & (F.size(F.array_except(ks, F.array(*[F.lit(n) for n in names]))) == 0)
    spark_type = (
        F.when(F.size(ks) == 0, F.lit("string"))
        .when(F.array_contains(ks, "string"), F.lit("string"))
        .when(only("integer"), F.lit("bigint"))
        .when(only("integer", "number"), F.lit("double"))
        .when(only("object"), F.lit("struct"))
        .when(only("boolean"), F.lit("boolean"))
        .when(only("array"), F.lit("array"))
        .otherwise(F.lit("string"))
    )
    return per.select("field", spark_type.alias("spark_type"), "n_present", "n_null")


def infer_struct(log: DataFrame):
    """A ``StructType`` for the payloads of a message log, from ``infer_schema``.

    Only the per-field summary (one row per field name) reaches the Spark
    driver. Object fields become strings holding their JSON text. Spark
    resolves column names without regard to case, so of names that differ
    only in case the most frequent spelling is kept; payload fields match
    exactly, so mis-cased variants are then ignored, not merged.
    """
    kinds = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}
    best = {}
    for r in infer_schema(log).collect():
        key = r["field"].lower()
        if key not in best or (r["n_present"], r["field"]) > (best[key]["n_present"], best[key]["field"]):
            best[key] = r
    rows = sorted(best.values(), key=lambda r: r["field"])
    return T.StructType([T.StructField(r["field"], kinds.get(r["spark_type"], T.StringType())) for r in rows])


def kinds_type() -> str:
    return "array<struct<field:string,kind:string>>"


def type_drift(log: DataFrame, fields=(*PAYLOAD_FEATURES, LABEL)) -> DataFrame:
    """Per UTC day, payload field and kind (missing, null, integer, decimal, string, other): row counts."""
    objs = object_payloads(log)
    kinds = F.array(*[F.struct(F.lit(f).alias("field"), value_kind(F.col("v"), f).alias("kind")) for f in fields])
    only_objects = F.when(F.col("obj"), kinds).otherwise(F.array().cast(kinds_type()))
    return (
        objs.select(utc_day("ts").alias("day"), F.explode(only_objects).alias("fk"))
        .groupBy("day", "fk.field", "fk.kind")
        .agg(F.count("*").alias("n_rows"))
    )


def label_shares(parsed: DataFrame, counted: bool = False) -> DataFrame:
    """Rows per topic and label text (null its own row) and the share of the topic's rows.

    With ``counted`` the input already holds (topic, label, n_rows).
    """
    counts = parsed if counted else parsed.groupBy("topic", F.col(LABEL).alias("label")).agg(
        F.count("*").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("topic"))
    return counts.withColumn("share", F.col("n_rows") / total)


def top_keys(distinct_msgs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-null message keys with most messages, ties by key text, with traffic share.

    Counting is one pre-combined aggregation; the top ``k`` is taken per
    partition and merged (no global sort); the denominator is one scalar.
    """
    counts = distinct_msgs.groupBy("msg_key").agg(F.count("*").alias("n_messages"))
    total = counts.agg(F.sum("n_messages")).first()[0] or 0
    top = counts.where(F.col("msg_key").isNotNull()).orderBy(F.col("n_messages").desc(), "msg_key").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_messages").desc(), "msg_key"))
    return top.select(
        rank.cast("int").alias("rank"), "msg_key", "n_messages",
        (F.col("n_messages") / F.lit(float(total) if total else None)).alias("share"),
    )


def label_variants(parsed: DataFrame) -> DataFrame:
    """Label texts grouped by folded form: how many spellings each label arrives in.

    Counting per exact text is one pre-combined aggregation; folding and
    ranking then run on the distinct texts only.
    """
    per_text = parsed.groupBy(F.col(LABEL).alias("label")).agg(F.count("*").alias("n_rows")).where(
        F.col("label").isNotNull()
    )
    folded = per_text.withColumn("folded", folded_label("label"))
    per_form = Window.partitionBy("folded")
    return folded.select(
        "folded",
        "label",
        "n_rows",
        F.count("*").over(per_form).alias("n_variants"),
        (F.col("n_rows") / F.sum("n_rows").over(per_form)).alias("share_of_form"),
    )


def silences(log: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """Periods longer than the limit in which a station (message key) sent nothing.

    Times are cut into spans as long as the limit. No silence fits inside one, so the first and last message of each
    station and span are enough, however much a station sends. ``silent_until`` is null for a station that is still
    silent when the log ends; its hours run to the newest message of all.
    """
    span = int(limit_hours * 3_600_000_000)
    newest = log.agg(F.max(F.unix_micros("ts"))).first()[0]
    spans = log.where(F.col("msg_key").isNotNull()).groupBy(
        "msg_key", F.floor(F.unix_micros("ts") / F.lit(span)).alias("span")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    by_time = Window.partitionBy("msg_key").orderBy("span")
    ends = spans.select("msg_key", F.col("last").alias("silent_from"), F.lead("first").over(by_time).alias("silent_until"))
    length = F.coalesce(F.unix_micros("silent_until"), F.lit(newest).cast("bigint")) - F.unix_micros("silent_from")
    return ends.withColumn("hours", length / F.lit(3.6e9)).where(length > span)


def station_drift(parsed: DataFrame, training: DataFrame, z: float = 3.0) -> DataFrame:
    """Stations whose daily mean of a measurement lies outside the range that the training rows lead to expect.

    The range of a mean of n values is the training mean plus or minus z standard deviations divided by the square
    root of n. ``training`` has the measurements as doubles.
    """
    values = unpivot_features(training.select(F.lit(0).alias("all"), *PAYLOAD_FEATURES), ["all"])
    expected = values.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s"))
    sent = parsed.where(F.col("msg_key").isNotNull()).select(
        F.col("msg_key").alias("station"), utc_day("ts").alias("day"), *PAYLOAD_FEATURES)
    counted = F.when(usable_measurement("value"), F.col("value"))
    means = (unpivot_features(sent, ["station", "day"]).groupBy("station", "day", "feature")
             .agg(F.count(counted).alias("n"), F.avg(counted).alias("mean")))
    margin = F.lit(float(z)) * F.col("s") / F.sqrt("n")
    ranged = means.where("n > 0").join(F.broadcast(expected), "feature").withColumns(
        {"range_low": F.col("m") - margin, "range_high": F.col("m") + margin})
    return ranged.where("mean < range_low or mean > range_high").select(
        "station", "day", "feature", "n", "mean", "range_low", "range_high")
