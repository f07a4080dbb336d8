"""Labelled reading generation from per-class value lists.

Rows come from a column of numbers (split across all tasks) and each draw is a
hash of (seed, row number, feature), so the output does not depend on how
the work is partitioned, and the same seed always gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemline.config import LABEL, PAYLOAD_FEATURES
from stemline.functions.payload import encode_json
from stemline.sources.tables import small_side


def class_spec(value_lists: DataFrame, features=PAYLOAD_FEATURES) -> DataFrame:
    """One row per class: its number (classes in code-point order) and each feature's sorted value list.

    Lists are sorted so that the draw does not depend on how they are stored.
    """
    lists = value_lists.where(F.col("feature").isin(list(features))).groupBy(LABEL).agg(
        *[F.max(F.when(F.col("feature") == f, F.array_sort("vals"))).alias(f) for f in features]
    )
    return lists.withColumn("class_no", (F.row_number().over(Window.orderBy(LABEL)) - 1).cast("bigint"))


def labelled_rows(numbers: DataFrame, value_lists: DataFrame, seed: int = 42, features=PAYLOAD_FEATURES) -> DataFrame:
    """A labelled reading for each ``generated_no``, of a table or a stream.

    Number i has class i mod k and one uniform draw per feature from the class's list.
    """
    spec = class_spec(value_lists, features)
    k = spec.count()
    if k == 0:
        raise ValueError("value lists hold no class")
    joined = numbers.select("generated_no", (F.col("generated_no") % k).alias("class_no")).join(small_side(spec), "class_no")

    def draw(f: str):
        h = F.xxhash64(F.lit(seed), F.col("generated_no"), F.lit(f))
        return F.element_at(F.col(f), (F.pmod(h, F.size(F.col(f))) + 1).cast("int"))

    return joined.select("generated_no", LABEL, *[draw(f).alias(f) for f in features])


def generate_labelled(spark: SparkSession, value_lists: DataFrame, n: int, seed: int = 42,
                      features=PAYLOAD_FEATURES) -> DataFrame:
    """``n`` labelled readings, numbered from 0."""
    return labelled_rows(spark.range(n).toDF("generated_no"), value_lists, seed, features)


def readings_as_messages(readings: DataFrame, features=PAYLOAD_FEATURES, number_field: str | None = None) -> DataFrame:
    """Generated readings as keyed JSON messages: key = label, one flat object per row.

    ``number_field`` names a payload field that holds the reading's number.
    """
    payload = {f: F.col(f) for f in features}
    payload[LABEL] = F.col(LABEL)
    if number_field is not None:
        payload[number_field] = F.col("generated_no")
    return readings.select("generated_no", F.col(LABEL).alias("msg_key"), encode_json(payload).alias("value"))
