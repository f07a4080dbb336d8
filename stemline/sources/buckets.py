"""Keyed tables kept up to date batch by batch, at a cost that follows the batch and not the table.

Rows lie in buckets by a hash of their key. Merging a batch reads and rewrites only the
buckets that it touches, into a folder of its own, and then publishes a list that says
which folder holds each bucket. Readers follow the newest list, so they see a batch wholly
or not at all, and a merge that fails leaves the table as it was. Of each key the row with
the highest rank stays; merging the same rows again therefore changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stemline.workspace import newest_text, publish_text

BUCKET = "bucket"
_LIST = "list-"


def bucket_table_exists(spark: SparkSession, root: str) -> bool:
    return newest_text(spark, root, _LIST) is not None


def create_bucket_table(rows: DataFrame, root: str, keys: list[str], rank: list[str], buckets: int = 64) -> None:
    """A new table that starts with ``rows``; the row with the highest ``rank`` columns stays of each key.

    The more buckets, the less a small batch rewrites, and the more files the table has.
    """
    state = {"schema": rows.schema.json(), "keys": keys, "rank": rank, "buckets": buckets, "folders": {}}
    _merge(rows, root, 0, state)


def _state(spark: SparkSession, root: str) -> tuple[int, dict]:
    newest = newest_text(spark, root, _LIST)
    if newest is None:
        raise FileNotFoundError(f"table {root} does not exist")
    return newest[0], json.loads(newest[1])


def _read(spark: SparkSession, root: str, state: dict, buckets=None) -> DataFrame:
    """Rows of the given buckets, or of all."""
    schema = StructType.fromJson(json.loads(state["schema"]))
    paths = sorted(f"{root}/{folder}/{BUCKET}={b}" for b, folder in state["folders"].items() if buckets is None or int(b) in buckets)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_bucket_table(spark: SparkSession, root: str) -> DataFrame:
    """The table after the last complete merge."""
    return _read(spark, root, _state(spark, root)[1])


def merge_into_buckets(rows: DataFrame, root: str) -> None:
    """Merge rows into the table: new keys are added, others keep the row of the highest rank."""
    number, state = _state(rows.sparkSession, root)
    _merge(rows, root, number + 1, state)


def _merge(rows: DataFrame, root: str, number: int, state: dict) -> None:
    """Write the buckets that rows touch, merged with what they hold, and publish them as list ``number``."""
    spark = rows.sparkSession
    columns = StructType.fromJson(json.loads(state["schema"])).names

    def best(df: DataFrame) -> DataFrame:
        return df.groupBy(*state["keys"]).agg(F.max_by(F.struct(*columns), F.struct(*state["rank"])).alias("r")).select("r.*")

    bucket = F.pmod(F.xxhash64(*state["keys"]), F.lit(state["buckets"])).cast("int")
    new = best(rows.select(*columns)).persist()
    try:
        touched = {r.b for r in new.select(bucket.alias("b")).distinct().collect()}
        if touched:
            merged = best(_read(spark, root, state, touched).unionByName(new)).withColumn(BUCKET, bucket)
            folder = f"rows-{uuid.uuid4().hex[:16]}"
            merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{root}/{folder}")
            state["folders"] |= {str(b): folder for b in touched}
    finally:
        new.unpersist()
    publish_text(spark, root, _LIST, number, json.dumps(state))
