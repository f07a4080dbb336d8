"""Generation jobs: labelled readings from the per-class value lists, and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stemline.operators.generate import generate_labelled, readings_as_messages
from stemline.sources.sinks import publish_messages
from stemline.sources.tables import read_table
from stemline.streaming.generation import publish_readings
from stemline.workspace import run_folder


def _default_size(spark: SparkSession, tables_dir: str) -> int:
    """As many readings as the message log holds, so the job grows with the data it stands in for."""
    return read_table(spark, tables_dir, "messages").count()


def generate_labelled_readings(spark: SparkSession, tables_dir: str, n: int | None = None,
                               seed: int = 42) -> DataFrame:
    """A labelled reading table of ``n`` rows drawn from the value lists (default: message-log size)."""
    size = _default_size(spark, tables_dir) if n is None else n
    return generate_labelled(spark, read_table(spark, tables_dir, "value_lists"), size, seed)


def generate_and_publish_readings(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42,
                                  topic_dir: str | None = None) -> DataFrame:
    """Generate labelled readings, publish them as keyed JSON messages (to a topic folder here), read back."""
    size = _default_size(spark, tables_dir) if n is None else n
    readings = generate_labelled(spark, read_table(spark, tables_dir, "value_lists"), size, seed)
    out = topic_dir or run_folder(spark, "topic-generated")
    publish_messages(readings_as_messages(readings), format="parquet", path=out)
    return spark.read.parquet(out).selectExpr("generated_no", "key AS msg_key", "value")


def publish_readings_continuously(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42,
                                  run: str | None = None, batch_rows: int = 1_000_000) -> DataFrame:
    """Generate and publish ``n`` readings as a stream (default: message-log size), and read the topic folder back.

    With the ``run`` folder of an earlier call, the stream goes on where that one stopped.
    """
    size = _default_size(spark, tables_dir) if n is None else n
    run = run or run_folder(spark, "readings")
    publish_readings(spark, read_table(spark, tables_dir, "value_lists"), f"{run}/checkpoint", size, batch_rows, seed,
                     format="parquet", path=f"{run}/topic")
    topic = spark.read.schema("generated_no bigint, key string, value string").parquet(f"{run}/topic")
    return topic.selectExpr("generated_no AS reading_no", "key AS msg_key", "value")
