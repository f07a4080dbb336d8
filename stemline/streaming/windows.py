"""Stateful reports on the message stream: traffic per time window, latest reading per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stemline.config import LABEL, PAYLOAD_FEATURES
from stemline.operators.records import landed_messages
from stemline.sources.sinks import check_output_owner
from stemline.streaming.batches import (
    batch_table_writer,
    create_table,
    for_each_batch,
    partition_writer,
    read_batches,
    table_exists,
)
from stemline.workspace import path_exists


def volume_per_window(messages: DataFrame, path: str, checkpoint: str, window: str = "10 minutes",
                      lateness: str = "6 hours", trigger: dict | None = None) -> StreamingQuery:
    """Messages and distinct stations per topic and time window of sender time, each window once.

    Every row counts, null and bad payloads included. Two chained stateful
    aggregations keep the state spread out: first one count per (topic,
    window, station), then, once a window is final, per (topic, window) the
    sum of those counts and the number of non-null stations. No state row
    ever holds a window's whole set of stations. Windows are written once,
    when the watermark (newest sender time minus ``lateness``) passes their
    end; ``open_windows`` reads the ones still open from the query state.
    """
    check_output_owner(messages.sparkSession, path, checkpoint)
    per_station = (
        messages.withWatermark("ts", lateness)
        .groupBy("topic", F.window("ts", window), "msg_key")
        .agg(F.count("*").alias("n"))
    )
    per_window = (
        per_station.groupBy("topic", F.window(F.window_time("window"), window).alias("window"))
        .agg(F.sum("n").alias("n_rows"), F.count("msg_key").alias("n_stations"))
        .select("topic", F.col("window.start").alias("window_start"), F.col("n_rows").cast("bigint"),
                F.col("n_stations").cast("bigint"))
    )
    return for_each_batch(per_window, partition_writer(path, stamp=False), checkpoint, trigger,
                          output_mode="append")


def open_windows(spark, checkpoint: str) -> DataFrame:
    """Windows a ``volume_per_window`` query still holds open, read from its checkpointed state.

    Open windows sit in the per-station state (counts not yet passed on) or,
    briefly, in the per-window state; both are read with Spark's state data
    source and summed per (topic, window).
    """
    schema = "topic string, window_start timestamp, n_rows bigint, n_stations bigint"
    if not path_exists(spark, f"{checkpoint.rstrip('/')}/state"):
        return spark.createDataFrame([], schema)
    ops = [r.operatorId for r in spark.read.format("state-metadata").load(checkpoint).collect()]
    parts = [spark.createDataFrame([], schema)]
    for op in ops:
        state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
        if "msg_key" in state.schema["key"].dataType.fieldNames():
            rows = state.select(
                F.col("key.topic").alias("topic"), F.col("key.window.start").alias("window_start"),
                F.col("value.count").alias("n_rows"), F.col("key.msg_key").isNotNull().cast("bigint").alias("n_stations"),
            )
        else:
            value = F.col("value").cast("struct<n_rows:bigint,n_stations:bigint>")   # by position
            rows = state.select("key.topic", F.col("key.window.start").alias("window_start"),
                                value.alias("v")).select("topic", "window_start", "v.n_rows", "v.n_stations")
        parts.append(rows.select("topic", "window_start", F.col("n_rows").cast("bigint"),
                                 F.col("n_stations").cast("bigint")))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return both.groupBy("topic", "window_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_stations").cast("bigint").alias("n_stations")
    )


LATEST_SCHEMA = (
    "msg_key string, ts timestamp, topic string, kafka_partition int, msg_offset bigint, SepalLength double, "
    "PetalLength double, SepalWidth double, PetalWidth double, flower string"
)
LATEST_COLUMNS = ("msg_key", "ts", "topic", "kafka_partition", "msg_offset", *PAYLOAD_FEATURES, LABEL)


def latest_per_station(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each station's newest parsed reading, kept as a keyed table late messages cannot overwrite.

    The state per station is the maximum of (ts, topic, partition, offset,
    reading): a late message has a smaller ts and never wins; replays are
    equal and change nothing. Each batch writes the stations it changed, and
    ``read_latest_per_station`` takes the same maximum over all batches.
    """
    parsed = landed_messages(messages).where(F.col("msg_key").isNotNull())
    order = ("ts", "topic", "kafka_partition", "msg_offset", *PAYLOAD_FEATURES, LABEL)
    # Corrupt payloads are left out inside the aggregate (max ignores nulls) rather than by a
    # filter, which Spark would push below the parse and so parse every payload twice.
    reading = F.when(F.col("_corrupt_record").isNull(), F.struct(*order))
    agg = (
        parsed.groupBy("msg_key").agg(F.max(reading).alias("r"))
        .where(F.col("r").isNotNull())
        .select("msg_key", "r.*")
    )

    if not table_exists(messages.sparkSession, root):
        create_table(messages.sparkSession, root, LATEST_SCHEMA)
    return for_each_batch(agg, batch_table_writer(root, writer=checkpoint), checkpoint, trigger, output_mode="update")


def read_latest_per_station(spark: SparkSession, root: str) -> DataFrame:
    """The newest reading of every station in a table kept by ``latest_per_station``."""
    newest = F.max(F.struct(*LATEST_COLUMNS[1:])).alias("r")
    return read_batches(spark, root).groupBy("msg_key").agg(newest).select("msg_key", "r.*")
