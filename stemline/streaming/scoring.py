"""Scoring a message stream with a saved model, and accuracy reports over the stream.

The model is loaded once when the query starts; ``PipelineModel.transform``
works on the streaming frame directly, so scoring is a stateless projection
inside each micro-batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stemline.config import LABEL, PAYLOAD_FEATURES, PREDICTED_LABEL
from stemline.functions.checks import all_usable
from stemline.operators.classifiers import model_features, predict
from stemline.operators.records import landed_messages
from stemline.sources.sinks import check_output_owner
from stemline.streaming.batches import (
    batch_table_writer,
    create_table,
    for_each_batch,
    partition_writer,
    table_exists,
    transformed,
)
from stemline.workspace import path_exists


def schema_for(model: PipelineModel) -> StructType:
    """The payload fields to parse for a model: its features, as measurements, and the label."""
    return StructType([*[StructField(f, DoubleType()) for f in model_features(model)], StructField(LABEL, StringType())])


def score_parsed(parsed: DataFrame, model: PipelineModel) -> DataFrame:
    """Predictions for already parsed messages whose model features are all present, finite and not negative."""
    usable = F.col("_corrupt_record").isNull() & all_usable(model_features(model))
    pred = predict(model, parsed.where(usable))
    return pred.select(
        "topic", "kafka_partition", "msg_offset", "ts", F.col(LABEL).alias("label"),
        F.col(PREDICTED_LABEL).alias("predicted_label"),
    )


def scored_messages(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Predictions for every scorable message (labelled or not), with its position and label."""
    return score_parsed(landed_messages(messages, schema_for(model)), model)


def score_stream(messages: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Score a message stream and append the predictions to a Parquet folder, batch by batch."""
    check_output_owner(messages.sparkSession, path, checkpoint)
    write = partition_writer(path, stamp=False)
    schema = schema_for(model)
    writer = transformed(lambda parsed, batch_id: write(score_parsed(parsed, model), batch_id),
                         lambda df: landed_messages(df, schema))
    return for_each_batch(messages, writer, checkpoint, trigger)


def _correct():
    return F.coalesce(F.col("label") == F.col("predicted_label"), F.lit(False)).cast("int")


def accuracy_per_batch(messages: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """One metrics row per non-empty micro-batch of labelled scorable messages.

    Each batch's metrics are one aggregation; the single row is written to
    the batch's own ``batch_id`` folder, so a replayed batch rewrites it.
    """
    check_output_owner(messages.sparkSession, path, checkpoint)

    def write(parsed: DataFrame, batch_id: int) -> None:
        df = score_parsed(parsed, model).where(F.col("label").isNotNull())
        m = df.agg(F.count("*").alias("n"), F.avg(_correct()).alias("acc")).first()
        if not m["n"]:
            return
        spark = df.sparkSession
        row = spark.createDataFrame(
            [(batch_id, m["n"], m["acc"], 1.0 - m["acc"])],
            "batch_id bigint, n_rows bigint, accuracy double, error_rate double",
        )
        row.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return for_each_batch(messages, transformed(write, landed_messages), checkpoint, trigger)


def flagged_scores(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Every parsed message scored, with ``counted``: scorable and labelled.

    Rows that cannot be scored get zero features, so the model runs on every
    row and nothing has to be filtered out before the aggregate: such a
    filter would be pushed below the JSON parse and parse every payload
    twice. Aggregates count only ``counted`` rows.
    """
    parsed = landed_messages(messages)
    ok = F.col("_corrupt_record").isNull() & all_usable(PAYLOAD_FEATURES) & F.col(LABEL).isNotNull()
    flagged = parsed.withColumn("counted", ok)
    safe = flagged.withColumns({f: F.when(F.col("counted"), F.col(f)).otherwise(F.lit(0.0)) for f in PAYLOAD_FEATURES})
    pred = predict(model, safe)
    return pred.select("topic", "ts", "counted", F.col(LABEL).alias("label"),
                       F.col(PREDICTED_LABEL).alias("predicted_label"))


def _counted_rows():
    return F.sum(F.col("counted").cast("int"))


def _counted_correct():
    return F.sum((F.col("counted") & F.coalesce(F.col("label") == F.col("predicted_label"), F.lit(False))).cast("int"))


def cumulative_accuracy(messages: DataFrame, model: PipelineModel, root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running totals of accuracy per topic, carried across micro-batches in checkpointed state.

    The streaming aggregation keeps one small state row per topic; each batch
    writes the complete table as a new version of ``root``.
    """
    agg = (
        flagged_scores(messages, model).groupBy("topic")
        .agg(_counted_rows().cast("bigint").alias("n_rows"), _counted_correct().cast("bigint").alias("n_correct"))
        .where(F.col("n_rows") > 0)
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    )
    if not table_exists(messages.sparkSession, root):
        create_table(messages.sparkSession, root, "topic string, n_rows bigint, n_correct bigint, accuracy double")
    return for_each_batch(agg, batch_table_writer(root, writer=checkpoint), checkpoint, trigger, output_mode="complete")


def hourly_accuracy(messages: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                    lateness: str = "6 hours", trigger: dict | None = None) -> StreamingQuery:
    """Accuracy per UTC hour of sender time, each hour emitted once, when it is final.

    The watermark trails the newest sender time by ``lateness``: messages up
    to that late still count, and an hour is final (written once, to its
    batch's folder under ``path``) when the watermark passes its end. Hours
    not yet final stay in the query's checkpointed state; ``open_hours``
    reads them.
    """
    check_output_owner(messages.sparkSession, path, checkpoint)
    agg = (
        flagged_scores(messages, model)
        .withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour"))
        .agg(_counted_rows().alias("n_rows"), _counted_correct().alias("n_correct"))
        .where(F.col("n_rows") > 0)
        .select(F.col("window.start").alias("window_start"), F.col("n_rows").cast("bigint"),
                F.col("n_correct").cast("bigint"), (F.col("n_correct") / F.col("n_rows")).alias("accuracy"))
    )
    return for_each_batch(agg, partition_writer(path, stamp=False), checkpoint, trigger, output_mode="append")


def open_hours(spark, checkpoint: str) -> DataFrame:
    """Hours an ``hourly_accuracy`` query still holds open, read from its checkpointed state.

    Uses Spark's state data source: one state row per open hour whose value
    holds the running count and sum, in the order of the aggregates.
    """
    schema = "window_start timestamp, n_rows bigint, n_correct bigint, accuracy double"
    if not path_exists(spark, f"{checkpoint.rstrip('/')}/state"):
        return spark.createDataFrame([], schema)
    state = spark.read.format("statestore").load(checkpoint)
    # Aggregation buffers can share a name (two sums), so fields are taken by position.
    value = F.col("value").cast("struct<n_rows:bigint,n_correct:bigint>")
    rows = state.select(F.col("key.window.start").alias("window_start"), value.alias("v")).select(
        "window_start", "v.n_rows", "v.n_correct"
    ).where(F.col("n_rows") > 0)
    return rows.select(
        "window_start", F.col("n_rows").cast("bigint"), F.col("n_correct").cast("bigint"),
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
    )
