"""Predictions for a keyed table, kept current while its change feed arrives as a stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stemline.config import KEYED_TO_PAYLOAD, LABEL, PREDICTED_LABEL
from stemline.functions.text import usable_measurement
from stemline.operators.classifiers import model_features, predict
from stemline.operators.keyed import latest_per_key
from stemline.operators.records import rename_columns
from stemline.sources.buckets import bucket_table_exists, create_bucket_table, merge_into_buckets
from stemline.streaming.batches import for_each_batch, skip_empty

PREDICTIONS = ("id", "seq", "label", "predicted_label")


def predicted_rows(rows: DataFrame, model: PipelineModel, from_feed: bool) -> DataFrame:
    """Each keyed row's version, label and predicted label; null where a measurement cannot be used.

    ``from_feed`` marks rows of the change feed, which count more than those of the table, whatever their version.
    """
    renamed = rename_columns(rows, KEYED_TO_PAYLOAD)
    features = model_features(model)
    usable = F.forall(F.array(*features), usable_measurement)
    flagged = renamed.select("id", "seq", LABEL, usable.alias("usable"), *features)
    filled = flagged.withColumns({f: F.when(F.col("usable"), F.col(f)).otherwise(0.0) for f in features})
    return predict(model, filled).select(
        "id", "seq", F.lit(from_feed).alias("from_feed"), F.col(LABEL).alias("label"),
        F.when(F.col("usable"), F.col(PREDICTED_LABEL)).alias("predicted_label"))


def score_changes(current: DataFrame, updates: DataFrame, model: PipelineModel, root: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the predictions of a keyed table at ``root`` in step with its change feed.

    The table of predictions starts with all current rows. Each micro-batch is reduced to the latest version of every
    id, scored, and merged into the buckets it touches. An older version that arrives late changes nothing, nor does
    a copy or a repeated batch, so the result does not depend on how the feed is cut into batches. ``read_bucket_table`` reads it.
    """
    if not bucket_table_exists(current.sparkSession, root):
        first = predicted_rows(current, model, from_feed=False)
        create_bucket_table(first, root, ["id"], ["from_feed", "seq"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_buckets(predicted_rows(latest_per_key(batch), model, from_feed=True), root)

    return for_each_batch(updates, skip_empty(merge), checkpoint, trigger)
