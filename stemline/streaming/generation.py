"""Generated readings as an ongoing stream of messages."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stemline.operators.generate import labelled_rows, readings_as_messages
from stemline.sources.sinks import publish_messages
from stemline.workspace import list_dir, read_marker


def reading_stream(spark: SparkSession, value_lists: DataFrame, batch_rows: int, seed: int = 42) -> DataFrame:
    """Labelled readings numbered from 0 on, ``batch_rows`` in each micro-batch, as keyed JSON messages.

    Reading i is the one that ``generate_labelled`` gives for the same seed.
    """
    numbers = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", batch_rows).option("startTimestamp", 0)
               .load().select(F.col("value").alias("generated_no")))
    return readings_as_messages(labelled_rows(numbers, value_lists, seed), number_field="reading_no")


def _planned(spark: SparkSession, checkpoint: str) -> tuple[int, bool]:
    """How many readings the stream has begun to publish, and whether it finished the last micro-batch."""
    def last(folder):
        return max((int(name) for name, _, _ in list_dir(spark, f"{checkpoint}/{folder}") if name.isdigit()), default=None)

    batch = last("offsets")
    if batch is None:
        return 0, True
    return json.loads(read_marker(spark, f"{checkpoint}/offsets/{batch}").splitlines()[-1])["offset"], batch == last("commits")


def publish_readings(spark: SparkSession, value_lists: DataFrame, checkpoint: str, n: int | None = None,
                     batch_rows: int = 1_000_000, seed: int = 42, trigger: dict | None = None, **topic) -> StreamingQuery | None:
    """Publish generated readings in micro-batches, going on after a stop where the checkpoint says.

    Without ``n`` the stream runs on until it is stopped and is returned. With ``n`` it ends after reading n - 1, and a
    later run with a larger ``n`` adds the rest. ``topic`` takes the target's options for ``publish_messages``.
    """
    def start(rows: int, when: dict) -> StreamingQuery:
        return publish_messages(reading_stream(spark, value_lists, rows, seed), key="msg_key", checkpoint=checkpoint, trigger=when, **topic)

    if n is None:
        return start(batch_rows, trigger or {"processingTime": "1 second"})
    while True:
        begun, finished = _planned(spark, checkpoint)
        if not finished:
            start(batch_rows, {"once": True}).awaitTermination()
        elif begun < n:
            start(min(batch_rows, n - begun), {"availableNow": True}).awaitTermination()
        else:
            return None
