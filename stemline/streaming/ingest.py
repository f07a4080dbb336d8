"""Landing and keyed ingest of a message stream.

Both use one declared payload schema for the whole stream (no inference per
batch) and a checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stemline.config import LABEL, PAYLOAD_TO_KEYED
from stemline.functions.payload import CORRUPT, READING
from stemline.operators.keyed import latest_per_key
from stemline.operators.records import landed_messages, message_values, rename_columns, whole_messages, with_row_id
from stemline.sources.sinks import check_output_owner
from stemline.streaming.batches import (
    BatchFn,
    batch_table_writer,
    create_table,
    for_each_batch,
    partition_writer,
    read_batches,
    skip_empty,
    table_exists,
    transformed,
)

KEYED_MESSAGE_COLUMNS = (
    "row_id", "topic", "kafka_partition", "msg_offset",
    "sepal_length", "sepal_width", "petal_length", "petal_width", LABEL, "station", "ts",
)


def _land_parsed(path: str, parse: Callable[[DataFrame], DataFrame]) -> BatchFn:
    """Parse each batch while it is written. Whether it has any payload is seen from the messages, before the parse."""
    return skip_empty(transformed(partition_writer(path, may_be_empty=False), parse, keep=False), message_values)


def ingest_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  keyed_sink: str | None = None, schema: StructType = READING) -> StreamingQuery:
    """Land a message stream as parsed readings appended to a Parquet folder.

    Null and blank payloads are skipped; payloads that are not one JSON
    object are kept with their text in ``_corrupt_record``. Each non-empty
    micro-batch becomes its own ``batch_id`` partition, stamped with
    ``landed_at``; empty micro-batches write nothing. ``schema`` declares the
    payload fields to land and their types, the same for every batch.

    With ``keyed_sink`` (the root of a keyed table made by
    ``create_keyed_table``) the same parsed batch is also upserted there,
    keyed by ``row_id``; the batch is parsed once and kept for both writes.
    """
    check_output_owner(messages.sparkSession, path, checkpoint)
    if keyed_sink is None:
        return for_each_batch(messages, _land_parsed(path, lambda df: landed_messages(df, schema)), checkpoint, trigger)
    if not table_exists(messages.sparkSession, keyed_sink):
        raise FileNotFoundError(f"keyed table {keyed_sink} does not exist")
    land, upsert_rows = partition_writer(path), batch_table_writer(keyed_sink, writer=checkpoint)

    def both(parsed: DataFrame, batch_id: int) -> None:
        land(parsed, batch_id)
        upsert_rows(keyed_layout(parsed), batch_id)

    return for_each_batch(messages, transformed(both, lambda df: landed_messages(df, schema)), checkpoint, trigger)


def ingest_whole_messages(messages: DataFrame, schema: StructType, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Land a message stream with every field of the schema, nested ones too, under ``payload`` (see ``whole_messages``).

    Batches, checkpoint and corrupt payloads are treated as in ``ingest_stream``.
    """
    check_output_owner(messages.sparkSession, path, checkpoint)
    return for_each_batch(messages, _land_parsed(path, lambda df: whole_messages(df, schema)), checkpoint, trigger)


def keyed_rows(messages: DataFrame) -> DataFrame:
    """Parsed, parseable messages in the keyed table's layout with a stable ``row_id``."""
    return keyed_layout(landed_messages(messages))


def keyed_layout(parsed: DataFrame) -> DataFrame:
    """Already parsed messages (corrupt ones dropped) in the keyed table's layout with ``row_id``."""
    ok = parsed.where(F.col(CORRUPT).isNull())
    keyed = rename_columns(with_row_id(ok), PAYLOAD_TO_KEYED).withColumn("station", F.col("msg_key"))
    return keyed.select(*KEYED_MESSAGE_COLUMNS)


KEYED_SCHEMA = (
    "row_id string, topic string, kafka_partition int, msg_offset bigint, sepal_length double, "
    "sepal_width double, petal_length double, petal_width double, flower string, station string, ts timestamp"
)


def create_keyed_table(spark: SparkSession, root: str) -> str:
    """An empty keyed message table that ``ingest_keyed`` can upsert into."""
    return create_table(spark, root, KEYED_SCHEMA)


def read_keyed_table(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every ``row_id`` in a keyed message table."""
    return latest_per_key(read_batches(spark, root), ("row_id",), "written_at").select(*KEYED_MESSAGE_COLUMNS)


def ingest_keyed(messages: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert every parsed message into a keyed table whose key is the message's ``row_id``.

    Each batch writes its own rows only; ``read_keyed_table`` keeps one per id. A replayed message has the same id
    and values, so it changes nothing. The table must already exist (see ``create_keyed_table``): a batch fails
    before writing if not.
    """
    if not table_exists(messages.sparkSession, table_root):
        raise FileNotFoundError(f"keyed table {table_root} does not exist")

    upsert_rows = batch_table_writer(table_root, writer=checkpoint)

    def write(parsed: DataFrame, batch_id: int) -> None:
        # Dropping corrupt rows after the parsed batch is persisted keeps that filter from being
        # pushed below the parse, which would parse every payload twice.
        upsert_rows(keyed_layout(parsed), batch_id)

    return for_each_batch(messages, transformed(write, landed_messages), checkpoint, trigger)
