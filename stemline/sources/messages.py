"""Message logs: the records a topic consumer receives, as a stream or a table.

Every message log is normalised to one layout,
``topic, kafka_partition, msg_offset, msg_key, value, ts``, whether it comes
from a Kafka topic (``format="kafka"``) or from files that hold that layout
(``format="parquet"`` and friends, used for replays and tests).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemline.workspace import is_dir

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)


def parse_topics(topics: str | list[str] | tuple[str, ...]) -> list[str]:
    """Topic names from a comma-separated list: trimmed, empty names dropped."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t.strip() for t in topics if t is not None and t.strip()]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def _topic_filter(topics: list[str] | None) -> Column | None:
    return F.col("topic").isin(topics) if topics is not None else None


def read_messages(
    spark: SparkSession,
    format: str,
    topics: str | list[str] | None = None,
    path: str | None = None,
    **options,
) -> DataFrame:
    """Open a message log as a stream, from the earliest retained record.

    * ``format="kafka"``: subscribes to ``topics`` (comma-separated, trimmed)
      with ``startingOffsets=earliest``; other options such as
      ``kafka.bootstrap.servers`` or ``maxOffsetsPerTrigger`` pass through.
      Spark assigns each stream its own consumer group and tracks offsets in
      the query checkpoint, so a restart neither skips nor repeats input.
    * any file format: reads the files under ``path`` with the declared message
      schema; ``pathGlobFilter`` and ``maxFilesPerTrigger`` pass through.
      Every existing file is read, oldest first; the checkpoint records which
      files were consumed.
    """
    names = parse_topics(topics) if topics is not None else None
    if format == "kafka":
        if not names:
            raise ValueError("a Kafka message stream needs at least one topic")
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", ",".join(names))
            .option("startingOffsets", "earliest")
            .options(**options)
        )
        df = _from_kafka(reader.load())
    else:
        reader = spark.readStream.format(format).schema(MESSAGE_SCHEMA).options(**options)
        df = reader.load(path).select(*MESSAGE_COLUMNS)
    cond = _topic_filter(names)
    return df.where(cond) if cond is not None else df


def read_message_log(
    spark: SparkSession,
    format: str,
    topics: str | list[str] | None = None,
    path: str | None = None,
    **options,
) -> DataFrame:
    """The same message log as a bounded table (a batch read of the same source)."""
    names = parse_topics(topics) if topics is not None else None
    if format == "kafka":
        if not names:
            raise ValueError("a Kafka message log needs at least one topic")
        reader = (
            spark.read.format("kafka")
            .option("subscribe", ",".join(names))
            .option("startingOffsets", "earliest")
            .options(**options)
        )
        df = _from_kafka(reader.load())
    else:
        df = spark.read.format(format).schema(MESSAGE_SCHEMA).options(**options).load(path)
        df = df.select(*MESSAGE_COLUMNS)
    cond = _topic_filter(names)
    return df.where(cond) if cond is not None else df


def message_table_stream(spark: SparkSession, tables_dir: str, name: str = "messages", **options) -> DataFrame:
    """Stream a message log kept as ``<name>.parquet`` inside a folder of tables.

    A folder table is streamed file by file; a table kept as one file is
    streamed from its parent folder through a file-name filter, since a file
    stream source reads folders.
    """
    base = tables_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    if is_dir(spark, path):
        return read_messages(spark, "parquet", path=path, **options)
    return read_messages(spark, "parquet", path=base, pathGlobFilter=f"{name}.parquet", **options)
