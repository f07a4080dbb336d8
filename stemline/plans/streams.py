"""Streaming jobs over the message log, each run to the end of its input and read back.

Each job streams the ``messages`` table (the same code reads a Kafka topic
through ``stemline.sources.messages.read_messages``), runs with a bounded
``availableNow`` trigger and a checkpoint in a fresh run folder, and returns
what its sink holds at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stemline.config import LABEL, PAYLOAD_FEATURES
from stemline.functions.checks import all_usable
from stemline.functions.text import has_content
from stemline.operators.classifiers import load_model, predict
from stemline.operators.inference import infer_payload_schema
from stemline.operators.metrics import evaluate
from stemline.operators.records import landed_messages
from stemline.plans import sql_fragments as q
from stemline.plans.keyed import scorable, specimens
from stemline.plans.landed import observations, rows_usable_for
from stemline.plans.models import saved_model, train_and_save
from stemline.sources.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA, message_table_stream, parse_topics
from stemline.sources.sinks import append_parquet
from stemline.sources.tables import read_table
from stemline.streaming import ingest, scoring, windows
from stemline.streaming.batches import read_newest_batch
from stemline.workspace import path_exists, run_folder

# A micro-batch holds about this much of the log; a catch-up run takes as many batches as it needs.
BATCH_BYTES = 1 << 30


def _run(query) -> None:
    """Wait for a bounded stream to drain, however long it takes; a failure of the stream is raised here."""
    query.awaitTermination()


def _stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The message log as a stream, oldest files first, in micro-batches of bounded size."""
    return message_table_stream(spark, tables_dir, "messages", **{"maxBytesPerTrigger": BATCH_BYTES, **options})


def _read_back(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """Rows a stream wrote under ``path``; ``empty`` (right schema, no rows) if it wrote none."""
    return spark.read.parquet(path) if path_exists(spark, path) else empty


def _no_messages(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MESSAGE_SCHEMA)


def read_message_stream(spark: SparkSession, tables_dir: str, topics: str | None = None) -> DataFrame:
    """Stream the message log (optionally only some topics) into a checkpointed Parquet folder.

    ``topics`` is a comma-separated list; names are trimmed and empty ones
    ignored. Restarting from the checkpoint continues where the last run
    stopped, so the folder ends up with every message exactly once.
    """
    run = run_folder(spark, "message-stream")
    stream = _stream(spark, tables_dir)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(parse_topics(topics)))
    _run(append_parquet(stream, f"{run}/data", checkpoint=f"{run}/checkpoint"))
    return spark.read.schema(stream.schema).parquet(f"{run}/data").select(*MESSAGE_COLUMNS)


def land_messages(spark: SparkSession, tables_dir: str, run: str | None = None) -> str:
    """Land the message stream as parsed readings; returns the landed folder."""
    run = run or run_folder(spark, "landed")
    _run(ingest.ingest_stream(_stream(spark, tables_dir), f"{run}/data", f"{run}/checkpoint"))
    return f"{run}/data"


LANDED_MESSAGE_COLUMNS = (
    "topic", "kafka_partition", "msg_offset", "msg_key", "ts", *PAYLOAD_FEATURES, LABEL, "value", "_corrupt_record",
)


def ingest_messages_to_landed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the message stream as parsed readings in a Parquet folder, corrupt payloads kept."""
    path = land_messages(spark, tables_dir)
    return _read_back(spark, path, landed_messages(_no_messages(spark))).select(*LANDED_MESSAGE_COLUMNS)


DECLARED_SCHEMA = (
    "SepalLength double, PetalLength double, SepalWidth double, PetalWidth double, flower string, note string, "
    "device struct<fw:string,battery:double>, reading_no bigint"
)


def ingest_messages_with_declared_schema(spark: SparkSession, tables_dir: str, schema: str = DECLARED_SCHEMA) -> DataFrame:
    """Land every payload field that the schema (a DDL string) declares, so no field that messages carry is lost."""
    fields = StructType.fromDDL(schema)
    run = run_folder(spark, "landed")
    _run(ingest.ingest_stream(_stream(spark, tables_dir), f"{run}/data", f"{run}/checkpoint", schema=fields))
    landed = _read_back(spark, f"{run}/data", landed_messages(_no_messages(spark), fields))
    return landed.select("topic", "kafka_partition", "msg_offset", "msg_key", "ts", *fields.names, "value", "_corrupt_record")


@contextmanager
def _exact_names(spark: SparkSession) -> Iterator[None]:
    """Tell columns apart whose names differ only in case, for as long as the block runs."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def ingest_messages_with_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every field that messages carry, by one schema inferred from the whole log, and report what was landed.

    One row per top-level field: its type, and how many landed rows have a value there.
    """
    run = run_folder(spark, "landed")
    with _exact_names(spark):
        schema = infer_payload_schema(read_table(spark, tables_dir, "messages"))
        counts = []
        if schema.fields:
            _run(ingest.ingest_whole_messages(_stream(spark, tables_dir), schema, f"{run}/data", f"{run}/checkpoint"))
            landed = spark.read.parquet(f"{run}/data")
            counts = landed.agg(*[F.count(F.col("payload").getField(f.name)) for f in schema]).first()
    report = [(f.name, f.dataType.simpleString(), n) for f, n in zip(schema, counts)]
    return spark.createDataFrame(report, "field string, spark_type string, n_landed bigint")


def ingest_messages_to_both_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed the landed folder and the keyed table from one stream, and compare what both hold per topic partition.

    ``n_missing`` and ``n_extra`` count offsets whose reading is in one of the tables only; both should be 0.
    """
    run = run_folder(spark, "both-tables")
    ingest.create_keyed_table(spark, f"{run}/table")
    _run(ingest.ingest_stream(_stream(spark, tables_dir), f"{run}/data", f"{run}/checkpoint", keyed_sink=f"{run}/table"))
    landed = _read_back(spark, f"{run}/data", landed_messages(_no_messages(spark)))
    keyed = ingest.read_keyed_table(spark, f"{run}/table")
    return compare_tables(read_table(spark, tables_dir, "messages"), landed, keyed)


def compare_tables(messages: DataFrame, landed: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per topic partition of a message log, how many of its rows two tables hold, and how many offsets only one has."""
    partition = ("topic", "kafka_partition")
    place = (*partition, "msg_offset")
    corrupt = F.col("_corrupt_record").isNotNull().cast("long")
    held = landed.select(*place, F.lit(1).alias("landed"), corrupt.alias("corrupt"), F.lit(0).alias("keyed")).union(
        keyed.select(*place, F.lit(0), F.lit(0), F.lit(1)))
    offsets = held.groupBy(*place).agg(*[F.sum(c).alias(c) for c in ("landed", "corrupt", "keyed")])
    parsed = F.col("landed") > F.col("corrupt")
    compared = offsets.groupBy(*partition).agg(
        *[F.sum(c).alias(f"n_{c}") for c in ("landed", "corrupt", "keyed")],
        F.count_if(parsed & (F.col("keyed") == 0)).alias("n_missing"),
        F.count_if(~parsed & (F.col("keyed") > 0)).alias("n_extra"))
    counts = ("n_landed", "n_corrupt", "n_keyed", "n_missing", "n_extra")
    read = messages.groupBy(*partition).agg(
        F.count("*").alias("n_messages"), F.count_if(~F.coalesce(has_content("value"), F.lit(False))).alias("n_skipped"))
    return read.join(compared, list(partition), "left").select(
        *partition, "n_messages", "n_skipped", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])


def ingest_messages_to_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every parsed message into a keyed table keyed by a hash of topic, partition and offset."""
    run = run_folder(spark, "keyed-messages")
    ingest.create_keyed_table(spark, f"{run}/table")
    _run(ingest.ingest_keyed(_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoint"))
    return ingest.read_keyed_table(spark, f"{run}/table")


def score_message_stream(spark: SparkSession, tables_dir: str, name: str = "DecisionTree") -> DataFrame:
    """Predicted label of every scorable message in the stream, from a model loaded once."""
    model = saved_model(spark, tables_dir, name)
    run = run_folder(spark, "scored-messages")
    _run(scoring.score_stream(_stream(spark, tables_dir), model, f"{run}/data", f"{run}/checkpoint"))
    empty = scoring.scored_messages(_no_messages(spark), model)
    return _read_back(spark, f"{run}/data", empty).select("topic", "kafka_partition", "msg_offset", "label",
                                                          "predicted_label")


def score_stream_with_chosen_features(spark: SparkSession, tables_dir: str,
                                      features: tuple[str, ...] = ("PetalLength", "PetalWidth"),
                                      name: str = "DecisionTree") -> DataFrame:
    """Train on chosen measurements only, save the model, and score the stream with the features the model names.

    A reading whose other measurements are missing or broken is trained on and scored all the same.
    """
    run = run_folder(spark, "chosen-features")
    train_and_save(rows_usable_for(observations(spark, tables_dir), features), name, f"{run}/models", features=features)
    model = load_model(f"{run}/models", name)
    _run(scoring.score_stream(_stream(spark, tables_dir), model, f"{run}/data", f"{run}/checkpoint"))
    empty = scoring.scored_messages(_no_messages(spark), model)
    return _read_back(spark, f"{run}/data", empty).select("topic", "kafka_partition", "msg_offset", "label",
                                                          "predicted_label")


def stream_accuracy_per_batch(spark: SparkSession, tables_dir: str, name: str = "DecisionTree") -> DataFrame:
    """Row count, accuracy and error rate per non-empty micro-batch of labelled scorable messages."""
    model = saved_model(spark, tables_dir, name)
    run = run_folder(spark, "batch-accuracy")
    _run(scoring.accuracy_per_batch(_stream(spark, tables_dir), model, f"{run}/metrics", f"{run}/checkpoint"))
    empty = spark.createDataFrame([], "batch_id bigint, n_rows bigint, accuracy double, error_rate double")
    return _read_back(spark, f"{run}/metrics", empty).select("batch_id", "n_rows", "accuracy", "error_rate")


def cumulative_stream_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running naive Bayes accuracy per topic over the labelled message stream (final totals)."""
    model = saved_model(spark, tables_dir, "NaiveBayes")
    run = run_folder(spark, "cumulative-accuracy")
    _run(scoring.cumulative_accuracy(_stream(spark, tables_dir), model, f"{run}/table", f"{run}/checkpoint"))
    return read_newest_batch(spark, f"{run}/table").select("topic", "n_rows", "n_correct", "accuracy")


def hourly_stream_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes accuracy per UTC hour of sender time, allowing six hours of lateness.

    The stream writes each hour once it is final. When the bounded run ends,
    the last hours are still open (within the lateness of the newest
    message); they are read from the query's state, so the result holds
    every hour.
    """
    model = saved_model(spark, tables_dir, "NaiveBayes")
    run = run_folder(spark, "hourly-accuracy")
    _run(scoring.hourly_accuracy(_stream(spark, tables_dir), model, f"{run}/final", f"{run}/checkpoint"))
    cols = ("window_start", "n_rows", "n_correct", "accuracy")
    empty = spark.createDataFrame([], "window_start timestamp, n_rows bigint, n_correct bigint, accuracy double")
    final = _read_back(spark, f"{run}/final", empty).select(*cols)
    return final.unionByName(scoring.open_hours(spark, f"{run}/checkpoint").select(*cols))


def ingest_volume_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct stations per topic in ten-minute windows, allowing six hours of lateness.

    Final windows come from the stream's output; windows still open at the
    end of the bounded run come from its state.
    """
    run = run_folder(spark, "volume")
    _run(windows.volume_per_window(_stream(spark, tables_dir), f"{run}/final", f"{run}/checkpoint"))
    cols = ("topic", "window_start", "n_rows", "n_stations")
    empty = spark.createDataFrame([], "topic string, window_start timestamp, n_rows bigint, n_stations bigint")
    final = _read_back(spark, f"{run}/final", empty).select(*cols)
    return final.unionByName(windows.open_windows(spark, f"{run}/checkpoint").select(*cols))


def latest_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's newest parsed reading from the stream, as a keyed table."""
    run = run_folder(spark, "latest-per-station")
    _run(windows.latest_per_station(_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoint"))
    return windows.read_latest_per_station(spark, f"{run}/table").select(*windows.LATEST_COLUMNS)


def land_train_score_end_to_end(spark: SparkSession, tables_dir: str, name: str = "DecisionTree") -> DataFrame:
    """Land the message stream, train on the landed readings, save and reload, score the keyed table.

    Training rows are landed readings that parsed, carry a label and have
    four usable measurements; replayed messages count as landed.
    """
    run = run_folder(spark, "end-to-end")
    landed = _read_back(spark, land_messages(spark, tables_dir, run), landed_messages(_no_messages(spark)))
    train = landed.where(F.col("_corrupt_record").isNull() & F.col(LABEL).isNotNull() & all_usable(PAYLOAD_FEATURES))
    train_and_save(train, name, f"{run}/models")
    model = load_model(f"{run}/models", name)
    pred = predict(model, scorable(specimens(spark, tables_dir))).where(F.col(LABEL).isNotNull())
    m = evaluate(pred).first()
    counts = landed.agg(
        F.count("*").alias("n_landed"),
        F.sum((F.col("_corrupt_record").isNull() & F.col(LABEL).isNotNull() & all_usable(PAYLOAD_FEATURES))
              .cast("int")).cast("bigint").alias("n_trained"),
    ).first()
    return spark.createDataFrame(
        [(counts["n_landed"], counts["n_trained"] or 0, m["n_rows"], m["accuracy"])],
        "n_landed bigint, n_trained bigint, n_scored bigint, accuracy double",
    )


# Reference SQL (DuckDB, tables registered as views under their names).

READ_MESSAGE_STREAM_SQL = q.utc_tables("SELECT topic, kafka_partition, msg_offset, msg_key, value, ts FROM messages")

INGEST_MESSAGES_TO_LANDED_TABLE_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte() + " SELECT topic, kafka_partition, msg_offset, msg_key, ts, "
    + ", ".join(q.FEATURES) + ", flower, value, _corrupt_record FROM pm"
)

INGEST_MESSAGES_TO_KEYED_TABLE_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte() + ", k AS (SELECT DISTINCT "
    "sha256(topic || ':' || CAST(kafka_partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR)) AS row_id, "
    "topic, kafka_partition, msg_offset, SepalLength AS sepal_length, SepalWidth AS sepal_width, "
    "PetalLength AS petal_length, PetalWidth AS petal_width, flower, msg_key AS station, ts "
    "FROM pm WHERE _corrupt_record IS NULL) SELECT * FROM k"
)

LATEST_READING_PER_STATION_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte() + ", r AS (SELECT *, row_number() OVER (PARTITION BY msg_key "
    "ORDER BY ts DESC, topic DESC, kafka_partition DESC, msg_offset DESC) AS rn FROM pm "
    "WHERE msg_key IS NOT NULL AND _corrupt_record IS NULL) "
    "SELECT msg_key, ts, topic, kafka_partition, msg_offset, " + ", ".join(q.FEATURES) + ", flower FROM r WHERE rn = 1"
)

INGEST_VOLUME_PER_WINDOW_SQL = q.utc_tables(
    "SELECT topic, time_bucket(INTERVAL 10 MINUTES, " + q.utc("ts") + ") AS window_start, count(*) AS n_rows, "
    "count(DISTINCT msg_key) AS n_stations FROM messages GROUP BY ALL"
)

_STREAM_NB = (
    "WITH " + q.usable_slots_cte() + ", " + q.parsed_messages_cte() + ", "
    "te AS (SELECT row_number() OVER () AS rid, topic, ts, flower AS label, PetalLength AS f0, PetalWidth AS f1, "
    "SepalLength AS f2, SepalWidth AS f3 FROM pm WHERE _corrupt_record IS NULL AND flower IS NOT NULL AND "
    + q.all_usable(q.FEATURES) + "), " + q.naive_bayes_ctes("us", "te", "rid")
    + ", pr AS (SELECT te.*, CAST(te.label = p.predicted_label AS INT) AS ok FROM te JOIN nb_p p ON p.rid = te.rid) "
)

CUMULATIVE_STREAM_ACCURACY_SQL = q.utc_tables(_STREAM_NB + (
    "SELECT topic, count(*) AS n_rows, CAST(sum(ok) AS BIGINT) AS n_correct, sum(ok) / count(*) AS accuracy "
    "FROM pr GROUP BY topic"
))

HOURLY_STREAM_ACCURACY_SQL = q.utc_tables(_STREAM_NB + (
    "SELECT date_trunc('hour', " + q.utc("ts") + ") AS window_start, count(*) AS n_rows, "
    "CAST(sum(ok) AS BIGINT) AS n_correct, sum(ok) / count(*) AS accuracy FROM pr GROUP BY ALL"
))
