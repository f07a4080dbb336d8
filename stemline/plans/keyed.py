"""Jobs over the keyed specimen table (``specimens``) and its change feed (``specimen_updates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.config import DEFAULT_CLASSIFIER, KEYED_TO_PAYLOAD, LABEL, PAYLOAD_FEATURES
from stemline.functions.checks import all_usable, keyed_reason
from stemline.functions.payload import encode_json
from stemline.operators import keyed
from stemline.operators.classifiers import load_model, predict
from stemline.operators.features import label_dictionary
from stemline.operators.metrics import evaluate
from stemline.operators.records import preview, rename_columns
from stemline.plans import sql_fragments as q
from stemline.plans.models import saved_model
from stemline.sources.buckets import read_bucket_table
from stemline.sources.sinks import publish_messages, read_version, write_version
from stemline.sources.tables import read_table, stream_table
from stemline.streaming.change_feed import PREDICTIONS, score_changes
from stemline.workspace import run_folder

KEYED_FEATURES = tuple(KEYED_TO_PAYLOAD)
# Default snapshot time, in UTC; passed to Spark as an instant so the session zone does not move it.
DEFAULT_AS_OF_UTC = "2026-03-09 00:00:00"
DEFAULT_AS_OF = DEFAULT_AS_OF_UTC.replace(" ", "T") + "Z"


def specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "specimens")


def specimen_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "specimen_updates")


def upsert_specimen_updates(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Apply the change feed to the keyed table and write the result as a new table version.

    The new version is written apart from its input; running the job again
    with the same feed produces the same rows.
    """
    cur = specimens(spark, tables_dir)
    result = keyed.upsert(cur, specimen_updates(spark, tables_dir))
    root = output or run_folder(spark, "specimens")
    write_version(result, root, 1)
    return read_version(spark, root)


def score_change_feed(spark: SparkSession, tables_dir: str, name: str = DEFAULT_CLASSIFIER) -> DataFrame:
    """Predicted label of every specimen after its change feed has arrived as a stream."""
    model = saved_model(spark, tables_dir, name)
    run = run_folder(spark, "predictions")
    updates = stream_table(spark, tables_dir, "specimen_updates", maxBytesPerTrigger=1 << 30)
    score_changes(specimens(spark, tables_dir), updates, model, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_bucket_table(spark, f"{run}/table").select(*PREDICTIONS)


def keyed_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The keyed table as it stood at ``as_of``: current rows plus the updates stamped up to then."""
    return keyed.snapshot_as_of(specimens(spark, tables_dir), specimen_updates(spark, tables_dir), as_of)


def specimen_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per specimen in the feed: versions, rows, seq range, last update time, labels, prior existence."""
    return keyed.change_history(specimen_updates(spark, tables_dir), specimens(spark, tables_dir))


def upsert_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of inserts, replacements, no-op updates and stale overwrites the feed would cause."""
    return keyed.upsert_summary(specimens(spark, tables_dir), specimen_updates(spark, tables_dir))


def validate_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed rows that cannot be scored or evaluated, with the first reason."""
    sp = specimens(spark, tables_dir)
    return sp.select("id", keyed_reason(KEYED_FEATURES).alias("reason")).where(F.col("reason").isNotNull())


def index_keyed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label dictionary of the keyed table: each exact label text with its frequency rank."""
    return label_dictionary(specimens(spark, tables_dir)).select("label", "label_index", "n_rows")


def preview_specimens(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` keyed rows with the smallest ids, in id order."""
    return preview(specimens(spark, tables_dir), n, order_by="id")


def specimen_messages(sp: DataFrame) -> DataFrame:
    """Keyed rows as keyed JSON messages: key = id, payload in the message field names."""
    fields = {p: F.col(k) for k, p in KEYED_TO_PAYLOAD.items()}
    payload = {name: fields[name] for name in PAYLOAD_FEATURES}
    payload[LABEL] = F.col(LABEL)
    payload["id"] = F.col("id")
    return sp.select(
        F.col("id").cast("string").alias("msg_key"),
        encode_json(payload, numeric=PAYLOAD_FEATURES).alias("value"),
    )


def publish_specimens_as_messages(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish every keyed row as a JSON message keyed by id (to a topic folder here), read back."""
    out = topic_dir or run_folder(spark, "topic-specimens")
    publish_messages(specimen_messages(specimens(spark, tables_dir)), format="parquet", path=out)
    return spark.read.parquet(out).select(F.col("key").alias("msg_key"), "value")


def scorable(sp: DataFrame) -> DataFrame:
    """Keyed rows renamed to model names whose four measurements are present, finite and not negative."""
    renamed = rename_columns(sp, KEYED_TO_PAYLOAD)
    return renamed.where(all_usable(PAYLOAD_FEATURES))


def export_keyed_table_for_training(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Labelled, usable keyed rows in the landed layout and names, written as a Parquet folder."""
    rows = scorable(specimens(spark, tables_dir)).where(F.col(LABEL).isNotNull())
    out = output or run_folder(spark, "specimens-for-training")
    rows.select("id", *PAYLOAD_FEATURES, LABEL, "station").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def keyed_predictions(spark: SparkSession, tables_dir: str, name: str = "DecisionTree",
                      model_root: str | None = None) -> DataFrame:
    """Scorable keyed rows with the saved model's predicted label (labelled or not)."""
    model = load_model(model_root, name) if model_root else saved_model(spark, tables_dir, name)
    return predict(model, scorable(specimens(spark, tables_dir)))


def predict_keyed_table(spark: SparkSession, tables_dir: str, name: str = "DecisionTree") -> DataFrame:
    """Predicted label of every scorable keyed row, from a saved and reloaded model."""
    pred = keyed_predictions(spark, tables_dir, name)
    return pred.select("id", F.col(LABEL).alias("label"), F.col("predictedLabel").alias("predicted_label"))


def score_keyed_table(spark: SparkSession, tables_dir: str, name: str = "DecisionTree") -> DataFrame:
    """Row count, accuracy and error rate of a saved model over the labelled scorable keyed rows."""
    pred = keyed_predictions(spark, tables_dir, name).where(F.col(LABEL).isNotNull())
    return evaluate(pred)


def naive_bayes_score_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes trained on every usable landed row, applied to every scorable keyed row."""
    pred = keyed_predictions(spark, tables_dir, "NaiveBayes")
    return pred.select("id", F.col(LABEL).alias("label"), F.col("predictedLabel").alias("predicted_label"))


# Reference SQL (DuckDB, tables registered as views under their names).

_COLS = "id, sepal_length, sepal_width, petal_length, petal_width, flower, station, seq, updated_at"
_MEAS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def _upsert_sql(where: str = "") -> str:
    return (
        f"WITH u AS (SELECT {_COLS} FROM specimen_updates {where}), "
        "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS r FROM u) "
        "WHERE r = 1) "
        f"SELECT {_COLS} FROM l UNION ALL SELECT {_COLS} FROM specimens WHERE id NOT IN (SELECT id FROM l)"
    )


UPSERT_SPECIMEN_UPDATES_SQL = q.utc_tables(_upsert_sql())

KEYED_SNAPSHOT_AS_OF_SQL = q.utc_tables(_upsert_sql(f"WHERE updated_at <= TIMESTAMP '{DEFAULT_AS_OF_UTC}'"))

SPECIMEN_CHANGE_HISTORY_SQL = q.utc_tables(
    "SELECT id, count(DISTINCT seq) AS n_versions, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq, "
    "arg_max(updated_at, seq) AS last_updated_at, count(DISTINCT flower) AS n_labels, "
    "id IN (SELECT id FROM specimens) AS existed FROM specimen_updates GROUP BY id"
)

UPSERT_BATCH_SUMMARY_SQL = q.utc_tables(
    "WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS r "
    "FROM specimen_updates) WHERE r = 1), "
    "j AS (SELECT l.*, c.id AS cid, c.seq AS cseq, "
    + " AND ".join(f"l.{c} IS NOT DISTINCT FROM c.{c}" for c in _COLS.split(", "))
    + " AS same FROM l LEFT JOIN specimens c ON c.id = l.id) "
    "SELECT (SELECT count(*) FROM specimen_updates) AS n_update_rows, count(*) AS n_ids_updated, "
    "count(*) FILTER (WHERE cid IS NULL) AS n_inserted, "
    "count(*) FILTER (WHERE cid IS NOT NULL AND NOT same) AS n_replaced, "
    "count(*) FILTER (WHERE cid IS NOT NULL AND same) AS n_same, "
    "count(*) FILTER (WHERE cid IS NOT NULL AND seq < cseq) AS n_stale FROM j"
)

VALIDATE_KEYED_TABLE_SQL = q.utc_tables(
    "SELECT id, reason FROM (SELECT id, CASE WHEN "
    + " OR ".join(f"{c} IS NULL" for c in _MEAS)
    + f" THEN 'missing_measurement' WHEN NOT {q.all_usable(_MEAS)} THEN 'bad_measurement' "
    "WHEN flower IS NULL THEN 'missing_label' END AS reason FROM specimens) WHERE reason IS NOT NULL"
)

INDEX_KEYED_LABELS_SQL = q.utc_tables(
    "SELECT label, CAST(row_number() OVER (ORDER BY n_rows DESC, label) - 1 AS INT) AS label_index, n_rows "
    "FROM (SELECT flower AS label, count(*) AS n_rows FROM specimens WHERE flower IS NOT NULL GROUP BY flower)"
)

PREVIEW_SPECIMENS_SQL = q.utc_tables(f"SELECT {_COLS} FROM specimens ORDER BY id LIMIT 20")

EXPORT_KEYED_TABLE_FOR_TRAINING_SQL = q.utc_tables(
    "SELECT id, sepal_length AS SepalLength, petal_length AS PetalLength, sepal_width AS SepalWidth, "
    f"petal_width AS PetalWidth, flower, station FROM specimens WHERE flower IS NOT NULL AND {q.all_usable(_MEAS)}"
)

NAIVE_BAYES_SCORE_KEYED_TABLE_SQL = q.utc_tables(
    "WITH " + q.usable_slots_cte() + ", "
    "te AS (SELECT id AS rid, flower AS label, petal_length AS f0, petal_width AS f1, sepal_length AS f2, "
    f"sepal_width AS f3 FROM specimens WHERE {q.all_usable(_MEAS)}), "
    + q.naive_bayes_ctes("us", "te", "rid")
    + " SELECT te.rid AS id, te.label, p.predicted_label FROM te JOIN nb_p p ON p.rid = te.rid"
)
