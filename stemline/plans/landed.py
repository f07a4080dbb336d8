"""Jobs over the landed reading table (``observations``): casting, validation, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemline.config import LABEL, PAYLOAD_FEATURES, SLOT_ORDER
from stemline.functions.checks import observation_status
from stemline.functions.text import folded_label, has_content, number_from_text
from stemline.operators.features import assemble_features, categorical_codes, features_as_array
from stemline.operators.records import cast_features, spread, unpivot_features
from stemline.plans import sql_fragments as q
from stemline.sources.sinks import compact_folder
from stemline.sources.tables import read_table, table_path
from stemline.workspace import run_folder

LANDED_COLUMNS = (
    "obs_id", "batch_id", "SepalLength", "PetalLength", "SepalWidth", "PetalWidth",
    "flower", "station", "_corrupt_record", "landed_at",
)

# The landed table with its measurements as numbers, as a DDL string.
TYPED_SCHEMA = (
    "obs_id bigint, batch_id bigint, SepalLength double, PetalLength double, SepalWidth double, PetalWidth double, "
    "flower string, station string, _corrupt_record string, landed_at timestamp"
)


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed reading table of a folder of tables."""
    return read_table(spark, tables_dir, "observations")


def with_status(obs: DataFrame) -> DataFrame:
    """Landed rows with measurements as doubles and a ``status`` column."""
    cast = cast_features(spread(obs))
    return cast.withColumn("status", observation_status(PAYLOAD_FEATURES))


def usable_rows(obs: DataFrame) -> DataFrame:
    """Landed rows fit for training (status 'ok'), measurements as doubles; copies kept."""
    return with_status(obs).where(F.col("status") == "ok").drop("status")


def rows_usable_for(obs: DataFrame, features) -> DataFrame:
    """Labelled landed rows whose given measurements are all usable, as doubles; other measurements do not matter."""
    return cast_features(obs, features).where(observation_status(features) == "ok").select(*features, LABEL)


def cast_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement text of every landed row as doubles (null where it is not a number)."""
    obs = observations(spark, tables_dir)
    return cast_features(obs).select("obs_id", "batch_id", *PAYLOAD_FEATURES)


def validate_observations(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Status of every landed row; rows that are not 'ok' are written to a quarantine table.

    One pass writes all rows partitioned by outcome, so the quarantine table
    (``outcome=quarantined``) and the clean rows (``outcome=ok``) come from the
    same scan. Rows are written as they landed, so the quarantine shows the
    text that failed.
    """
    obs = observations(spark, tables_dir)
    staged = obs.withColumn("status", status_of_text(obs))
    out = quarantine or run_folder(spark, "observations-checked")
    (
        staged.withColumn("outcome", F.when(F.col("status") == "ok", "ok").otherwise("quarantined"))
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(out)
    )
    return spark.read.parquet(out).select("obs_id", "batch_id", "status")


def dedupe_landed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed row per reading: the copy with the smallest batch_id, then earliest landed_at.

    Remaining ties go to the smallest column values in table order. The
    choice is a ``min`` over a struct, which Spark pre-aggregates on the map
    side, so a reading landed many times never gathers in one task.
    """
    return first_landed(observations(spark, tables_dir))


def first_landed(obs: DataFrame) -> DataFrame:
    """The first landed row of each reading among the given ones (see ``dedupe_landed_observations``)."""
    rest = [c for c in LANDED_COLUMNS if c not in ("obs_id", "batch_id", "landed_at")]
    pick = F.min(F.struct("batch_id", "landed_at", *rest)).alias("m")
    return obs.groupBy("obs_id").agg(pick).select(
        "obs_id", "m.batch_id", *[f"m.{c}" for c in rest[:-1]], "m._corrupt_record", "m.landed_at"
    ).select(*LANDED_COLUMNS)


def build_clean_training_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One usable row per reading, with typed measurements and one spelling per label, as a table to train on.

    Of a reading's usable copies the first one counts, in the order of ``dedupe_landed_observations``. Rows that cannot
    be used are written apart as they landed, with the reason.
    """
    out = output or run_folder(spark, "training")
    obs = observations(spark, tables_dir)
    blank = F.when(~has_content(LABEL), F.lit("blank_label")).otherwise("ok")
    reason = F.when(F.col("status") == "ok", blank).otherwise(F.col("status"))
    checked = obs.withColumn("status", status_of_text(obs)).withColumn("reason", reason).drop("status")
    checked.where("reason <> 'ok'").write.mode("overwrite").parquet(f"{out}/unusable")
    first = first_landed(checked.where("reason = 'ok'"))
    clean = cast_features(first).withColumn(LABEL, folded_label(LABEL))
    clean.select("obs_id", *PAYLOAD_FEATURES, LABEL, "station", "landed_at").write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def landed_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing batch: rows, usable, corrupt, unusable, unlabelled, first landing time, re-landed rows.

    Re-landed rows are found by first reducing to one row per (obs_id,
    batch_id), so the per-reading window only sees a reading's distinct
    batches, never all of its copies.
    """
    st = with_status(observations(spark, tables_dir))
    per_batch = st.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.sum((F.col("status") == "ok").cast("int")).cast("bigint").alias("n_ok"),
        F.sum((F.col("status") == "corrupt").cast("int")).cast("bigint").alias("n_corrupt"),
        F.sum((F.col("status") == "unusable_measurement").cast("int")).cast("bigint").alias("n_unusable"),
        F.sum((F.col("status") == "missing_label").cast("int")).cast("bigint").alias("n_missing_label"),
        F.min("landed_at").alias("first_landed_at"),
    )
    pairs = st.groupBy("obs_id", "batch_id").agg(F.count("*").alias("n"))
    first = F.min("batch_id").over(Window.partitionBy("obs_id"))
    relanded = (
        pairs.withColumn("first_batch", first)
        .where(F.col("batch_id") > F.col("first_batch"))
        .groupBy("batch_id")
        .agg(F.sum("n").cast("bigint").alias("n_relanded"))
    )
    return per_batch.join(relanded, "batch_id", "left").select(
        "batch_id", "n_rows", "n_ok", "n_corrupt", "n_unusable", "n_missing_label", "first_landed_at",
        F.coalesce("n_relanded", F.lit(0)).cast("bigint").alias("n_relanded"),
    )


def feature_vectors(obs: DataFrame) -> DataFrame:
    """obs_id, the four-slot vector in model slot order as an array, and the label text."""
    usable = usable_rows(obs)
    vec = assemble_features(usable, SLOT_ORDER, "fv")
    return features_as_array(vec, "fv", "features").select("obs_id", "features", F.col(LABEL).alias("label"))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vector and label of each usable landed row, in the model's slot order."""
    return feature_vectors(observations(spark, tables_dir))


def categorical_feature_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vector slots have at most four distinct values, with their category codes."""
    return categorical_codes(feature_vectors(observations(spark, tables_dir)))


def _long_usable(obs: DataFrame) -> DataFrame:
    usable = usable_rows(obs).select(F.col(LABEL).alias("label"), *PAYLOAD_FEATURES)
    return unpivot_features(usable, ["label"])


def feature_summary_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each feature per label."""
    long = _long_usable(observations(spark, tables_dir))
    return long.groupBy("label", "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def feature_quantiles_by_label(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each feature per label (rank error about n / accuracy).

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across partitions, so a dominant label costs no more memory than
    a small one.
    """
    long = _long_usable(observations(spark, tables_dir))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        long.groupBy("label", "feature")
        .agg(F.count("value").alias("n"), q.alias("q"))
        .select("label", "feature", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                F.col("q")[2].alias("q75"))
    )


def status_of_text(obs: DataFrame):
    """Status of landed rows computed from their measurement text, leaving the text as it is."""
    return observation_status([number_from_text(F.col(c)) for c in PAYLOAD_FEATURES])


def stratified_sample(obs: DataFrame, fractions: dict[str, float] | float, seed: int) -> DataFrame:
    """Keep each usable row independently with its label's fraction (labels not listed: 0).

    Rows come back unchanged. Each draw is a hash of the seed, the row's values
    and, among fully equal rows, the number of the copy, so the same seed over
    the same rows gives the same sample however they are stored or split.
    """
    if isinstance(fractions, dict):
        frac = F.lit(0.0)
        for lab, p in fractions.items():
            frac = F.when(F.col(LABEL) == F.lit(lab), F.lit(float(p))).otherwise(frac)
    else:
        frac = F.lit(float(fractions))
    ok = obs.where(status_of_text(obs) == "ok")
    copies = ok.groupBy(*obs.columns).agg(F.count("*").alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *obs.columns), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return numbered.where(draw < frac).select(*obs.columns)


def stratified_training_sample(spark: SparkSession, tables_dir: str, fractions: dict[str, float] | float = 0.5,
                               seed: int = 42) -> DataFrame:
    """Per-label random sample of usable landed rows (by default half of every label)."""
    return stratified_sample(observations(spark, tables_dir), fractions, seed)


def compact_landed_folder(spark: SparkSession, tables_dir: str, target_file_bytes: int = 128 * 1024 * 1024,
                          output: str | None = None) -> DataFrame:
    """Rewrite the landed table into fewer, larger files and read the new version back."""
    out = output or run_folder(spark, "observations-compacted")
    version = compact_folder(spark, table_path(tables_dir, "observations"), out, target_file_bytes)
    return spark.read.parquet(version)


# Reference SQL (DuckDB, tables registered as views under their names).

CAST_MEASUREMENTS_SQL = q.utc_tables(
    "SELECT obs_id, batch_id, " + ", ".join(f"{q.num(f)} AS {f}" for f in q.FEATURES) + " FROM observations"
)

VALIDATE_OBSERVATIONS_SQL = q.utc_tables("WITH " + q.status_cte() + " SELECT obs_id, batch_id, status FROM st")

DEDUPE_LANDED_OBSERVATIONS_SQL = q.utc_tables(
    "SELECT obs_id, batch_id, SepalLength, PetalLength, SepalWidth, PetalWidth, flower, station, "
    "_corrupt_record, landed_at FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY batch_id, "
    "landed_at, SepalLength NULLS FIRST, PetalLength NULLS FIRST, SepalWidth NULLS FIRST, "
    "PetalWidth NULLS FIRST, flower NULLS FIRST, station NULLS FIRST, _corrupt_record NULLS FIRST) AS r "
    "FROM observations) WHERE r = 1"
)

LANDED_BATCH_REPORT_SQL = q.utc_tables(
    "WITH " + q.status_cte() + ", fb AS (SELECT obs_id, min(batch_id) AS first_batch FROM observations GROUP BY obs_id) "
    "SELECT batch_id, count(*) AS n_rows, "
    "count(*) FILTER (WHERE status = 'ok') AS n_ok, "
    "count(*) FILTER (WHERE status = 'corrupt') AS n_corrupt, "
    "count(*) FILTER (WHERE status = 'unusable_measurement') AS n_unusable, "
    "count(*) FILTER (WHERE status = 'missing_label') AS n_missing_label, "
    "min(landed_at) AS first_landed_at, "
    "count(*) FILTER (WHERE batch_id > first_batch) AS n_relanded "
    "FROM st JOIN fb USING (obs_id) GROUP BY batch_id"
)

BUILD_CLEAN_TRAINING_TABLE_SQL = q.utc_tables(
    "WITH " + q.status_cte() + ", r AS (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY batch_id, landed_at, "
    + ", ".join(f"{c} NULLS FIRST" for c in (*q.FEATURES, "flower", "station"))
    + f") AS r FROM st WHERE status = 'ok' AND {q.has_content('flower')}) SELECT obs_id, "
    + ", ".join(f"d_{f} AS {f}" for f in q.FEATURES)
    + ", regexp_replace(strip_accents(lower(flower)), '^\\s+|\\s+$', '', 'g') AS flower, station, landed_at FROM r WHERE r = 1"
)

FEATURE_SUMMARY_BY_LABEL_SQL = q.utc_tables(
    "WITH " + q.status_cte() + ", u AS (SELECT flower AS label, "
    + ", ".join(f"d_{f} AS {f}" for f in q.FEATURES)
    + " FROM st WHERE status = 'ok'), x AS (UNPIVOT u ON "
    + ", ".join(q.FEATURES)
    + " INTO NAME feature VALUE value) SELECT label, feature, count(value) AS n, avg(value) AS mean, "
    "stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value FROM x GROUP BY label, feature"
)

ASSEMBLE_FEATURE_VECTORS_SQL = q.utc_tables(
    "WITH " + q.status_cte() + " SELECT obs_id, ["
    + ", ".join(f"d_{f}" for f in q.SLOTS)
    + "] AS features, flower AS label FROM st WHERE status = 'ok'"
)

CATEGORICAL_FEATURE_CODES_SQL = q.utc_tables(
    "WITH " + q.status_cte() + ", v AS (UNPIVOT (SELECT "
    + ", ".join(f"d_{f} AS s{i}" for i, f in enumerate(q.SLOTS))
    + " FROM st WHERE status = 'ok') ON s0, s1, s2, s3 INTO NAME slot VALUE value), "
    "d AS (SELECT DISTINCT slot, value FROM v), "
    "c AS (SELECT slot, count(*) AS n_distinct, list(value ORDER BY value <> 0, value) AS vals FROM d GROUP BY slot), "
    "names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('s{i}', {i}, '{f}')" for i, f in enumerate(q.SLOTS))
    + ") AS t(slot, slot_no, feature)) "
    "SELECT CAST(names.slot_no AS INT) AS slot, names.feature, coalesce(c.n_distinct, 0) AS n_distinct, "
    "coalesce(c.n_distinct, 0) <= 4 AS categorical, "
    "CASE WHEN coalesce(c.n_distinct, 0) <= 4 THEN coalesce(c.vals, []) ELSE [] END AS codes "
    "FROM names LEFT JOIN c USING (slot)"
)
