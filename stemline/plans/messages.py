"""Jobs over the message log (``messages``): payloads, ids, replays, offsets, validation, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.config import LABEL, PAYLOAD_FEATURES
from stemline.functions.checks import message_reason
from stemline.functions.text import has_content, usable_measurement
from stemline.functions.time import utc_day, utc_hour
from stemline.operators import offsets, profile
from stemline.operators.records import (
    landed_messages,
    message_values,
    parse_messages,
    readings_in_arrays,
    unpivot_features,
    with_row_id,
)
from stemline.plans import sql_fragments as q
from stemline.plans.landed import observations, usable_rows
from stemline.sources.sinks import append_new, write_outcomes
from stemline.sources.tables import read_table, shared_copy
from stemline.workspace import run_folder


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def message_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-blank payload with its topic, partition and offset; replays kept."""
    return message_values(message_log(spark, tables_dir))


def message_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable surrogate id per message from topic, partition and offset (same on every replay)."""
    log = message_log(spark, tables_dir).where(has_content("value"))
    return with_row_id(log).select("topic", "kafka_partition", "msg_offset", "row_id")


def dedupe_replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset), with how many copies the log held."""
    return offsets.dedupe_messages(message_log(spark, tables_dir))


RECOVERED_COLUMNS = (*offsets.KEY, "element_no", "msg_key", "ts", *PAYLOAD_FEATURES, LABEL)


def recover_from_arrays(corrupt: DataFrame, recovered: str, quarantine: str) -> None:
    """Append the readings in messages that hold a JSON array to one folder, and all other messages to another.

    Takes messages that landing set aside. Copies of a message count once, and a second run adds nothing.
    """
    one_each = corrupt.groupBy(*offsets.KEY).agg(F.min(F.struct("ts", "msg_key", "value")).alias("m")).select(*offsets.KEY, "m.*")
    readings = shared_copy(readings_in_arrays(one_each).select(*RECOVERED_COLUMNS))
    append_new(readings, recovered, [*offsets.KEY, "element_no"])
    append_new(one_each.join(readings.select(*offsets.KEY), list(offsets.KEY), "left_anti"), quarantine, list(offsets.KEY))


def recover_batched_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Readings that landing could not parse because one message packs several into a JSON array."""
    out = output or run_folder(spark, "recovered")
    parsed = parse_messages(message_log(spark, tables_dir).where(has_content("value")))
    corrupt = parsed.where(F.col("_corrupt_record").isNotNull()).select(*offsets.KEY, "ts", "msg_key", "value")
    recover_from_arrays(shared_copy(corrupt), f"{out}/readings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings").select(*RECOVERED_COLUMNS)


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets consumed per topic partition: range, rows, distinct offsets and offsets missing."""
    return offsets.offset_ranges(message_log(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of offsets missing inside a topic partition's consumed range."""
    return offsets.offset_gaps(message_log(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Messages lagging earlier-offset messages of their partition by more than the threshold."""
    return offsets.late_messages(message_log(spark, tables_dir), threshold_seconds)


def top_stations_by_messages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The stations sending the most distinct messages, with their share of all traffic."""
    distinct = message_log(spark, tables_dir).groupBy(*offsets.KEY).agg(F.any_value("msg_key", True).alias("msg_key"))
    return profile.top_keys(distinct, k)


def approx_stations_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct stations per topic and UTC day (HyperLogLog++ sketch)."""
    log = message_log(spark, tables_dir)
    return log.groupBy("topic", utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("msg_key", rsd).alias("n_stations"),
    )


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank messages parsed as landed readings (corrupt payloads kept)."""
    return landed_messages(message_log(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per topic and exact label text, with each label's share of the topic.

    Rows are counted per (topic, label, parsed-or-corrupt) and corrupt
    groups dropped afterwards: a filter on a parsed column would be pushed
    below the parse and make Spark parse every payload twice.
    """
    parsed = parsed_messages(spark, tables_dir)
    counts = parsed.groupBy("topic", F.col(LABEL).alias("label"),
                            F.col("_corrupt_record").isNull().alias("parsed")).agg(F.count("*").alias("n_rows"))
    return profile.label_shares(counts.where("parsed").drop("parsed"), counted=True)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label texts of the message log grouped by folded form (case, accents, surrounding space).

    Shows which spellings of one label arrive and how often, so variants can
    be mapped before they reach training or scoring as unknown labels.
    """
    return profile.label_variants(parsed_messages(spark, tables_dir))


def payload_type_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each payload field arrives per UTC day: missing, null, integer, decimal, string or other."""
    return profile.type_drift(message_log(spark, tables_dir))


def infer_message_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One widened type per top-level payload field over the whole log, with presence counts."""
    return profile.infer_schema(message_log(spark, tables_dir))


def with_reasons(log: DataFrame) -> DataFrame:
    """Every message row parsed, with the first reason it is unusable (null when usable)."""
    return parse_messages(log).withColumn("reason", message_reason(PAYLOAD_FEATURES))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Messages that cannot give a usable labelled reading, with the first reason.

    Good and quarantined rows are written apart in one pass
    (``outcome=good`` / ``outcome=quarantined``); good rows are unchanged.
    """
    log = message_log(spark, tables_dir)
    staged = with_reasons(log).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "good").otherwise("quarantined")
    )
    out = output or run_folder(spark, "messages-checked")
    write_outcomes(staged.select(*log.columns, "reason", "outcome"), out)
    bad = spark.read.parquet(out).where(F.col("outcome") == "quarantined")
    return bad.select("topic", "kafka_partition", "msg_offset", "reason", "value")


REASONS = ("null_value", "blank_value", "not_one_object", "missing_measurement", "bad_measurement", "missing_label")


def station_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending station: messages, usable ones, and how many fail for each reason.

    One pre-combined aggregation over all message rows (replays count), so a
    station sending a large share of traffic costs one row per partition
    before the shuffle. A null station is its own row.
    """
    r = with_reasons(message_log(spark, tables_dir))
    counts = [F.sum(F.col("reason").eqNullSafe(x).cast("int")).cast("bigint").alias(f"n_{x}") for x in REASONS]
    return r.groupBy(F.col("msg_key").alias("station")).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("reason").isNull().cast("int")).cast("bigint").alias("n_ok"),
        *counts,
    ).withColumn("ok_share", F.col("n_ok") / F.col("n_rows"))


def ingest_errors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic, UTC hour and validation outcome ('ok' or the first failing reason)."""
    r = with_reasons(message_log(spark, tables_dir))
    return r.groupBy(
        "topic",
        utc_hour("ts").alias("window_start"),
        F.coalesce("reason", F.lit("ok")).alias("reason"),
    ).agg(F.count("*").alias("n_rows"))


def unseen_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message labels that no usable training row carries, with counts and first sighting.

    Both sides are reduced to one row per label before the anti join, so the
    join only ever sees the (small) sets of distinct labels.
    """
    train_labels = usable_rows(observations(spark, tables_dir)).select(F.col(LABEL).alias("label")).distinct()
    msgs = parsed_messages(spark, tables_dir)
    per_label = msgs.groupBy(F.col(LABEL).alias("label")).agg(
        F.count("*").alias("n_rows"), F.min("ts").alias("first_ts")
    ).where(F.col("label").isNotNull())
    return per_label.join(train_labels, "label", "left_anti")


def daily_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measurement per UTC day of the message log next to its training mean."""
    msgs = parsed_messages(spark, tables_dir).select(utc_day("ts").alias("day"), *PAYLOAD_FEATURES)
    long = unpivot_features(msgs, ["day"]).where(usable_measurement("value"))
    daily = long.groupBy("day", "feature").agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
    train = unpivot_features(usable_rows(observations(spark, tables_dir)).select("obs_id", *PAYLOAD_FEATURES),
                             ["obs_id"])
    train_means = train.groupBy("feature").agg(F.avg("value").alias("train_mean"))
    return daily.join(F.broadcast(train_means), "feature", "left").select(
        "day", "feature", "n", "mean", "train_mean", (F.col("mean") - F.col("train_mean")).alias("shift")
    )


def station_silences(spark: SparkSession, tables_dir: str, limit_hours: float = 24.0) -> DataFrame:
    """Periods in which a station sent nothing for longer than allowed, open ones included."""
    return profile.silences(message_log(spark, tables_dir), limit_hours)


def station_drift_alerts(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Stations whose daily mean of a measurement leaves the range expected from the training table."""
    training = usable_rows(observations(spark, tables_dir))
    return profile.station_drift(parsed_messages(spark, tables_dir), training, z)


# Reference SQL (DuckDB, tables registered as views under their names).

_KEY = "topic, kafka_partition, msg_offset"

MESSAGE_PAYLOADS_SQL = q.utc_tables(f"SELECT {_KEY}, value FROM messages WHERE {q.has_content('value')}")

MESSAGE_ROW_IDS_SQL = q.utc_tables(
    f"SELECT {_KEY}, sha256(topic || ':' || CAST(kafka_partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR)) "
    f"AS row_id FROM messages WHERE {q.has_content('value')}"
)

DEDUPE_REPLAYED_MESSAGES_SQL = q.utc_tables(
    f"SELECT {_KEY}, any_value(msg_key) AS msg_key, any_value(value) AS value, any_value(ts) AS ts, "
    f"count(*) AS n_copies FROM messages GROUP BY {_KEY}"
)

PARTITION_OFFSET_RANGES_SQL = q.utc_tables(
    "SELECT topic, kafka_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset, "
    "count(*) AS n_rows, count(DISTINCT msg_offset) AS n_offsets, "
    "max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS n_missing "
    "FROM messages GROUP BY topic, kafka_partition"
)

_ELEMENT = "json_extract(value, '$[' || element_no || ']')"

RECOVER_BATCHED_READINGS_SQL = q.utc_tables(
    "WITH a AS (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_key, ts, value FROM messages "
    "WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END), "
    "n AS (SELECT *, unnest(range(json_array_length(value)::BIGINT))::INT AS element_no FROM a), "
    f"e AS (SELECT * REPLACE ({_ELEMENT} AS value) FROM n) "
    "SELECT topic, kafka_partition, msg_offset, element_no, msg_key, ts, "
    + ", ".join(f"{q.json_measurement('value', f)} AS {f}" for f in q.FEATURES)
    + f", {q.json_label('value')} AS flower FROM e WHERE json_type(value) = 'OBJECT'"
)

OFFSET_GAPS_SQL = q.utc_tables(
    "WITH d AS (SELECT DISTINCT topic, kafka_partition, msg_offset FROM messages), "
    "l AS (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset) AS prev FROM d) "
    "SELECT topic, kafka_partition, prev + 1 AS gap_start, msg_offset - 1 AS gap_end, "
    "msg_offset - prev - 1 AS gap_size FROM l WHERE msg_offset - prev > 1"
)

LATE_MESSAGE_REPORT_SQL = q.utc_tables(
    f"WITH d AS (SELECT {_KEY}, any_value(msg_key) AS msg_key, any_value(ts) AS ts FROM messages GROUP BY {_KEY}), "
    "p AS (SELECT *, max(ts) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts FROM d) "
    f"SELECT {_KEY}, msg_key, ts, prev_max_ts, (epoch_us(prev_max_ts) - epoch_us(ts)) / 1e6 AS lag_seconds "
    "FROM p WHERE (epoch_us(prev_max_ts) - epoch_us(ts)) / 1e6 > 60"
)

TOP_STATIONS_BY_MESSAGES_SQL = q.utc_tables(
    f"WITH d AS (SELECT {_KEY}, any_value(msg_key) AS msg_key FROM messages GROUP BY {_KEY}), "
    "c AS (SELECT msg_key, count(*) AS n_messages FROM d GROUP BY msg_key), "
    "t AS (SELECT sum(n_messages) AS total FROM c) "
    "SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, msg_key) AS INT) AS rank, msg_key, n_messages, "
    "n_messages / total AS share FROM c, t WHERE msg_key IS NOT NULL ORDER BY n_messages DESC, msg_key LIMIT 10"
)

LABEL_DISTRIBUTION_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte() + ", c AS (SELECT topic, flower AS label, count(*) AS n_rows FROM pm "
    "WHERE _corrupt_record IS NULL GROUP BY topic, flower) "
    "SELECT topic, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY topic) AS share FROM c"
)

_REASON = (
    "CASE WHEN value IS NULL THEN 'null_value' "
    f"WHEN NOT {q.has_content('value')} THEN 'blank_value' "
    "WHEN _corrupt_record IS NOT NULL THEN 'not_one_object' "
    "WHEN " + " OR ".join(f"{f} IS NULL" for f in q.FEATURES) + " THEN 'missing_measurement' "
    f"WHEN NOT {q.all_usable(q.FEATURES)} THEN 'bad_measurement' "
    "WHEN flower IS NULL THEN 'missing_label' END"
)

QUARANTINE_BAD_MESSAGES_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte("pm", keep_blank=True) + f", r AS (SELECT *, {_REASON} AS reason FROM pm) "
    f"SELECT {_KEY}, reason, value FROM r WHERE reason IS NOT NULL"
)

INGEST_ERRORS_PER_HOUR_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte("pm", keep_blank=True) + f", r AS (SELECT *, {_REASON} AS reason FROM pm) "
    "SELECT topic, date_trunc('hour', " + q.utc("ts") + ") AS window_start, coalesce(reason, 'ok') AS reason, "
    "count(*) AS n_rows FROM r GROUP BY ALL"
)

UNSEEN_LABEL_REPORT_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte() + ", " + q.status_cte() + ", "
    "tl AS (SELECT DISTINCT flower FROM st WHERE status = 'ok') "
    "SELECT flower AS label, count(*) AS n_rows, min(ts) AS first_ts FROM pm "
    "WHERE flower IS NOT NULL AND flower NOT IN (SELECT flower FROM tl) GROUP BY flower"
)

DAILY_FEATURE_MEANS_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte() + ", " + q.status_cte() + ", "
    "mu AS (UNPIVOT (SELECT CAST(" + q.utc("ts") + " AS DATE) AS day, " + ", ".join(q.FEATURES) + " FROM pm) "
    "ON " + ", ".join(q.FEATURES) + " INTO NAME feature VALUE value), "
    "tu AS (UNPIVOT (SELECT " + ", ".join(f"d_{f} AS {f}" for f in q.FEATURES) + " FROM st WHERE status = 'ok') "
    "ON " + ", ".join(q.FEATURES) + " INTO NAME feature VALUE value), "
    "tm AS (SELECT feature, avg(value) AS train_mean FROM tu GROUP BY feature), "
    "dm AS (SELECT day, feature, count(*) AS n, avg(value) AS mean FROM mu WHERE " + q.usable("value")
    + " GROUP BY day, feature) "
    "SELECT day, feature, n, mean, train_mean, mean - train_mean AS shift FROM dm LEFT JOIN tm USING (feature)"
)

_KIND = (
    "CASE WHEN k IS NULL THEN 'missing' WHEN k = 'NULL' THEN 'null' "
    "WHEN k IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer' WHEN k = 'DOUBLE' THEN 'decimal' "
    "WHEN k = 'VARCHAR' THEN 'string' ELSE 'other' END"
)

PAYLOAD_TYPE_DRIFT_BY_DAY_SQL = q.utc_tables(
    "WITH o AS (SELECT CAST(" + q.utc("ts") + " AS DATE) AS day, value FROM messages WHERE "
    + q.is_object("value") + "), "
    "k AS (" + " UNION ALL ".join(
        f"SELECT day, '{f}' AS field, json_type(value, '$.{f}') AS k FROM o" for f in (*q.FEATURES, "flower")
    ) + ") "
    f"SELECT day, field, {_KIND} AS kind, count(*) AS n_rows FROM k GROUP BY ALL"
)

INFER_MESSAGE_SCHEMA_SQL = q.utc_tables(
    "WITH o AS (SELECT value FROM messages WHERE " + q.is_object("value") + "), "
    "f AS (SELECT value, unnest(json_keys(value)) AS field FROM o), "
    "k AS (SELECT field, json_type(value, '$.\"' || field || '\"') AS k FROM f), "
    "c AS (SELECT field, count(*) AS n_present, count(*) FILTER (WHERE k = 'NULL') AS n_null, "
    "count(*) FILTER (WHERE k IN ('UBIGINT', 'BIGINT', 'HUGEINT')) AS n_int, "
    "count(*) FILTER (WHERE k = 'DOUBLE') AS n_dec, count(*) FILTER (WHERE k = 'VARCHAR') AS n_str, "
    "count(*) FILTER (WHERE k = 'OBJECT') AS n_obj, count(*) FILTER (WHERE k = 'BOOLEAN') AS n_bool, "
    "count(*) FILTER (WHERE k = 'ARRAY') AS n_arr FROM k GROUP BY field) "
    "SELECT field, CASE WHEN n_present = n_null THEN 'string' WHEN n_str > 0 THEN 'string' "
    "WHEN n_int = n_present - n_null THEN 'bigint' WHEN n_int + n_dec = n_present - n_null THEN 'double' "
    "WHEN n_obj = n_present - n_null THEN 'struct' WHEN n_bool = n_present - n_null THEN 'boolean' "
    "WHEN n_arr = n_present - n_null THEN 'array' ELSE 'string' END AS spark_type, n_present, n_null FROM c"
)

LABEL_VARIANTS_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte() + ", t AS (SELECT flower AS label, count(*) AS n_rows FROM pm "
    "WHERE flower IS NOT NULL GROUP BY flower), "
    "f AS (SELECT *, lower(regexp_replace(strip_accents(label), '^\\s+|\\s+$', '', 'g')) AS folded FROM t) "
    "SELECT folded, label, n_rows, count(*) OVER (PARTITION BY folded) AS n_variants, "
    "n_rows / sum(n_rows) OVER (PARTITION BY folded) AS share_of_form FROM f"
)

STATION_QUALITY_REPORT_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte("pm", keep_blank=True) + f", r AS (SELECT *, {_REASON} AS reason FROM pm) "
    "SELECT msg_key AS station, count(*) AS n_rows, count(*) FILTER (WHERE reason IS NULL) AS n_ok, "
    + ", ".join(f"count(*) FILTER (WHERE reason = '{x}') AS n_{x}" for x in REASONS)
    + ", count(*) FILTER (WHERE reason IS NULL) / count(*) AS ok_share FROM r GROUP BY msg_key"
)

STATION_SILENCES_SQL = q.utc_tables(
    "WITH t AS (SELECT DISTINCT msg_key, ts AS silent_from FROM messages WHERE msg_key IS NOT NULL), "
    "s AS (SELECT *, lead(silent_from) OVER (PARTITION BY msg_key ORDER BY silent_from) AS silent_until FROM t), "
    "h AS (SELECT *, (epoch_us(coalesce(silent_until, (SELECT max(ts) FROM messages))) - epoch_us(silent_from)) / 3.6e9 "
    "AS hours FROM s) SELECT * FROM h WHERE hours > 24"
)

STATION_DRIFT_ALERTS_SQL = q.utc_tables(
    "WITH " + q.parsed_messages_cte() + ", " + q.status_cte() + ", "
    "mu AS (UNPIVOT (SELECT msg_key AS station, CAST(" + q.utc("ts") + " AS DATE) AS day, " + ", ".join(q.FEATURES)
    + " FROM pm WHERE msg_key IS NOT NULL) ON " + ", ".join(q.FEATURES) + " INTO NAME feature VALUE value), "
    "tu AS (UNPIVOT (SELECT " + ", ".join(f"d_{f} AS {f}" for f in q.FEATURES) + " FROM st WHERE status = 'ok') "
    "ON " + ", ".join(q.FEATURES) + " INTO NAME feature VALUE value), "
    "e AS (SELECT feature, avg(value) AS m, stddev_samp(value) AS s FROM tu GROUP BY feature), "
    "d AS (SELECT station, day, feature, count(*) AS n, avg(value) AS mean FROM mu WHERE " + q.usable("value")
    + " GROUP BY station, day, feature), "
    "r AS (SELECT station, day, feature, n, mean, m - 3 * s / sqrt(n) AS range_low, m + 3 * s / sqrt(n) AS range_high "
    "FROM d JOIN e USING (feature)) SELECT * FROM r WHERE mean < range_low OR mean > range_high"
)
