"""Writers: Parquet appends, versioned keyed tables, compaction and message publishing.

Tables that are rewritten (such as compacted folders) are kept as
numbered versions under one root. A version is written to its own folder
through Spark's commit protocol and only then marked complete, so readers
see either the old version or the new one, never a mix, and a failed write
leaves nothing a reader would pick up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stemline.workspace import list_dir, path_exists, read_marker, total_bytes, write_marker

_DONE = "_VERSION_DONE"
_LATEST = "_LATEST"


def append_parquet(df: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None,
                   partition_by: list[str] | None = None):
    """Append rows to a Parquet folder.

    A table is appended in one write. A stream needs ``checkpoint`` and goes
    through the file sink, whose log makes a restart add nothing; the query
    handle is returned.
    """
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming append needs a checkpoint location")
        check_output_owner(df.sparkSession, path, checkpoint)
        w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w = w.trigger(**(trigger or {"availableNow": True}))
        return w.start(path)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return None


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose key a Parquet folder does not hold yet, so that a repeated run adds nothing.

    Rows are told apart by the folder's content alone; of those in ``df`` no key may occur twice.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(*keys), keys, "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)


def check_output_owner(spark, path: str, checkpoint: str) -> None:
    """Refuse to start a new checkpoint on an output folder that already holds batches.

    Batch ids start again at 0 under a new checkpoint, so its batches would
    replace (or, in Spark's file sink, be skipped as) the earlier ones. A
    restart with the same checkpoint is always allowed.
    """
    fresh = not path_exists(spark, f"{checkpoint.rstrip('/')}/offsets")
    used = any(not name.startswith((".", "_")) for name, _, _ in list_dir(spark, path))
    if fresh and used:
        raise FileExistsError(f"{path} already holds batches written under another checkpoint")


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` that finished writing."""
    out = []
    for name, is_dir, _ in list_dir(spark, root):
        if is_dir and name.startswith("v") and name[1:].isdigit():
            if path_exists(spark, f"{root.rstrip('/')}/{name}/{_DONE}"):
                out.append(int(name[1:]))
    return sorted(out)


def _pointer(spark: SparkSession, root: str) -> int | None:
    """The version that the pointer names; None if it is missing or caught half written."""
    text = read_marker(spark, f"{root.rstrip('/')}/{_LATEST}")
    return int(text) if text and text.strip().isdigit() else None


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Newest complete version, optionally only among versions below ``below``.

    The newest version is read from the table's ``_LATEST`` pointer (one
    small read); the folder is listed only when the pointer is missing or a
    bound is given.
    """
    if below is None:
        pointer = _pointer(spark, root)
        if pointer is not None and path_exists(spark, f"{version_path(root, pointer)}/{_DONE}"):
            return pointer
    vs = [v for v in committed_versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write a table version to its own folder and mark it complete.

    Writing the same version again (a replayed micro-batch) overwrites it
    with the same rows, so replays are harmless.
    """
    spark = df.sparkSession
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    write_marker(spark, f"{path}/{_DONE}", str(version))
    current = _pointer(spark, root)
    if current is None or current <= version:
        write_marker(spark, f"{root.rstrip('/')}/{_LATEST}", str(version))
    return path


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Read a version of a versioned table (the newest complete one by default)."""
    v = latest_version(spark, root) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no complete table version under {root}")
    return spark.read.parquet(version_path(root, v))


def compact_folder(spark: SparkSession, source: str, output_root: str,
                   target_file_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite a Parquet table into about ``size / target_file_bytes`` files as a new version.

    Rows, columns and types are copied unchanged (the same multiset of rows).
    The new version lives beside older ones under ``output_root`` and becomes
    visible only when complete; the source is never modified.
    """
    size = total_bytes(spark, source)
    n_files = max(1, math.ceil(size / target_file_bytes))
    df = spark.read.parquet(source)
    current = latest_version(spark, output_root)
    version = 0 if current is None else current + 1
    return write_version(df.repartition(n_files), output_root, version)


def write_outcomes(df: DataFrame, path: str, outcome_col: str = "outcome") -> None:
    """Write good and quarantined rows in one pass, one partition folder per outcome."""
    df.write.mode("overwrite").partitionBy(outcome_col).parquet(path)


def publish_messages(df: DataFrame, key: str = "msg_key", value: str = "value", format: str = "kafka",
                     topic: str | None = None, path: str | None = None, checkpoint: str | None = None,
                     trigger: dict | None = None, **options) -> StreamingQuery | None:
    """Publish keyed messages, from a table or a stream: each row's ``key`` column is the message key.

    With ``format="kafka"`` the rows go to ``topic`` (Kafka spreads them over
    partitions by key). Any other format writes the key/value rows as files
    under ``path`` (a topic folder), for offline replays.

    A stream needs ``checkpoint``, and its query is returned. A restart goes on after the last finished micro-batch;
    Kafka may then hold the messages of an unfinished one twice, a topic folder holds them once.
    """
    rows = df.withColumnsRenamed({key: "key", value: "value"}) if key != "key" or value != "value" else df
    if format == "kafka" and topic is None:
        raise ValueError("publishing to Kafka needs a topic")
    if format != "kafka" and path is None:
        raise ValueError("publishing to files needs a path")
    if format == "kafka":
        rows = rows.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        options["topic"] = topic
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("publishing a stream needs a checkpoint location")
        if path is not None:
            check_output_owner(df.sparkSession, path, checkpoint)
        return (rows.writeStream.format(format).options(**options).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start(path))
    rows.write.mode("append").format(format).options(**options).save(path)
    return None
