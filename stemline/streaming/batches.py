"""Micro-batch plumbing shared by the streaming jobs.

``foreachBatch`` runs at least once per batch id: after a failure Spark may
run the same batch again. Every writer here is therefore idempotent per
batch id: it overwrites the partition folder that belongs to that id instead
of appending to shared files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stemline.workspace import path_exists, read_marker, write_marker

BatchFn = Callable[[DataFrame, int], None]

_SCHEMA = "_TABLE_SCHEMA"


def skip_empty(fn: BatchFn, rows: Callable[[DataFrame], DataFrame] = lambda df: df) -> BatchFn:
    """Wrap a batch function so that an empty micro-batch writes and reports nothing.

    ``rows`` picks the rows that count, if not all do.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        if rows(df).isEmpty():
            return
        fn(df, batch_id)

    return run


def for_each_batch(stream: DataFrame, fn: BatchFn, checkpoint: str, trigger: dict | None = None,
                   output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Apply ``fn`` to every micro-batch until stopped (or, by default, until the input is drained).

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "30 seconds"}`` for a service or
    ``{"availableNow": True}`` (the default) for a bounded catch-up run.
    """
    w = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        w = w.queryName(name)
    return w.start()


def transformed(fn: BatchFn, transform: Callable[[DataFrame], DataFrame], keep: bool = True) -> BatchFn:
    """A batch function applied to ``transform(batch)`` instead of the raw batch.

    Stateless per-record work (parsing, scoring) placed here runs on the
    micro-batch as a table, so it can be spread over all cores even when the
    source delivers a batch in few partitions. The transformed batch is kept
    (memory, then disk) while ``fn`` runs, so the empty-batch check and the
    write do not compute it twice. A function that reads its batch only once
    needs no kept copy: ``keep=False``.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        if not keep:
            fn(transform(df), batch_id)
            return
        out = transform(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fn(out, batch_id)
        finally:
            out.unpersist()

    return run


def partition_writer(path: str, stamp: bool = True, may_be_empty: bool = True) -> BatchFn:
    """Append a non-empty batch to a Parquet folder, one ``batch_id=<n>`` partition per batch.

    The batch's own partition is overwritten (dynamic partition overwrite),
    so a replayed batch replaces its earlier attempt instead of adding rows.
    ``stamp`` adds ``landed_at``, the time the batch was written. Batches known
    to have rows are not checked for them with ``may_be_empty=False``.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if stamp:
            out = out.withColumn("landed_at", F.current_timestamp())
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return skip_empty(write) if may_be_empty else write


def create_table(spark: SparkSession, root: str, schema: str) -> str:
    """Create an empty table that ``batch_table_writer`` can write to; ``schema`` is a DDL string."""
    write_marker(spark, f"{root.rstrip('/')}/{_SCHEMA}", schema)
    return root


def table_exists(spark: SparkSession, root: str) -> bool:
    return path_exists(spark, f"{root.rstrip('/')}/{_SCHEMA}")


def batch_table_writer(root: str, writer: str) -> BatchFn:
    """Add each non-empty batch's rows to a table, in a partition of their own per writer and batch.

    A batch costs what its rows cost, however large the table is; readers merge (``read_batches`` with
    ``operators.keyed.latest_per_key``). A replayed batch replaces its earlier attempt. ``writer`` is the checkpoint:
    batch ids start again at 0 under a new one, which must not touch the batches of the others. A missing table
    fails the batch before anything is written.
    """
    name = hashlib.sha1(writer.encode("utf-8")).hexdigest()[:16]

    def write(df: DataFrame, batch_id: int) -> None:
        if not table_exists(df.sparkSession, root):
            raise FileNotFoundError(f"table {root} does not exist")
        rows = df.withColumns({"writer": F.lit(f"w-{name}"), "batch": F.lit(batch_id).cast("bigint"),
                               "written_at": F.current_timestamp()})
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("writer", "batch")
         .parquet(f"{root.rstrip('/')}/rows"))

    return skip_empty(write)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a batch table, with their ``writer``, ``batch`` and ``written_at``."""
    schema = read_marker(spark, f"{root.rstrip('/')}/{_SCHEMA}")
    if schema is None:
        raise FileNotFoundError(f"table {root} does not exist")
    schema += ", written_at timestamp, writer string, batch bigint"
    path = f"{root.rstrip('/')}/rows"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_newest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the batch written last, for tables whose every batch is a full result."""
    rows = read_batches(spark, root)
    newest = rows.agg(F.max(F.struct("written_at", "writer", "batch")).alias("m")).first().m
    if newest is not None:
        rows = rows.where((F.col("writer") == newest.writer) & (F.col("batch") == newest.batch))
    return rows.drop("writer", "batch", "written_at")


def catalog_merge_writer(table: str, keys, order_by: str | None = None) -> BatchFn:
    """Upsert each non-empty batch into a catalog table with ``MERGE INTO`` (row-level rewrite).

    For keyed tables too large to rewrite per micro-batch, on a catalog whose
    tables support row-level MERGE (Delta Lake, Apache Iceberg). The batch
    is first reduced to its latest row per key (by ``order_by``), matched
    rows are replaced wholesale and new keys inserted; the target table must
    exist, so a missing table fails the batch before anything is written.
    Re-running a batch merges the same rows again and changes nothing.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if not spark.catalog.tableExists(table):
            raise FileNotFoundError(f"keyed table {table} does not exist")
        rows = df
        if order_by is not None:
            latest = F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.col(order_by))
            rows = df.groupBy(*keys).agg(latest.alias("r")).select("r.*")
        src = rows.alias("s")
        target = table.split(".")[-1]
        cond = None
        for k in keys:
            c = F.col(f"{target}.{k}") == F.col(f"s.{k}")
            cond = c if cond is None else cond & c
        src.mergeInto(table, cond).whenMatched().updateAll().whenNotMatched().insertAll().merge()

    return skip_empty(write)
