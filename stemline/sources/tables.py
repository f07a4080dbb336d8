"""Batch table scans.

Tables are read through ``spark.read`` so that filters and column selections
made later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.workspace import is_dir, run_folder, total_bytes

# A side of a join is broadcast up to this size on disk; compressed, it is several times smaller than in memory.
BROADCAST_BYTES = 8 << 20

# Spark's option to delete a query's shuffle files when it ends, not when the frame is garbage collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    """Read one named Parquet table as a stream of its files; a table in one file is picked out of its folder."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema).options(**options)
    return reader.parquet(path) if is_dir(spark, path) else reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _write_copy(df: DataFrame) -> str:
    """Write a frame into a new folder; nothing else needs the shuffle files behind it, so they go at once."""
    path = run_folder(df.sparkSession, "kept")
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return path


def shared_copy(df: DataFrame) -> DataFrame:
    """Compute a frame once, as a Parquet table in the session's shared work folder, and read it from there.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write_copy(df))


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The side of a join that is usually small: kept as a table, and broadcast if that table is small enough.

    A larger one is joined by shuffling; as a table it has one row per key and a shuffle of its own, so Spark
    splits the other side's hot keys.
    """
    path = _write_copy(df)
    kept = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(kept) if total_bytes(df.sparkSession, path) <= max_bytes else kept


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet table (a file or a folder of part files)."""
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, format: str = "parquet", **options) -> DataFrame:
    """Read all current rows of a keyed table through its connector.

    ``format`` is any Spark data source (a keyed-store connector on a cluster,
    ``parquet`` for a table kept as files); ``options`` go to the reader
    unchanged, with ``path`` used as the load location when given.
    """
    path = options.pop("path", None)
    reader = spark.read.format(format).options(**options)
    return reader.load(path) if path is not None else reader.load()
