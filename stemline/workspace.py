"""Where jobs keep the folders they write: sinks, checkpoints, saved models.

Streaming checkpoints and intermediate tables must live on storage every
executor can reach, so the root is taken from the session's
``spark.checkpoint.dir`` (or the directory set with ``setCheckpointDir``),
else from a folder inside the session's warehouse directory. Nothing falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, from the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The session's warehouse is the other folder a cluster shares by design.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stemline_work"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(name, is_dir, size in bytes) of a folder's entries; empty if it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(hpath)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a file or folder."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; used to mark a table version as complete."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a small marker file, or None if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, prefix: str, number: int, text: str) -> None:
    """Write a small text as number ``number`` of a series; readers see it whole or not at all.

    Two writers cannot publish the same number: the second one fails.
    """
    draft, name = f"{folder}/draft-{uuid.uuid4().hex}", f"{folder}/{prefix}{number:012d}"
    write_marker(spark, draft, text)
    fs, path = _fs_and_path(spark, draft)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    if fs.exists(target) or not fs.rename(path, target):
        raise FileExistsError(f"{name} was published by another job")


def newest_text(spark: SparkSession, folder: str, prefix: str) -> tuple[int, str] | None:
    """Number and text of the newest text of a series; None if there is none."""
    name = max((name for name, _, _ in list_dir(spark, folder) if name.startswith(prefix)), default=None)
    return None if name is None else (int(name.removeprefix(prefix)), read_marker(spark, f"{folder}/{name}"))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (recursively)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
