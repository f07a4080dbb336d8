"""Keyed tables: upserts from a change feed, as-of snapshots, change summaries.

An upsert first reduces the feed to each key's latest row, through ``max_by``.
Spark combines that aggregate on the map side, so a key that takes a large
share of the feed collapses to one row per partition before the shuffle.
The result then replaces the current rows of the same keys. While it is small
enough to broadcast, the current table is neither shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.sources.tables import small_side


def _row(cols) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_per_key(updates: DataFrame, keys=("id",), order_by: str = "seq") -> DataFrame:
    """The update with the highest ``order_by`` per key (rows equal in key and order are copies)."""
    cols = [c for c in updates.columns]
    picked = updates.groupBy(*keys).agg(F.max_by(_row(cols), F.col(order_by)).alias("r"))
    return picked.select("r.*")


def upsert(current: DataFrame, updates: DataFrame, keys=("id",), order_by: str = "seq") -> DataFrame:
    """Insert new keys and replace existing rows wholesale with each key's latest update.

    A replacement happens even when the current row's ``order_by`` is higher,
    as an upsert does; nulls in the update replace values. Keys without
    updates keep their row. Applying the same updates again changes nothing.
    """
    latest = small_side(latest_per_key(updates.select(*current.columns), keys, order_by))
    return current.join(latest.select(*keys), list(keys), "left_anti").select(*current.columns).unionByName(latest)


def snapshot_as_of(current: DataFrame, updates: DataFrame, as_of, time_col: str = "updated_at",
                   keys=("id",), order_by: str = "seq") -> DataFrame:
    """The keyed table after applying only the updates stamped at or before ``as_of``."""
    ts = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    return upsert(current, updates.where(F.col(time_col) <= ts), keys, order_by)


def change_history(updates: DataFrame, current: DataFrame, label: str = "flower") -> DataFrame:
    """Per id in the feed: versions, rows, seq range, time of the last version, labels, prior existence.

    Copies are first folded to one row per (id, seq, label), so the per-id
    aggregation (with its distinct counts) works on folded rows; prior
    existence is a left join against the current table's keys.
    """
    folded = updates.groupBy("id", "seq", label).agg(
        F.count("*").alias("n"), F.max("updated_at").alias("updated_at")
    )
    per_id = folded.groupBy("id").agg(
        F.count_distinct("seq").alias("n_versions"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("updated_at", "seq").alias("last_updated_at"),
        F.count_distinct(label).alias("n_labels"),
    )
    ids = current.select("id", F.lit(True).alias("existed"))
    return per_id.join(ids, "id", "left").select(
        "id", "n_versions", "n_rows", "first_seq", "last_seq", "last_updated_at", "n_labels",
        F.coalesce("existed", F.lit(False)).alias("existed"),
    )


def upsert_summary(current: DataFrame, updates: DataFrame, keys=("id",), order_by: str = "seq") -> DataFrame:
    """What applying the feed does: update rows, ids, inserts, replacements, no-ops and stale overwrites.

    Rows are compared column by column with null-safe equality, under which
    Spark also treats NaN as equal to NaN.
    """
    cols = current.columns
    latest = (
        updates.groupBy(*keys)
        .agg(F.max_by(_row(cols), F.col(order_by)).alias("r"), F.count("*").alias("_n"))
        .select("r.*", "_n")
    )
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in cols])
    cond = [F.col(k) == F.col(f"c_{k}") for k in keys]
    joined = latest.join(cur, cond, "left")
    existed = F.col(f"c_{keys[0]}").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"c_{c}"))
    per_id = joined.select(
        "_n",
        existed.alias("existed"),
        (existed & same).alias("same"),
        (existed & (F.col(order_by) < F.col(f"c_{order_by}"))).alias("stale"),
    )
    summary = per_id.agg(
        F.sum("_n").cast("bigint").alias("n_update_rows"),
        F.count("*").alias("n_ids_updated"),
        F.sum((~F.col("existed")).cast("int")).cast("bigint").alias("n_inserted"),
        F.sum((F.col("existed") & ~F.col("same")).cast("int")).cast("bigint").alias("n_replaced"),
        F.sum(F.col("same").cast("int")).cast("bigint").alias("n_same"),
        F.sum(F.col("stale").cast("int")).cast("bigint").alias("n_stale"),
    )
    return summary.select(
        F.coalesce("n_update_rows", F.lit(0)).cast("bigint").alias("n_update_rows"), "n_ids_updated",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_inserted", "n_replaced", "n_same", "n_stale")],
    )
