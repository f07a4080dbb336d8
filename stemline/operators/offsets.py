"""Offset bookkeeping for message logs: replays, ranges, gaps and late arrivals.

A topic partition can hold a large share of a log, so nothing here sorts a
whole partition in one task. Offsets are cut into fixed-size blocks; work
inside a block runs per (topic, partition, block), and only one summary row
per block is ordered across the partition to stitch the blocks together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("topic", "kafka_partition", "msg_offset")
PART = ("topic", "kafka_partition")
BLOCK = 1 << 20


def dedupe_messages(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with its key, value, ts and number of copies.

    Copies are identical, so ``any_value`` keeps one; the aggregation is
    pre-combined on the map side, so a replayed range costs one row per
    partition before the shuffle.
    """
    return log.groupBy(*KEY).agg(
        F.any_value("msg_key", True).alias("msg_key"),
        F.any_value("value", True).alias("value"),
        F.any_value("ts", True).alias("ts"),
        F.count("*").alias("n_copies"),
    )


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per topic partition: smallest and largest offset, rows, distinct offsets, offsets missing."""
    per_offset = log.groupBy(*KEY).agg(F.count("*").alias("n"))
    return (
        per_offset.groupBy(*PART)
        .agg(
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("*").alias("n_offsets"),
        )
        .withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets"))
    )


def _blocked(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("blk", F.floor(F.col("msg_offset") / F.lit(block)).cast("bigint"))


def offset_gaps(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each maximal run of offsets missing between a partition's first and last offset.

    Gaps inside a block come from the previous offset in that block; gaps
    that cross blocks come from the previous non-empty block's last offset.
    """
    offsets = _blocked(log.select(*KEY).distinct(), block)
    in_block = Window.partitionBy(*PART, "blk").orderBy("msg_offset")
    inner = (
        offsets.withColumn("prev", F.lag("msg_offset").over(in_block))
        .where(F.col("msg_offset") - F.col("prev") > 1)
        .select(*PART, (F.col("prev") + 1).alias("gap_start"), (F.col("msg_offset") - 1).alias("gap_end"))
    )
    blocks = _blocked(log, block).groupBy(*PART, "blk").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
    across = (
        blocks.withColumn("prev_hi", F.lag("hi").over(Window.partitionBy(*PART).orderBy("blk")))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select(*PART, (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)


def late_messages(log: DataFrame, threshold_seconds: float = 60.0, block: int = BLOCK) -> DataFrame:
    """Messages whose ts lags the newest ts of earlier offsets in their partition by more than a threshold.

    ``prev_max_ts`` is a running maximum over offsets. Inside a block it is a
    window over the block's rows; across blocks it is the running maximum of
    per-block maxima, computed on one row per block. Replays do not change a
    maximum, so those come straight from the log.
    """
    msgs = _blocked(dedupe_messages(log).select(*KEY, "msg_key", "ts"), block)
    before = Window.partitionBy(*PART, "blk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = msgs.withColumn("local_prev", F.max("ts").over(before))
    per_block = _blocked(log, block).groupBy(*PART, "blk").agg(F.max("ts").alias("blk_max"))
    earlier = Window.partitionBy(*PART).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.withColumn("carry", F.max("blk_max").over(earlier)).select(*PART, "blk", "carry")
    joined = local.join(carried, [*PART, "blk"])
    prev = F.greatest("local_prev", "carry")
    lag = F.unix_micros(prev) - F.unix_micros("ts")
    return (
        joined.withColumn("prev_max_ts", prev)
        .withColumn("lag_seconds", lag / F.lit(1e6))
        .where(F.col("lag_seconds") > F.lit(float(threshold_seconds)))
        .select(*KEY, "msg_key", "ts", "prev_max_ts", "lag_seconds")
    )
