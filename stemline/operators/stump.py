"""Exhaustive best single threshold split by Gini impurity (a decision stump)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemline.config import LABEL, SLOT_ORDER
from stemline.sources.tables import small_side

BUCKETS = 256


def _running_counts(counts: DataFrame, k: int, buckets: int) -> DataFrame:
    """Per (feature, value): class counts at or below the value, feature totals, and the next value.

    Distinct values of each feature are cut into about ``buckets``
    equal-frequency buckets (boundaries from ``percentile_approx``, a list of
    bounded size). Running counts are computed inside each bucket; counts of
    all earlier buckets come from a one-row-per-bucket table. No task ever
    orders more than one bucket of values.
    """
    qs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy("feature").agg(F.percentile_approx("value", qs, 10 * buckets).alias("b"))
    bucketed = counts.join(F.broadcast(bounds), "feature").withColumn(
        "bucket", F.size(F.filter("b", lambda x: x < F.col("value")))
    ).drop("b")
    c = [f"c{i}" for i in range(k)]
    in_bucket = Window.partitionBy("feature", "bucket").orderBy("value")
    local = bucketed.select(
        "feature", "bucket", "value",
        F.lead("value").over(in_bucket).alias("next_in_bucket"),
        *[F.sum(x).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias(f"r{i}") for i, x in enumerate(c)],
    )
    per_bucket = bucketed.groupBy("feature", "bucket").agg(F.min("value").alias("lo"), *[F.sum(x).alias(x) for x in c])
    by_bucket = Window.partitionBy("feature").orderBy("bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        "feature", "bucket",
        F.lead("lo").over(by_bucket).alias("next_bucket_lo"),
        *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"p{i}") for i, x in enumerate(c)],
        *[F.sum(x).over(Window.partitionBy("feature")).alias(f"t{i}") for i, x in enumerate(c)],
    )
    joined = local.join(small_side(carried), ["feature", "bucket"])
    return joined.select(
        "feature", "value",
        F.coalesce("next_in_bucket", "next_bucket_lo").alias("next_value"),
        *[(F.col(f"p{i}") + F.col(f"r{i}")).alias(f"l{i}") for i in range(k)],
        *[F.col(f"t{i}") for i in range(k)],
    )


def best_stump(rows: DataFrame, features=SLOT_ORDER, label: str = LABEL, buckets: int = BUCKETS) -> DataFrame:
    """The split (feature, threshold) with the lowest row-weighted Gini impurity.

    Candidates are midpoints between consecutive distinct values of each
    feature; rows with value <= threshold go left. Ties prefer the earlier
    feature, then the lower threshold. Rows are first reduced to class counts
    per (feature, value); the distinct labels (the model's classes) are the
    only thing gathered on the Spark driver.
    """
    spark = rows.sparkSession
    labels = sorted(r[0] for r in rows.select(label).distinct().collect())
    k = len(labels)
    if k == 0:
        return spark.createDataFrame(
            [], "feature string, threshold double, gini double, n_left bigint, n_right bigint, "
                "left_label string, right_label string")
    order = {f: i for i, f in enumerate(features)}
    long = rows.select(label, *features).unpivot([label], list(features), "feature", "value")
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label)) - 1
    counts = long.groupBy("feature", "value").agg(
        *[F.sum((idx == i).cast("long")).alias(f"c{i}") for i in range(k)]
    )
    running = _running_counts(counts, k, buckets).where(F.col("next_value").isNotNull())
    left = [F.col(f"l{i}") for i in range(k)]
    right = [F.col(f"t{i}") - F.col(f"l{i}") for i in range(k)]
    n_left = sum(left)
    n_right = sum(right)

    def gini(cs, n):
        return F.lit(1.0) - sum((c / n) * (c / n) for c in cs)

    def majority(cs):
        # Highest count, ties to the earlier label in code-point order.
        best = F.greatest(*[F.struct(c.alias("c"), F.lit(-i).alias("neg_i")) for i, c in enumerate(cs)])
        return F.element_at(F.array(*[F.lit(x) for x in labels]), (-best["neg_i"] + 1).cast("int"))

    n = n_left + n_right
    feature_rank = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(order[f]))])[F.col("feature")]
    scored = running.select(
        "feature",
        ((F.col("value") + F.col("next_value")) / 2).alias("threshold"),
        ((n_left * gini(left, n_left) + n_right * gini(right, n_right)) / n).alias("gini"),
        n_left.cast("bigint").alias("n_left"),
        n_right.cast("bigint").alias("n_right"),
        majority(left).alias("left_label"),
        majority(right).alias("right_label"),
        feature_rank.alias("rank"),
    )
    # Equal splits can differ in the last bits of their impurity; compare at 12 decimals so the
    # tie rule (earlier feature, then lower threshold) decides them.
    return scored.orderBy(F.round("gini", 12), "rank", "threshold").limit(1).drop("rank")
