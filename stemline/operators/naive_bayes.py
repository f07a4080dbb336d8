"""Multinomial naive Bayes written as Spark aggregations, for models refitted per time slice.

Training is a sum per (slice, label) of row counts and feature sums, the
model's sufficient statistics. The formulas are those of ``pyspark.ml``'s
multinomial naive Bayes with add-one smoothing:

    theta_cf = ln((S_cf + 1) / sum_f (S_cf + 1))
    prior_c  = ln((N_c + 1) / (N + k))
    score(x, c) = prior_c + sum_f x_f * theta_cf

and the predicted label is the highest score, ties to the smaller label
index (labels indexed by count descending, then label text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemline.config import LABEL, SLOT_ORDER
from stemline.sources.tables import small_side


def sufficient_stats(rows: DataFrame, slice_col: str, features=SLOT_ORDER, label: str = LABEL) -> DataFrame:
    """Per (slice, label): row count and per-feature sums."""
    return rows.groupBy(slice_col, label).agg(
        F.count("*").alias("n"), *[F.sum(f).alias(f"s_{i}") for i, f in enumerate(features)]
    )


def models_from_stats(stats: DataFrame, slice_col: str, n_features: int = len(SLOT_ORDER),
                      label: str = LABEL) -> DataFrame:
    """One model row per slice: ``n_train`` and an array of per-label parameters in index order."""
    per_slice = Window.partitionBy(slice_col)
    total_s = sum((F.col(f"s_{i}") + 1) for i in range(n_features))
    params = stats.select(
        slice_col,
        label,
        F.col("n"),
        F.sum("n").over(per_slice).alias("n_train"),
        F.count("*").over(per_slice).alias("k"),
        F.row_number().over(per_slice.orderBy(F.col("n").desc(), F.col(label))).alias("idx"),
        *[F.log((F.col(f"s_{i}") + 1) / total_s).alias(f"t_{i}") for i in range(n_features)],
    ).withColumn("prior", F.log((F.col("n") + 1) / (F.col("n_train") + F.col("k"))))
    entry = F.struct(
        F.col("idx"), F.col(label).alias("label"), F.col("prior"), *[F.col(f"t_{i}") for i in range(n_features)]
    )
    return params.groupBy(slice_col).agg(
        F.first("n_train").alias("n_train"), F.sort_array(F.collect_list(entry)).alias("model")
    )


def predict_with(rows: DataFrame, models: DataFrame, slice_col: str, features=SLOT_ORDER) -> DataFrame:
    """Add ``predicted_label`` to rows from the model of their slice (rows without a model are dropped)."""
    x = [F.col(f) for f in features]

    def scored(m):
        dot = x[0] * m[f"t_0"]
        for i in range(1, len(features)):
            dot = dot + x[i] * m[f"t_{i}"]
        return F.struct((m["prior"] + dot).alias("score"), (-m["idx"]).alias("neg_idx"), m["label"].alias("label"))

    joined = rows.join(small_side(models), slice_col)
    best = F.array_max(F.transform("model", scored))
    return joined.withColumn("predicted_label", best["label"])
