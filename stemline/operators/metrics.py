"""Evaluation metrics, each computed as one distributed aggregation.

Labels are compared as exact text, so a label the model never saw counts as
a wrong prediction rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.config import LABEL, PREDICTED_LABEL


def _correct(label: str, predicted: str):
    return F.coalesce(F.col(label) == F.col(predicted), F.lit(False)).cast("int")


def evaluate(pred: DataFrame, label: str = LABEL, predicted: str = PREDICTED_LABEL) -> DataFrame:
    """One row: n_rows, accuracy and error_rate; both metrics null when there are no rows."""
    c = _correct(label, predicted)
    return pred.agg(
        F.count("*").alias("n_rows"),
        F.avg(c).alias("accuracy"),
        (F.lit(1.0) - F.avg(c)).alias("error_rate"),
    )


def count_rows(pred: DataFrame) -> DataFrame:
    """Number of scored rows."""
    return pred.agg(F.count("*").alias("n_rows"))


def accuracy(pred: DataFrame, label: str = LABEL, predicted: str = PREDICTED_LABEL) -> DataFrame:
    """Share of rows whose predicted label equals the label."""
    return pred.agg(F.avg(_correct(label, predicted)).alias("accuracy"))


def error_rate(pred: DataFrame, label: str = LABEL, predicted: str = PREDICTED_LABEL) -> DataFrame:
    """One minus accuracy."""
    return pred.agg((F.lit(1.0) - F.avg(_correct(label, predicted))).alias("error_rate"))


def grouped_accuracy(pred: DataFrame, keys, label: str = LABEL, predicted: str = PREDICTED_LABEL) -> DataFrame:
    """n_rows, n_correct and accuracy per group."""
    c = _correct(label, predicted)
    return (
        pred.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), F.sum(c).cast("bigint").alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    )


def confusion(pred: DataFrame, label: str = LABEL, predicted: str = PREDICTED_LABEL) -> DataFrame:
    """Row counts per (true label, predicted label) pair that occurs."""
    return pred.groupBy(F.col(label).alias("label"), F.col(predicted).alias("predicted_label")).agg(
        F.count("*").alias("n_rows")
    )


def precision_recall(pred: DataFrame, label: str = LABEL, predicted: str = PREDICTED_LABEL) -> DataFrame:
    """Precision, recall and F1 per label seen as a true or a predicted label.

    Each row contributes to its true label and, separately, to its predicted
    label; one aggregation then sums both sides, so the work is a single
    shuffle over (label, counts) partial sums.
    """
    correct = _correct(label, predicted)
    sides = pred.select(
        F.explode(
            F.array(
                F.struct(F.col(label).alias("label"), F.lit(1).alias("t"), F.lit(0).alias("p"), correct.alias("c")),
                F.struct(F.col(predicted).alias("label"), F.lit(0).alias("t"), F.lit(1).alias("p"), F.lit(0).alias("c")),
            )
        ).alias("s")
    ).select("s.*")
    agg = sides.groupBy("label").agg(
        F.sum("t").cast("bigint").alias("n_true"),
        F.sum("p").cast("bigint").alias("n_predicted"),
        F.sum("c").cast("bigint").alias("n_correct"),
    )
    p = F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted"))
    r = F.when(F.col("n_true") > 0, F.col("n_correct") / F.col("n_true"))
    out = agg.withColumns({"precision": p, "recall": r})
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull() & ((F.col("precision") + F.col("recall")) > 0),
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1)
