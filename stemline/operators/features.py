"""Feature preparation: vector assembly, label indexing, category detection, label decoding.

These wrap ``pyspark.ml`` stages so that the saved model carries every step,
including the slot order of the feature vector.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemline.config import FEATURES_COL, INDEXED_FEATURES, INDEXED_LABEL, LABEL, PREDICTED_LABEL, SLOT_ORDER


def assembler(cols=SLOT_ORDER, output: str = FEATURES_COL, handle_invalid: str = "error") -> VectorAssembler:
    """Vector assembly stage; null or NaN features raise unless ``handle_invalid`` says otherwise."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=handle_invalid)


def assemble_features(df: DataFrame, cols=SLOT_ORDER, output: str = FEATURES_COL,
                      handle_invalid: str = "error") -> DataFrame:
    """Add the feature vector built from ``cols`` in that order."""
    return assembler(cols, output, handle_invalid).transform(df)


def features_as_array(df: DataFrame, vector: str = FEATURES_COL, name: str = "features") -> DataFrame:
    """Replace a vector column by a plain ``array<double>``."""
    return df.withColumn(name, vector_to_array(F.col(vector)))


def index_labels(df: DataFrame, label: str = LABEL, output: str = INDEXED_LABEL) -> tuple[DataFrame, StringIndexerModel]:
    """Fit label indexing: indices 0..k-1 by frequency, ties in code-point order.

    Unseen labels raise when the fitted model is applied to a labelled frame.
    """
    model = StringIndexer(inputCol=label, outputCol=output, stringOrderType="frequencyDesc",
                          handleInvalid="error").fit(df)
    return model.transform(df), model


def category_indexer(max_categories: int = 4, input_col: str = FEATURES_COL,
                     output: str = INDEXED_FEATURES) -> VectorIndexer:
    """Slots with at most ``max_categories`` distinct values become categorical codes.

    Codes put 0.0 first and then the other values ascending. At scoring time a
    value unseen in training gets an extra code instead of failing the batch.
    """
    return VectorIndexer(inputCol=input_col, outputCol=output, maxCategories=max_categories, handleInvalid="keep")


def index_features(df: DataFrame, max_categories: int = 4, input_col: str = FEATURES_COL,
                   output: str = INDEXED_FEATURES):
    """Fit category detection and apply it; returns the frame and the fitted model."""
    model = category_indexer(max_categories, input_col, output).fit(df)
    return model.transform(df), model


def decoder(labels: list[str], input_col: str = "prediction", output: str = PREDICTED_LABEL) -> IndexToString:
    """Stage turning a predicted index back into the training label text."""
    return IndexToString(inputCol=input_col, outputCol=output, labels=list(labels))


def decode_labels(df: DataFrame, labels: list[str], input_col: str = "prediction",
                  output: str = PREDICTED_LABEL) -> DataFrame:
    """Predicted index to label text, with the dictionary learned in training."""
    return decoder(labels, input_col, output).transform(df)


def label_dictionary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Label dictionary of a table: (label, label_index, n_rows) over non-null labels.

    Counting is one distributed aggregation; only the distinct labels (a
    handful of rows) are then ranked, by count descending and label text.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n_rows"))
    rank = Window.orderBy(F.col("n_rows").desc(), F.col("label"))
    return counts.select(
        "label", (F.row_number().over(rank) - 1).cast("int").alias("label_index"), "n_rows"
    )


def categorical_codes(vectors: DataFrame, slots=SLOT_ORDER, features: str = "features",
                      max_categories: int = 4) -> DataFrame:
    """Per slot: distinct value count, whether it is categorical, and its codes in code order.

    Distinct values are counted with one aggregation; values are gathered
    only for the categorical slots (at most ``max_categories`` each), so no
    task ever holds an unbounded list.
    """
    exploded = vectors.select(F.posexplode(F.col(features)).alias("slot", "value"))
    distinct = exploded.distinct()
    counts = distinct.groupBy("slot").agg(F.count("*").alias("n_distinct"))
    small = counts.where(F.col("n_distinct") <= max_categories).select("slot")
    codes = (
        distinct.join(F.broadcast(small), "slot")
        .groupBy("slot")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("value") != 0.0).alias("nz"), "value"))).alias("c"))
        .select("slot", F.transform("c", lambda s: s["value"]).alias("codes"))
    )
    names = vectors.sparkSession.createDataFrame(
        [(i, n) for i, n in enumerate(slots)], "slot int, feature string"
    )
    return (
        names.join(counts, "slot", "left")
        .join(codes, "slot", "left")
        .select(
            "slot",
            "feature",
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
            (F.coalesce("n_distinct", F.lit(0)) <= max_categories).alias("categorical"),
            F.coalesce("codes", F.array().cast("array<double>")).alias("codes"),
        )
    )
