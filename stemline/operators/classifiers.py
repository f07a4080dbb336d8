"""Classifier pipelines: fit by name, score, save and load.

A fitted model is one ``PipelineModel``: vector assembly (so the slot order
is saved with it), label indexing, category detection, the classifier and
label decoding. Tree models read the category-coded features; logistic
regression and naive Bayes read the raw vector.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame

from stemline.config import (
    CLASSIFIERS,
    DEFAULT_SEED,
    FEATURES_COL,
    INDEXED_FEATURES,
    INDEXED_LABEL,
    LABEL,
    SLOT_ORDER,
)
from stemline.functions.checks import all_usable
from stemline.operators.features import assembler, category_indexer, decoder
from stemline.operators.metrics import evaluate
from stemline.operators.records import cast_features, rename_columns, spread


def check_classifier(name: str) -> str:
    """Reject unknown classifier names before any Spark job runs."""
    if name not in CLASSIFIERS:
        raise ValueError(f"unknown classifier {name!r}; expected one of {', '.join(CLASSIFIERS)}")
    return name


def decision_tree(seed: int = DEFAULT_SEED, **params) -> DecisionTreeClassifier:
    """Decision tree on category-coded features: Gini, depth 5, 32 bins by default."""
    return DecisionTreeClassifier(labelCol=INDEXED_LABEL, featuresCol=INDEXED_FEATURES, seed=seed, **params)


def logistic_regression(**params) -> LogisticRegression:
    """Strongly regularised multinomial logistic regression on the raw features."""
    settings = dict(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial")
    settings.update(params)
    return LogisticRegression(labelCol=INDEXED_LABEL, featuresCol=FEATURES_COL, **settings)


def naive_bayes(**params) -> NaiveBayes:
    """Multinomial naive Bayes with add-one smoothing on the raw features."""
    settings = dict(modelType="multinomial", smoothing=1.0)
    settings.update(params)
    return NaiveBayes(labelCol=INDEXED_LABEL, featuresCol=FEATURES_COL, **settings)


def random_forest(seed: int = DEFAULT_SEED, **params) -> RandomForestClassifier:
    """Ten-tree random forest on category-coded features, bootstrap and sqrt-sized feature subsets."""
    settings = dict(numTrees=10, featureSubsetStrategy="auto", bootstrap=True)
    settings.update(params)
    return RandomForestClassifier(labelCol=INDEXED_LABEL, featuresCol=INDEXED_FEATURES, seed=seed, **settings)


def classifier(name: str, seed: int = DEFAULT_SEED, **params):
    """The untrained classifier stage for a name."""
    check_classifier(name)
    if name == "DecisionTree":
        return decision_tree(seed=seed, **params)
    if name == "LogisticRegression":
        return logistic_regression(**params)
    if name == "NaiveBayes":
        return naive_bayes(**params)
    return random_forest(seed=seed, **params)


def fit_pipeline(df: DataFrame, name: str, features=SLOT_ORDER, label: str = LABEL,
                 max_categories: int = 4, seed: int = DEFAULT_SEED, persist: bool = True,
                 **params) -> PipelineModel:
    """Fit assembly, label indexing, category detection, the named classifier and decoding.

    The input's columns are reduced to the features and the label and kept
    (memory, then disk) while the stages make their passes over it.
    """
    check_classifier(name)
    data = df.select(*features, label)
    if persist:
        data = spread(data).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = StringIndexer(inputCol=label, outputCol=INDEXED_LABEL, stringOrderType="frequencyDesc",
                               handleInvalid="error").fit(data)
        stages = [
            assembler(features),
            labels,
            category_indexer(max_categories),
            classifier(name, seed=seed, **params),
            decoder(labels.labels),
        ]
        return Pipeline(stages=stages).fit(data)
    finally:
        if persist:
            data.unpersist()


def train_decision_tree(df: DataFrame, features=SLOT_ORDER, label: str = LABEL, seed: int = DEFAULT_SEED,
                        **params) -> PipelineModel:
    """Fit the decision-tree pipeline (Gini, depth 5, 32 bins unless overridden)."""
    return fit_pipeline(df, "DecisionTree", features, label, seed=seed, **params)


def train_logistic_regression(df: DataFrame, features=SLOT_ORDER, label: str = LABEL, **params) -> PipelineModel:
    """Fit the regularised multinomial logistic-regression pipeline."""
    return fit_pipeline(df, "LogisticRegression", features, label, **params)


def train_naive_bayes(df: DataFrame, features=SLOT_ORDER, label: str = LABEL, **params) -> PipelineModel:
    """Fit the multinomial naive Bayes pipeline (features must not be negative)."""
    return fit_pipeline(df, "NaiveBayes", features, label, **params)


def train_random_forest(df: DataFrame, features=SLOT_ORDER, label: str = LABEL, seed: int = DEFAULT_SEED,
                        **params) -> PipelineModel:
    """Fit the ten-tree random-forest pipeline."""
    return fit_pipeline(df, "RandomForest", features, label, seed=seed, **params)


def model_labels(model: PipelineModel) -> list[str]:
    """The label dictionary of a fitted pipeline, in index order."""
    for stage in model.stages:
        if hasattr(stage, "labels") and stage.__class__.__name__ == "StringIndexerModel":
            return list(stage.labels)
    raise ValueError("model has no label indexing stage")


def model_features(model: PipelineModel) -> list[str]:
    """The feature columns that a fitted pipeline reads, in slot order."""
    return list(model.stages[0].getInputCols())


def classifier_stage(model: PipelineModel):
    """The fitted classifier inside a pipeline."""
    return model.stages[3]


def predict(model: PipelineModel, df: DataFrame, label: str = LABEL) -> DataFrame:
    """Score rows (labelled or not) with a fitted pipeline; works on tables and streams.

    The label column is set aside while the model runs, so unlabelled rows
    and labels the model never saw are scored without error; it comes back
    unchanged next to ``prediction`` and ``predictedLabel``.
    """
    hidden = f"__{label}"
    has_label = label in df.columns
    src = df.withColumnRenamed(label, hidden) if has_label else df
    out = model.transform(src)
    return out.withColumnRenamed(hidden, label) if has_label else out


def save_model(model: PipelineModel, root: str, name: str) -> str:
    """Save under ``root/name``, replacing an older model of that name."""
    path = f"{root.rstrip('/')}/{name}"
    model.write().overwrite().save(path)
    return path


def load_model(root: str, name: str) -> PipelineModel:
    """Load the model saved under ``root/name``."""
    return PipelineModel.load(f"{root.rstrip('/')}/{name}")


def score_table(df: DataFrame, model: PipelineModel, mapping: dict[str, str] | None = None,
                label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """Score a table with a loaded model: (predictions, one-row metrics over the labelled rows).

    ``mapping`` renames storage column names to the model's names first
    (for a keyed table, snake_case to payload names). Only rows whose
    features are present, finite and not negative are scored.
    """
    src = rename_columns(df, mapping) if mapping else df
    feats = model_features(model)
    src = cast_features(src, feats).where(all_usable(feats))
    pred = predict(model, src, label)
    metrics = evaluate(pred.where(pred[label].isNotNull()), label) if label in pred.columns else None
    return pred, metrics
