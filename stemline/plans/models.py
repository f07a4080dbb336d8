"""Model jobs: train and save, hold-out evaluation, model inspection, tuning.

All four classifiers run as ``pyspark.ml`` pipelines (see
``stemline.operators.classifiers``). Hold-out jobs train on readings whose
``obs_id % 5 <> 0`` and test on the rest, so every reading and all of its
copies fall on the same side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemline.config import (
    CLASSIFIERS,
    DEFAULT_CLASSIFIER,
    DEFAULT_SEED,
    INDEXED_LABEL,
    LABEL,
    PREDICTED_LABEL,
    SLOT_ORDER,
)
from stemline.functions.time import utc_day
from stemline.operators.classifiers import (
    check_classifier,
    classifier,
    classifier_stage,
    fit_pipeline,
    load_model,
    model_labels,
    predict,
    save_model,
)
from stemline.operators.features import assembler, category_indexer, decoder
from stemline.operators.metrics import confusion, evaluate, grouped_accuracy, precision_recall
from stemline.operators.naive_bayes import models_from_stats, predict_with, sufficient_stats
from stemline.operators.serving import serve_model
from stemline.operators.stump import best_stump
from stemline.plans import sql_fragments as q
from stemline.plans.landed import dedupe_landed_observations, observations, usable_rows
from stemline.sources.tables import shared_copy
from stemline.workspace import list_dir, run_folder


def split_holdout(df: DataFrame, id_col: str = "obs_id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (id mod folds <> 0) and test rows (id mod folds = 0)."""
    test = (F.col(id_col) % folds) == 0
    return df.where(~test), df.where(test)


def holdout_predictions(obs: DataFrame, name: str, seed: int = DEFAULT_SEED, **params):
    """Fit ``name`` on the training split of usable rows and score the test split.

    Returns (predictions with every model column, fitted model).
    """
    usable = usable_rows(obs)
    train, test = split_holdout(usable)
    model = fit_pipeline(train, name, seed=seed, **params)
    return predict(model, test), model


def _prediction_rows(pred: DataFrame) -> DataFrame:
    return pred.select("obs_id", F.col(LABEL).alias("label"), F.col(PREDICTED_LABEL).alias("predicted_label"))


def decision_tree_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default decision tree trained on four fifths of usable readings; predictions for the rest."""
    pred, _ = holdout_predictions(observations(spark, tables_dir), "DecisionTree")
    return _prediction_rows(pred)


def logistic_regression_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regularised multinomial logistic regression hold-out predictions."""
    pred, _ = holdout_predictions(observations(spark, tables_dir), "LogisticRegression")
    return _prediction_rows(pred)


def naive_bayes_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes hold-out predictions (ties go to the smaller label index)."""
    pred, _ = holdout_predictions(observations(spark, tables_dir), "NaiveBayes")
    return _prediction_rows(pred)


def random_forest_holdout(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten-tree random forest hold-out predictions."""
    pred, _ = holdout_predictions(observations(spark, tables_dir), "RandomForest", seed=seed)
    return _prediction_rows(pred)


def compare_classifiers_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of all four classifiers on the same split, side by side.

    The usable rows are cached once and shared by the four fits; each model's
    metrics come from one aggregation over its predictions.
    """
    usable = usable_rows(observations(spark, tables_dir)).select("obs_id", *SLOT_ORDER, LABEL)
    usable = usable.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = split_holdout(usable)

        def run(name):
            model = fit_pipeline(train, name, persist=False)
            m = evaluate(predict(model, test)).first()
            return (name, m["n_rows"], m["accuracy"], m["error_rate"])

        rows = _in_parallel(run, CLASSIFIERS)
    finally:
        usable.unpersist()
    return spark.createDataFrame(rows, "classifier string, n_rows bigint, accuracy double, error_rate double")


def _in_parallel(fn, items, workers: int = 4):
    """Run independent Spark jobs from a few driver threads (as ``CrossValidator`` does).

    Each fit is a chain of small jobs; running several at once keeps the
    cluster busy. Results come back in the order of ``items``.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def _nb_holdout(spark: SparkSession, tables_dir: str):
    return holdout_predictions(observations(spark, tables_dir), "NaiveBayes")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out row counts by true label and naive Bayes predicted label."""
    pred, _ = _nb_holdout(spark, tables_dir)
    return confusion(pred)


def per_label_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per label for naive Bayes hold-out predictions."""
    pred, _ = _nb_holdout(spark, tables_dir)
    return precision_recall(pred)


def accuracy_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes hold-out accuracy per sending station (null station as its own row)."""
    pred, _ = _nb_holdout(spark, tables_dir)
    return grouped_accuracy(pred, ["station"]).select("station", "n_rows", "n_correct", "accuracy")


def _first_copy(pred: DataFrame, value) -> DataFrame:
    """One row per obs_id from its first-landed copy: smallest batch, earliest landing, smallest values.

    Copies of a reading normally carry the same values; when they do not,
    this rule (the one used to dedupe the landed table) picks the copy. The
    pick is a ``min_by``, pre-aggregated on the map side.
    """
    order = F.struct("batch_id", "landed_at", *SLOT_ORDER, LABEL)
    return pred.groupBy("obs_id").agg(F.min_by(value, order).alias("r"))


def _label_probabilities(pred: DataFrame, labels: list[str]) -> DataFrame:
    """One row per distinct test reading and training label with the model's probability."""
    names = F.array(*[F.lit(x) for x in labels])
    one = _first_copy(pred, vector_to_array("probability")).withColumnRenamed("r", "p")
    return one.select(
        "obs_id",
        F.posexplode("p").alias("i", "probability"),
    ).select("obs_id", F.element_at(names, F.col("i") + 1).alias("label"), "probability")


def naive_bayes_class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes probability of every training label for each held-out reading."""
    pred, model = _nb_holdout(spark, tables_dir)
    return _label_probabilities(pred, model_labels(model))


def least_confident_predictions(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` held-out readings with the lowest top-label probability (ties: smaller obs_id)."""
    pred, _ = _nb_holdout(spark, tables_dir)
    per_id = _first_copy(pred, F.struct(F.col(LABEL).alias("label"), F.col(PREDICTED_LABEL).alias("predicted_label"),
                                        F.array_max(vector_to_array("probability")).alias("confidence")))
    return per_id.select("obs_id", "r.label", "r.predicted_label", "r.confidence").orderBy(
        "confidence", "obs_id"
    ).limit(k)


def naive_bayes_model_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted naive Bayes log priors and per-class log feature weights, one row per label and feature."""
    usable = usable_rows(observations(spark, tables_dir))
    train, _ = split_holdout(usable)
    model = fit_pipeline(train, "NaiveBayes")
    nb = classifier_stage(model)
    labels = model_labels(model)
    theta = nb.theta.toArray()
    pi = nb.pi.toArray()
    rows = [
        (lab, i, feat, float(theta[i][j]), float(pi[i]))
        for i, lab in enumerate(labels)
        for j, feat in enumerate(SLOT_ORDER)
    ]
    return spark.createDataFrame(rows, "label string, label_index int, feature string, theta double, prior double")


def train_and_save(df: DataFrame, name: str, root: str, seed: int = DEFAULT_SEED, **params):
    """Fit the named pipeline on usable rows and save it under ``root/name``; returns the model."""
    check_classifier(name)
    model = fit_pipeline(df, name, seed=seed, **params)
    save_model(model, root, name)
    return model


def saved_model(spark: SparkSession, tables_dir: str, name: str = DEFAULT_CLASSIFIER, root: str | None = None):
    """Train ``name`` on every usable landed row, save it under ``root/name`` and load it back.

    Scoring jobs use the reloaded model, exactly as a separate scoring job
    reading the saved model would.
    """
    root = root or run_folder(spark, "models")
    train_and_save(usable_rows(observations(spark, tables_dir)), name, root)
    return load_model(root, name)


def label_dictionary_of(model, train: DataFrame) -> DataFrame:
    """(label, label_index, n_rows) of a fitted model and the rows it was trained on."""
    spark = train.sparkSession
    labels = model_labels(model)
    index = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "label string, label_index int")
    counts = train.groupBy(F.col(LABEL).alias("label")).agg(F.count("*").alias("n_rows"))
    return index.join(counts, "label").select("label", "label_index", "n_rows")


def train_and_save_classifier(spark: SparkSession, tables_dir: str, name: str = DEFAULT_CLASSIFIER,
                              root: str | None = None) -> DataFrame:
    """Train the named classifier on every usable landed row, save it, return its label dictionary."""
    check_classifier(name)
    root = root or run_folder(spark, "models")
    train = usable_rows(observations(spark, tables_dir)).select(*SLOT_ORDER, LABEL)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_pipeline(train, name, persist=False)
        save_model(model, root, name)
        return spark.createDataFrame(label_dictionary_of(model, train).collect(),
                                     "label string, label_index int, n_rows bigint")
    finally:
        train.unpersist()


def promote_retrained_classifier(spark: SparkSession, tables_dir: str, name: str = DEFAULT_CLASSIFIER,
                                 root: str | None = None, current_age: int = 7, retrained_age: int = 2) -> DataFrame:
    """Retrain on newer readings, and let the new model serve only if it labels the latest ones better.

    The current model knows the readings landed up to ``current_age`` days before the newest one, the retrained model
    those up to ``retrained_age`` days before it. Both label the later ones. If the job fails on the way, the current
    model goes on serving (``operators.serving.serving_model``).
    """
    check_classifier(name)
    root = root or run_folder(spark, "models")
    landed = F.unix_micros("landed_at")
    readings = shared_copy(usable_rows(dedupe_landed_observations(spark, tables_dir)).select(landed.alias("landed"), *SLOT_ORDER, LABEL))
    newest = readings.agg(F.max("landed")).first()[0]
    if newest is None:
        return spark.createDataFrame([], PROMOTION)

    def until(days: int) -> int:
        return newest - days * 86_400_000_000

    latest, found, best = readings.where(F.col("landed") > until(retrained_age)), [], None
    for version, age in (("current", current_age), ("retrained", retrained_age)):
        known = readings.where(F.col("landed") <= until(age))
        n = known.count()
        if n:
            model = fit_pipeline(known, name)
            m = evaluate(predict(model, latest)).first()
            found.append((version, n, m["n_rows"], m["accuracy"]))
            if best is None or m["accuracy"] > best[1]:
                serve_model(spark, model, root, name)
                best = (version, m["accuracy"])
    return spark.createDataFrame([(*row, row[0] == best[0]) for row in found], PROMOTION)


PROMOTION = "model string, n_train bigint, n_rows bigint, accuracy double, serving boolean"


def decision_tree_structure(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Nodes of the default decision tree trained on every usable landed row.

    The saved model stores its nodes as a Parquet table; it is read back with
    Spark: node id, split feature and threshold for inner nodes, and the
    predicted label and per-class training counts for every node.
    """
    root = root or run_folder(spark, "models")
    train = usable_rows(observations(spark, tables_dir))
    model = train_and_save(train, "DecisionTree", root)
    labels = model_labels(model)
    stage_dirs = sorted(name for name, is_dir, _ in list_dir(spark, f"{root}/DecisionTree/stages") if is_dir)
    tree_dir = [d for d in stage_dirs if "DecisionTreeClassi" in d][0]
    nodes = spark.read.parquet(f"{root}/DecisionTree/stages/{tree_dir}/data")
    slot_names = F.array(*[F.lit(s) for s in SLOT_ORDER])
    label_names = F.array(*[F.lit(x) for x in labels])
    leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.element_at(slot_names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~leaf & (F.col("split.numCategories") < 0), F.col("split.leftCategoriesOrThreshold")[0]).alias(
            "threshold"
        ),
        F.when(~leaf, F.col("leftChild").cast("int")).alias("left_child"),
        F.when(~leaf, F.col("rightChild").cast("int")).alias("right_child"),
        F.element_at(label_names, F.col("prediction").cast("int") + 1).alias("predicted_label"),
        F.col("rawCount").alias("n_rows"),
        F.col("impurity"),
        F.map_from_arrays(label_names, F.col("impurityStats")).alias("class_counts"),
    )


def logistic_regression_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient per label and feature, and each label's intercept, of the trained logistic regression."""
    train = usable_rows(observations(spark, tables_dir))
    model = fit_pipeline(train, "LogisticRegression")
    lr = classifier_stage(model)
    labels = model_labels(model)
    coef = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    rows = [
        (lab, i, feat, float(coef[i][j]), float(icpt[i]))
        for i, lab in enumerate(labels)
        for j, feat in enumerate(SLOT_ORDER)
    ]
    return spark.createDataFrame(
        rows, "label string, label_index int, feature string, coefficient double, intercept double"
    )


def random_forest_feature_importance(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Importance of each feature in the ten-tree forest trained on every usable landed row."""
    train = usable_rows(observations(spark, tables_dir))
    model = fit_pipeline(train, "RandomForest", seed=seed)
    imp = classifier_stage(model).featureImportances.toArray()
    rows = [(i, feat, float(imp[i])) for i, feat in enumerate(SLOT_ORDER)]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def tree_depth_grid_search(spark: SparkSession, tables_dir: str, depths=(1, 2, 3, 5, 8), bins=(8, 16, 32, 64),
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Validation accuracy of the decision tree for each depth and bin count on the hold-out split."""
    usable = usable_rows(observations(spark, tables_dir)).select("obs_id", *SLOT_ORDER, LABEL)
    usable = usable.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = split_holdout(usable)

        def run(setting):
            d, b = setting
            model = fit_pipeline(train, "DecisionTree", seed=seed, persist=False, maxDepth=d, maxBins=b)
            m = evaluate(predict(model, test)).first()
            return (d, b, m["n_rows"], m["accuracy"])

        rows = _in_parallel(run, [(d, b) for d in depths for b in bins])
    finally:
        usable.unpersist()
    return spark.createDataFrame(rows, "max_depth int, max_bins int, n_rows bigint, accuracy double")


def cross_validated_classifier_choice(spark: SparkSession, tables_dir: str, folds: int = 3,
                                      seed: int = DEFAULT_SEED, root: str | None = None) -> DataFrame:
    """Mean k-fold accuracy of each classifier; the best is refitted on all usable rows and saved under its name.

    ``CrossValidator`` assigns folds with a seeded random column, fits every
    candidate on each fold in Spark, and refits the winner on all rows.
    """
    train = usable_rows(observations(spark, tables_dir)).select(*SLOT_ORDER, LABEL).cache()
    try:
        labels = StringIndexer(inputCol=LABEL, outputCol=INDEXED_LABEL, handleInvalid="keep").fit(train)
        base = [assembler(), labels, category_indexer()]
        pipe = Pipeline(stages=base + [classifier("DecisionTree", seed=seed), decoder(labels.labels)])
        grid = ParamGridBuilder().addGrid(
            pipe.stages, [base + [classifier(n, seed=seed), decoder(labels.labels)] for n in CLASSIFIERS]
        ).build()
        ev = MulticlassClassificationEvaluator(labelCol=INDEXED_LABEL, predictionCol="prediction",
                                               metricName="accuracy")
        cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, numFolds=folds, seed=seed,
                            parallelism=4)
        model = cv.fit(train)
        best = classifier_stage(model.bestModel).__class__.__name__
    finally:
        train.unpersist()
    names = {"DecisionTreeClassificationModel": "DecisionTree", "LogisticRegressionModel": "LogisticRegression",
             "NaiveBayesModel": "NaiveBayes", "RandomForestClassificationModel": "RandomForest"}
    save_model(model.bestModel, root or run_folder(spark, "models"), names[best])
    rows = [(n, float(a), names.get(best) == n) for n, a in zip(CLASSIFIERS, model.avgMetrics)]
    return spark.createDataFrame(rows, "classifier string, mean_accuracy double, chosen boolean")


def compare_classifiers_cross_validated(spark: SparkSession, tables_dir: str, k: int = 5,
                                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Accuracy of all four classifiers on every fold, with each one's mean and spread over the folds.

    A reading's copies share a fold (its id modulo ``k``). Labels that a fold's training rows lack count as wrong.
    """
    usable = usable_rows(observations(spark, tables_dir)).select("obs_id", *SLOT_ORDER, LABEL)
    fold = F.pmod("obs_id", F.lit(k))
    usable = usable.withColumn("fold", fold.cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r.fold: r["count"] for r in usable.groupBy("fold").count().collect()}

        def run(setting):
            name, f = setting
            model = fit_pipeline(usable.where(F.col("fold") != f), name, seed=seed, persist=False)
            m = evaluate(predict(model, usable.where(F.col("fold") == f))).first()
            return (name, f, sum(sizes.values()) - sizes[f], m["n_rows"], m["accuracy"])

        rows = _in_parallel(run, [(n, f) for n in CLASSIFIERS for f in sorted(sizes)] if len(sizes) > 1 else [])
    finally:
        usable.unpersist()
    per_fold = spark.createDataFrame(rows, "classifier string, fold int, n_train bigint, n_rows bigint, accuracy double")
    all_folds = Window.partitionBy("classifier")
    return per_fold.withColumns({"mean_accuracy": F.avg("accuracy").over(all_folds),
                                 "stddev_accuracy": F.stddev_samp("accuracy").over(all_folds)})


def decision_stump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best single threshold split of the training rows by Gini impurity."""
    train, _ = split_holdout(usable_rows(observations(spark, tables_dir)))
    return best_stump(train)


def daily_retrain_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landing day, naive Bayes trained on all earlier usable rows, scored on that day's rows.

    The statistics of a day and label are summed once. Running sums per label
    then hold from the next day until the next one on which the label occurs,
    and are repeated for the days in between.
    """
    usable = usable_rows(observations(spark, tables_dir)).withColumn("day", utc_day("landed_at"))
    stats = shared_copy(sufficient_stats(usable, "day"))
    last_day = stats.agg(F.max("day")).first()[0]
    by_day = Window.partitionBy(LABEL).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    sums = [c for c in stats.columns if c == "n" or c.startswith("s_")]
    running = stats.select(LABEL, "day", F.coalesce(F.lead("day").over(by_day), F.lit(last_day)).alias("until"),
                           *[F.sum(c).over(so_far).alias(c) for c in sums]).where("day < until")
    held = running.withColumn("day", F.explode(F.sequence(F.date_add("day", 1), "until")))
    models = models_from_stats(held, "day")
    pred = predict_with(usable, models, "day")
    correct = F.coalesce(F.col(LABEL) == F.col("predicted_label"), F.lit(False)).cast("int")
    return pred.groupBy("day").agg(
        F.first("n_train").alias("n_train"),
        F.count("*").alias("n_rows"),
        F.sum(correct).cast("bigint").alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


# Reference SQL (DuckDB, tables registered as views under their names).

_NB_HOLDOUT = (
    "WITH " + q.usable_slots_cte() + ", tr AS (SELECT * FROM us WHERE obs_id % 5 <> 0), "
    "te AS (SELECT * FROM us WHERE obs_id % 5 = 0), " + q.naive_bayes_ctes("tr", "te", "rid") + ", "
    "pr AS (SELECT te.obs_id, te.station, te.label, p.predicted_label FROM te JOIN nb_p p ON p.rid = te.rid) "
)

NAIVE_BAYES_HOLDOUT_PREDICTIONS_SQL = q.utc_tables(_NB_HOLDOUT + "SELECT obs_id, label, predicted_label FROM pr")

CONFUSION_MATRIX_SQL = q.utc_tables(_NB_HOLDOUT + (
    "SELECT label, predicted_label, count(*) AS n_rows FROM pr GROUP BY label, predicted_label"
))

ACCURACY_BY_STATION_SQL = q.utc_tables(_NB_HOLDOUT + (
    "SELECT station, count(*) AS n_rows, CAST(sum(CAST(label = predicted_label AS INT)) AS BIGINT) AS n_correct, "
    "sum(CAST(label = predicted_label AS INT)) / count(*) AS accuracy FROM pr GROUP BY station"
))

PER_LABEL_PRECISION_RECALL_SQL = q.utc_tables(_NB_HOLDOUT + (
    ", sides AS (SELECT label AS lab, 1 AS t, 0 AS p, CAST(label = predicted_label AS INT) AS c FROM pr "
    "UNION ALL SELECT predicted_label, 0, 1, 0 FROM pr), "
    "agg AS (SELECT lab AS label, CAST(sum(t) AS BIGINT) AS n_true, CAST(sum(p) AS BIGINT) AS n_predicted, "
    "CAST(sum(c) AS BIGINT) AS n_correct FROM sides GROUP BY lab), "
    "pr2 AS (SELECT *, CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision, "
    "CASE WHEN n_true > 0 THEN n_correct / n_true END AS recall FROM agg) "
    "SELECT label, n_true, n_predicted, n_correct, precision, recall, "
    "CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM pr2"
))

NAIVE_BAYES_MODEL_PARAMETERS_SQL = q.utc_tables(
    "WITH " + q.usable_slots_cte() + ", tr AS (SELECT * FROM us WHERE obs_id % 5 <> 0), te AS (SELECT * FROM tr LIMIT 0), "
    + q.naive_bayes_ctes("tr", "te", "rid") + " "
    + " UNION ALL ".join(
        f"SELECT label, CAST(li AS INT) AS label_index, '{s}' AS feature, t{i} AS theta, prior FROM nb_m"
        for i, s in enumerate(q.SLOTS)
    )
)

_FIRST_TEST_COPY = (
    "te AS (SELECT obs_id AS rid, label, f0, f1, f2, f3 FROM (SELECT *, row_number() OVER (PARTITION BY obs_id "
    "ORDER BY batch_id, landed_at, f0, f1, f2, f3, label) AS rn FROM us WHERE obs_id % 5 = 0) WHERE rn = 1), "
)

NAIVE_BAYES_CLASS_PROBABILITIES_SQL = q.utc_tables(
    "WITH " + q.usable_slots_cte() + ", tr AS (SELECT * FROM us WHERE obs_id % 5 <> 0), "
    + _FIRST_TEST_COPY
    + q.naive_bayes_ctes("tr", "te", "rid")
    + ", mx AS (SELECT rid, max(score) AS top FROM nb_s GROUP BY rid), "
    "e AS (SELECT nb_s.rid, cand, exp(score - top) AS w FROM nb_s JOIN mx USING (rid)) "
    "SELECT rid AS obs_id, cand AS label, w / sum(w) OVER (PARTITION BY rid) AS probability FROM e"
)

LEAST_CONFIDENT_PREDICTIONS_SQL = q.utc_tables(
    "WITH " + q.usable_slots_cte() + ", tr AS (SELECT * FROM us WHERE obs_id % 5 <> 0), "
    + _FIRST_TEST_COPY
    + q.naive_bayes_ctes("tr", "te", "rid")
    + ", mx AS (SELECT rid, max(score) AS top FROM nb_s GROUP BY rid), "
    "c AS (SELECT nb_s.rid, 1 / sum(exp(score - top)) AS confidence FROM nb_s JOIN mx USING (rid) GROUP BY nb_s.rid) "
    "SELECT te.rid AS obs_id, te.label, p.predicted_label, c.confidence FROM te JOIN nb_p p ON p.rid = te.rid "
    "JOIN c ON c.rid = te.rid ORDER BY confidence, obs_id LIMIT 100"
)

DAILY_RETRAIN_NAIVE_BAYES_SQL = q.utc_tables(
    "WITH " + q.usable_slots_cte() + ", ud AS (SELECT *, CAST(" + q.utc("landed_at") + " AS DATE) AS day FROM us), "
    "days AS (SELECT DISTINCT day AS tday FROM ud), "
    "c AS (SELECT day, label, count(*) AS n, sum(f0) s0, sum(f1) s1, sum(f2) s2, sum(f3) s3 FROM ud GROUP BY day, label), "
    "cum AS (SELECT tday, label, sum(n) AS n, sum(s0) s0, sum(s1) s1, sum(s2) s2, sum(s3) s3 "
    "FROM days JOIN c ON c.day < days.tday GROUP BY tday, label), "
    "i AS (SELECT *, row_number() OVER (PARTITION BY tday ORDER BY n DESC, label) - 1 AS li, "
    "sum(n) OVER (PARTITION BY tday) AS nn, count(*) OVER (PARTITION BY tday) AS k FROM cum), "
    "m AS (SELECT tday, label, li, nn, ln((n + 1) / (nn + k)) AS prior, "
    + ", ".join(f"ln((s{i} + 1) / (s0 + s1 + s2 + s3 + 4)) AS t{i}" for i in range(4))
    + " FROM i), "
    "s AS (SELECT x.rid, x.label AS true_label, m.tday, m.nn, m.label AS cand, m.li, "
    "m.prior + (x.f0 * m.t0 + x.f1 * m.t1 + x.f2 * m.t2 + x.f3 * m.t3) AS score FROM ud x JOIN m ON x.day = m.tday), "
    "p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, li) AS r FROM s) WHERE r = 1) "
    "SELECT tday AS day, CAST(any_value(nn) AS BIGINT) AS n_train, count(*) AS n_rows, "
    "CAST(sum(CAST(true_label = cand AS INT)) AS BIGINT) AS n_correct, "
    "sum(CAST(true_label = cand AS INT)) / count(*) AS accuracy FROM p GROUP BY tday"
)

DECISION_STUMP_SQL = q.utc_tables(
    "WITH " + q.usable_slots_cte() + ", tr AS (SELECT * FROM us WHERE obs_id % 5 <> 0), "
    "v AS (UNPIVOT (SELECT label, f0, f1, f2, f3 FROM tr) ON f0, f1, f2, f3 INTO NAME fk VALUE value), "
    "c AS (SELECT fk, value, label, count(*) AS n FROM v GROUP BY ALL), "
    "vals AS (SELECT DISTINCT fk, value FROM c), "
    "labs AS (SELECT DISTINCT label FROM tr), "
    "grid AS (SELECT vals.fk, vals.value, labs.label FROM vals, labs), "
    "cum AS (SELECT grid.fk, grid.value, grid.label, "
    "sum(coalesce(c.n, 0)) OVER (PARTITION BY grid.fk, grid.label ORDER BY grid.value "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l, "
    "sum(coalesce(c.n, 0)) OVER (PARTITION BY grid.fk, grid.label) AS t "
    "FROM grid LEFT JOIN c USING (fk, value, label)), "
    "nx AS (SELECT fk, value, lead(value) OVER (PARTITION BY fk ORDER BY value) AS nxt FROM vals), "
    "s AS (SELECT cum.fk, cum.value, nx.nxt, cum.label, cum.l, cum.t - cum.l AS r, "
    "sum(cum.l) OVER (PARTITION BY cum.fk, cum.value) AS nl, "
    "sum(cum.t - cum.l) OVER (PARTITION BY cum.fk, cum.value) AS nr "
    "FROM cum JOIN nx USING (fk, value) WHERE nx.nxt IS NOT NULL), "
    "agg AS (SELECT fk, value, nxt, any_value(nl) AS nl, any_value(nr) AS nr, "
    "1 - sum((l / nl) * (l / nl)) AS gl, 1 - sum((r / nr) * (r / nr)) AS gr, "
    "first(label ORDER BY l DESC, label) AS left_label, first(label ORDER BY r DESC, label) AS right_label "
    "FROM s GROUP BY fk, value, nxt) "
    "SELECT CASE fk "
    + " ".join(f"WHEN 'f{i}' THEN '{f}'" for i, f in enumerate(q.SLOTS))
    + " END AS feature, (value + nxt) / 2 AS threshold, (nl * gl + nr * gr) / (nl + nr) AS gini, "
    "CAST(nl AS BIGINT) AS n_left, CAST(nr AS BIGINT) AS n_right, left_label, right_label "
    "FROM agg ORDER BY round(gini, 12), fk, threshold LIMIT 1"
)
