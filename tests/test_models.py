"""Model laws: accuracy floors, save and load, probabilities, exact re-computations."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from stemline.config import SLOT_ORDER
from stemline.operators import classifiers
from stemline.operators.classifiers import fit_pipeline, load_model, model_labels, predict, save_model
from stemline.plans import models
from stemline.plans.landed import observations, usable_rows


@pytest.fixture(scope="module")
def split(spark, sf001):
    return models.split_holdout(usable_rows(observations(spark, sf001)))


def test_holdout_accuracy_floors(spark, sf001, split):
    out = {r.classifier: r for r in models.compare_classifiers_holdout(spark, sf001).collect()}
    assert len({r.n_rows for r in out.values()}) == 1
    assert out["DecisionTree"].accuracy >= 0.85
    assert out["RandomForest"].accuracy >= 0.85
    _, test = split
    top = test.groupBy("flower").count().agg(F.max("count")).first()[0] / test.count()
    assert out["LogisticRegression"].accuracy >= top - 0.02
    nb = models.naive_bayes_holdout_predictions(spark, sf001)
    nb_acc = nb.agg(F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).first()[0]
    assert out["NaiveBayes"].accuracy == pytest.approx(nb_acc, abs=1e-12)


def test_unknown_classifier_rejected_before_any_job(spark, sf001):
    with pytest.raises(ValueError):
        models.train_and_save_classifier(spark, "/nonexistent/folder", "Perceptron")


@pytest.mark.parametrize("name", ["DecisionTree", "LogisticRegression", "NaiveBayes", "RandomForest"])
def test_saved_model_predicts_like_fitted(spark, split, name):
    train, test = split
    model = fit_pipeline(train, name)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    save_model(model, root, name)
    again = load_model(root, name)
    a = predict(model, test).select("obs_id", "predictedLabel")
    b = predict(again, test).select("obs_id", "predictedLabel")
    assert a.exceptAll(b).count() == 0
    assert set(r[0] for r in a.select("predictedLabel").distinct().collect()) <= set(model_labels(model))


def test_scoring_keeps_unseen_and_missing_labels(spark, split):
    train, _ = split
    model = fit_pipeline(train, "DecisionTree")
    # Made-up readings: one unlabelled, one with a label the model never saw.
    rows = spark.createDataFrame([(1.4, 0.2, 5.1, 3.5, None), (4.5, 1.5, 6.1, 2.9, "no-such-label")],
                                 "PetalLength double, PetalWidth double, SepalLength double, SepalWidth double, "
                                 "flower string")
    out = predict(model, rows).select("flower", "predictedLabel").collect()
    assert [r.flower for r in out] == [None, "no-such-label"]
    assert all(r.predictedLabel in model_labels(model) for r in out)


def test_naive_bayes_probabilities_follow_parameters(spark, sf001):
    probs = models.naive_bayes_class_probabilities(spark, sf001)
    sums = probs.groupBy("obs_id").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    params = models.naive_bayes_model_parameters(spark, sf001).collect()
    by_label = {}
    for r in params:
        by_label.setdefault(r.label, []).append(math.exp(r.theta))
    assert all(abs(sum(v) - 1) < 1e-9 for v in by_label.values())
    pred = {r.obs_id: r.predicted_label for r in models.naive_bayes_holdout_predictions(spark, sf001).collect()}
    best = probs.groupBy("obs_id").agg(F.max_by("label", "probability").alias("top")).collect()
    assert all(pred[r.obs_id] == r.top for r in best)


def test_least_confident_are_lowest(spark, sf001):
    low = models.least_confident_predictions(spark, sf001, k=15).collect()
    assert len(low) == 15
    conf = sorted((r.confidence, r.obs_id) for r in low)
    assert [(r.confidence, r.obs_id) for r in low] == conf
    all_conf = models.naive_bayes_class_probabilities(spark, sf001).groupBy("obs_id").agg(
        F.max("probability").alias("c")).orderBy("c", "obs_id").limit(15).collect()
    assert [r.obs_id for r in all_conf] == [r.obs_id for r in low]


def test_decision_stump_matches_brute_force(spark, sf001, split):
    train, _ = split
    rows = train.select(*SLOT_ORDER, "flower").collect()
    labels = sorted({r.flower for r in rows})
    best = None
    for fi, f in enumerate(SLOT_ORDER):
        vals = sorted({r[f] for r in rows})
        for a, b in zip(vals, vals[1:]):
            t = (a + b) / 2
            left = [r.flower for r in rows if r[f] <= t]
            right = [r.flower for r in rows if r[f] > t]

            def gini(side):
                return 1 - sum((side.count(x) / len(side)) ** 2 for x in labels)

            g = (len(left) * gini(left) + len(right) * gini(right)) / len(rows)
            key = (round(g, 12), fi, t)
            if best is None or key < best[0]:
                best = (key, f, t, g, len(left), len(right))
    got = models.decision_stump(spark, sf001).first()
    assert (got.feature, got.threshold, got.n_left, got.n_right) == (best[1], best[2], best[4], best[5])
    assert got.gini == pytest.approx(best[3], abs=1e-12)


def test_tree_structure_and_forest_importance(spark, sf001):
    nodes = models.decision_tree_structure(spark, sf001).collect()
    root = [n for n in nodes if n.node_id == 0][0]
    assert not root.is_leaf and root.feature in SLOT_ORDER
    assert sum(n.n_rows for n in nodes if n.is_leaf) == root.n_rows
    imp = models.random_forest_feature_importance(spark, sf001).collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9


def test_train_and_save_returns_model_dictionary(spark, sf001):
    d = models.train_and_save_classifier(spark, sf001, "NaiveBayes").orderBy("label_index").collect()
    assert [r.label_index for r in d] == list(range(len(d)))
    counts = [r.n_rows for r in d]
    assert counts == sorted(counts, reverse=True)


def test_cross_validated_folds(spark, sf001):
    rows = models.compare_classifiers_cross_validated(spark, sf001, k=3).collect()
    usable = usable_rows(observations(spark, sf001)).count()
    for name in ("DecisionTree", "LogisticRegression", "NaiveBayes", "RandomForest"):
        mine = [r for r in rows if r.classifier == name]
        assert [r.fold for r in sorted(mine, key=lambda r: r.fold)] == [0, 1, 2]
        assert sum(r.n_rows for r in mine) == usable and all(r.n_train + r.n_rows == usable for r in mine)
        assert mine[0].mean_accuracy == pytest.approx(sum(r.accuracy for r in mine) / 3)
    assert min(r.mean_accuracy for r in rows if r.classifier in ("DecisionTree", "RandomForest")) >= 0.85


def test_coefficients_give_the_predictions(spark, sf001):
    usable = usable_rows(observations(spark, sf001))
    weights = {}
    for r in models.logistic_regression_coefficients(spark, sf001).collect():
        weights.setdefault(r.label, {"": r.intercept})[r.feature] = r.coefficient
    for r in predict(fit_pipeline(usable, "LogisticRegression"), usable).limit(200).collect():
        margin = {lab: w[""] + sum(w[f] * r[f] for f in SLOT_ORDER) for lab, w in weights.items()}
        assert margin[r.predictedLabel] == pytest.approx(max(margin.values()), abs=1e-9)


def test_grid_search_equals_direct_fit(spark, sf001, split):
    from stemline.operators.metrics import accuracy, count_rows, error_rate

    row = models.tree_depth_grid_search(spark, sf001, depths=(3,), bins=(16,)).first()
    train, test = split
    pred = predict(fit_pipeline(train, "DecisionTree", maxDepth=3, maxBins=16), test)
    assert row.accuracy == pytest.approx(accuracy(pred).first()[0]) == pytest.approx(1 - error_rate(pred).first()[0])
    assert row.n_rows == count_rows(pred).first()[0]


def test_chosen_classifier_is_best_and_saved(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = models.cross_validated_classifier_choice(spark, sf001, folds=2, root=root).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].mean_accuracy == max(r.mean_accuracy for r in rows)
    assert classifiers.classifier_stage(load_model(root, chosen[0].classifier)) is not None


@pytest.mark.parametrize("name", ["decision_tree", "logistic_regression", "naive_bayes", "random_forest"])
def test_train_functions_fit_their_classifier(split, name):
    model = getattr(classifiers, f"train_{name}")(split[0])
    assert name.replace("_", "") in type(classifiers.classifier_stage(model)).__name__.lower()


def test_feature_stages(spark):
    from stemline.operators import features
    from stemline.operators.records import drop_features

    df = spark.createDataFrame([(1.0, 0.5, "b"), (2.0, 0.5, "a"), (3.0, 0.0, "b")], "x double, y double, flower string")
    vectors = features.assemble_features(df, ["x", "y"])
    indexed, codes = features.index_features(vectors, max_categories=2)
    assert codes.categoryMaps == {1: {0.0: 0, 0.5: 1}} and [r.indexedFeatures[1] for r in indexed.collect()] == [1, 1, 0]
    labelled, model = features.index_labels(df)
    back = features.decode_labels(labelled.withColumn("prediction", F.col("indexedFlower")), model.labels)
    assert back.where("flower <> predictedLabel").count() == 0
    assert drop_features(df, ["x", "y"]).columns == ["flower"]


def test_predicted_keyed_rows(spark, sf001):
    from stemline.plans import keyed

    pred = keyed.predict_keyed_table(spark, sf001)
    score = keyed.score_keyed_table(spark, sf001).first()
    labelled = pred.where("label is not null")
    assert pred.count() == keyed.scorable(keyed.specimens(spark, sf001)).count() > labelled.count() == score.n_rows
    assert labelled.where("label = predicted_label").count() / score.n_rows == pytest.approx(score.accuracy)


def test_table_scans(spark, sf001):
    from stemline.sources.tables import scan_parquet, scan_table

    path = f"{sf001}/specimens.parquet"
    assert scan_parquet(spark, path).count() == scan_table(spark, path=path).count() > 0
