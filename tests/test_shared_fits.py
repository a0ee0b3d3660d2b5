"""Models trained in shared passes: gradients, single fits of the same model, kernels, and trees cut from deep ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loanscope.operators import models, shared_fits, tuning


def _rows(spark, count=90, seed=4):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(count):
        y = int(k % 3 == 0)
        rows.append((k, y, [float(rng.normal() + y), float(rng.normal()), float(10 * rng.normal() - 6 * y)]))
    return spark.createDataFrame(rows, "loan_id long, status int, features array<double>")


def _scores(df) -> dict:
    return {(r.point, r.loan_id): r.score for r in df.collect()}


@pytest.mark.parametrize("activation", list(shared_fits.ACTIVATIONS))
def test_network_gradient_equals_finite_differences(activation):
    rng = np.random.default_rng(1)
    net = shared_fits.Network(4, activation)
    at, rows, label = net.start(2), rng.normal(size=(12, 4)), rng.integers(0, 2, 12).astype(float)
    slope = net.gradient(at, rows, label)
    for k in rng.integers(0, len(at), 40):
        step = np.zeros_like(at)
        step[k] = 1e-5
        change = (net.loss(at + step, rows, label) - net.loss(at - step, rows, label)) / 2e-5
        assert abs(change - slope[k]) < 1e-5 * (1 + abs(change))


def test_shared_logistic_fits_equal_single_ones(spark):
    df = _rows(spark)
    folds = [(f, df.where(F.col("loan_id") % 3 != f), df.where(F.col("loan_id") % 3 == f)) for f in (1, 2)]
    points = [(0, {"penalty": "l2", "C": 0.1, "class_weight": "equal"}), (1, {"penalty": "none", "class_weight": "equal"})]
    found = {(r.fold, r.point, r.loan_id): r.score for r in shared_fits.score_linear(folds, points, False).collect()}
    for fold, train, valid in folds:
        n = train.count()
        for point, strength in ((0, 1 / (0.1 * n)), (1, 0.0)):
            model = LogisticRegression(featuresCol="fv", labelCol="label", regParam=strength, standardization=False, tol=1e-10, maxIter=500).fit(models._vectorise(train, "status"))
            for r in model.transform(models._vectorise(valid, "status")).select("loan_id", vector_to_array("probability")[1].alias("p")).collect():
                assert abs(found[fold, point, r.loan_id] - r.p) < 1e-4


def test_kernel_features_come_nearer_with_more_landmarks():
    rows = np.random.default_rng(3).normal(size=(120, 5))
    exact = shared_fits.Kernel.values(rows, rows, "rbf", 0.1, 1, 0.0)
    errors = []
    for count in (5, 30, 120):
        mapped = shared_fits.Kernel.fitted(rows[:count], "rbf", 0.1).features(rows)
        errors.append(abs(mapped @ mapped.T - exact).max())
    assert errors[0] > errors[1] > errors[2] and errors[2] < 1e-6


def test_radial_kernel_separates_a_ring(spark):
    rng = np.random.default_rng(5)
    angle, far = rng.uniform(0, 6.28, 160), np.arange(160) % 2
    rows = [(k, int(far[k]), [float((1 + 2 * far[k]) * np.cos(a)), float((1 + 2 * far[k]) * np.sin(a))]) for k, a in enumerate(angle)]
    df = spark.createDataFrame(rows, "loan_id long, status int, features array<double>")
    points = [(0, {"C": 10.0, "kernel": "rbf", "gamma": 1.0, "class_weight": "equal"}), (1, {"C": 10.0, "kernel": "linear", "class_weight": "equal"})]
    hits = {r.point: r.hits for r in models.fit_and_score(models.SUPPORT_VECTOR, df.where("loan_id < 100"), df.where("loan_id >= 100"), points).groupBy("point").agg(F.avg((F.col("prediction") == F.col("status")).cast("double")).alias("hits")).collect()}
    assert hits[0] == 1.0 and hits[1] < 0.8


def test_shallow_trees_are_cut_from_one_deep_tree(spark):
    df = _rows(spark, 120)
    points = [(depth, {"impurity": "gini", "max_depth": depth}) for depth in (1, 2, 4)]
    found = _scores(models.fit_and_score(models.DECISION_TREE, df, df, points))
    for depth, _ in points:
        single = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="gini", maxDepth=depth, seed=0).fit(models._vectorise(df, "status"))
        for r in single.transform(models._vectorise(df, "status")).select("loan_id", vector_to_array("probability")[1].alias("p")).collect():
            assert abs(found[depth, r.loan_id] - r.p) < 1e-9


@pytest.mark.parametrize("name", ["logistic_regression", "decision_tree", "naive_bayes", "knn_classifier", "random_forest", "gradient_boosting", "support_vector", "neural_network", "regularized_boosting"])
def test_few_defaults_leave_nothing_to_tune(spark, name):
    """Ten paid and three defaulted loans: the tuning sample holds a single default."""
    rng = np.random.default_rng(7)
    df = spark.createDataFrame([(k, int(k < 3), *map(float, rng.normal(size=2) + (k < 3))) for k in range(13)], "loan_id long, status int, a double, b double")
    found = tuning.tune_and_evaluate(df, models.MODELS[name], "none", ["a", "b"])
    assert found.params == models.MODELS[name].grid[0] and len(found.folds) == 2 and 0 <= found.mean("auc") <= 1


def test_a_step_that_is_far_too_long_costs_one_pass(monkeypatch):
    rng = np.random.default_rng(5)
    rows, label = rng.normal(size=(200, 12)), (np.arange(200) % 5 == 0).astype(float)
    mapping = shared_fits.Kernel.fitted(rows[:50], "poly", 1.0, 7)
    model = shared_fits.LinearModel(0, [0], "hinge", np.ones(1), np.ones(1), np.ones((1, 2)), mapping)
    monkeypatch.setattr(shared_fits, "summed", lambda _, part: part(0, (rows, label, label > 1)))

    def objective(passes: int) -> float:
        monkeypatch.setattr(shared_fits, "NEWTON_STEPS", passes)
        at = shared_fits.fit_linear(None, [model], [mapping.width])[0][0]
        side = 2 * label - 1
        return (np.maximum(1 - side * (model.inputs(rows) @ at), 0) ** 2).sum() + (at[:-1] ** 2).sum() / 2

    reached = [objective(passes) for passes in range(1, 12)]
    assert all(later < earlier for earlier, later in zip(reached, reached[2:]))
