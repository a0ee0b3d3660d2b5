"""Boosted trees grown together: the same trees as single fits, over any number of tasks, in few passes."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loanscope.operators import boosting, models


def _folds(spark):
    rng = np.random.default_rng(4)
    rows = [(k, int(rng.random() < 0.3 + 0.4 * (k % 5 > 2)), [float(k % 5), float(rng.integers(0, 9)), float(rng.integers(0, 2))]) for k in range(240)]
    df = spark.createDataFrame(rows, "loan_id long, status int, features array<double>").repartition(3)
    return [(f, df.where(F.col("loan_id") % 3 != f), df.where(F.col("loan_id") % 3 == f)) for f in (0, 1)]


def test_trees_grown_together_equal_single_fits(spark, monkeypatch):
    monkeypatch.setattr("loanscope.operators.shared_fits.ROWS_A_TASK", 40)
    folds, shape = _folds(spark), {"learning_rate": 0.3, "min_leaf": 4, "max_depth": 3}
    found = {(r.fold, r.point, r.loan_id): r.score for r in boosting.score_boosting(folds, [(0, {**shape, "rounds": 2}), (1, {**shape, "rounds": 5})]).collect()}
    assert len(found) == 2 * 2 * 80
    for fold, train, valid in folds:
        for point, rounds in ((0, 2), (1, 5)):
            single = GBTClassifier(featuresCol="fv", labelCol="label", maxIter=rounds, stepSize=0.3, maxDepth=3, minInstancesPerNode=4).fit(models._vectorise(train, "status"))
            for r in single.transform(models._vectorise(valid, "status")).select("loan_id", vector_to_array("probability")[1].alias("p")).collect():
                assert abs(found[fold, point, r.loan_id] - r.p) < 1e-9


def test_passes_depend_on_rounds_and_depth_only(spark, monkeypatch):
    passes, summed = [], boosting.summed
    monkeypatch.setattr(boosting, "summed", lambda *args: passes.append(1) or summed(*args))
    points = [(k, {**models.GRADIENT_BOOSTING.fixed, **p, "rounds": min(p["rounds"], 4)}) for k, p in enumerate(models.GRADIENT_BOOSTING.grid)]
    models.shared_scores(models.GRADIENT_BOOSTING, _folds(spark), points)
    assert len(passes) == 4 * 3


def test_bins_end_halfway_between_values(spark):
    rows = spark.createDataFrame([(0, [1.0, 5.0]), (0, [2.0, 5.0]), (0, [4.0, 5.0])], "fold int, features array<double>")
    assert [list(at) for at in boosting.bin_limits(rows)[0]] == [[1.5, 3.0], []]


def _continuous(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(300, 3))
    rows = [(k, int(rng.random() < 0.2 + 0.6 * (v[0] * v[1] > 0)), [*map(float, v)]) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "loan_id long, status int, features array<double>").repartition(3)
    return [(f, df.where(F.col("loan_id") % 3 != f), df.where(F.col("loan_id") % 3 == f)) for f in (0, 1)]


def test_deep_trees_equal_single_fits(spark):
    folds, shape = _continuous(spark), {"learning_rate": 0.3, "min_child": 12, "rounds": 6}
    points = [(0, {**shape, "max_depth": 2}), (1, {**shape, "max_depth": 9}), (2, {**shape, "max_depth": 9, "min_gain": 0.1})]
    found = {(r.fold, r.point, r.loan_id): r.score for r in boosting.score_deep_boosting(folds, points).collect()}
    assert len(found) == 2 * 3 * 100
    for fold, train, valid in folds:
        for point, p in points:
            single = GBTClassifier(featuresCol="fv", labelCol="label", maxIter=6, stepSize=0.3, maxDepth=p["max_depth"], minInstancesPerNode=12, minInfoGain=p.get("min_gain", 0.0)).fit(models._vectorise(train, "status"))
            for r in single.transform(models._vectorise(valid, "status")).select("loan_id", vector_to_array("probability")[1].alias("p")).collect():
                assert abs(found[fold, point, r.loan_id] - r.p) < 1e-9


def test_settings_of_deep_boosting_take_no_fit_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(models, "GBTClassifier", None)
    points = list(enumerate(models.REGULARIZED_BOOSTING.grid))
    found = models.shared_scores(models.REGULARIZED_BOOSTING, _continuous(spark), points)
    assert found.groupBy("point", "fold").count().where("count = 100").count() == 72 * 2


def test_large_folds_are_left_to_distributed_fits(spark, monkeypatch):
    monkeypatch.setattr(boosting, "FOLD_ROWS", 299)
    (_, train, valid), *_ = folds = _continuous(spark)
    point = [(0, {"min_child": 12, "min_gain": 0.0, "max_depth": 3})]
    quick = models.ModelSpec("regularized_boosting", True, (), "boosting", {"rounds": 3, "learning_rate": 0.3})
    assert models.shared_scores(quick, folds, point) is None
    large = {r.loan_id: r.score for r in models.fit_and_score(quick, train, valid, point).collect()}
    monkeypatch.setattr(boosting, "FOLD_ROWS", 300)
    small = {r.loan_id: r.score for r in models.fit_and_score(quick, train, valid, point).collect()}
    assert large.keys() == small.keys() and all(abs(large[k] - small[k]) < 1e-9 for k in large)
