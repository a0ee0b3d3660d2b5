"""Model, tuning and segmentation behaviour on small tables built here."""

from __future__ import annotations

import math
import threading
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators import metrics, models, rules, segments, tuning
from loanscope.plans import modelling


def _planted(spark, n=60, signal=True, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        y = 1 if i % 4 == 0 else 0
        x1 = rng.normal() + (2.5 * y if signal else 0.0)
        rows.append((i + 1, y, float(x1), float(rng.normal()), None if i % 13 == 5 else float(rng.normal())))
    return spark.createDataFrame(rows, "loan_id long, status int, a double, b double, c double")


@pytest.mark.parametrize("name", ["logistic_regression", "decision_tree", "naive_bayes", "knn_classifier"])
def test_planted_signal_is_found(spark, name):
    df = _planted(spark)
    ev = tuning.tune_and_evaluate(df, models.MODELS[name], "none", ["a", "b", "c"])
    assert 0.0 <= ev.mean("auc") <= 1.0
    assert ev.mean("auc") > 0.75


def test_shuffled_labels_score_near_chance(spark):
    df = _planted(spark, n=80, signal=False, seed=9)
    ev = tuning.tune_and_evaluate(df, models.MODELS["logistic_regression"], "none", ["a", "b", "c"])
    assert 0.2 < ev.mean("auc") < 0.8


def test_oversampling_keeps_validation_rows_real(spark):
    df = _planted(spark)
    folds = tuning.make_folds(df, ["a", "b", "c"], True, "both")
    ids = {r.loan_id for r in df.select("loan_id").collect()}
    for f in folds:
        valid_ids = [r.loan_id for r in f.valid.select("loan_id").collect()]
        assert all(v in ids for v in valid_ids)
        counts = {r.status: r["count"] for r in f.train.groupBy("status").count().collect()}
        assert counts[0] == counts[1]
        assert len(f.features) == 3


def test_auc_matches_pairwise_definition(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), int(rng.integers(0, 2)), float(rng.integers(0, 6))) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, status int, score double")
    got = metrics.roc_auc(df, "status", "score").first()["auc"]
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert math.isclose(got, want, rel_tol=1e-12)


def test_tree_rules_laws(spark, tmp_path):
    df = _planted(spark).dropna()
    rows = df.select("loan_id", "status", F.array("a", "b", "c").alias("features"))
    nodes = {r.node_id: r for r in rules.tree_nodes(spark, rows, ["a", "b", "c"], str(tmp_path), 3).collect()}
    root = nodes[0]
    counts = {r.status: r["count"] for r in df.groupBy("status").count().collect()}
    assert (root.n_paid, root.n_default) == (counts[0], counts[1])
    for n in nodes.values():
        kids = [k for k in nodes.values() if k.parent_id == n.node_id]
        if kids:
            assert sum(k.n_paid for k in kids) == n.n_paid and sum(k.n_default for k in kids) == n.n_default
            assert all(k.depth == n.depth + 1 for k in kids)


def _blobs(spark):
    rng = np.random.default_rng(2)
    rows, i = [], 0
    for cx, cy in ((0, 0), (8, 0), (0, 8)):
        for _ in range(25):
            i += 1
            rows.append((i, float(cx + rng.normal(scale=0.5)), float(cy + rng.normal(scale=0.5))))
    return spark.createDataFrame(rows, "loan_id long, comp1 double, comp2 double"), rows


def test_kmeans_recovers_blobs_and_laws(spark):
    df, rows = _blobs(spark)
    out, centres, inertia = segments.kmeans(df, 3, seed=0)
    got = out.collect()
    assert sorted(centres) == centres
    by_cluster = {}
    for r in got:
        by_cluster.setdefault(r.cluster, []).append(r)
    assert sorted(len(v) for v in by_cluster.values()) == [25, 25, 25]
    for c, members in by_cluster.items():
        mx = np.mean([m.comp1 for m in members])
        my = np.mean([m.comp2 for m in members])
        assert math.isclose(mx, centres[c][0], abs_tol=1e-9) and math.isclose(my, centres[c][1], abs_tol=1e-9)
    elbow = dict(segments.elbow_curve(df))
    assert all(0 <= v <= elbow[1] + 1e-9 for v in elbow.values())


def test_silhouette_matches_brute_force(spark):
    df, rows = _blobs(spark)
    out, _, _ = segments.kmeans(df, 3, seed=0)
    pts = [(r.comp1, r.comp2, r.cluster) for r in out.collect()]
    s_all = []
    for x, y, c in pts:
        own = [math.dist((x, y), (u, v)) for u, v, d in pts if d == c]
        a = sum(own) / (len(own) - 1)
        b = min(np.mean([math.dist((x, y), (u, v)) for u, v, d in pts if d == k]) for k in {p[2] for p in pts} - {c})
        s_all.append((b - a) / max(a, b))
    n, k, s = segments.silhouette(out)
    assert (n, k) == (75, 3)
    assert math.isclose(s, float(np.mean(s_all)), abs_tol=1e-9)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 3)) @ np.array([[3.0, 1.0, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]])
    rows = [(i + 1, *map(float, r)) for i, r in enumerate(base)]
    df = spark.createDataFrame(rows, "loan_id long, x double, y double, z double")
    comps, proj = segments.pca_projection(df, ["x", "y", "z"])
    got = np.array([[r.comp1, r.comp2] for r in comps.orderBy("loan_id").collect()])
    z = (base - base.mean(axis=0)) / base.std(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(z.T, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for c in range(2):
        if top[np.argmax(np.abs(top[:, c])), c] < 0:
            top[:, c] *= -1
    assert np.allclose(got, z @ top, atol=1e-9)
    assert abs(np.corrcoef(got.T)[0, 1]) < 1e-9


def test_variants_are_tuned_side_by_side(monkeypatch):
    together = threading.Barrier(len(tuning.VARIANTS), timeout=10)

    def evaluate(train, spec, variant, *_, **__):
        together.wait()
        return tuning.Evaluation({"variant": variant}, [])

    monkeypatch.setattr(tuning, "tune_and_evaluate", evaluate)
    monkeypatch.setattr(tuning.FoldCache, "split", lambda *_: None)
    assert [r[0] for r in tuning.variant_rows(None, models.MODELS["naive_bayes"], [])] == list(tuning.VARIANTS)


def test_families_are_compared_side_by_side(spark, monkeypatch):
    together = threading.Barrier(len(models.MODELS), timeout=10)

    def evaluate(train, spec, features, cache):
        together.wait()
        fold = {"fold": 0, "auc": 0.75, "accuracy": 0.5, "precision": 0.0}
        return [(v, 0.75, 0.5, "{}", tuning.Evaluation({}, [fold])) for v in tuning.VARIANTS]

    monkeypatch.setattr(modelling, "_training", lambda *_: None)
    monkeypatch.setattr(modelling, "_save_rows", lambda *_: None)
    monkeypatch.setattr(tuning, "variant_rows", evaluate)
    found = [(r.model, r.variant) for r in modelling.fold_results(spark, "").collect()]
    assert found == [(m, v) for m in models.MODELS for v in tuning.VARIANTS]


def test_folds_asked_for_side_by_side_are_prepared_once(monkeypatch):
    made = []
    monkeypatch.setattr(tuning, "make_folds", lambda *_, **__: (time.sleep(0.2), made.append(1), [])[-1])
    cache = tuning.FoldCache()
    models.run_parallel([lambda: cache.folds("tune", None, [], True, "none", 0, "loan_id", "status")] * 4, 4)
    assert made == [1]
