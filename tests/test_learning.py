"""Sampling, selection, neighbours and metrics: DuckDB statements and properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators import neighbours, sampling
from loanscope.plans import learning as jobs
from loanscope.plans import learning_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("confusion_matrix", sql.CONFUSION_MATRIX_SQL),
    ("classification_report", sql.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", sql.ROC_CURVE_SQL),
    ("roc_auc", sql.ROC_AUC_SQL),
    ("select_k_best", sql.SELECT_K_BEST_SQL),
    ("minority_neighbours", sql.MINORITY_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir, statement), rel=1e-7)


def _toy(spark, n_pos=7, n_neg=23, dim=3):
    rng = np.random.default_rng(4)
    rows = [(i + 1, 1 if i < n_pos else 0, [float(x) for x in rng.normal(size=dim) + (2.0 if i < n_pos else 0.0)])
            for i in range(n_pos + n_neg)]
    return spark.createDataFrame(rows, "loan_id long, status int, features array<double>")


def test_stratified_sample_counts_and_partitioning(spark):
    df = _toy(spark, 11, 40)
    a = sampling.stratified_sample(df, fraction=0.3, seed=7)
    b = sampling.stratified_sample(df.repartition(5), fraction=0.3, seed=7)
    counts = {r["status"]: r["count"] for r in a.groupBy("status").count().collect()}
    assert counts == {1: round(0.3 * 11), 0: round(0.3 * 40)}
    assert sorted(r.loan_id for r in a.collect()) == sorted(r.loan_id for r in b.collect())
    rest = sampling.sample_complement(df, a)
    assert rest.count() + a.count() == df.count()
    assert rest.join(a, "loan_id").count() == 0


def test_folds_balanced_and_holdout_size(spark):
    df = _toy(spark, 8, 27)
    folds = sampling.stratified_folds(df, folds=5, seed=3)
    sizes = folds.groupBy("status", "fold").count().collect()
    for status, n in ((1, 8), (0, 27)):
        got = [r["count"] for r in sizes if r["status"] == status]
        assert sum(got) == n and max(got) - min(got) <= 1
    split = sampling.holdout_split(df, test_fraction=0.3, seed=3)
    assert split.filter(F.col("split") == "test").count() == math.ceil(0.3 * 35)


def test_hash_ranks_exact_with_small_buckets(spark):
    df = _toy(spark, 5, 60)
    ranked = sampling.hash_ranks(df, "loan_id", ["status"], seed=1, buckets=4).collect()
    for status in (0, 1):
        ranks = sorted(r["_rank"] for r in ranked if r["status"] == status)
        assert ranks == list(range(len(ranks)))


def _brute_knn(points, k):
    out = {}
    for i, (pid, v) in enumerate(points):
        d = sorted((math.dist(v, w), qid) for qid, w in points if qid != pid)
        out[pid] = [q for _, q in d[:k]]
    return out


def test_knn_join_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    # a tight cluster, a far cluster and exact duplicates, to exercise pruning and ties
    pts = [(i + 1, [float(x) for x in rng.normal(size=4)]) for i in range(40)]
    pts += [(100 + i, [float(x) + 50 for x in rng.normal(size=4)]) for i in range(15)]
    pts += [(200, pts[0][1]), (201, pts[0][1])]
    q = spark.createDataFrame([(p, v) for p, v in pts], "qid long, qvec array<double>")
    r = spark.createDataFrame([(p, v) for p, v in pts], "rid long, rvec array<double>")
    got = neighbours.knn_join(q, r, 5, exclude_self=True, pivots=6).collect()
    by = {}
    for row in sorted(got, key=lambda x: (x.qid, x.rank)):
        by.setdefault(row.qid, []).append(row.rid)
    assert by == _brute_knn(pts, 5)


def test_smote_balances_and_interpolates(spark):
    df = _toy(spark, 6, 20)
    out = neighbours.smote(df, seed=5).collect()
    synth = [r for r in out if r.synthetic]
    assert len(synth) == 20 - 6
    assert all(r.status == 1 and r.loan_id is None for r in synth)
    minority = np.array([r.features for r in out if not r.synthetic and r.status == 1])
    lo, hi = minority.min(axis=0), minority.max(axis=0)
    for r in synth:
        v = np.array(r.features)
        assert np.all(v >= lo - 1e-9) and np.all(v <= hi + 1e-9)
    assert sum(1 for r in out if not r.synthetic) == 26


def test_approx_describe_within_rank_error(spark, sf001):
    from loanscope.plans import exploration

    got = {r.column_name: r for r in exploration.approx_describe_numeric(spark, sf001).collect()}
    from loanscope.operators.cleaning import clean_transactions
    from loanscope.sources.bank import read_bank_table

    clean = clean_transactions(read_bank_table(spark, sf001, "trans"))
    for col in ("amount", "balance"):
        values = sorted(r[0] for r in clean.select(col).dropna().collect())
        n = len(values)
        assert got[col]["count"] == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[col][name] <= values[hi - 1]


def test_knn_join_passes_on_only_the_nearest_of_each_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    rows = [(i, [float(i % 7), float(i % 3)]) for i in range(200)]  # many equal distances
    q = spark.createDataFrame(rows, "qid long, qvec array<double>")
    r = spark.createDataFrame(rows, "rid long, rvec array<double>")
    vectors = np.array([v for _, v in rows])
    at, near, _ = neighbours._nearest(vectors, vectors, 4, None)
    assert np.bincount(at).tolist() == [4] * 200
    got = {(x.qid, x.rank): x.rid for x in neighbours.knn_join(q, r, 4).collect()}
    for i, v in rows:
        want = [j for _, j in sorted((math.dist(v, w), j) for j, w in rows)[:4]]
        assert [got[i, k] for k in range(1, 5)] == want == near[at == i].tolist()
