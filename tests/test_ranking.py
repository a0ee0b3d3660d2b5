"""Results that must not depend on size or partitioning: AUC, oversampled votes, folds and hot accounts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators import metrics, neighbours, sampling, transactions


def plain_auc(label: np.ndarray, score: np.ndarray) -> float:
    order = np.sort(score[label != 1])
    below, upto = np.searchsorted(order, score[label == 1]), np.searchsorted(order, score[label == 1], side="right")
    return float((below + upto).sum() / 2 / len(order) / (label == 1).sum())


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_auc_matches_a_plain_calculation_on_many_scores(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(60_000).select(
            (F.xxhash64("id") % 3 == 0).cast("int").alias("y"), (F.col("id") % 2).alias("g"),
            (F.rand(3) + 0.2 * (F.xxhash64("id") % 3 == 0).cast("int")).alias("s")).repartition(7).checkpoint()
        local = rows.toPandas()
        assert metrics.roc_auc(rows, "y", "s").first()["auc"] == pytest.approx(plain_auc(local["y"].to_numpy(), local["s"].to_numpy()), abs=1e-12)
        for row in metrics.roc_auc(rows, "y", "s", ["g"]).collect():
            part = local[local["g"] == row["g"]]
            assert row["auc"] == pytest.approx(plain_auc(part["y"].to_numpy(), part["s"].to_numpy()), abs=1e-12)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_synthetic_rows_vote_and_keep_their_folds(spark):
    rng = np.random.default_rng(1)
    rows = [(k, int(k < 12), rng.normal(k < 12, 1, 3).tolist()) for k in range(60)]
    frame = spark.createDataFrame(rows, "loan_id long, status int, features array<double>")
    over = neighbours.smote(frame, keyed=True).drop("synthetic").checkpoint()
    train = over.collect()
    assert len({r.loan_id for r in train}) == len(train) == 96
    test = frame.where("loan_id % 5 = 0")
    x, y = np.array([r.features for r in train]), np.array([r.status for r in train])
    got = {r.loan_id: r.score for r in neighbours.knn_scores(over, test, [5]).collect()}
    for row in test.collect():
        near = np.argsort(((x - np.array(row.features)) ** 2).sum(1), kind="stable")[:5]
        assert got[row.loan_id] == pytest.approx(y[near].mean())
    folds = [{r.loan_id: r.fold for r in sampling.stratified_folds(over.repartition(n)).collect()} for n in (1, 9)]
    assert folds[0] == folds[1]


def test_no_more_folds_than_rows_of_a_class(spark):
    frame = spark.createDataFrame([(k, int(k < 3)) for k in range(30)], "loan_id long, status int")
    folds = sampling.stratified_folds(frame).groupBy("fold").agg(F.sum("status").alias("n")).collect()
    assert sorted((r.fold, r.n) for r in folds) == [(0, 1), (1, 1), (2, 1)]


def test_a_hot_account_is_spread_over_tasks(spark):
    rows = spark.range(4000).select(F.col("id").alias("trans_id"), F.lit(1).cast("long").alias("account_id"), F.lit("credit").alias("type"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (transactions.transaction_count, transactions.credit_debit_ratio):
            parts = job(rows).groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in parts) == 4000 and max(r["count"] for r in parts) < 2000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
