"""Held-out default probabilities and what is derived from them, against plain calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators import scoring
from loanscope.operators.features import FEATURE_COLUMNS


def _loans(spark, n: int, defaults: int, seed: int = 5):
    """Training rows of which the first feature tells the defaults."""
    rng = np.random.default_rng(seed)
    rows = [(k, int(k < defaults), *[float(rng.normal() + (4 if k < defaults and j == 0 else 0)) if (k + j) % 17 else None for j in range(len(FEATURE_COLUMNS))])
            for k in range(n)]
    return spark.createDataFrame(rows, "loan_id long, status int, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))


@pytest.fixture(scope="module")
def predictions(spark):
    """Predictions with ties, some of them exactly on a limit."""
    rng = np.random.default_rng(6)
    rows = [(k, int(rng.random() < 0.3), [float(rng.random()), float(rng.integers(0, 101)) / 100, 0.29][k % 3]) for k in range(203)]
    return rows, spark.createDataFrame(rows, "loan_id long, status int, predicted double").repartition(6)


def test_no_loan_is_judged_by_a_model_that_saw_it(spark, monkeypatch):
    seen = lambda train, rows: (rows.join(train.select("loan_id", F.lit(1.0).alias("seen")), "loan_id", "left").select("loan_id", F.coalesce("seen", F.lit(0.0)).alias("predicted")), [])
    monkeypatch.setattr(scoring, "predicted_defaults", seen)
    found = scoring.held_out_predictions(_loans(spark, 41, 9)).collect()
    assert sorted(r.loan_id for r in found) == list(range(41)) and not any(r.predicted for r in found)


def test_loans_are_prepared_before_the_fit_gathers_them(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(scoring.rules, "forward_selection", lambda folds, names: [(1, names[0], 1.0, 1.0)])
    monkeypatch.setattr(scoring.models, "fit_and_score", lambda spec, train, rows, points: seen.setdefault("rows", rows).withColumn("score", F.lit(0.5)))
    loans = _loans(spark, 12, 6)
    scoring.predicted_defaults(loans, loans.groupBy(*loans.columns).count())
    assert "Aggregate" not in seen["rows"]._jdf.queryExecution().sparkPlan().toString()


def test_held_out_predictions_tell_defaults(spark):
    found = scoring.held_out_predictions(_loans(spark, 60, 15), 3).collect()
    assert all(0 <= r.predicted <= 1 for r in found)
    of = lambda status: [r.predicted for r in found if r.status == status]
    assert np.mean([bad > good for bad in of(1) for good in of(0)]) > 0.9


@pytest.mark.parametrize("defaults", [0, 1])
def test_without_loans_to_learn_from_nothing_is_known(spark, defaults):
    assert {r.predicted for r in scoring.held_out_predictions(_loans(spark, 7, defaults)).collect()} == {scoring.UNKNOWN}


@pytest.mark.parametrize("n", [203, 7, 0])
def test_deciles_equal_a_plain_calculation(predictions, n):
    rows, table = predictions
    rows = sorted((r for r in rows if r[0] < n), key=lambda r: (r[2], r[0]))
    found = {r.decile: r for r in scoring.calibration_table(table.where(F.col("loan_id") < n)).collect()}
    parts = {k + 1: part for k, part in enumerate(np.array_split(np.array(rows, dtype=float).reshape(-1, 3), 10)) if len(part)}
    assert set(found) == set(parts)
    for decile, part in parts.items():
        r = found[decile]
        assert (r.n_loans, r.n_default, r.min_predicted, r.max_predicted) == (len(part), part[:, 1].sum(), part[0, 2], part[-1, 2])
        assert math.isclose(r.mean_predicted, part[:, 2].mean()) and math.isclose(r.observed_rate, part[:, 1].mean())


def test_cutoffs_equal_a_plain_calculation(predictions):
    rows, table = predictions
    found = {r.cutoff_percent: r for r in scoring.approval_cutoffs(table).collect()}
    assert set(found) == set(range(101))
    for percent, r in found.items():
        approved = [s for _, s, p in rows if p <= percent / 100]
        refused = [s for _, s, p in rows if p > percent / 100]
        assert (r.n_approved, r.n_default_approved, r.n_paid_refused) == (len(approved), sum(approved), refused.count(0))
        assert math.isclose(r.accuracy, (approved.count(0) + sum(refused)) / len(rows))
        assert r.approved_default_rate == (sum(approved) / len(approved) if approved else None)


def test_groups_count_wrong_decisions(spark):
    rows = [(1, 0, 0.9, "a"), (2, 0, 0.5, "a"), (3, 1, 0.2, "a"), (4, 1, 0.8, None)]
    table = spark.createDataFrame(rows, "loan_id long, status int, predicted double, town string")
    found = scoring.decisions_by_group(table, {"town": F.col("town"), "odd": F.col("loan_id") % 2}).collect()
    got = {(r.attribute, r.value): (r.n_loans, r.n_default, r.n_paid_refused, r.n_default_granted, r.paid_refused_rate) for r in found}
    assert got == {("town", "a"): (3, 1, 1, 1, 0.5), ("town", None): (1, 1, 0, 0, None), ("odd", "1"): (2, 1, 1, 1, 1.0), ("odd", "0"): (2, 1, 0, 0, 0.0)}


def test_each_year_is_predicted_from_earlier_years(spark):
    loans = _loans(spark, 60, 15).withColumn("year", F.when(F.col("loan_id") == 59, None).otherwise(1994 + F.col("loan_id") % 3).cast("int"))
    found = {r.year: r for r in scoring.later_loans_test(loans).collect()}
    assert {y: (r.n_train, r.n_test, r.n_default) for y, r in found.items()} == {1994: (0, 20, 5), 1995: (20, 20, 5), 1996: (40, 19, 5)}
    assert found[1994].mean_predicted is None and found[1994].roc_auc is None and found[1996].roc_auc > 0.8
    earlier = {r.year: r for r in scoring.later_loans_test(loans.where("year < 1996")).collect()}
    assert math.isclose(earlier[1995].mean_predicted, found[1995].mean_predicted, rel_tol=1e-9) and earlier[1995].roc_auc == found[1995].roc_auc


def test_reasons_add_up_to_the_prediction(spark):
    loans = _loans(spark, 60, 15)
    found = {}
    for r in scoring.decision_reasons(loans, loans).collect():
        found.setdefault(r.loan_id, []).append(r)
    usual, slopes = [], {}
    means = loans.agg(*[F.avg(c).alias(c) for c in FEATURE_COLUMNS]).first()
    for rows in found.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(FEATURE_COLUMNS) + 1)) and {r.feature for r in rows} == set(FEATURE_COLUMNS)
        order = [(-r.contribution, FEATURE_COLUMNS.index(r.feature)) for r in rows]
        assert order == sorted(order) and len({r.predicted for r in rows}) == 1
        usual.append(math.log(rows[0].predicted / (1 - rows[0].predicted)) - sum(r.contribution for r in rows))
        for r in rows:
            assert r.value is not None or r.contribution == 0
            if r.value is not None:
                slopes.setdefault(r.feature, []).append(r.contribution / (r.value - means[r.feature]))
    assert np.ptp(usual) < 1e-5 and all(np.ptp(s) < 1e-6 for s in slopes.values())
    assert slopes[FEATURE_COLUMNS[0]][0] == max(s[0] for s in slopes.values())
    assert {r.predicted for r in scoring.decision_reasons(loans.where("status = 0"), loans).collect()} == {scoring.UNKNOWN}
