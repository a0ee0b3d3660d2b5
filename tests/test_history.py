"""Monthly histories, features cut at the loan date, and drift between tables, against plain calculations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators import cleaning, explore, features, transactions
from loanscope.sources.bank import load_bank_tables

TRANS = "trans_id long, account_id long, date int, type string, operation string, amount double, balance double, k_symbol string, bank string"


def _plain_months(rows: list[tuple]) -> dict:
    """Money in, money out and last balance of each month, carried on by a loop over the calendar."""
    by_account: dict[int, list] = {}
    for trans_id, account, date, kind, _, amount, balance, *_ in set(rows):
        if date % 100:
            day = dt.date(1900 + date // 10000, date // 100 % 100, date % 100)
            by_account.setdefault(account, []).append((day, trans_id, kind, amount, balance))
    latest, out = max(day for rows in by_account.values() for day, *_ in rows).replace(day=1), {}
    for account, found in by_account.items():
        month, closing = min(found)[0].replace(day=1), None
        while month <= latest:
            own = sorted(r for r in found if r[0].replace(day=1) == month)
            for *_, balance in own:
                closing = balance if balance is not None else closing
            credit = sum(r[3] for r in own if r[2] == "credit")
            out[account, month] = (len(own), credit, -sum(r[3] for r in own if r[2].startswith("withdrawal")), closing)
            month = (month + dt.timedelta(days=32)).replace(day=1)
    return out


def test_monthly_balances_equal_a_plain_loop(spark):
    rng, rows = np.random.default_rng(2), []
    for k in range(600):  # account 1 holds most rows
        date = int(rng.integers(95, 97)) * 10000 + int(rng.integers(1, 13)) * 100 + int(rng.integers(1, 29))
        balance = None if k % 9 == 0 else float(rng.integers(-50, 500))
        rows.append((k, 1 if k % 3 else int(rng.integers(2, 9)), date, ["credit", "withdrawal", "withdrawal in cash", "other"][k % 4], None, float(k % 17), balance, None, None))
    rows += [(900, 50, 950131, "credit", None, 5.0, None, None, None), (901, 50, 950400, "credit", None, 5.0, 1.0, None, None), rows[3], rows[3]]
    clean = cleaning.clean_transactions(spark.createDataFrame(rows, TRANS).repartition(7))
    found = {(r.account_id, r.month): (r.n_trans, r.credit, r.withdrawal, r.closing_balance) for r in transactions.monthly_balances(clean).collect()}
    assert found == _plain_months(rows)


def test_monthly_balances_of_nothing(spark):
    assert transactions.monthly_balances(cleaning.clean_transactions(spark.createDataFrame([], TRANS))).count() == 0


def test_drift_equals_a_plain_calculation(spark):
    rng = np.random.default_rng(3)
    draw = lambda n, shift: [(float(rng.integers(0, 9) + shift) if k % 7 else None, float(k), None, 1.0) for k in range(n)]
    left, right = draw(90, 0), draw(60, 3)
    schema, names = "a double, b double, c double, d double", ["a", "b", "c", "d"]
    tables = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    found = {r.feature: r for r in explore.population_drift(*tables, names).collect()}
    swapped = {r.feature: r.distance for r in explore.population_drift(*tables[::-1], names).collect()}
    for k, name in enumerate(names):
        x, y = ([r[k] for r in side if r[k] is not None] for side in (left, right))
        r = found[name]
        assert (r.n_training, r.n_scoring) == (len(x), len(y))
        assert math.isclose(r.null_share_training, 1 - len(x) / 90) and math.isclose(r.null_share_scoring, 1 - len(y) / 60, abs_tol=1e-12)
        if x and y:
            want = max(abs(np.mean(np.array(x) <= v) - np.mean(np.array(y) <= v)) for v in x + y)
            assert math.isclose(r.distance, want, abs_tol=1e-12) and math.isclose(swapped[name], want, abs_tol=1e-12)
            assert math.isclose(r.mean_training, np.mean(x)) and math.isclose(r.mean_scoring, np.mean(y))
        else:
            assert r.distance is None and r.mean_training is None
    alone = {r.feature: r for r in explore.population_drift(tables[0], tables[1].limit(0), names).collect()}
    assert set(alone) == set(names) and alone["a"].n_scoring == 0 and alone["a"].null_share_scoring is None and alone["a"].distance is None


@pytest.fixture(scope="module")
def bank(spark, sf001):
    """The bank's tables with a second, later loan on an account that already has one."""
    tables = load_bank_tables(spark, sf001)
    owner = tables.disp.where("type = 'OWNER'").select("account_id", "disp_id")
    account = tables.loan.where("status is not null").join(owner, "account_id").join(tables.trans.groupBy("account_id").count(), "account_id").orderBy(F.desc("count"), "loan_id").first().account_id
    again = tables.loan.where(F.col("account_id") == account).limit(1).withColumns({"loan_id": F.lit(-1).cast("long"), "date": F.lit(981231), "status": F.lit(1)})
    return account, tables.replaced(loan=tables.loan.unionByName(again))


def test_history_is_cut_at_each_loan(spark, bank):
    account, tables = bank
    rows = {r.loan_id: r for r in features.history_cut_table(tables, True).collect()}
    whole = {r.loan_id: r for r in features.training_table(tables).collect()}
    assert set(rows) == set(whole)
    changed = {*transactions.ACCOUNT_FEATURE_COLUMNS, "has_card"}
    for loan, r in rows.items():
        assert all(r[c] == whole[loan][c] for c in r.asDict() if c not in changed)
    dates = {r.loan_id: (r.account_id, r.loan_date) for r in cleaning.prepare_loans(tables.loan).collect()}
    clean = cleaning.clean_transactions(tables.trans)
    same = [loan for loan in rows if dates[loan][0] == account]
    assert len(same) > 1 and len({rows[loan].num_trans for loan in same}) > 1
    for loan in same:
        own = transactions.account_features(clean.where((F.col("account_id") == account) & (F.col("date") < F.lit(dates[loan][1])))).first()
        for c in transactions.ACCOUNT_FEATURE_COLUMNS:
            got, want = rows[loan][c], None if own is None else own[c]
            assert got == want or math.isclose(got, want, rel_tol=1e-9)


def test_later_rows_change_nothing(spark, bank):
    _, tables = bank
    later = tables.trans.limit(400).withColumns({"date": F.lit(981231), "trans_id": -F.col("trans_id") - 1, "balance": F.lit(-1e6)})
    cards = tables.disp.select((-F.col("disp_id")).alias("card_id"), "disp_id", F.lit("gold").alias("type"), F.lit(981231).alias("issued"))
    more = tables.replaced(trans=tables.trans.unionByName(later), card=tables.card.unionByName(cards))
    order = lambda t: sorted(map(str, features.history_cut_table(t, True).select([F.round(c, 6).alias(c) for c in features.MODEL_COLUMNS]).collect()))
    assert order(more) == order(tables)
