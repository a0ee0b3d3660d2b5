"""The audit of the raw tables, overdraft periods and the loan book, against SQL and plain loops."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators import audit, transactions
from loanscope.plans import preparation
from loanscope.plans import preparation_sql as sql
from loanscope.sources.bank import BANK_TABLES, TRANS_SCHEMA, load_bank_tables
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, statement", [
    (preparation.raw_data_audit, sql.RAW_DATA_AUDIT_SQL), (preparation.overdraft_periods, sql.OVERDRAFT_PERIODS_SQL), (preparation.loan_book, sql.LOAN_BOOK_SQL)])
def test_job_equals_its_statement(spark, request, folder, job, statement):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), duck(data, statement))


@pytest.fixture
def flawless(spark):
    """Tables of two rows each without any problem."""
    tables = load_bank_tables(spark, "unused")
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    return tables.replaced(
        district=make([(1, "5.1", "90"), (2, " 4.0 ", "80")], "code long, unemployment_rate_95 string, committed_crimes_95 string"),
        account=make([(1, 1, 930101), (2, 2, 930102)], "account_id long, district_id long, date int"),
        client=make([(1, 1, 455203), (2, 2, 450203)], "client_id long, district_id long, birth_number int"),
        disp=make([(1, 1, 1), (2, 2, 2)], "disp_id long, client_id long, account_id long"),
        card=make([(1, 1, 960101), (2, 2, 960102)], "card_id long, disp_id long, issued int"),
        loan=make([(1, 1, 960101), (2, 2, 960102)], "loan_id long, account_id long, date int"),
        trans=make([(1, 1, 960101, None), (2, 2, 960102, "x")], "trans_id long, account_id long, date int, k_symbol string"))


def test_each_planted_problem_is_found_once(spark, flawless):
    assert audit.raw_data_audit(flawless).count() == 0
    planted = {"trans": [(3, None, 960101, None), (4, 9, 960101, None), (5, 1, 960231, "x"), (6, 1, 960101, "x"), (6, 1, 960101, "x"), (7, 9, 0, None), (7, 9, 0, None)],
               "client": [(3, None, 456303)], "district": [(3, "?", "70")]}
    more = {name: getattr(flawless, name).unionByName(spark.createDataFrame(rows, getattr(flawless, name).schema)) for name, rows in planted.items()}
    tables = flawless.replaced(**more)
    problems = audit.raw_data_audit(tables)
    assert sorted(map(tuple, problems.collect())) == [
        ("client", 3, "birth_number", "unreadable", 1), ("client", 3, "district_id", "missing", 1), ("district", 3, "unemployment_rate_95", "unreadable", 1),
        ("trans", 3, "account_id", "missing", 1), ("trans", 4, "account_id", "unmatched", 1), ("trans", 5, "date", "unreadable", 1), ("trans", 6, "trans_id", "repeated", 2),
        ("trans", 7, "account_id", "unmatched", 2), ("trans", 7, "date", "unreadable", 2), ("trans", 7, "trans_id", "repeated", 2)]
    kept = audit.affected_rows(tables.trans, problems.where("table_name = 'trans'"))
    assert sorted(r.trans_id for r in kept.collect()) == [3, 4, 5, 6, 6, 7, 7]


def test_rows_that_share_a_key_but_differ_are_no_copies(spark, flawless):
    rows = spark.createDataFrame([(8, 1, 960101, None), (8, 1, 960101, "x")], flawless.trans.schema)
    assert audit.table_problems(flawless.replaced(trans=rows), "trans").count() == 0


def test_affected_rows_are_set_aside(spark, sf001, tmp_path):
    spark.conf.set("loanscope.output.dir", str(tmp_path))
    try:
        problems = preparation.raw_data_audit(spark, sf001)
        for name in BANK_TABLES:
            kept = spark.read.parquet(f"{tmp_path}/quarantine/{name}").drop("run")
            keys = {r.row_key for r in problems.where(F.col("table_name") == name).collect()}
            assert {r[0] for r in kept.collect()} == keys
    finally:
        spark.conf.unset("loanscope.output.dir")


def _plain_periods(rows: list[tuple]) -> set[tuple]:
    """Overdrawn periods found by walking through each account's rows in order."""
    day = lambda date: dt.date(1900 + date // 10000, date // 100 % 100, date % 100)
    latest, found = max(day(r[2]) for r in rows), set()
    for account in {r[1] for r in rows}:
        own = sorted({(day(r[2]), r[0], r[6]) for r in rows if r[1] == account and r[6] is not None})
        k = 0
        while k < len(own):
            end = k
            while end < len(own) and own[end][2] < 0:
                end += 1
            if end > k:
                until = own[end][0] if end < len(own) else None
                found.add((account, own[k][1], own[k][0], until, ((until or latest) - own[k][0]).days, end - k, min(r[2] for r in own[k:end])))
            k = max(end, k + 1)
    return found


def test_overdraft_periods_equal_a_plain_loop(spark):
    rng, rows = np.random.default_rng(4), []
    for k in range(900):  # account 1 holds most rows, many of them on one day
        balance = None if k % 11 == 0 else float(rng.integers(-60, 60))
        rows.append((k, 1 if k % 3 else int(rng.integers(2, 60)), 950100 + int(rng.integers(1, 29)), "credit", None, 1.0, balance, None, None))
    rows += rows[:40]
    found = transactions.overdraft_periods(spark.createDataFrame(rows, TRANS_SCHEMA).repartition(5))
    assert {tuple(r) for r in found.collect()} == _plain_periods(rows)
    assert transactions.overdraft_periods(spark.createDataFrame([], TRANS_SCHEMA)).count() == 0
