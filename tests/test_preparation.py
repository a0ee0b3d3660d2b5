"""Preparation jobs agree with independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from loanscope.operators import cleaning
from loanscope.plans import preparation as jobs
from loanscope.plans import preparation_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("category_codes", sql.CATEGORY_CODES_SQL),
    ("normalize_district_columns", sql.NORMALIZE_DISTRICT_COLUMNS_SQL),
    ("prepare_districts", sql.PREPARE_DISTRICTS_SQL),
    ("prepare_clients", sql.PREPARE_CLIENTS_SQL),
    ("prepare_accounts", sql.PREPARE_ACCOUNTS_SQL),
    ("prepare_loans", sql.PREPARE_LOANS_SQL),
    ("account_owners", sql.ACCOUNT_OWNERS_SQL),
    ("account_has_card", sql.ACCOUNT_HAS_CARD_SQL),
    ("clean_transactions", sql.CLEAN_TRANSACTIONS_SQL),
    ("account_features", sql.ACCOUNT_FEATURES_SQL),
    ("account_features_full", sql.ACCOUNT_FEATURES_FULL_SQL),
    ("last_balance", sql.LAST_BALANCE_SQL),
    ("disponent_count", sql.DISPONENT_COUNT_SQL),
    ("transaction_count", sql.TRANSACTION_COUNT_SQL),
    ("credit_debit_ratio", sql.CREDIT_DEBIT_RATIO_SQL),
    ("calendar_age_at_loan", sql.CALENDAR_AGE_AT_LOAN_SQL),
    ("salary_headroom", sql.SALARY_HEADROOM_SQL),
    ("training_table", sql.TRAINING_TABLE_SQL),
    ("scoring_table", sql.SCORING_TABLE_SQL),
    ("training_without_outliers", sql.TRAINING_WITHOUT_OUTLIERS_SQL),
    ("adult_training_table", sql.ADULT_TRAINING_TABLE_SQL),
    ("exploration_table", sql.EXPLORATION_TABLE_SQL),
    ("client_feature_table", sql.CLIENT_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, statement):
    data_dir = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(result, duck(data_dir, statement))


def test_repeats_are_removed_only_after_rows_are_dealt_out(spark):
    raw = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (None, 7), (None, 7)], "trans_id long, account_id long")
    rows = cleaning.distinct_rows(raw)
    assert sorted(rows.collect(), key=str) == sorted(raw.distinct().collect(), key=str)
    before_exchange = rows._jdf.queryExecution().sparkPlan().toString().split("Exchange")[-1]
    assert "hashpartitioning" in before_exchange and "Aggregate" not in before_exchange


def test_parts_stay_small_when_transactions_grow(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_A_PART", 50)
    raw = spark.range(1_000).selectExpr("id % 900 AS trans_id", "id % 900 % 3 AS account_id")
    sizes = cleaning.distinct_rows(raw).rdd.glom().map(len).collect()
    assert sum(sizes) == 900 and len(sizes) == 21 and max(sizes) < 900
