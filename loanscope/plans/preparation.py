"""Runnable preparation jobs: raw bank tables -> typed tables and feature rows.

Each job takes a session and the folder holding the raw tables and returns
a DataFrame.  Jobs that produce a table meant to be kept (training,
scoring, outlier-free and adult tables) also save it under the output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import audit, cleaning, features, transactions
from loanscope.plans.common import bank, save
from loanscope.sources.bank import BANK_TABLES, read_text_delivery


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = bank(spark, data_dir)
    return features.training_table(tables)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model-ready row per labelled loan, saved keyed by ``loan_id``."""
    return save(spark, "training_table", _training(spark, data_dir))


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the unlabelled loans, with the training table's codes."""
    return save(spark, "scoring_table", features.scoring_table(bank(spark, data_dir)))


def training_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose loan amount passes the 1.5 IQR rule."""
    train = save(spark, "training_table", _training(spark, data_dir))
    return save(spark, "training_without_outliers", features.drop_outliers(train, "amount"))


def adult_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of borrowers older than 18 at the loan date."""
    return save(spark, "adult_training_table", features.adult_loans(_training(spark, data_dir)))


def prepare_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation from a delivery of text files.

    Saves the training, outlier-free, adult and scoring tables.  Returns the
    rows of the first and the last of them, as ``edition`` ``train`` and
    ``competition``, and whether the other two hold a training row.
    """
    tables = read_text_delivery(spark, data_dir)
    codes = cleaning.fit_category_codes(tables.account, tables.district)
    train = save(spark, "training_table", features.training_table(tables, codes))
    parts = {"without_outliers": save(spark, "training_without_outliers", features.drop_outliers(train, "amount")),
             "adult": save(spark, "adult_training_table", features.adult_loans(train))}
    score = save(spark, "scoring_table", features.scoring_table(tables, codes))
    for name, part in parts.items():
        held = part.select("loan_id", F.lit(True).alias(name))
        train = train.join(held, "loan_id", "left").withColumn(name, F.coalesce(name, F.lit(False)))
    rows = train.withColumn("edition", F.lit("train")).unionByName(score.withColumn("edition", F.lit("competition")), allowMissingColumns=True)
    return rows.select("loan_id", "edition", *parts, *features.MODEL_COLUMNS[1:])


def scoring_history_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring rows from what was known before each loan, saved as two tables."""
    tables = bank(spark, data_dir)
    known = [save(spark, name, features.history_cut_table(tables, labelled))
             for name, labelled in (("training_history_cut", True), ("scoring_history_cut", False))]
    return known[0].unionByName(known[1])


def monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gapless monthly history of every account: money in, money out and closing balance."""
    return transactions.monthly_balances(cleaning.clean_transactions(bank(spark, data_dir).trans))


def overdraft_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which an account was overdrawn, with its length and depth."""
    return transactions.overdraft_periods(bank(spark, data_dir).trans)


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money lent and lost by year, region and duration, with all subtotals."""
    return features.loan_book(bank(spark, data_dir))


def raw_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the raw rows; the affected rows themselves are saved under ``quarantine``, one table each."""
    tables = bank(spark, data_dir)
    problems = save(spark, "raw_data_audit", audit.raw_data_audit(tables))
    for name in BANK_TABLES:
        save(spark, f"quarantine/{name}", audit.affected_rows(getattr(tables, name), problems.where(F.col("table_name") == name)))
    return problems


def exploration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable per-loan table for the exploratory statistics."""
    return features.exploration_table(bank(spark, data_dir))


def client_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete feature row per client and owned account."""
    return features.client_feature_table(bank(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer codes of the text categories, fitted on whole tables."""
    t = bank(spark, data_dir)
    return cleaning.fit_category_codes(t.account, t.district).table


def normalize_district_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_district_columns(bank(spark, data_dir).district)


def prepare_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bank(spark, data_dir)
    return cleaning.prepare_districts(t.district, cleaning.fit_category_codes(t.account, t.district))


def prepare_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_clients(bank(spark, data_dir).client)


def prepare_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bank(spark, data_dir)
    return cleaning.prepare_accounts(t.account, cleaning.fit_category_codes(t.account, t.district))


def prepare_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_loans(bank(spark, data_dir).loan)


def account_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.account_owners(bank(spark, data_dir).disp)


def account_has_card(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bank(spark, data_dir)
    return cleaning.account_has_card(cleaning.account_owners(t.disp), t.card)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(bank(spark, data_dir).trans)


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen per-account transaction features."""
    return transactions.account_features(cleaning.clean_transactions(bank(spark, data_dir).trans))


def account_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account features with operation counts and payment-symbol statistics."""
    clean = cleaning.clean_transactions(bank(spark, data_dir).trans)
    return transactions.account_features(clean, operations=True, symbols=True)


def last_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.last_balance(cleaning.clean_transactions(bank(spark, data_dir).trans))


def disponent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.disponent_count(bank(spark, data_dir).disp)


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.transaction_count(bank(spark, data_dir).trans)


def credit_debit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.credit_debit_ratio(bank(spark, data_dir).trans)


def calendar_age_at_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_age_at_loan(bank(spark, data_dir))


def salary_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.salary_headroom(bank(spark, data_dir))
