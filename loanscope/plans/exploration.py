"""Runnable exploratory jobs over the raw tables and the prepared loan tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import cleaning, explore, features
from loanscope.plans.common import bank, materialize
from loanscope.sources.bank import BANK_TABLES

CROSSTAB_FLAGS = ["has_disponent", "has_card", "negative_balance"]
TEXT_COLUMNS = ["frequency", "gender", "region"]
PATH_DIMENSIONS = ["frequency", "gender", "region", "has_card", "has_disponent", "status"]


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_table(bank(spark, data_dir))


def _exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.exploration_table(bank(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    # Columns are profiled as stored, so no schema is declared here.
    return explore.column_profile({name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in BANK_TABLES})


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bank(spark, data_dir)
    return explore.value_counts({
        "card.type": (t.card, "type"),
        "account.frequency": (t.account, "frequency"),
        "disp.type": (t.disp, "type"),
        "loan.status": (t.loan, "status"),
    })


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _training(spark, data_dir)
    return explore.describe_numeric(train, [c for c in train.columns if c != "loan_id"])


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and balance over every cleaned transaction, with approximate quartiles."""
    clean = cleaning.clean_transactions(bank(spark, data_dir).trans)
    return explore.describe_numeric(clean, ["amount", "balance"], exact=False)


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _training(spark, data_dir)
    return explore.describe_by_class(train, [c for c in train.columns if c not in ("loan_id", "status")])


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_categorical(_exploration(spark, data_dir), TEXT_COLUMNS)


def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_crosstab(_exploration(spark, data_dir), CROSSTAB_FLAGS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    train = materialize(_training(spark, data_dir))
    return explore.correlation_matrix(train, [c for c in train.columns if c != "loan_id"])


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    years = cleaning.district_years(bank(spark, data_dir).district)
    return explore.linear_trend(years, {
        "crimes": ("crimes_95", "crimes_96"),
        "unemployment": ("unemployment_95", "unemployment_96"),
    })


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_histogram(_training(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_density(_training(spark, data_dir))


def category_share_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_share_by_class(_exploration(spark, data_dir), "region")


def joint_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.joint_share(_exploration(spark, data_dir), "gender")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.box_stats(_training(spark, data_dir))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_paths(_exploration(spark, data_dir), PATH_DIMENSIONS)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.pair_density(materialize(_training(spark, data_dir)), "avg_balance", "min_balance", 20)


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the loans to be scored differ from those the model learned from, feature by feature."""
    tables = bank(spark, data_dir)
    return explore.population_drift(materialize(features.training_table(tables)), materialize(features.scoring_table(tables)), features.FEATURE_COLUMNS)
