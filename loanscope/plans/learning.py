"""Runnable jobs for sampling, feature preparation and evaluation metrics.

They all start from the training table (one labelled loan per row, status 1
for default) built from the raw tables under ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import features, metrics, neighbours, sampling, scaling, selection
from loanscope.operators.features import FEATURE_COLUMNS
from loanscope.plans.common import bank, materialize


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table, computed once for the job."""
    return materialize(features.training_table(bank(spark, data_dir)))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """30% of each class, drawn in seeded hash order."""
    return sampling.stratified_sample(training(spark, data_dir)).select("loan_id", "status")


def sample_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loans outside the tuning sample."""
    train = training(spark, data_dir)
    return sampling.sample_complement(train, sampling.stratified_sample(train)).select("loan_id", "status")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.holdout_split(training(spark, data_dir)).select("loan_id", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_folds(training(spark, data_dir)).select("loan_id", "status", "fold")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature scaled to zero mean and unit population deviation, as one array."""
    return scaling.standardize(training(spark, data_dir), FEATURE_COLUMNS, ["loan_id", "status"])


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.anova_f(training(spark, data_dir), FEATURE_COLUMNS, "status", 10)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.minority_neighbours(training(spark, data_dir), FEATURE_COLUMNS)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete training rows plus synthetic defaults until the classes balance."""
    train = training(spark, data_dir).dropna(subset=FEATURE_COLUMNS)
    rows = train.select("loan_id", "status", F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))
    return neighbours.smote(rows)


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the stand-in rule: predict default when the balance was ever negative."""
    train = training(spark, data_dir)
    return train.withColumn("predicted", F.when(F.col("negative_balance") == 1, 1).otherwise(0))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_stand_in(spark, data_dir), "status", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(metrics.confusion_counts(_stand_in(spark, data_dir), "status", "predicted"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return training(spark, data_dir).withColumn("score", -F.col("min_balance"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the stand-in score, minus the minimum balance."""
    return metrics.roc_curve(_scored(spark, data_dir), "status", "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, data_dir), "status", "score")
