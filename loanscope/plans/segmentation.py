"""Runnable segmentation jobs over the training table's borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import features, segments
from loanscope.plans.common import bank, materialize
from loanscope.session import output_root, run_stamp


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.training_table(bank(spark, data_dir)))


def _components(spark: SparkSession, data_dir: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    train = _training(spark, data_dir)
    # Segmentation reports the readable label: 1 paid, -1 default.
    readable = train.withColumn("status", F.when(F.col("status") == 1, -1).when(F.col("status") == 0, 1))
    comps, _ = segments.pca_projection(readable, columns, keep=["status"])
    return train, materialize(comps)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the standardised demographic and balance columns."""
    _, comps = _components(spark, data_dir, segments.DEMOGRAPHIC)
    return comps.select("loan_id", "comp1", "comp2")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means inertia on the two components for k = 1..9."""
    _, comps = _components(spark, data_dir, segments.DEMOGRAPHIC)
    return spark.createDataFrame(segments.elbow_curve(comps), "k int, inertia double")


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    _, comps = _components(spark, data_dir, segments.DEMOGRAPHIC)
    clustered, _, _ = segments.kmeans(comps, k, seed=0)
    return clustered.select("loan_id", "cluster", "centre_comp1", "centre_comp2")


def silhouette(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    _, comps = _components(spark, data_dir, segments.DEMOGRAPHIC)
    clustered, _, _ = segments.kmeans(comps, k, seed=0)
    n, clusters, s = segments.silhouette(materialize(clustered))
    return spark.createDataFrame([(n, clusters, s)], "n long, k int, silhouette double")


def segment_profile(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train, comps = _components(spark, data_dir, segments.DEMOGRAPHIC)
    clustered, _, _ = segments.kmeans(comps, k, seed=0)
    return segments.segment_profile(clustered, train, segments.DEMOGRAPHIC)


def _segment(spark: SparkSession, data_dir: str, name: str, columns: list[str], k: int = 3) -> DataFrame:
    """Components, k-means clusters and status per loan; the elbow curve,
    silhouette and cluster profile are saved beside the result."""
    train, comps = _components(spark, data_dir, columns)
    clustered, _, _ = segments.kmeans(comps, k, seed=0)
    clustered = materialize(clustered)
    root = output_root(spark)
    if root is not None:
        stamp = run_stamp()
        spark.createDataFrame(segments.elbow_curve(comps), "k int, inertia double").write.json(
            f"{root}/{name}/elbow/run={stamp}")
        n, clusters, s = segments.silhouette(clustered)
        spark.createDataFrame([(n, clusters, s)], "n long, k int, silhouette double").write.json(
            f"{root}/{name}/silhouette/run={stamp}")
        segments.segment_profile(clustered, train, columns).write.json(f"{root}/{name}/profile/run={stamp}")
    return clustered.select("loan_id", "status", "comp1", "comp2", "cluster")


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment(spark, data_dir, "client_segments", segments.DEMOGRAPHIC)


def economic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment(spark, data_dir, "economic_segments", segments.ECONOMIC)


def balance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment(spark, data_dir, "balance_segments", segments.BALANCE)
