"""Reproducible sampling, splitting and fold assignment.

Rows are ordered within each stratum by a seeded 64-bit hash of their key,
so a draw depends only on the seed and the keys, never on partitioning.
Exact ranks in that order are computed without sorting a whole stratum in
one task: rows fall into hash-range buckets, a small table of bucket counts
gives each bucket its starting offset, and rows are ranked only within
their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 101
DEFAULT_BUCKETS = 1024


def hash_order(key: Column, seed: int) -> Column:
    """Seeded 64-bit hash of the key, the sampling order."""
    return F.xxhash64(F.lit(seed), key)


def hash_ranks(df: DataFrame, key: str, strata: list[str], seed: int = DEFAULT_SEED,
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_rank`` (0-based position within the stratum in hash order, ties by
    key) and ``_stratum_n`` (stratum size).

    The bucket-count table has at most strata x buckets rows, so it is
    broadcast; ranking happens within (stratum, bucket) groups of about
    n / buckets rows each.
    """
    h = hash_order(F.col(key), seed)
    # The top bits of the signed hash give the bucket, preserving hash order.
    bits = max(1, (buckets - 1).bit_length())
    bucket = (F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))).cast("int")
    tagged = df.withColumn("_h", h).withColumn("_bucket", bucket)
    counts = tagged.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    by_stratum = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_bn").over(by_stratum), F.lit(0))).withColumn(
        "_stratum_n", F.sum("_bn").over(Window.partitionBy(*strata))
    )
    within = Window.partitionBy(*strata, "_bucket").orderBy(F.col("_h"), F.col(key))
    ranked = tagged.join(F.broadcast(counts.drop("_bn")), [*strata, "_bucket"]) if strata else tagged.join(
        F.broadcast(counts.drop("_bn")), ["_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1)
    return ranked.drop("_h", "_bucket", "_offset")


def stratified_sample(df: DataFrame, key: str = "loan_id", label: str = "status", fraction: float = 0.3,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly round(fraction * n) rows of each class (halves to even), without replacement."""
    ranked = hash_ranks(df, key, [label], seed)
    take = F.bround(F.lit(fraction) * F.col("_stratum_n"), 0)
    return ranked.filter(F.col("_rank") < take).drop("_rank", "_stratum_n")


def sample_complement(df: DataFrame, sample: DataFrame, key: str = "loan_id") -> DataFrame:
    """The rows of ``df`` whose key is not in ``sample``."""
    return df.join(sample.select(key), key, "left_anti")


def holdout_split(df: DataFrame, key: str = "loan_id", test_fraction: float = 0.3,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Unstratified split: exactly ceil(test_fraction * n) rows are 'test'."""
    ranked = hash_ranks(df.withColumn("_all", F.lit(0)), key, ["_all"], seed)
    test = F.col("_rank") < F.ceil(F.lit(test_fraction) * F.col("_stratum_n"))
    return ranked.withColumn("split", F.when(test, "test").otherwise("train")).drop("_rank", "_stratum_n", "_all")


def stratified_folds(df: DataFrame, key: str = "loan_id", label: str = "status", folds: int = 5,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold 0..folds-1 by rank modulo ``folds`` within each class, so fold
    sizes within a class differ by at most one.

    There are no more folds than rows in the smallest class, so every fold has
    rows of each class.
    """
    smallest = df.groupBy(label).count().agg(F.min("count")).first()[0]
    folds = max(1, min(folds, smallest or 1))
    ranked = hash_ranks(df, key, [label], seed)
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank", "_stratum_n")
