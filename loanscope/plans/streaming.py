"""Runnable streaming job: per-account features over arriving transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.session import output_root, run_stamp
from loanscope.streaming.account_stream import current_account_features, start_account_features


def streaming_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction table through the per-account feature state and
    return the resulting per-account table once every available file is in."""
    root = output_root(spark)
    if root is None:
        raise ValueError("set spark.checkpoint.dir or loanscope.output.dir: the stream needs a shared folder")
    run = f"{root}/streaming_account_features/run={run_stamp()}"
    query = start_account_features(spark, f"{data_dir}/trans*.parquet", run, f"{run}/_checkpoint")
    query.awaitTermination()
    return current_account_features(spark, run)
