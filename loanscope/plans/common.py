"""Shared plumbing for the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.session import materialize, output_root, run_stamp

__all__ = ["bank", "materialize", "save"]
from loanscope.sources.bank import BankTables, load_bank_tables
from loanscope.sources.features import write_feature_table


def bank(spark: SparkSession, data_dir: str) -> BankTables:
    """The raw tables under ``data_dir``, read with declared schemas.

    The setting ``loanscope.input.format`` is ``parquet`` (the default) or
    ``csv`` for the original semicolon-separated text files.
    """
    return load_bank_tables(spark, data_dir, spark.conf.get("loanscope.input.format", "parquet"))


def save(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh run folder under the output root and return the
    saved table, which cuts the lineage for later steps.  Without an output
    root the lazy DataFrame is returned as it is."""
    root = output_root(spark)
    if root is None:
        return df
    path = f"{root}/{name}/run={run_stamp()}"
    write_feature_table(df, path)
    return spark.read.parquet(path)

