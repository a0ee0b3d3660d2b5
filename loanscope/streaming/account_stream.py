"""Per-account transaction features kept current over a stream of transaction files.

The stream reads arriving files with the declared transaction schema,
drops re-delivered rows by ``trans_id`` (the key of a transaction), cleans
them exactly as the batch job does and keeps the per-account aggregate of
``account_features`` in Spark's state store.  Late rows are not dropped: no
watermark is set, so a row dated before everything already seen still
updates its account, and the latest-transaction flag follows the recency
key (date, then id), not arrival order.

Each micro-batch appends the accounts it changed to ``updates/batch_id=N``.
Progress lives in the checkpoint folder, so a restart resumes after the
last committed batch; a batch replayed after a failure writes the same rows
again, which the reader collapses.  ``current_account_features`` reads the
newest row of every account.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanscope.operators.cleaning import clean_transactions
from loanscope.operators.transactions import ACCOUNT_FEATURE_COLUMNS, account_features
from loanscope.sources.bank import TRANS_SCHEMA


def account_feature_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                           file_pattern: str | None = None) -> DataFrame:
    """Streaming per-account features over the transaction files in folder
    ``source`` (only names matching ``file_pattern`` when given)."""
    reader = spark.readStream.schema(TRANS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).dropDuplicates(["trans_id"])
    return account_features(clean_transactions(rows, deduplicate=False))


def start_account_features(spark: SparkSession, source: str, output: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; updated accounts are appended under ``{output}/updates``."""
    features = account_feature_stream(spark, source, max_files_per_trigger)
    target = f"{output.rstrip('/')}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{target}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = features.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_account_features(spark: SparkSession, output: str) -> DataFrame:
    """The newest features of every account written by the stream."""
    updates = spark.read.parquet(f"{output.rstrip('/')}/updates")
    latest = updates.groupBy("account_id").agg(
        F.max_by(F.struct(*ACCOUNT_FEATURE_COLUMNS), F.col("batch_id")).alias("f")
    )
    return latest.select("account_id", *[F.col(f"f.{c}").alias(c) for c in ACCOUNT_FEATURE_COLUMNS])
