"""The streaming per-account features equal the batch job, across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from loanscope.operators.cleaning import clean_transactions
from loanscope.operators.transactions import account_features
from loanscope.sources.bank import read_bank_table
from loanscope.streaming.account_stream import current_account_features, start_account_features
from tests.conftest import assert_same_rows


def test_stream_restart_matches_batch(spark, sf001):
    trans = read_bank_table(spark, sf001, "trans")
    expected = account_features(clean_transactions(trans)).toPandas()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, output, checkpoint = (os.path.join(work, p) for p in ("in", "out", "ck"))
    ordered = trans.withColumn("_part", F.pmod(F.col("trans_id"), F.lit(3)))
    # Later files re-deliver rows already seen and carry rows dated before earlier files.
    parts = [ordered.filter(F.col("_part") == i).drop("_part") for i in range(3)]
    parts.append(trans.filter(F.col("trans_id") % 7 == 0))
    parts[0].write.parquet(os.path.join(source, "batch0"))
    first = start_account_features(spark, os.path.join(source, "*"), output, checkpoint)
    first.awaitTermination()
    for i, part in enumerate(parts[1:], start=1):
        part.write.parquet(os.path.join(source, f"batch{i}"))
    second = start_account_features(spark, os.path.join(source, "*"), output, checkpoint)
    second.awaitTermination()
    got = current_account_features(spark, output)
    assert_same_rows(got, expected, rel=1e-9)
