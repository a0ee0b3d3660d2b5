"""Readers and writers keep values, nulls and odd headers."""

from __future__ import annotations

import csv
import os
import tempfile

from pyspark.sql import functions as F

from loanscope.operators.cleaning import normalize_district_columns
from loanscope.sources.bank import CARD_SCHEMA, read_raw_csv
from loanscope.sources.features import read_feature_table, write_feature_table, write_predictions, write_run_log


def test_raw_text_reader_handles_quotes_and_empty_fields(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "card.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"card_id";"disp_id";"type";"issued"\n1;9;"gold";930711\n2;10;;960101\n3;11;"classic";\n')
    rows = read_raw_csv(spark, path, CARD_SCHEMA).orderBy("card_id").collect()
    assert [tuple(r) for r in rows] == [(1, 9, "gold", 930711), (2, 10, None, 960101), (3, 11, "classic", None)]


def test_raw_text_comes_through_unchanged(spark, tmp_path):
    texts = ["a;b", 'say "x"', '"', "two\nlines", "\r\n", "a\rb", " x ", "?", "\\", '\\"', "P\u0159\u00edbram", "#1", None]
    rows = [(k, k + 1, text, 960101) for k, text in enumerate(texts)]
    with open(tmp_path / "card.csv", "w", encoding="utf-8", newline="") as fh:
        out = csv.writer(fh, delimiter=";", lineterminator="\n")
        out.writerow(CARD_SCHEMA.names)
        out.writerows(rows)
    assert [tuple(r) for r in read_raw_csv(spark, str(tmp_path / "card.csv"), CARD_SCHEMA).orderBy("card_id").collect()] == rows


def test_odd_headers_are_normalised_idempotently(spark):
    df = spark.createDataFrame([(1, 2.5)], "`code ` long, `no. of   inhabitants ` double")
    once = normalize_district_columns(df)
    assert once.columns == ["code", "no._of_inhabitants"]
    assert normalize_district_columns(once).columns == once.columns


def test_feature_table_round_trip_keeps_nulls(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, None, 0.5), (2, 3, None)], "loan_id long, a int, b double")
    for fmt, name in (("parquet", "t"), ("csv", "t.csv")):
        path = write_feature_table(df, os.path.join(folder, name), fmt)
        back = read_feature_table(spark, path, df.schema).orderBy("loan_id").collect()
        assert [tuple(r) for r in back] == [(1, None, 0.5), (2, 3, None)]


def test_predictions_and_run_log_join_by_run(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    preds = spark.createDataFrame([(7, 0.25), (8, 0.75)], "Id long, Predicted double")
    write_predictions(preds, os.path.join(folder, "predictions", "run_id=r1"))
    write_run_log(spark, os.path.join(folder, "log"), "r1", "logistic_regression", True, True, '{"C": 0.01}')
    back = spark.read.option("header", True).csv(os.path.join(folder, "predictions"))
    log = spark.read.json(os.path.join(folder, "log"))
    joined = back.join(log, "run_id")
    assert joined.count() == 2
    assert {r.Id for r in back.select(F.col("Id").cast("long").alias("Id")).collect()} == {7, 8}


def test_jobs_read_only_their_own_tables_as_stored(spark, sf001, tmp_path):
    from loanscope.plans import exploration, preparation, streaming

    trans = spark.read.parquet(f"{sf001}/trans.parquet").limit(500)
    trans.write.parquet(str(tmp_path / "trans.parquet"))  # a folder, and no other table beside it
    features = preparation.account_features(spark, str(tmp_path)).count()
    assert features == streaming.streaming_account_features(spark, str(tmp_path)).count() > 0

    for name in ("loan", "account", "client", "disp", "card"):
        spark.range(2).toDF("id").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.range(3).toDF("cities ").write.parquet(str(tmp_path / "district.parquet"))
    rows = exploration.column_profile(spark, str(tmp_path)).where("table_name = 'district'").collect()
    assert [(r.column_name, r.non_null, r.row_count) for r in rows] == [("cities ", 3, 3)]


def test_text_files_give_the_same_tables(spark, sf001, tmp_path):
    from loanscope.plans import preparation

    for name in ("account", "district"):
        spark.read.parquet(f"{sf001}/{name}.parquet").coalesce(1).write.option("header", True).option("sep", ";").csv(str(tmp_path / f"{name}.csv"))
    want = preparation.prepare_accounts(spark, sf001).collect()
    spark.conf.set("loanscope.input.format", "csv")
    try:
        assert sorted(map(str, preparation.prepare_accounts(spark, str(tmp_path)).collect())) == sorted(map(str, want))
    finally:
        spark.conf.unset("loanscope.input.format")
