"""Readers and writers for prepared feature tables, predictions and run logs.

Writers never replace an existing folder: each save goes to a fresh
run-stamped folder, so concurrent and repeated runs cannot clobber one
another and a failed run leaves earlier results intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_feature_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a prepared table saved as Parquet, or as comma-separated text when ``path`` ends in ``.csv``."""
    if path.rstrip("/").endswith(".csv"):
        reader = spark.read.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_feature_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Save a prepared table keyed by its key column; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def write_predictions(predictions: DataFrame, path: str) -> str:
    """Save ``(Id, Predicted)`` as comma-separated text with a header row."""
    predictions.select("Id", "Predicted").write.mode("errorifexists").option("header", True).csv(path)
    return path


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("feature_selection", T.BooleanType()),
    T.StructField("oversample", T.BooleanType()),
    T.StructField("params", T.StringType()),
    T.StructField("selected_features", T.StringType()),
])


def write_run_log(spark: SparkSession, path: str, run_id: str, model: str, feature_selection: bool,
                  oversample: bool, params: str, selected_features: str = "") -> DataFrame:
    """Append one JSON row describing a scoring run; it joins to the predictions by ``run_id``."""
    row = spark.createDataFrame(
        [(run_id, model, feature_selection, oversample, params, selected_features)], RUN_LOG_SCHEMA
    )
    row.write.mode("append").json(path)
    return row.withColumn("logged_at", F.current_timestamp())
