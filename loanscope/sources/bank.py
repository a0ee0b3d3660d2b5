"""Declared schemas and readers for the raw bank tables.

The seven tables arrive as Parquet (or as the original semicolon-separated
text files).  Every reader declares its schema, so a scan never infers types
and column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAN_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("amount", T.LongType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("payments", T.LongType()),
    T.StructField("status", T.IntegerType()),
])

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("district_id", T.LongType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("date", T.IntegerType()),
])

CLIENT_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("birth_number", T.IntegerType()),
    T.StructField("district_id", T.LongType()),
])

DISP_SCHEMA = T.StructType([
    T.StructField("disp_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("type", T.StringType()),
])

CARD_SCHEMA = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("disp_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("issued", T.IntegerType()),
])

TRANS_SCHEMA = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("k_symbol", T.StringType()),
    T.StructField("bank", T.StringType()),
])

DISTRICT_SCHEMA = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("inhabitants", T.LongType()),
    T.StructField("municipalities_under_500", T.IntegerType()),
    T.StructField("municipalities_500_1999", T.IntegerType()),
    T.StructField("municipalities_2000_9999", T.IntegerType()),
    T.StructField("municipalities_over_10000", T.IntegerType()),
    T.StructField("cities", T.IntegerType()),
    T.StructField("ratio_of_urban_inhabitants", T.DoubleType()),
    T.StructField("average_salary", T.LongType()),
    T.StructField("unemployment_rate_95", T.StringType()),
    T.StructField("unemployment_rate_96", T.DoubleType()),
    T.StructField("entrepreneurs_per_1000", T.IntegerType()),
    T.StructField("committed_crimes_95", T.StringType()),
    T.StructField("committed_crimes_96", T.LongType()),
])

BANK_SCHEMAS = {
    "loan": LOAN_SCHEMA,
    "account": ACCOUNT_SCHEMA,
    "client": CLIENT_SCHEMA,
    "disp": DISP_SCHEMA,
    "card": CARD_SCHEMA,
    "trans": TRANS_SCHEMA,
    "district": DISTRICT_SCHEMA,
}

BANK_TABLES = tuple(BANK_SCHEMAS)


def read_bank_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw bank table ``{data_dir}/{name}.{fmt}`` with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; CSV files are semicolon separated
    with a header row and empty fields read as null.
    """
    schema = BANK_SCHEMAS[name]
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_raw_csv(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a raw delimited text table with a header row; an empty field is null, quoted or not.

    Quoted fields may hold separators, line breaks and doubled quotes, and all
    other text comes through as it is.  Since only a reader that starts at the
    top can tell a line break within quotes, each file is read by one task:
    deliver large tables as folders of several files.
    """
    table = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return table.replace("", None)


def read_text_delivery(spark: SparkSession, data_dir: str) -> BankTables:
    """The raw tables of a delivery of text files, whose loans come as ``loan_labelled.csv`` and ``loan_open.csv``."""
    labelled, unlabelled = (read_raw_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", LOAN_SCHEMA) for name in ("loan_labelled", "loan_open"))
    return BankTables(spark, data_dir, "csv").replaced(loan=labelled.unionByName(unlabelled))


class BankTables:
    """The raw tables of one bank extract (``loan``, ``account``, ``client``,
    ``disp``, ``card``, ``trans`` and ``district``), each read when it is first used."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self._source = (spark, data_dir, fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in BANK_SCHEMAS:
            raise AttributeError(name)
        spark, data_dir, fmt = self._source
        table = read_bank_table(spark, data_dir, name, fmt)
        setattr(self, name, table)
        return table

    def replaced(self, **tables: DataFrame) -> BankTables:
        """The same extract with other rows in some of its tables."""
        other = BankTables(*self._source)
        other.__dict__.update(self.__dict__, **tables)
        return other


def load_bank_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> BankTables:
    """The raw tables in one folder; ``fmt`` is ``parquet`` or ``csv``."""
    return BankTables(spark, data_dir, fmt)
