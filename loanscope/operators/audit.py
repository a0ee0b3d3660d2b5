"""Checks of the raw tables: repeated rows, references to nothing and unreadable values.

Preparation tolerates all of these, so they show only here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.dates import birth_number_parts, yymmdd_to_date
from loanscope.functions.text import to_number
from loanscope.sources.bank import BANK_TABLES, BankTables

# Column of a table -> the table and key column that it refers to.
REFERENCES = {
    "loan": {"account_id": ("account", "account_id")},
    "disp": {"account_id": ("account", "account_id"), "client_id": ("client", "client_id")},
    "trans": {"account_id": ("account", "account_id")},
    "card": {"disp_id": ("disp", "disp_id")},
    "account": {"district_id": ("district", "code")},
    "client": {"district_id": ("district", "code")},
}

# Column of a table -> how preparation reads it; null means that it can't be read.
READINGS = {
    "loan": {"date": yymmdd_to_date},
    "account": {"date": yymmdd_to_date},
    "trans": {"date": yymmdd_to_date},
    "card": {"issued": yymmdd_to_date},
    "client": {"birth_number": lambda value: birth_number_parts(value)[1]},
    "district": {"unemployment_rate_95": to_number, "committed_crimes_95": to_number},
}

PARTS = 16  # tasks over which the rows with one reference are dealt


def _problem(column: str, problem: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem"))


def _with_unmatched(rows: DataFrame, tables: BankTables, name: str) -> DataFrame:
    """Add the problems of references that no row has as its key.

    References are first reduced to their distinct values, so a very active
    account costs no more than any other.  The few unmatched values then meet
    the rows in parts.
    """
    part = F.pmod(F.xxhash64("_row"), F.lit(PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    for column, (target, key) in REFERENCES.get(name, {}).items():
        keys = getattr(tables, target).select(F.col(key).alias(column))
        used = getattr(tables, name).select(column).where(F.col(column).isNotNull()).distinct()
        orphans = used.join(keys, column, "left_anti").select(column, parts.alias("_part"), F.lit(True).alias("_orphan"))
        found = F.when(F.col("_orphan"), F.array_append("_problems", _problem(column, "unmatched"))).otherwise(F.col("_problems"))
        rows = rows.withColumn("_part", part).join(orphans, [column, "_part"], "left").withColumn("_problems", found).drop("_part", "_orphan")
    return rows


def table_problems(tables: BankTables, name: str) -> DataFrame:
    """One row per problem of a raw row of one table, as in ``raw_data_audit``.

    Copies are combined before the shuffle by a hash of the whole row, which
    also tells copies from different rows that share a key.
    """
    table = getattr(tables, name)
    key, columns = table.columns[0], [F.col(f"`{c}`") for c in table.columns]
    references = list(REFERENCES.get(name, {}))
    checks = [F.when(F.col(c).isNull(), _problem(c, "missing")) for c in references]
    checks += [F.when(read(F.col(c)).isNull(), _problem(c, "unreadable")) for c, read in READINGS.get(name, {}).items()]
    problems = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<struct<column_name:string,problem:string>>")
    # The hash skips nulls, so their places are hashed too.
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    rows = table.select(F.col(key).cast("long").alias("row_key"), row.alias("_row"), *references, problems.alias("_problems"))
    distinct = _with_unmatched(rows, tables, name).groupBy("row_key", "_row", "_problems").agg(F.count(F.lit(1)).alias("_copies"))
    repeated = F.when(F.col("_copies") > 1, F.array_append("_problems", _problem(key, "repeated"))).otherwise(F.col("_problems"))
    keyed = distinct.withColumn("_problems", repeated).groupBy("row_key").agg(
        F.sum("_copies").alias("n_rows"), F.array_distinct(F.flatten(F.collect_set("_problems"))).alias("_problems"))
    found = keyed.select("row_key", "n_rows", F.explode("_problems").alias("_problem"))
    return found.select(F.lit(name).alias("table_name"), "row_key", "_problem.column_name", "_problem.problem", "n_rows")


def raw_data_audit(tables: BankTables) -> DataFrame:
    """Problems of the rows of all seven raw tables.

    ``repeated``: the row is stored more than once; ``missing``: a reference is
    null; ``unmatched``: no row has the key that a reference names;
    ``unreadable``: no calendar day, or no number in a district figure, nulls
    included.  ``row_key`` is the row's first column, ``n_rows`` the number of
    stored rows that have it.  Copies count once.
    """
    return reduce(DataFrame.unionByName, [table_problems(tables, name) for name in BANK_TABLES])


def affected_rows(table: DataFrame, problems: DataFrame) -> DataFrame:
    """The raw rows, copies included, of which ``problems`` names the key."""
    keys = problems.select("row_key").distinct()
    return table.join(keys, F.col(f"`{table.columns[0]}`").eqNullSafe(F.col("row_key")), "left_semi")
