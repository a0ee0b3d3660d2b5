"""Per-account transaction features.

All features of an account come from ONE ``groupBy("account_id").agg(...)``
of conditional aggregates over cleaned rows.  Every aggregate is algebraic,
so Spark combines rows map-side before the shuffle: a very active account
costs one partial row per input partition, not one task holding all of its
history.  The latest transaction is found with ``max_by`` on a single
decimal ordering key, which keeps the aggregate a hash aggregate (a struct
key would force a sort-based one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.dates import yymmdd_to_date
from loanscope.operators.cleaning import distinct_rows
from loanscope.session import materialize

# Operation codes counted per account, in output order: (column, code).
OPERATION_COUNTS = [
    ("num_cash_credit", "CashC"),
    ("num_coll", "Coll"),
    ("num_interest", "Interest"),
    ("num_cash_withdrawal", "CashW"),
    ("num_rem", "Rem"),
    ("num_card_withdrawal", "CardW"),
]

# Payment-purpose codes summarised per account, in output order: (suffix, code).
SYMBOL_STATS = [
    ("no_symbol", "None"),
    ("household", "Household"),
    ("statement", "Statement"),
    ("insurance", "Insurance"),
    ("sanction", "Sanction"),
    ("pension", "Pension"),
]

ACCOUNT_FEATURE_COLUMNS = [
    "avg_amount_credit", "avg_amount_withdrawal", "avg_amount_total", "min_amount", "max_amount",
    "credit_ratio", "num_trans", "avg_balance", "min_balance", "max_balance", "std_balance",
    "negative_balance", "last_balance_negative",
]

_TWO_POW_63 = "9223372036854775808"
_SHIFT = "100000000000000000000"


def recency_key(date: Column, trans_id: Column) -> Column:
    """Total order "latest date, then highest id" packed in one exact decimal.

    Null dates sort first.  The date's day number occupies the high digits
    and the id, shifted to be non-negative, the low 20 digits, so the key is
    exact for every long id.
    """
    days = F.coalesce(F.unix_date(date).cast("decimal(38,0)") + F.lit(1_000_000), F.lit(0).cast("decimal(38,0)"))
    offset_id = trans_id.cast("decimal(38,0)") + F.expr(f"CAST({_TWO_POW_63} AS DECIMAL(38,0))")
    return (days * F.expr(f"CAST({_SHIFT} AS DECIMAL(38,0))") + offset_id).cast("decimal(38,0)")


def _core_aggregates() -> list[Column]:
    amount, balance, type_ = F.col("amount"), F.col("balance"), F.col("type")
    is_credit, is_withdrawal = type_ == "credit", type_ == "withdrawal"
    zero = F.lit(0.0)
    return [
        F.coalesce(F.avg(F.when(is_credit, amount)), zero).alias("avg_amount_credit"),
        F.coalesce(F.avg(F.when(is_withdrawal, amount)), zero).alias("avg_amount_withdrawal"),
        F.coalesce(F.avg(amount), zero).alias("avg_amount_total"),
        F.coalesce(F.min(amount), zero).alias("min_amount"),
        F.coalesce(F.max(amount), zero).alias("max_amount"),
        F.try_divide(
            F.count_if(is_credit).cast("double"), F.count_if(is_credit | is_withdrawal).cast("double")
        ).alias("credit_ratio"),
        F.count(balance).alias("num_trans"),
        F.avg(balance).alias("avg_balance"),
        F.min(balance).alias("min_balance"),
        F.max(balance).alias("max_balance"),
        F.stddev_samp(balance).alias("std_balance"),
        F.coalesce(F.min(balance) < 0, F.lit(False)).alias("negative_balance"),
        F.coalesce(F.max_by(balance, F.col("_recency")) < 0, F.lit(False)).alias("last_balance_negative"),
    ]


def _operation_aggregates() -> list[Column]:
    return [
        F.count(F.when(F.col("operation") == code, F.col("trans_id"))).alias(name)
        for name, code in OPERATION_COUNTS
    ]


def _symbol_aggregates() -> list[Column]:
    out = []
    for suffix, code in SYMBOL_STATS:
        hit = F.col("k_symbol") == code
        out.append(F.coalesce(F.avg(F.when(hit, F.col("amount"))), F.lit(0.0)).alias(f"mean_{suffix}"))
        out.append(F.count_if(hit).alias(f"num_{suffix}"))
    return out


def account_features(clean: DataFrame, operations: bool = False, symbols: bool = False, key: str = "account_id") -> DataFrame:
    """One row per account: the thirteen core features, optionally with the six
    operation counts and the twelve payment-symbol statistics.  Another ``key``
    summarises the transactions by that column.

    ``clean`` is the output of ``clean_transactions`` (distinct rows, signed
    amounts).  Operation counts count distinct ``trans_id``; since cleaned
    rows are distinct and one transaction is one row, a row count suffices.
    """
    aggs = _core_aggregates()
    if operations:
        aggs += _operation_aggregates()
    if symbols:
        aggs += _symbol_aggregates()
    return clean.withColumn("_recency", recency_key(F.col("date"), F.col("trans_id"))).groupBy(key).agg(*aggs)


def last_balance(clean: DataFrame) -> DataFrame:
    """Each account's latest transaction (greatest date, then highest id)."""
    key = F.col("_recency")
    return (
        clean.withColumn("_recency", recency_key(F.col("date"), F.col("trans_id")))
        .groupBy("account_id")
        .agg(
            F.max_by("date", key).alias("last_date"),
            F.max_by("trans_id", key).alias("last_trans_id"),
            F.max_by("balance", key).alias("last_balance"),
        )
        .withColumn("last_balance_negative", F.coalesce(F.col("last_balance") < 0, F.lit(False)))
    )


def disponent_count(disp: DataFrame) -> DataFrame:
    """Every disposition row with the number of distinct dispositions on its account."""
    counts = disp.groupBy("account_id").agg(F.count_distinct("disp_id").alias("disp_id_count"))
    return disp.join(counts, "account_id", "left").select(
        "disp_id", "client_id", "account_id", "type", F.coalesce("disp_id_count", F.lit(0)).alias("disp_id_count")
    )


ACCOUNT_PARTS = 16


def _per_transaction(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach each account's figures to its transactions. A very active account
    is joined in ACCOUNT_PARTS parts, so its rows don't meet in one task."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_PARTS - 1)))
    part = F.pmod(F.xxhash64("trans_id"), F.lit(ACCOUNT_PARTS)).cast("int")
    return rows.withColumn("_part", part).join(counts.withColumn("_part", parts), ["account_id", "_part"], "left").drop("_part")


def transaction_count(trans: DataFrame) -> DataFrame:
    """Every distinct transaction with the number of distinct transactions on its account.

    Rows are deduplicated on ``trans_id`` first (a well-spread key), then
    counted per account with map-side combining, and the counts join back.
    """
    rows = distinct_rows(trans.select("trans_id", "account_id"))
    counts = rows.groupBy("account_id").agg(F.count("trans_id").alias("trans_id_count"))
    return _per_transaction(rows, counts).select("trans_id", "account_id", "trans_id_count")


def credit_debit_ratio(trans: DataFrame) -> DataFrame:
    """Every distinct transaction with its account's credit and debit counts and
    their ratio, on raw type labels; the ratio is 0 without debits."""
    rows = distinct_rows(trans.select("trans_id", "account_id", "type"))
    counts = rows.groupBy("account_id").agg(
        F.count_if(F.col("type") == "credit").alias("credit"),
        F.count_if(F.col("type").isin("withdrawal", "withdrawal in cash")).alias("debit"),
    )
    ratio = F.coalesce(F.try_divide(F.col("credit").cast("double"), F.col("debit").cast("double")), F.lit(0.0))
    return _per_transaction(rows, counts).select(
        "trans_id", "account_id", "credit", "debit", ratio.alias("credit_debit_ratio")
    )


def monthly_balances(clean: DataFrame) -> DataFrame:
    """Each account's months from its first transaction to the latest month of any account, without gaps.

    A month counts its transactions and sums the signed credits and withdrawals;
    its closing balance is that of the latest transaction so far that has one.
    Rows without a valid date are left out.  Transactions are first reduced to
    one row per account and month, so a very active account costs no more than
    any other when its gaps are filled.
    """
    dated = clean.where(F.col("date").isNotNull())
    recency = F.when(F.col("balance").isNotNull(), recency_key(F.col("date"), F.col("trans_id")))
    of_type = lambda name: F.coalesce(F.sum(F.when(F.col("type") == name, F.col("amount"))), F.lit(0.0)).alias(name)
    months = materialize(dated.groupBy("account_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trans"), of_type("credit"), of_type("withdrawal"), F.max_by("balance", recency).alias("balance")))
    latest = months.agg(F.max("month")).first()[0]
    account = Window.partitionBy("account_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(account), -1), F.lit(latest).cast("date"))
    spans = months.select("*", until.alias("until"), F.last("balance", ignorenulls=True).over(account).alias("closing_balance"))
    filled = spans.select("*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("at"))
    own = F.col("at") == F.col("month")
    return filled.select(
        "account_id", F.col("at").alias("month"), F.when(own, F.col("n_trans")).otherwise(0).alias("n_trans"),
        F.when(own, F.col("credit")).otherwise(0.0).alias("credit"), F.when(own, F.col("withdrawal")).otherwise(0.0).alias("withdrawal"),
        "closing_balance")


def overdraft_periods(trans: DataFrame) -> DataFrame:
    """Every unbroken run of an account's transactions that leave its balance below 0.

    Rows without a valid date or balance are left out and repeated rows count
    once.  A period ends on the date of the account's next row, or is still
    open; ``days`` then runs to the latest date in the table.  Rows are first
    reduced to runs within a day. Only the first and last run of a day can
    go on in another, so a very active account brings at most two rows a day
    into the step that joins them.
    """
    dates = trans.select("trans_id", "account_id", yymmdd_to_date(F.col("date")).alias("date"), "balance")
    latest = dates.agg(F.max("date")).first()[0]
    rows = distinct_rows(dates.where(F.col("date").isNotNull() & F.col("balance").isNotNull())).withColumn("below", F.col("balance") < 0)
    day = Window.partitionBy("account_id", "date").orderBy("trans_id")
    turns = rows.withColumn("turn", (F.col("below") != F.lag("below", 1).over(day)).cast("int"))
    runs = turns.withColumn("run", F.coalesce(F.sum("turn").over(day), F.lit(0))).groupBy("account_id", "date", "run", "below").agg(
        F.min("trans_id").alias("first_trans_id"), F.count(F.lit(1)).alias("n_trans"), F.min("balance").alias("lowest_balance"))
    runs = materialize(runs.withColumn("last_run", F.max("run").over(Window.partitionBy("account_id", "date"))))
    inner = (F.col("run") > 0) & (F.col("run") < F.col("last_run"))
    closed = runs.where(inner & F.col("below")).select("account_id", "first_trans_id", F.col("date").alias("start_date"), F.col("date").alias("end_date"), "n_trans", "lowest_balance")

    account = Window.partitionBy("account_id").orderBy("date", "run")
    starts = F.coalesce((F.col("run") > 0) | (F.col("below") != F.lag("below").over(account)), F.lit(True)).cast("int")
    outer = runs.where(~inner).select("*", starts.alias("starts"), F.lead("date").over(account).alias("next_date"))
    place = F.struct("date", "run")
    joined = outer.withColumn("period", F.sum("starts").over(account)).where("below").groupBy("account_id", "period").agg(
        F.min_by("first_trans_id", place).alias("first_trans_id"), F.min("date").alias("start_date"), F.max_by("next_date", place).alias("end_date"),
        F.sum("n_trans").alias("n_trans"), F.min("lowest_balance").alias("lowest_balance"))
    days = F.datediff(F.coalesce("end_date", F.lit(latest).cast("date")), "start_date")
    return joined.drop("period").unionByName(closed).select("account_id", "first_trans_id", "start_date", "end_date", days.alias("days"), "n_trans", "lowest_balance")
