"""Typing and cleaning of the raw bank tables.

Each function takes raw DataFrames and returns a typed, cleaned DataFrame.
Nothing is materialised: the functions only extend the logical plan, so
Catalyst prunes unused columns back to the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.dates import birth_number_parts, yymmdd_to_date
from loanscope.functions.text import blank_to_null, normalize_name, recode, to_number

# Short names for transaction operations, raw text -> code.
OPERATION_CODES = {
    "credit in cash": "CashC",
    "collection from another bank": "Coll",
    "interest credited": "Interest",
    "withdrawal in cash": "CashW",
    "remittance to another bank": "Rem",
    "credit card withdrawal": "CardW",
}

# Short names for payment purposes (k_symbol), raw text -> code.
K_SYMBOL_CODES = {
    "insurrance payment": "Insurance",
    "interest credited": "Interest",
    "household": "Household",
    "payment for statement": "Statement",
    "sanction interest if negative balance": "Sanction",
    "old-age pension": "Pension",
}

# Transaction types: the cash withdrawal label folds into plain withdrawal.
TYPE_CODES = {"withdrawal in cash": "withdrawal"}

# Codes tables with at most this many rows are kept on the driver and applied
# as a literal lookup; larger ones are applied with a join.
MAX_LITERAL_CODES = 10_000


@dataclass
class CategoryCodes:
    """Integer codes for text categories, fitted once on whole dimension tables.

    ``table`` has one row per ``(column_name, value)`` with ``code`` the
    0-based rank of the value among the column's distinct non-null values in
    code-point order.  Fitting once and reusing the object keeps training and
    scoring codes identical.
    """

    table: DataFrame
    literal: dict[str, dict[str, int]] | None = None

    def encode(self, df: DataFrame, column: str, output: str | None = None) -> DataFrame:
        """Replace ``column`` by its integer code; nulls and unknown values stay null."""
        output = output or column
        if self.literal is not None:
            codes = self.literal.get(column, {})
            expr = F.lit(None).cast("int")
            if codes:
                mapping = F.create_map(*[x for v, c in codes.items() for x in (F.lit(v), F.lit(c))])
                expr = F.try_element_at(mapping, F.col(column)).cast("int")
            return df.withColumn(output, expr)
        lookup = self.table.filter(F.col("column_name") == column).select(
            F.col("value").alias("__code_value"), F.col("code").alias("__code")
        )
        joined = df.join(lookup, df[column] == lookup["__code_value"], "left")
        cols = [F.col("__code").alias(output) if c == output else F.col(c) for c in df.columns]
        if output not in df.columns:
            cols.append(F.col("__code").alias(output))
        return joined.select(*cols)


def category_code_table(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Distinct non-null values of each named column, ranked in code-point order."""
    parts = []
    for name, (df, column) in sources.items():
        parts.append(
            df.select(F.lit(name).alias("column_name"), F.col(column).cast("string").alias("value"))
            .filter(F.col("value").isNotNull())
            .distinct()
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    rank = Window.partitionBy("column_name").orderBy(F.col("value").asc())
    return union.withColumn("code", (F.dense_rank().over(rank) - 1).cast("int"))


def fit_category_codes(account: DataFrame, district: DataFrame, max_literal: int = MAX_LITERAL_CODES) -> CategoryCodes:
    """Fit codes for ``frequency`` (account table) and ``region`` (district table)."""
    table = category_code_table({"frequency": (account, "frequency"), "region": (district, "region")})
    rows = table.limit(max_literal + 1).collect()
    if len(rows) <= max_literal:
        literal: dict[str, dict[str, int]] = {}
        for row in rows:
            literal.setdefault(row["column_name"], {})[row["value"]] = row["code"]
        return CategoryCodes(table, literal)
    return CategoryCodes(table, None)


def normalize_district_columns(district: DataFrame) -> DataFrame:
    """Trim each header and join its words with underscores; values unchanged."""
    return district.toDF(*[normalize_name(c) for c in district.columns])


def prepare_districts(district: DataFrame, codes: CategoryCodes | None = None) -> DataFrame:
    """Numeric coercion, cross-year filling, crime and unemployment rates,
    growth figures, ratios and the region, encoded when ``codes`` are given."""
    d = normalize_district_columns(district)
    u95 = to_number(F.col("unemployment_rate_95"))
    u96 = F.col("unemployment_rate_96").cast("double")
    c95 = to_number(F.col("committed_crimes_95"))
    c96 = F.col("committed_crimes_96").cast("double")
    d = d.withColumns({
        "_u95": F.coalesce(u95, u96),
        "_u96": F.coalesce(u96, u95),
        "_c95": F.coalesce(c95, c96),
        "_c96": F.coalesce(c96, c95),
    })
    inhabitants = F.col("inhabitants").cast("double")
    if codes is not None:
        d = codes.encode(d, "region")
    return d.select(
        "code",
        "region",
        "inhabitants",
        "municipalities_under_500",
        "municipalities_500_1999",
        "municipalities_2000_9999",
        "municipalities_over_10000",
        "cities",
        F.try_divide(F.col("ratio_of_urban_inhabitants").cast("double"), F.lit(100.0)).alias("ratio_of_urban_inhabitants"),
        "average_salary",
        ((F.col("_u95") + F.col("_u96")) / 2).alias("unemployment_rate"),
        F.try_divide((F.col("_c95") + F.col("_c96")) / 2, inhabitants).alias("avg_commited_crimes"),
        F.try_divide(F.col("entrepreneurs_per_1000").cast("double"), F.lit(1000.0)).alias("ratio_entrepreneurs"),
        F.try_divide(F.col("_c96") - F.col("_c95"), inhabitants).alias("criminality_growth"),
        (F.col("_u96") - F.col("_u95")).alias("unemployment_growth"),
    )


def district_years(district: DataFrame) -> DataFrame:
    """District figures for both years as numbers, without cross-year filling."""
    d = normalize_district_columns(district)
    return d.select(
        "code",
        to_number(F.col("committed_crimes_95")).alias("crimes_95"),
        F.col("committed_crimes_96").cast("double").alias("crimes_96"),
        to_number(F.col("unemployment_rate_95")).alias("unemployment_95"),
        F.col("unemployment_rate_96").cast("double").alias("unemployment_96"),
    )


def prepare_clients(client: DataFrame) -> DataFrame:
    """Decode birth numbers into gender and birth date; rename the district."""
    gender, birth = birth_number_parts(F.col("birth_number"))
    return client.select(
        "client_id",
        gender.alias("gender"),
        birth.alias("birth_date"),
        F.col("district_id").alias("client_district_id"),
    )


def prepare_accounts(account: DataFrame, codes: CategoryCodes | None = None) -> DataFrame:
    """Real creation dates, statement frequency (encoded when ``codes`` are
    given), renamed district."""
    a = codes.encode(account, "frequency") if codes is not None else account
    return a.select(
        "account_id",
        F.col("district_id").alias("account_district_id"),
        "frequency",
        yymmdd_to_date(F.col("date")).alias("creation_date"),
    )


def prepare_loans(loan: DataFrame) -> DataFrame:
    """Distinct loan rows with a real loan date; status stays 1, -1 or null.
    Rows sharing a ``loan_id`` are re-deliveries of one loan."""
    return loan.dropDuplicates(["loan_id"]).select(
        "loan_id",
        "account_id",
        yymmdd_to_date(F.col("date")).alias("loan_date"),
        "amount",
        "duration",
        "payments",
        "status",
    )


def account_owners(disp: DataFrame) -> DataFrame:
    """Owner dispositions, flagged when the account has another typed disposition.

    The per-account count is an aggregate joined back to the owner rows
    rather than a window, so an account with very many dispositions is
    combined map-side instead of landing whole in one task.
    """
    typed = disp.groupBy("account_id").agg(F.count("type").alias("_typed"))
    owners = disp.filter(F.col("type") == "OWNER").select("disp_id", "client_id", "account_id")
    return owners.join(typed, "account_id", "left").select(
        "disp_id", "client_id", "account_id", (F.coalesce(F.col("_typed"), F.lit(0)) > 1).alias("has_disponent")
    )


def account_has_card(owners: DataFrame, card: DataFrame) -> DataFrame:
    """Per account with an owner: does an owner disposition hold a card?"""
    carded = card.select("disp_id").distinct().withColumn("_card", F.lit(True))
    return (
        owners.select("disp_id", "account_id")
        .join(carded, "disp_id", "left")
        .groupBy("account_id")
        .agg(F.coalesce(F.bool_or("_card"), F.lit(False)).alias("has_card"))
    )


def primary_owner(owners: DataFrame) -> DataFrame:
    """One owner per account: the one with the lowest disposition id."""
    return owners.groupBy("account_id").agg(
        F.min("disp_id").alias("disp_id"),
        F.min_by("client_id", "disp_id").alias("client_id"),
        F.min_by("has_disponent", "disp_id").alias("has_disponent"),
    )


ROWS_A_PART = 500_000


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for large tables of transactions with few repeats.

    Rows are dealt out before they are compared.  Comparing them first within
    each part of the input would hold nearly all of that part in memory.  The
    number of parts grows with the rows, so that no part does.  An account's rows
    go to an eighth of the parts: few enough to be summed up well within them,
    and enough for a very active account.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // ROWS_A_PART)
    share = F.pmod(F.xxhash64("trans_id"), F.lit(1 + parts // 8))
    return rows.withColumn("_share", share).repartition(parts, "account_id", "_share").distinct().drop("_share")


def clean_transactions(trans: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct transaction rows with null blanks, short category names,
    signed amounts and real dates; ``bank`` is dropped.

    Repeats are removed over the kept columns only, so ``bank`` never enters
    the shuffle.  A caller that has already removed repeats (such as a stream)
    passes ``deduplicate=False``."""
    kept = trans.select("trans_id", "account_id", "date", "type", "operation", "amount", "balance", "k_symbol")
    t = distinct_rows(kept) if deduplicate else kept
    # Blank checks are projected first, so each pattern match runs once per row
    # rather than once per branch of the recoding below.
    t = t.select(
        "trans_id",
        "account_id",
        yymmdd_to_date(F.col("date")).alias("date"),
        blank_to_null(F.col("type")).alias("type"),
        F.coalesce(blank_to_null(F.col("operation")), F.lit("Interest")).alias("operation"),
        "amount",
        "balance",
        F.coalesce(blank_to_null(F.col("k_symbol")), F.lit("None")).alias("k_symbol"),
    )
    t = t.select(
        "trans_id",
        "account_id",
        "date",
        recode(F.col("type"), TYPE_CODES).alias("type"),
        recode(F.col("operation"), OPERATION_CODES).alias("operation"),
        "amount",
        "balance",
        recode(F.col("k_symbol"), K_SYMBOL_CODES).alias("k_symbol"),
    )
    return t.withColumn(
        "amount", F.when(F.col("type") == "withdrawal", -F.col("amount")).otherwise(F.col("amount"))
    )
