"""Loan-grain and client-grain feature tables.

The joins are arranged so that every per-account input (account row, owner,
client, district, transaction features, card flag) is first assembled into
one per-account profile keyed by ``account_id``; loans then join that
profile once.  Per-account sides share the ``account_id`` hash partitioning,
so Spark reuses it instead of shuffling the loan side again for each join.
The district table is tiny and fixed-size; Catalyst broadcasts it from its
file statistics, and adaptive execution does the same for any side that
turns out small at run time.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.dates import calendar_years, whole_years, yymmdd_to_date
from loanscope.operators.cleaning import (
    CategoryCodes,
    account_has_card,
    account_owners,
    clean_transactions,
    fit_category_codes,
    prepare_accounts,
    prepare_clients,
    prepare_districts,
    prepare_loans,
    primary_owner,
)
from loanscope.operators.quantiles import exact_quantiles
from loanscope.operators.transactions import ACCOUNT_FEATURE_COLUMNS, OPERATION_COUNTS, SYMBOL_STATS, account_features
from loanscope.sources.bank import BankTables

DEFAULT_AS_OF = _dt.date(1999, 1, 1)

DISTRICT_FEATURES = [
    "ratio_of_urban_inhabitants", "average_salary", "unemployment_rate", "avg_commited_crimes",
    "ratio_entrepreneurs", "criminality_growth", "unemployment_growth",
]

# Column order of the model-ready training and scoring tables.
MODEL_COLUMNS = (
    ["loan_id", "amount", "duration", "payments", "status", "frequency", "has_disponent", "gender"]
    + DISTRICT_FEATURES
    + ACCOUNT_FEATURE_COLUMNS
    + ["has_card", "age_at_loan", "days_between", "same_district", "age"]
)

FEATURE_COLUMNS = [c for c in MODEL_COLUMNS if c not in ("loan_id", "status")]

_FLAG_COLUMNS = ["has_disponent", "negative_balance", "last_balance_negative", "has_card", "same_district"]

SYMBOL_COLUMNS = [c for s, _ in SYMBOL_STATS for c in (f"mean_{s}", f"num_{s}")]
OPERATION_COLUMNS = [name for name, _ in OPERATION_COUNTS]


@dataclass
class PreparedBank:
    """Cleaned, typed pieces of one bank extract, with codes fitted once."""

    codes: CategoryCodes
    loans: DataFrame
    accounts: DataFrame
    owners: DataFrame
    clients: DataFrame
    districts: DataFrame
    cards: DataFrame
    transactions: DataFrame


def prepare_bank(tables: BankTables, codes: CategoryCodes | None = None, encode: bool = True) -> PreparedBank:
    """Clean every table.  ``codes`` are fitted on the whole account and
    district tables unless given, so training and scoring share them."""
    codes = codes or fit_category_codes(tables.account, tables.district)
    owners = account_owners(tables.disp)
    accounts = prepare_accounts(tables.account, codes if encode else None)
    districts = prepare_districts(tables.district, codes if encode else None)
    return PreparedBank(
        codes=codes,
        loans=prepare_loans(tables.loan),
        accounts=accounts,
        owners=owners,
        clients=prepare_clients(tables.client),
        districts=districts,
        cards=account_has_card(owners, tables.card),
        transactions=clean_transactions(tables.trans),
    )


def of_loans(tables: BankTables, labelled: bool) -> BankTables:
    """The same tables with only the labelled (or unlabelled) loans and the transactions
    of their accounts, so that no other account's history is cleaned and aggregated."""
    status = F.col("status")
    loans = tables.loan.filter(status.isNotNull() if labelled else status.isNull())
    return tables.replaced(loan=loans, trans=tables.trans.join(loans.select("account_id"), "account_id", "left_semi"))


def account_profiles(bank: PreparedBank, trans_features: DataFrame | None) -> DataFrame:
    """One row per account that has an owner whose client lives in a known district.

    Carries the account, its lowest-id owner, that owner's client, the
    client's district, the transaction features and the card flag.
    """
    owner = primary_owner(bank.owners)
    borrower = owner.join(bank.clients, "client_id", "left")
    located = borrower.join(bank.districts, borrower["client_district_id"] == bank.districts["code"], "inner")
    known = located.join(bank.accounts, "account_id", "left").join(bank.cards, "account_id", "left")
    return known if trans_features is None else known.join(trans_features, "account_id", "left")


def _derived(as_of: _dt.date) -> dict[str, Column]:
    return {
        "age_at_loan": whole_years(F.col("loan_date"), F.col("birth_date")),
        "days_between": F.datediff(F.col("loan_date"), F.col("creation_date")),
        "same_district": F.coalesce(F.col("account_district_id") == F.col("client_district_id"), F.lit(False)),
        "age": whole_years(F.lit(as_of), F.col("birth_date")),
    }


def loan_rows(bank: PreparedBank, labelled: bool, trans_features: DataFrame | None, as_of: _dt.date) -> DataFrame:
    """Distinct loans (labelled or unlabelled) joined to their account profile, with derived columns."""
    status = F.col("status")
    loans = bank.loans.filter(status.isNotNull() if labelled else status.isNull())
    profiles = account_profiles(bank, trans_features)
    return loans.join(profiles, "account_id", "inner").withColumns(_derived(as_of))


def model_table(rows: DataFrame, binary_label: bool) -> DataFrame:
    """Project joined loan rows to the model-ready column list: integer flags,
    default as the positive class."""
    status = F.col("status")
    label = F.when(status == -1, 1).when(status == 1, 0) if binary_label else status
    exprs = []
    for c in MODEL_COLUMNS:
        if c == "status":
            exprs.append(label.cast("int").alias("status"))
        elif c in _FLAG_COLUMNS:
            exprs.append(F.col(c).cast("int").alias(c))
        else:
            exprs.append(F.col(c))
    return rows.select(*exprs)


def training_table(tables: BankTables, codes: CategoryCodes | None = None, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One model-ready feature row per distinct labelled loan; status 1 = default."""
    bank = prepare_bank(of_loans(tables, True), codes)
    features = account_features(bank.transactions)
    return model_table(loan_rows(bank, True, features, as_of), binary_label=True)


def scoring_table(tables: BankTables, codes: CategoryCodes | None = None, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The same feature rows for the unlabelled loans; status stays null."""
    bank = prepare_bank(of_loans(tables, False), codes)
    features = account_features(bank.transactions)
    return model_table(loan_rows(bank, False, features, as_of), binary_label=False)


def history_cut_table(tables: BankTables, labelled: bool, codes: CategoryCodes | None = None, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rows of ``training_table`` or ``scoring_table`` as they stood when each loan was made.

    Only transactions of the loan's account and cards of its owners dated
    before the loan count, so what an account did later can't leak into a
    model.  Each loan has its own cut, also when an account has several.
    """
    selected = of_loans(tables, labelled)
    bank = prepare_bank(selected, codes)
    loans = bank.loans.select("loan_id", "account_id", "loan_date")
    earlier = bank.transactions.join(loans, "account_id").where(F.col("date") < F.col("loan_date"))
    history = account_features(earlier, key="loan_id")
    issued = tables.card.select("disp_id", yymmdd_to_date(F.col("issued")).alias("issued"))
    first_card = bank.owners.join(issued, "disp_id").groupBy("account_id").agg(F.min("issued").alias("first_card"))
    rows = loan_rows(replace(bank, cards=first_card), labelled, None, as_of).join(history, "loan_id", "left")
    has_card = F.coalesce(F.col("first_card") < F.col("loan_date"), F.lit(False))
    return model_table(rows.withColumn("has_card", has_card), binary_label=labelled)


EXPLORATION_COLUMNS = (
    ["loan_id", "status", "amount", "duration", "payments", "frequency", "has_disponent", "gender", "region"]
    + DISTRICT_FEATURES
    + ACCOUNT_FEATURE_COLUMNS
    + OPERATION_COLUMNS
    + SYMBOL_COLUMNS
    + ["has_card", "age_at_loan", "days_between", "same_district", "age"]
)


def exploration_table(tables: BankTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Readable per-loan table: raw -1/1 labels, text categories, boolean flags,
    with the operation counts and payment-symbol statistics."""
    bank = prepare_bank(of_loans(tables, True), encode=False)
    features = account_features(bank.transactions, operations=True, symbols=True)
    rows = loan_rows(bank, True, features, as_of)
    gender = F.when(F.col("gender") == 1, "male").when(F.col("gender") == 0, "female")
    return rows.withColumn("gender", gender).select(*EXPLORATION_COLUMNS)


CLIENT_FEATURE_COLUMNS = (
    ["client_id", "account_id", "gender", "age", "frequency", "region", "has_disponent", "has_card",
     "average_salary", "ratio_of_urban_inhabitants", "unemployment_rate", "avg_commited_crimes",
     "ratio_entrepreneurs", "criminality_growth", "unemployment_growth"]
    + ACCOUNT_FEATURE_COLUMNS
    + SYMBOL_COLUMNS
)


def client_feature_table(tables: BankTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One complete feature row per (client, owned account), without loans.

    Rows holding any null are dropped, which removes non-owners, accounts
    without transactions and accounts with fewer than two balances.
    """
    bank = prepare_bank(tables, encode=False)
    features = account_features(bank.transactions, symbols=True)
    owned = bank.owners.select("client_id", "account_id", "has_disponent")
    clients = bank.clients.join(owned, "client_id", "left")
    located = clients.join(bank.districts, clients["client_district_id"] == bank.districts["code"], "inner")
    rows = (
        located.join(bank.accounts, "account_id", "left")
        .join(features, "account_id", "left")
        .join(bank.cards, "account_id", "left")
        .withColumn("age", whole_years(F.lit(as_of), F.col("birth_date")))
    )
    return rows.select(*CLIENT_FEATURE_COLUMNS).dropna()


def drop_outliers(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """Rows strictly inside q1 - w*IQR and q3 + w*IQR of ``column`` (exact,
    interpolated quartiles).  Nulls go; an IQR of 0 removes every row.

    The two quartiles are brought to the driver; the filter itself then runs
    as a plain predicate.
    """
    found = exact_quantiles(df, column, [], (0.25, 0.75)).first()
    if found is None:
        return df.filter(F.lit(False))
    q1, q3 = found["quantiles"]
    low, high = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
    return df.filter((F.col(column) > F.lit(low)) & (F.col(column) < F.lit(high)))


def adult_loans(df: DataFrame, min_age_exclusive: int = 18) -> DataFrame:
    """Rows whose borrower was older than ``min_age_exclusive`` at the loan date."""
    return df.filter(F.col("age_at_loan") > min_age_exclusive)


def loan_borrowers(tables: BankTables) -> DataFrame:
    """Distinct loans with their primary owner's client and that client's district id."""
    loans = prepare_loans(tables.loan).select("loan_id", "account_id", "loan_date", "payments")
    owner = primary_owner(account_owners(tables.disp)).select("account_id", "client_id")
    clients = prepare_clients(tables.client)
    return loans.join(owner, "account_id", "left").join(clients, "client_id", "left")


def calendar_age_at_loan(tables: BankTables) -> DataFrame:
    """Borrower's age in whole calendar years on the loan date."""
    rows = loan_borrowers(tables)
    return rows.select("loan_id", calendar_years(F.col("loan_date"), F.col("birth_date")).alias("age_loan"))


def salary_headroom(tables: BankTables) -> DataFrame:
    """District average salary minus the loan's monthly payment."""
    rows = loan_borrowers(tables)
    salary = tables.district.select(F.col("code"), F.col("average_salary"))
    joined = rows.join(salary, rows["client_district_id"] == salary["code"], "left")
    return joined.select("loan_id", (F.col("average_salary") - F.col("payments")).alias("diff_salary_loan"))


def loan_regions(tables: BankTables) -> DataFrame:
    """Distinct loans with the region in which their borrower lives, as it is written in the district table."""
    owner = primary_owner(account_owners(tables.disp)).select("account_id", "client_id")
    districts = tables.district.select(F.col("code").alias("district_id"), "region")
    homes = tables.client.select("client_id", "district_id").join(districts, "district_id").drop("district_id")
    return prepare_loans(tables.loan).join(owner, "account_id", "left").join(homes, "client_id", "left")


LOAN_BOOK_GROUPS = ["year", "region", "duration"]


def loan_book(tables: BankTables) -> DataFrame:
    """Money lent, and how much of it went bad, by year, region and duration with all subtotals.

    ``grouped_by`` names the columns that split the loans; the others are null.
    Loans are summed once on all three columns, and the subtotals come from
    those few sums.
    """
    rows = loan_regions(tables).withColumn("year", F.year("loan_date"))
    bad, known = F.col("status") == -1, F.col("status").isin(1, -1)
    amount_if = lambda test: F.coalesce(F.sum(F.when(test, F.col("amount"))), F.lit(0))
    sums = {"n_loans": F.count(F.lit(1)), "amount": amount_if(F.lit(True)), "n_default": F.count_if(bad), "amount_default": amount_if(bad), "amount_known": amount_if(known)}
    finest = rows.groupBy(*LOAN_BOOK_GROUPS).agg(*[value.alias(name) for name, value in sums.items()])
    totals = finest.cube(*LOAN_BOOK_GROUPS).agg(*[F.sum(name).alias(name) for name in sums], *[F.grouping(c).alias(f"_{c}") for c in LOAN_BOOK_GROUPS])
    named = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, F.lit(c)) for c in LOAN_BOOK_GROUPS])
    share = F.try_divide(F.col("amount_default").cast("double"), F.col("amount_known").cast("double"))
    return totals.select(named.alias("grouped_by"), *LOAN_BOOK_GROUPS, "n_loans", "amount", "n_default", "amount_default", share.alias("bad_share"))
