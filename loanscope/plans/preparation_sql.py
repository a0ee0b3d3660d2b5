"""DuckDB statements that state what the preparation jobs return.

They run over the raw tables registered as views under their own names and
serve as independent checks of the Spark jobs.  Shared steps are written
once as common-table-expression fragments and combined below.
"""

from __future__ import annotations

WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def yymmdd(col: str) -> str:
    """YYMMDD integer to DATE, 69-99 -> 19xx, 00-68 -> 20xx, invalid -> NULL."""
    y = f"(CASE WHEN ({col} // 10000) >= 69 THEN 1900 + ({col} // 10000) ELSE 2000 + ({col} // 10000) END)"
    m = f"(({col} // 100) % 100)"
    d = f"({col} % 100)"
    return (
        f"(CASE WHEN {col} BETWEEN 0 AND 999999 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
        f"AND {d} <= day(last_day(make_date(CAST({y} AS BIGINT), CAST({m} AS BIGINT), 1))) "
        f"THEN make_date(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT)) END)"
    )


def birth(col: str) -> str:
    """Birth number to birth DATE (year 1900 + YY, women's month - 50)."""
    y = f"(1900 + ({col} // 10000))"
    mm = f"(({col} // 100) % 100)"
    m = f"(CASE WHEN {mm} >= 50 THEN {mm} - 50 ELSE {mm} END)"
    d = f"({col} % 100)"
    return (
        f"(CASE WHEN {col} BETWEEN 0 AND 999999 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
        f"AND {d} <= day(last_day(make_date(CAST({y} AS BIGINT), CAST({m} AS BIGINT), 1))) "
        f"THEN make_date(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT)) END)"
    )


def blank_null(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '^{WS}*$') THEN NULL ELSE {col} END)"


def number(col: str) -> str:
    v = f"TRY_CAST(regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END)"


def floor_years(later: str, earlier: str) -> str:
    return f"CAST(floor(date_diff('day', {earlier}, {later}) / 365.0) AS INTEGER)"


CODES = """
codes AS (
  SELECT column_name, value, CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (
    SELECT DISTINCT 'frequency' AS column_name, frequency AS value FROM account WHERE frequency IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'region', region FROM district WHERE region IS NOT NULL
  ) v
)"""

DISTRICTS = f"""
dnum AS (
  SELECT *, {number('unemployment_rate_95')} AS u95, CAST(unemployment_rate_96 AS DOUBLE) AS u96,
         {number('committed_crimes_95')} AS c95, CAST(committed_crimes_96 AS DOUBLE) AS c96
  FROM district
),
dfill AS (
  SELECT *, coalesce(u95, u96) AS fu95, coalesce(u96, u95) AS fu96,
            coalesce(c95, c96) AS fc95, coalesce(c96, c95) AS fc96
  FROM dnum
),
districts AS (
  SELECT d.code, CAST(rc.code AS INTEGER) AS region, d.region AS region_text, inhabitants,
         municipalities_under_500, municipalities_500_1999, municipalities_2000_9999, municipalities_over_10000,
         cities, ratio_of_urban_inhabitants / 100.0 AS ratio_of_urban_inhabitants, average_salary,
         (fu95 + fu96) / 2 AS unemployment_rate,
         CASE WHEN inhabitants = 0 THEN NULL ELSE ((fc95 + fc96) / 2) / inhabitants END AS avg_commited_crimes,
         entrepreneurs_per_1000 / 1000.0 AS ratio_entrepreneurs,
         CASE WHEN inhabitants = 0 THEN NULL ELSE (fc96 - fc95) / inhabitants END AS criminality_growth,
         fu96 - fu95 AS unemployment_growth
  FROM dfill d LEFT JOIN (SELECT value, code FROM codes WHERE column_name = 'region') rc ON d.region = rc.value
)"""

CLEAN_TRANS = f"""
tdist AS (SELECT DISTINCT * FROM trans),
tclean AS (
  SELECT trans_id, account_id, {yymmdd('date')} AS date,
    CASE {blank_null('type')} WHEN 'withdrawal in cash' THEN 'withdrawal' ELSE {blank_null('type')} END AS type,
    CASE coalesce({blank_null('operation')}, 'Interest')
      WHEN 'credit in cash' THEN 'CashC' WHEN 'collection from another bank' THEN 'Coll'
      WHEN 'interest credited' THEN 'Interest' WHEN 'withdrawal in cash' THEN 'CashW'
      WHEN 'remittance to another bank' THEN 'Rem' WHEN 'credit card withdrawal' THEN 'CardW'
      ELSE coalesce({blank_null('operation')}, 'Interest') END AS operation,
    amount, balance,
    CASE coalesce({blank_null('k_symbol')}, 'None')
      WHEN 'insurrance payment' THEN 'Insurance' WHEN 'interest credited' THEN 'Interest'
      WHEN 'household' THEN 'Household' WHEN 'payment for statement' THEN 'Statement'
      WHEN 'sanction interest if negative balance' THEN 'Sanction' WHEN 'old-age pension' THEN 'Pension'
      ELSE coalesce({blank_null('k_symbol')}, 'None') END AS k_symbol
  FROM tdist
),
tsigned AS (
  SELECT trans_id, account_id, date, type, operation,
         CASE WHEN type = 'withdrawal' THEN -amount ELSE amount END AS amount, balance, k_symbol
  FROM tclean
)"""

LAST_ROW = """
tlast AS (
  SELECT account_id, date AS last_date, trans_id AS last_trans_id, balance AS last_balance FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date DESC NULLS LAST, trans_id DESC) AS rn
    FROM tsigned) x
  WHERE rn = 1
)"""

CORE_AGGS = """
    coalesce(avg(amount) FILTER (WHERE type = 'credit'), 0.0) AS avg_amount_credit,
    coalesce(avg(amount) FILTER (WHERE type = 'withdrawal'), 0.0) AS avg_amount_withdrawal,
    coalesce(avg(amount), 0.0) AS avg_amount_total,
    coalesce(min(amount), 0.0) AS min_amount,
    coalesce(max(amount), 0.0) AS max_amount,
    CASE WHEN count(*) FILTER (WHERE type IN ('credit', 'withdrawal')) = 0 THEN NULL
         ELSE CAST(count(*) FILTER (WHERE type = 'credit') AS DOUBLE)
              / count(*) FILTER (WHERE type IN ('credit', 'withdrawal')) END AS credit_ratio,
    CAST(count(balance) AS BIGINT) AS num_trans,
    avg(balance) AS avg_balance, min(balance) AS min_balance, max(balance) AS max_balance,
    stddev_samp(balance) AS std_balance,
    coalesce(min(balance) < 0, false) AS negative_balance"""

OP_AGGS = """
    CAST(count(trans_id) FILTER (WHERE operation = 'CashC') AS BIGINT) AS num_cash_credit,
    CAST(count(trans_id) FILTER (WHERE operation = 'Coll') AS BIGINT) AS num_coll,
    CAST(count(trans_id) FILTER (WHERE operation = 'Interest') AS BIGINT) AS num_interest,
    CAST(count(trans_id) FILTER (WHERE operation = 'CashW') AS BIGINT) AS num_cash_withdrawal,
    CAST(count(trans_id) FILTER (WHERE operation = 'Rem') AS BIGINT) AS num_rem,
    CAST(count(trans_id) FILTER (WHERE operation = 'CardW') AS BIGINT) AS num_card_withdrawal"""

SYM_AGGS = ",".join(
    f"""
    coalesce(avg(amount) FILTER (WHERE k_symbol = '{code}'), 0.0) AS mean_{name},
    CAST(count(*) FILTER (WHERE k_symbol = '{code}') AS BIGINT) AS num_{name}"""
    for name, code in [("no_symbol", "None"), ("household", "Household"), ("statement", "Statement"),
                       ("insurance", "Insurance"), ("sanction", "Sanction"), ("pension", "Pension")]
)


_CORE_NAMES = ("account_id, avg_amount_credit, avg_amount_withdrawal, avg_amount_total, min_amount, max_amount, "
               "credit_ratio, num_trans, avg_balance, min_balance, max_balance, std_balance, negative_balance")
_OP_NAMES = "num_cash_credit, num_coll, num_interest, num_cash_withdrawal, num_rem, num_card_withdrawal"
_SYM_NAMES = ", ".join(f"mean_{n}, num_{n}" for n in
                       ("no_symbol", "household", "statement", "insurance", "sanction", "pension"))


def _features_cte(name: str, extra: str = "", extra_names: str = "") -> str:
    tail = (", " + extra_names) if extra_names else ""
    return f"""
{name}_agg AS (
  SELECT account_id,{CORE_AGGS}{extra}
  FROM tsigned GROUP BY account_id
),
{name} AS (
  SELECT {_CORE_NAMES}, coalesce(l.last_balance < 0, false) AS last_balance_negative{tail}
  FROM {name}_agg a JOIN tlast l USING (account_id)
)"""


FEATURES = _features_cte("tfeat")
FEATURES_FULL = _features_cte("tfull", "," + OP_AGGS + "," + SYM_AGGS, _OP_NAMES + ", " + _SYM_NAMES)
FEATURES_SYM = _features_cte("tsym", "," + SYM_AGGS, _SYM_NAMES)

OWNERS = """
typed AS (SELECT account_id, count(type) AS n_typed FROM disp GROUP BY account_id),
owners AS (
  SELECT d.disp_id, d.client_id, d.account_id, coalesce(t.n_typed, 0) > 1 AS has_disponent
  FROM disp d LEFT JOIN typed t USING (account_id) WHERE d.type = 'OWNER'
),
primary_owner AS (
  SELECT account_id, disp_id, client_id, has_disponent FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY disp_id) AS rn FROM owners) x
  WHERE rn = 1
),
cards AS (
  SELECT o.account_id, bool_or(c.disp_id IS NOT NULL) AS has_card
  FROM owners o LEFT JOIN (SELECT DISTINCT disp_id FROM card) c ON o.disp_id = c.disp_id
  GROUP BY o.account_id
)"""

CLIENTS = f"""
clients AS (
  SELECT client_id,
    CASE WHEN {birth('birth_number')} IS NULL THEN NULL
         WHEN ((birth_number // 100) % 100) >= 50 THEN 0 ELSE 1 END AS gender,
    {birth('birth_number')} AS birth_date, district_id AS client_district_id
  FROM client
)"""

ACCOUNTS = f"""
accounts AS (
  SELECT account_id, district_id AS account_district_id, CAST(fc.code AS INTEGER) AS frequency,
         frequency AS frequency_text, {yymmdd('date')} AS creation_date
  FROM account a LEFT JOIN (SELECT value, code FROM codes WHERE column_name = 'frequency') fc
    ON a.frequency = fc.value
)"""

LOANS = f"""
loans AS (
  SELECT loan_id, account_id, {yymmdd('date')} AS loan_date, amount, duration, payments, status
  FROM (SELECT DISTINCT * FROM loan) l
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


LOAN_JOIN = """
joined AS (
  SELECT l.*, a.account_district_id, a.frequency, a.frequency_text, a.creation_date,
         o.has_disponent, c.gender, c.birth_date, c.client_district_id, d.*, f.*, k.has_card
  FROM loans l
  JOIN primary_owner o ON l.account_id = o.account_id
  LEFT JOIN clients c ON o.client_id = c.client_id
  JOIN districts d ON c.client_district_id = d.code
  LEFT JOIN accounts a ON l.account_id = a.account_id
  LEFT JOIN {features} f ON l.account_id = f.account_id
  LEFT JOIN cards k ON l.account_id = k.account_id
  WHERE {status_filter}
)"""

MODEL_SELECT = f"""
SELECT loan_id, amount, duration, payments, {{status}} AS status, frequency,
  CAST(has_disponent AS INTEGER) AS has_disponent, gender, ratio_of_urban_inhabitants, average_salary,
  unemployment_rate, avg_commited_crimes, ratio_entrepreneurs, criminality_growth, unemployment_growth,
  avg_amount_credit, avg_amount_withdrawal, avg_amount_total, min_amount, max_amount, credit_ratio, num_trans,
  avg_balance, min_balance, max_balance, std_balance, CAST(negative_balance AS INTEGER) AS negative_balance,
  CAST(last_balance_negative AS INTEGER) AS last_balance_negative, CAST(has_card AS INTEGER) AS has_card,
  {floor_years('loan_date', 'birth_date')} AS age_at_loan,
  CAST(date_diff('day', creation_date, loan_date) AS INTEGER) AS days_between,
  CAST(coalesce(account_district_id = client_district_id, false) AS INTEGER) AS same_district,
  {floor_years("DATE '1999-01-01'", 'birth_date')} AS age
FROM joined"""

_BASE = (CODES, DISTRICTS, CLEAN_TRANS, LAST_ROW)

CATEGORY_CODES_SQL = _with(CODES) + "SELECT column_name, value, code FROM codes"

NORMALIZE_DISTRICT_COLUMNS_SQL = "SELECT * FROM district"

PREPARE_DISTRICTS_SQL = _with(CODES, DISTRICTS) + """SELECT code, region, inhabitants, municipalities_under_500,
  municipalities_500_1999, municipalities_2000_9999, municipalities_over_10000, cities, ratio_of_urban_inhabitants,
  average_salary, unemployment_rate, avg_commited_crimes, ratio_entrepreneurs, criminality_growth, unemployment_growth
FROM districts"""

PREPARE_CLIENTS_SQL = _with(CLIENTS) + "SELECT client_id, gender, birth_date, client_district_id FROM clients"

PREPARE_ACCOUNTS_SQL = _with(CODES, ACCOUNTS) + (
    "SELECT account_id, account_district_id, frequency, creation_date FROM accounts"
)

PREPARE_LOANS_SQL = _with(LOANS) + "SELECT * FROM loans"

ACCOUNT_OWNERS_SQL = _with(OWNERS) + "SELECT disp_id, client_id, account_id, has_disponent FROM owners"

ACCOUNT_HAS_CARD_SQL = _with(OWNERS) + "SELECT account_id, has_card FROM cards"

CLEAN_TRANSACTIONS_SQL = _with(CLEAN_TRANS) + "SELECT * FROM tsigned"

ACCOUNT_FEATURES_SQL = _with(CLEAN_TRANS, LAST_ROW, FEATURES) + "SELECT * FROM tfeat"

ACCOUNT_FEATURES_FULL_SQL = _with(CLEAN_TRANS, LAST_ROW, FEATURES_FULL) + "SELECT * FROM tfull"

LAST_BALANCE_SQL = _with(CLEAN_TRANS, LAST_ROW) + (
    "SELECT *, coalesce(last_balance < 0, false) AS last_balance_negative FROM tlast"
)

DISPONENT_COUNT_SQL = """SELECT d.disp_id, d.client_id, d.account_id, d.type, c.n AS disp_id_count
FROM disp d JOIN (SELECT account_id, CAST(count(DISTINCT disp_id) AS BIGINT) AS n FROM disp GROUP BY account_id) c
  USING (account_id)"""

TRANSACTION_COUNT_SQL = """WITH t AS (SELECT DISTINCT trans_id, account_id FROM trans)
SELECT trans_id, account_id, CAST(count(DISTINCT trans_id) OVER (PARTITION BY account_id) AS BIGINT) AS trans_id_count
FROM t"""

CREDIT_DEBIT_RATIO_SQL = """WITH t AS (SELECT DISTINCT * FROM trans),
c AS (
  SELECT account_id, CAST(count(*) FILTER (WHERE type = 'credit') AS BIGINT) AS credit,
         CAST(count(*) FILTER (WHERE type IN ('withdrawal', 'withdrawal in cash')) AS BIGINT) AS debit
  FROM t GROUP BY account_id)
SELECT trans_id, account_id, credit, debit,
       CASE WHEN debit = 0 THEN 0.0 ELSE CAST(credit AS DOUBLE) / debit END AS credit_debit_ratio
FROM t JOIN c USING (account_id)"""

_BORROWER = """
borrower AS (
  SELECT l.loan_id, l.loan_date, l.payments, c.birth_date, c.client_district_id
  FROM loans l LEFT JOIN primary_owner o ON l.account_id = o.account_id
  LEFT JOIN clients c ON o.client_id = c.client_id
)"""

CALENDAR_AGE_AT_LOAN_SQL = _with(LOANS, OWNERS, CLIENTS, _BORROWER) + """SELECT loan_id,
  CAST(year(loan_date) - year(birth_date)
       - CASE WHEN month(loan_date) < month(birth_date)
                OR (month(loan_date) = month(birth_date) AND day(loan_date) < day(birth_date)) THEN 1 ELSE 0 END
       AS INTEGER) AS age_loan
FROM borrower"""

SALARY_HEADROOM_SQL = _with(LOANS, OWNERS, CLIENTS, _BORROWER) + """SELECT b.loan_id,
  d.average_salary - b.payments AS diff_salary_loan
FROM borrower b LEFT JOIN district d ON b.client_district_id = d.code"""

_TRAIN_CTES = _with(*_BASE, FEATURES, OWNERS, CLIENTS, ACCOUNTS, LOANS,
                    LOAN_JOIN.format(features="tfeat", status_filter="l.status IS NOT NULL"))

TRAINING_TABLE_SQL = _TRAIN_CTES + MODEL_SELECT.format(
    status="CAST(CASE status WHEN -1 THEN 1 WHEN 1 THEN 0 END AS INTEGER)"
)

SCORING_TABLE_SQL = _with(*_BASE, FEATURES, OWNERS, CLIENTS, ACCOUNTS, LOANS,
                          LOAN_JOIN.format(features="tfeat", status_filter="l.status IS NULL")) + MODEL_SELECT.format(
    status="CAST(status AS INTEGER)")

ADULT_TRAINING_TABLE_SQL = f"SELECT * FROM ({TRAINING_TABLE_SQL}) t WHERE age_at_loan > 18"

TRAINING_WITHOUT_OUTLIERS_SQL = f"""WITH t AS ({TRAINING_TABLE_SQL}),
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM t)
SELECT t.* FROM t, q WHERE t.amount > q1 - 1.5 * (q3 - q1) AND t.amount < q3 + 1.5 * (q3 - q1)"""

EXPLORATION_TABLE_SQL = _with(*_BASE, FEATURES_FULL, OWNERS, CLIENTS, ACCOUNTS, LOANS,
                              LOAN_JOIN.format(features="tfull", status_filter="l.status IS NOT NULL")) + f"""
SELECT loan_id, status, amount, duration, payments, frequency_text AS frequency, has_disponent,
  CASE gender WHEN 1 THEN 'male' WHEN 0 THEN 'female' END AS gender, region_text AS region,
  ratio_of_urban_inhabitants, average_salary, unemployment_rate, avg_commited_crimes, ratio_entrepreneurs,
  criminality_growth, unemployment_growth, avg_amount_credit, avg_amount_withdrawal, avg_amount_total, min_amount,
  max_amount, credit_ratio, num_trans, avg_balance, min_balance, max_balance, std_balance, negative_balance,
  last_balance_negative, num_cash_credit, num_coll, num_interest, num_cash_withdrawal, num_rem, num_card_withdrawal,
  mean_no_symbol, num_no_symbol, mean_household, num_household, mean_statement, num_statement, mean_insurance,
  num_insurance, mean_sanction, num_sanction, mean_pension, num_pension, has_card,
  {floor_years('loan_date', 'birth_date')} AS age_at_loan,
  CAST(date_diff('day', creation_date, loan_date) AS INTEGER) AS days_between,
  coalesce(account_district_id = client_district_id, false) AS same_district,
  {floor_years("DATE '1999-01-01'", 'birth_date')} AS age
FROM joined"""

CLIENT_FEATURE_TABLE_SQL = _with(*_BASE, FEATURES_SYM, OWNERS, CLIENTS, ACCOUNTS) + f"""
SELECT * FROM (
  SELECT c.client_id, o.account_id, c.gender, {floor_years("DATE '1999-01-01'", 'c.birth_date')} AS age,
    a.frequency_text AS frequency, d.region_text AS region, o.has_disponent, k.has_card, d.average_salary,
    d.ratio_of_urban_inhabitants, d.unemployment_rate, d.avg_commited_crimes, d.ratio_entrepreneurs,
    d.criminality_growth, d.unemployment_growth, f.avg_amount_credit, f.avg_amount_withdrawal, f.avg_amount_total,
    f.min_amount, f.max_amount, f.credit_ratio, f.num_trans, f.avg_balance, f.min_balance, f.max_balance,
    f.std_balance, f.negative_balance, f.last_balance_negative, f.mean_no_symbol, f.num_no_symbol, f.mean_household,
    f.num_household, f.mean_statement, f.num_statement, f.mean_insurance, f.num_insurance, f.mean_sanction,
    f.num_sanction, f.mean_pension, f.num_pension
  FROM clients c
  LEFT JOIN owners o ON c.client_id = o.client_id
  JOIN districts d ON c.client_district_id = d.code
  LEFT JOIN accounts a ON o.account_id = a.account_id
  LEFT JOIN tsym f ON o.account_id = f.account_id
  LEFT JOIN cards k ON o.account_id = k.account_id
) x
WHERE COLUMNS(*) IS NOT NULL"""

OVERDRAFT_PERIODS_SQL = f"""
WITH dated AS (SELECT DISTINCT trans_id, account_id, {yymmdd('date')} AS day, balance FROM trans),
turns AS (
  SELECT *, lead(day) OVER a AS next_day, coalesce(CAST((balance < 0) <> lag(balance < 0) OVER a AS INT), 0) AS turn
  FROM dated WHERE day IS NOT NULL AND balance IS NOT NULL WINDOW a AS (PARTITION BY account_id ORDER BY day, trans_id)
),
runs AS (SELECT *, sum(turn) OVER (PARTITION BY account_id ORDER BY day, trans_id) AS run FROM turns),
periods AS (
  SELECT account_id, arg_min(trans_id, (day, trans_id)) AS first_trans_id, min(day) AS start_date,
         CASE WHEN bool_and(next_day IS NOT NULL) THEN max(next_day) END AS end_date, count(*) AS n_trans, min(balance) AS lowest_balance
  FROM runs WHERE balance < 0 GROUP BY account_id, run
)
SELECT account_id, first_trans_id, start_date, end_date,
       CAST(date_diff('day', start_date, coalesce(end_date, (SELECT max(day) FROM dated))) AS INTEGER) AS days, n_trans, lowest_balance
FROM periods"""

LOAN_BOOK_SQL = f"""
WITH owners AS (SELECT account_id, arg_min(client_id, disp_id) AS client_id FROM disp WHERE type = 'OWNER' GROUP BY account_id),
book AS (
  SELECT l.*, CAST(year({yymmdd('l.date')}) AS INTEGER) AS year, region
  FROM (SELECT DISTINCT * FROM loan) l LEFT JOIN owners USING (account_id) LEFT JOIN client USING (client_id) LEFT JOIN district ON code = district_id
)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(duration) = 0 THEN 'duration' END) AS grouped_by, year, region, duration,
       count(*) AS n_loans, CAST(sum(amount) AS BIGINT) AS amount, count(*) FILTER (status = -1) AS n_default,
       CAST(coalesce(sum(amount) FILTER (status = -1), 0) AS BIGINT) AS amount_default,
       coalesce(sum(amount) FILTER (status = -1), 0) / nullif(sum(amount) FILTER (status IN (1, -1)), 0) AS bad_share
FROM book GROUP BY CUBE (year, region, duration)"""


def _audit(table: str, key: str, references: dict[str, str], readings: dict[str, str]) -> str:
    """Problems of one table: ``references`` give the keys that a column may name, ``readings`` the value as it is read."""
    tests = [(key, "repeated", "count(*) OVER (PARTITION BY t) > 1")]
    for column, keys in references.items():
        tests += [(column, "missing", f"{column} IS NULL"), (column, "unmatched", f"{column} IS NOT NULL AND {column} NOT IN ({keys})")]
    tests += [(column, "unreadable", f"{value} IS NULL") for column, value in readings.items()]
    return " UNION ALL ".join(
        f"SELECT DISTINCT '{table}' AS table_name, CAST(k AS BIGINT) AS row_key, '{column}' AS column_name, '{problem}' AS problem, n AS n_rows "
        f"FROM (SELECT {key} AS k, count(*) OVER (PARTITION BY {key}) AS n, {test} AS found FROM {table} t) WHERE found"
        for column, problem, test in tests)


_ACCOUNTS, _DISTRICTS = "SELECT account_id FROM account", "SELECT code FROM district"

RAW_DATA_AUDIT_SQL = " UNION ALL ".join([
    _audit("loan", "loan_id", {"account_id": _ACCOUNTS}, {"date": yymmdd("date")}),
    _audit("account", "account_id", {"district_id": _DISTRICTS}, {"date": yymmdd("date")}),
    _audit("client", "client_id", {"district_id": _DISTRICTS}, {"birth_number": birth("birth_number")}),
    _audit("disp", "disp_id", {"account_id": _ACCOUNTS, "client_id": "SELECT client_id FROM client"}, {}),
    _audit("card", "card_id", {"disp_id": "SELECT disp_id FROM disp"}, {"issued": yymmdd("issued")}),
    _audit("trans", "trans_id", {"account_id": _ACCOUNTS}, {"date": yymmdd("date")}),
    _audit("district", "code", {}, {c: number(c) for c in ("unemployment_rate_95", "committed_crimes_95")}),
])
