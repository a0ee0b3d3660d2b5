"""DuckDB statements that state what the exploratory jobs return."""

from __future__ import annotations

from loanscope.plans.preparation_sql import EXPLORATION_TABLE_SQL, TRAINING_TABLE_SQL, WS

TRAIN_COLUMNS = [
    "amount", "duration", "payments", "status", "frequency", "has_disponent", "gender",
    "ratio_of_urban_inhabitants", "average_salary", "unemployment_rate", "avg_commited_crimes",
    "ratio_entrepreneurs", "criminality_growth", "unemployment_growth", "avg_amount_credit",
    "avg_amount_withdrawal", "avg_amount_total", "min_amount", "max_amount", "credit_ratio", "num_trans",
    "avg_balance", "min_balance", "max_balance", "std_balance", "negative_balance", "last_balance_negative",
    "has_card", "age_at_loan", "days_between", "same_district", "age",
]
HIST_FEATURES = ["amount", "payments", "duration", "avg_balance", "min_balance", "avg_amount_withdrawal",
                 "credit_ratio", "age_at_loan", "days_between"]

_T = f"t AS ({TRAINING_TABLE_SQL})"
_E = f"e AS ({EXPLORATION_TABLE_SQL})"


def _long(cols: list[str], ids: str = "", src: str = "t") -> str:
    """Unpivot ``cols`` of ``src`` into (ids..., feature, value DOUBLE) rows, nulls kept."""
    prefix = ids + ", " if ids else ""
    return " UNION ALL ".join(
        f"SELECT {prefix}'{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM {src}" for c in cols
    )


_PROFILE_COLUMNS = {
    "loan": [("loan_id", "bigint"), ("account_id", "bigint"), ("date", "int"), ("amount", "bigint"),
             ("duration", "int"), ("payments", "bigint"), ("status", "int")],
    "account": [("account_id", "bigint"), ("district_id", "bigint"), ("frequency", "string"), ("date", "int")],
    "client": [("client_id", "bigint"), ("birth_number", "int"), ("district_id", "bigint")],
    "disp": [("disp_id", "bigint"), ("client_id", "bigint"), ("account_id", "bigint"), ("type", "string")],
    "card": [("card_id", "bigint"), ("disp_id", "bigint"), ("type", "string"), ("issued", "int")],
    "trans": [("trans_id", "bigint"), ("account_id", "bigint"), ("date", "int"), ("type", "string"),
              ("operation", "string"), ("amount", "double"), ("balance", "double"), ("k_symbol", "string"),
              ("bank", "string")],
    "district": [("code", "bigint"), ("name", "string"), ("region", "string"), ("inhabitants", "bigint"),
                 ("municipalities_under_500", "int"), ("municipalities_500_1999", "int"),
                 ("municipalities_2000_9999", "int"), ("municipalities_over_10000", "int"), ("cities", "int"),
                 ("ratio_of_urban_inhabitants", "double"), ("average_salary", "bigint"),
                 ("unemployment_rate_95", "string"), ("unemployment_rate_96", "double"),
                 ("entrepreneurs_per_1000", "int"), ("committed_crimes_95", "string"),
                 ("committed_crimes_96", "bigint")],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({i} AS INTEGER) AS column_position, "
    f"'{dtype}' AS data_type, CAST(count({col}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {table}"
    for table, cols in _PROFILE_COLUMNS.items() for i, (col, dtype) in enumerate(cols)
)

VALUE_COUNTS_SQL = """WITH v AS (
  SELECT 'card.type' AS column_name, type AS value FROM (SELECT DISTINCT * FROM card) WHERE type IS NOT NULL
  UNION ALL SELECT 'account.frequency', frequency FROM (SELECT DISTINCT * FROM account) WHERE frequency IS NOT NULL
  UNION ALL SELECT 'disp.type', type FROM (SELECT DISTINCT * FROM disp) WHERE type IS NOT NULL
  UNION ALL SELECT 'loan.status', CAST(status AS VARCHAR) FROM (SELECT DISTINCT * FROM loan) WHERE status IS NOT NULL
), c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY ALL)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c"""

DESCRIBE_NUMERIC_SQL = f"""WITH {_T}, l AS ({_long(TRAIN_COLUMNS)})
SELECT feature AS column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l GROUP BY feature"""

DESCRIBE_BY_CLASS_SQL = f"""WITH {_T}, l AS ({_long([c for c in TRAIN_COLUMNS if c != 'status'], 'status')})
SELECT status, feature AS column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
  stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l GROUP BY status, feature"""

DESCRIBE_CATEGORICAL_SQL = f"""WITH {_E}, l AS (
  SELECT 'frequency' AS column_name, frequency AS value FROM e
  UNION ALL SELECT 'gender', gender FROM e UNION ALL SELECT 'region', region FROM e
), c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM c),
cols AS (SELECT DISTINCT column_name FROM l)
SELECT cols.column_name, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS count, CAST(count(c.value) AS BIGINT) AS unique,
  max(CASE WHEN r.rn = 1 THEN r.value END) AS top, CAST(max(CASE WHEN r.rn = 1 THEN r.n END) AS BIGINT) AS freq
FROM cols LEFT JOIN c ON cols.column_name = c.column_name
LEFT JOIN r ON c.column_name = r.column_name AND c.value = r.value
GROUP BY cols.column_name"""

CLASS_CROSSTAB_SQL = f"""WITH {_E}, l AS (
  SELECT 'has_disponent' AS column_name, CAST(has_disponent AS VARCHAR) AS value, status FROM e
  UNION ALL SELECT 'has_card', CAST(has_card AS VARCHAR), status FROM e
  UNION ALL SELECT 'negative_balance', CAST(negative_balance AS VARCHAR), status FROM e
)
SELECT column_name, value, CAST(count(*) FILTER (WHERE status = 1) AS BIGINT) AS n_paid,
  CAST(count(*) FILTER (WHERE status = -1) AS BIGINT) AS n_default
FROM l GROUP BY column_name, value"""

_PAIRS = [(a, b) for i, a in enumerate(TRAIN_COLUMNS) for b in TRAIN_COLUMNS[i + 1:]]

CORRELATION_MATRIX_SQL = f"WITH {_T}, d AS (SELECT " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in TRAIN_COLUMNS) + " FROM t)\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(regr_count({a}, {b}) AS BIGINT) AS n, "
    f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
    f"THEN greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END AS r "
    f"FROM d"
    for a, b in _PAIRS
)

_YEARS = f"""y AS (
  SELECT
    CASE WHEN isnan(TRY_CAST(regexp_replace(committed_crimes_95, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE)) THEN NULL
         ELSE TRY_CAST(regexp_replace(committed_crimes_95, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE) END AS c95,
    CAST(committed_crimes_96 AS DOUBLE) AS c96,
    CASE WHEN isnan(TRY_CAST(regexp_replace(unemployment_rate_95, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE)) THEN NULL
         ELSE TRY_CAST(regexp_replace(unemployment_rate_95, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE) END AS u95,
    CAST(unemployment_rate_96 AS DOUBLE) AS u96
  FROM district
)"""


def _trend(name: str, x: str, y: str) -> str:
    return f"""SELECT '{name}' AS measure, CAST(regr_count({y}, {x}) AS BIGINT) AS n,
  CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END AS slope,
  CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_avgy({y}, {x}) - regr_sxy({y}, {x}) / regr_sxx({y}, {x}) * regr_avgx({y}, {x}) END AS intercept,
  CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
       THEN regr_sxy({y}, {x}) * regr_sxy({y}, {x}) / (regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r2,
  CASE WHEN regr_count({y}, {x}) > 2 AND regr_sxx({y}, {x}) > 0
       THEN sqrt(greatest(0.0, regr_syy({y}, {x}) - regr_sxy({y}, {x}) * regr_sxy({y}, {x}) / regr_sxx({y}, {x}))
                 / (regr_count({y}, {x}) - 2) / regr_sxx({y}, {x})) END AS se_slope
FROM y"""


LINEAR_TREND_SQL = f"WITH {_YEARS}\n{_trend('crimes', 'c95', 'c96')}\nUNION ALL\n{_trend('unemployment', 'u95', 'u96')}"

_HIST_LONG = f"l AS (SELECT * FROM ({_long(HIST_FEATURES, 'status')}) WHERE value IS NOT NULL)"

CLASS_HISTOGRAM_SQL = f"""WITH {_T}, {_HIST_LONG},
s AS (
  SELECT feature, status, count(*) AS n, min(value) AS lo, max(value) AS hi,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM l GROUP BY feature, status
),
b AS (
  SELECT *, CASE WHEN hi - lo <= 0 THEN 1 ELSE greatest(1, CAST(ceil((hi - lo) / (CASE WHEN iqr > 0
      THEN least((hi - lo) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3)) ELSE (hi - lo) / (log2(n) + 1) END)) AS INTEGER)) END AS bins
  FROM s
),
w AS (SELECT *, (hi - lo) / bins AS width FROM b),
x AS (
  SELECT l.feature, l.status, l.value, w.lo, w.width, w.bins,
         CAST(floor((l.value - w.lo) / w.width) AS INTEGER) AS raw
  FROM l JOIN w USING (feature, status)
),
k AS (
  SELECT feature, status,
    CASE WHEN width <= 0 THEN 0 ELSE greatest(0, least(bins - 1,
      CASE WHEN value < lo + raw * width THEN raw - 1 WHEN value >= lo + (raw + 1) * width THEN raw + 1 ELSE raw END)) END AS bin
  FROM x
),
c AS (SELECT feature, status, bin, count(*) AS cnt FROM k GROUP BY ALL),
g AS (SELECT w.*, CAST(unnest(range(0, bins)) AS INTEGER) AS bin FROM w)
SELECT g.feature, CAST(g.status AS INTEGER) AS status, g.bin, g.lo + g.bin * g.width AS lower,
  CASE WHEN g.bin = g.bins - 1 THEN g.hi ELSE g.lo + (g.bin + 1) * g.width END AS upper,
  CAST(coalesce(c.cnt, 0) AS BIGINT) AS n, 100.0 * coalesce(c.cnt, 0) / g.n AS percent
FROM g LEFT JOIN c ON g.feature = c.feature AND g.status = c.status AND g.bin = c.bin"""

CLASS_DENSITY_SQL = f"""WITH {_T}, {_HIST_LONG},
s AS (
  SELECT feature, status, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
  FROM l GROUP BY feature, status HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
g AS (
  SELECT *, sd * pow(n, -0.2) AS h, CAST(unnest(range(0, 200)) AS INTEGER) AS i FROM s
),
gx AS (SELECT *, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS x FROM g)
SELECT gx.feature, CAST(gx.status AS INTEGER) AS status, gx.i, gx.x,
  sum(exp(-0.5 * ((gx.x - l.value) / gx.h) * ((gx.x - l.value) / gx.h)) / sqrt(2 * pi())) / (gx.n * gx.h) AS density
FROM gx JOIN l ON gx.feature = l.feature AND gx.status = l.status
GROUP BY gx.feature, gx.status, gx.i, gx.x, gx.n, gx.h"""

CATEGORY_SHARE_BY_CLASS_SQL = f"""WITH {_E}, c AS (SELECT status, region, CAST(count(*) AS BIGINT) AS n FROM e GROUP BY ALL)
SELECT status, region, n, 100.0 * n / sum(n) OVER (PARTITION BY status) AS percent FROM c"""

JOINT_SHARE_SQL = f"""WITH {_E}, c AS (SELECT gender, status, CAST(count(*) AS BIGINT) AS n FROM e GROUP BY ALL)
SELECT gender, status, n, 100.0 * n / sum(n) OVER () AS percent FROM c"""

BOX_STATS_SQL = f"""WITH {_T}, {_HIST_LONG},
q AS (
  SELECT feature, status, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM l GROUP BY feature, status
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.feature, CAST(l.status AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS n, f.q1, f.median, f.q3,
  min(l.value) FILTER (WHERE l.value >= f.lo AND l.value <= f.hi) AS lower_whisker,
  max(l.value) FILTER (WHERE l.value >= f.lo AND l.value <= f.hi) AS upper_whisker,
  CAST(count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi) AS BIGINT) AS n_outliers
FROM l JOIN f ON l.feature = f.feature AND l.status = f.status
GROUP BY l.feature, l.status, f.q1, f.median, f.q3"""

CATEGORY_PATHS_SQL = f"""WITH {_E}
SELECT frequency, gender, region, has_card, has_disponent, status, CAST(count(*) AS BIGINT) AS n
FROM e GROUP BY ALL"""

PAIR_DENSITY_SQL = f"""WITH {_T},
k AS (SELECT status, CAST(avg_balance AS DOUBLE) AS x, CAST(min_balance AS DOUBLE) AS y FROM t
      WHERE avg_balance IS NOT NULL AND min_balance IS NOT NULL),
r AS (SELECT min(x) AS lx, max(x) AS hx, min(y) AS ly, max(y) AS hy FROM k),
w AS (SELECT *, (hx - lx) / 20 AS wx, (hy - ly) / 20 AS wy FROM r),
b AS (
  SELECT k.status, k.x, k.y, w.*, CAST(floor((k.x - w.lx) / w.wx) AS INTEGER) AS rx,
         CAST(floor((k.y - w.ly) / w.wy) AS INTEGER) AS ry
  FROM k, w
)
SELECT CAST(status AS INTEGER) AS status,
  CASE WHEN wx <= 0 THEN 0 ELSE greatest(0, least(19, CASE WHEN x < lx + rx * wx THEN rx - 1
       WHEN x >= lx + (rx + 1) * wx THEN rx + 1 ELSE rx END)) END AS x_bin,
  CASE WHEN wy <= 0 THEN 0 ELSE greatest(0, least(19, CASE WHEN y < ly + ry * wy THEN ry - 1
       WHEN y >= ly + (ry + 1) * wy THEN ry + 1 ELSE ry END)) END AS y_bin,
  CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY ALL"""
