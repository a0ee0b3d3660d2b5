"""DuckDB statements that state what the metric and selection jobs return."""

from __future__ import annotations

from loanscope.plans.exploration_sql import TRAIN_COLUMNS
from loanscope.plans.preparation_sql import TRAINING_TABLE_SQL

_T = f"t AS ({TRAINING_TABLE_SQL})"
_FEATURES = [c for c in TRAIN_COLUMNS if c != "status"]

CONFUSION_MATRIX_SQL = f"""WITH {_T}, p AS (SELECT status AS actual, CASE WHEN negative_balance = 1 THEN 1 ELSE 0 END AS predicted FROM t),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT cells.actual, cells.predicted, CAST(count(p.actual) AS BIGINT) AS n
FROM cells LEFT JOIN p ON cells.actual = p.actual AND cells.predicted = p.predicted
GROUP BY cells.actual, cells.predicted"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_T}, p AS (SELECT status AS a, CASE WHEN negative_balance = 1 THEN 1 ELSE 0 END AS b FROM t),
c AS (SELECT count(*) FILTER (WHERE a = 0 AND b = 0) AS c00, count(*) FILTER (WHERE a = 0 AND b = 1) AS c01,
             count(*) FILTER (WHERE a = 1 AND b = 0) AS c10, count(*) FILTER (WHERE a = 1 AND b = 1) AS c11 FROM p),
k AS (
  SELECT '0' AS label, c00 AS tp, c10 AS fp, c01 AS fn, c00 + c01 AS support, c00 + c01 + c10 + c11 AS total FROM c
  UNION ALL SELECT '1', c11, c01, c10, c10 + c11, c00 + c01 + c10 + c11 FROM c
),
m AS (
  SELECT label, support, total,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM k
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'accuracy', (c00 + c11) / (c00 + c01 + c10 + c11), (c00 + c11) / (c00 + c01 + c10 + c11),
       (c00 + c11) / (c00 + c01 + c10 + c11), CAST(c00 + c01 + c10 + c11 AS BIGINT) FROM c
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(max(total) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / max(total), sum(recall * support) / max(total),
       sum(f1 * support) / max(total), CAST(max(total) AS BIGINT) FROM f"""

_SCORES = f"""{_T}, s AS (SELECT status, -CAST(min_balance AS DOUBLE) AS score FROM t WHERE min_balance IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE status = 1) AS p, count(*) FILTER (WHERE status <> 1) AS n FROM s)"""

ROC_CURVE_SQL = f"""WITH {_SCORES},
d AS (SELECT DISTINCT score FROM s)
SELECT d.score AS threshold,
  CASE WHEN tot.n > 0 THEN (SELECT count(*) FROM s WHERE s.status <> 1 AND s.score >= d.score) / tot.n END AS fpr,
  CASE WHEN tot.p > 0 THEN (SELECT count(*) FROM s WHERE s.status = 1 AND s.score >= d.score) / tot.p END AS tpr
FROM d, tot"""

ROC_AUC_SQL = f"""WITH {_SCORES},
pairs AS (
  SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
  FROM s a JOIN s b ON a.status = 1 AND b.status <> 1
)
SELECT CAST(tot.p AS BIGINT) AS n_pos, CAST(tot.n AS BIGINT) AS n_neg,
  CASE WHEN tot.p > 0 AND tot.n > 0 THEN pairs.w / (tot.p * tot.n) END AS auc
FROM tot, pairs"""

_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS pos, status, CAST({c} AS DOUBLE) AS value FROM t" for i, c in enumerate(_FEATURES)
)

SELECT_K_BEST_SQL = f"""WITH {_T}, l AS ({_LONG}),
names AS (SELECT DISTINCT feature, pos FROM l),
c AS (SELECT feature, status, count(value) AS n, avg(value) AS mean, var_pop(value) AS var
      FROM l WHERE value IS NOT NULL GROUP BY feature, status),
g AS (SELECT feature, sum(n) AS n, count(*) AS classes, sum(n * mean) / sum(n) AS grand, sum(n * var) AS ssw
      FROM c GROUP BY feature),
b AS (SELECT c.feature, sum(c.n * (c.mean - g.grand) * (c.mean - g.grand)) AS ssb FROM c JOIN g USING (feature) GROUP BY c.feature),
f AS (
  SELECT names.feature, names.pos,
    CASE WHEN g.classes >= 2 AND g.ssw > 0 AND g.n > 2 THEN (b.ssb / 1) / (g.ssw / (g.n - 2)) END AS f_score
  FROM names LEFT JOIN g USING (feature) LEFT JOIN b USING (feature)
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY f_score DESC NULLS LAST, pos) AS INTEGER) AS rank FROM f)
SELECT feature, f_score, rank, rank <= 10 AS selected FROM r"""

_VEC = ", ".join(f"CAST({c} AS DOUBLE)" for c in _FEATURES)

MINORITY_NEIGHBOURS_SQL = f"""WITH {_T},
m AS (SELECT loan_id, [{_VEC}] AS v FROM t WHERE status = 1 AND {' AND '.join(f'{c} IS NOT NULL' for c in _FEATURES)}),
p AS (
  SELECT a.loan_id, b.loan_id AS neighbour_id,
    sqrt(list_sum(list_transform(list_zip(a.v, b.v), lambda x: (x[1] - x[2]) * (x[1] - x[2])))) AS distance
  FROM m a JOIN m b ON a.loan_id <> b.loan_id
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY loan_id ORDER BY distance, neighbour_id) AS INTEGER) AS rank FROM p)
SELECT loan_id, rank, neighbour_id, distance FROM r WHERE rank <= 5"""
