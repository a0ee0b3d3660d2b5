"""Exploratory jobs agree with independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from loanscope.plans import exploration as jobs
from loanscope.plans import exploration_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("column_profile", sql.COLUMN_PROFILE_SQL),
    ("value_counts", sql.VALUE_COUNTS_SQL),
    ("describe_numeric", sql.DESCRIBE_NUMERIC_SQL),
    ("describe_by_class", sql.DESCRIBE_BY_CLASS_SQL),
    ("describe_categorical", sql.DESCRIBE_CATEGORICAL_SQL),
    ("class_crosstab", sql.CLASS_CROSSTAB_SQL),
    ("correlation_matrix", sql.CORRELATION_MATRIX_SQL),
    ("linear_trend", sql.LINEAR_TREND_SQL),
    ("class_histogram", sql.CLASS_HISTOGRAM_SQL),
    ("class_density", sql.CLASS_DENSITY_SQL),
    ("category_share_by_class", sql.CATEGORY_SHARE_BY_CLASS_SQL),
    ("joint_share", sql.JOINT_SHARE_SQL),
    ("box_stats", sql.BOX_STATS_SQL),
    ("category_paths", sql.CATEGORY_PATHS_SQL),
    ("pair_density", sql.PAIR_DENSITY_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, statement):
    data_dir = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(result, duck(data_dir, statement), rel=1e-7)
