"""Physical-plan properties of the heavy jobs."""

from __future__ import annotations

import contextlib
import io
import re

from loanscope.operators import cleaning, features, transactions
from loanscope.sources.bank import load_bank_tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_account_features_two_shuffles_hash_aggregate(spark, sf001):
    tables = load_bank_tables(spark, sf001)
    plan = _plan(transactions.account_features(cleaning.clean_transactions(tables.trans), True, True))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan
    assert "partial_" in plan


def test_training_table_has_no_python_udf_and_pushes_filters(spark, sf001):
    plan = _plan(features.training_table(load_bank_tables(spark, sf001)))
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(status\)", plan)
    assert "LeftSemi" in plan
