"""Edge cases of the column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanscope.functions.dates import birth_number_parts, calendar_years, whole_years, yymmdd_to_date
from loanscope.functions.text import blank_to_null, normalize_name, recode, to_number


def test_yymmdd_century_and_invalid(spark):
    df = spark.createDataFrame([(690101,), (681231,), (930230,), (990229,), (1000101,), (-5,), (None,)], "d int")
    got = [r[0] for r in df.select(yymmdd_to_date(F.col("d"))).collect()]
    assert got == [dt.date(1969, 1, 1), dt.date(2068, 12, 31), None, None, None, None, None]


def test_birth_numbers(spark):
    df = spark.createDataFrame([(435611,), (430116,), (436331,), (10101,)], "b int")
    gender, birth = birth_number_parts(F.col("b"))
    got = [tuple(r) for r in df.select(gender, birth).collect()]
    assert got == [(0, dt.date(1943, 6, 11)), (1, dt.date(1943, 1, 16)), (None, None), (1, dt.date(1901, 1, 1))]


def test_ages(spark):
    df = spark.createDataFrame([(dt.date(1990, 3, 1), dt.date(2000, 2, 29)), (dt.date(1990, 3, 1), dt.date(2000, 3, 1))],
                               "b date, l date")
    got = [tuple(r) for r in df.select(whole_years(F.col("l"), F.col("b")), calendar_years(F.col("l"), F.col("b"))).collect()]
    assert got == [(10, 9), (10, 10)]


def test_blanks_numbers_and_recoding(spark):
    #   and 　 are Unicode spaces; the values are made up for the test.
    df = spark.createDataFrame([("",), ("  ",), (" 　",), (" x ",), (None,)], "s string")
    assert [r[0] for r in df.select(blank_to_null(F.col("s"))).collect()] == [None, None, None, " x ", None]
    nums = spark.createDataFrame([("?",), (" 3.10",), ("NaN",), ("12",), ("1e2",)], "s string")
    assert [r[0] for r in nums.select(to_number(F.col("s"))).collect()] == [None, 3.1, None, 12.0, 100.0]
    words = spark.createDataFrame([("household",), ("Household",), (" household",)], "s string")
    got = [r[0] for r in words.select(recode(F.col("s"), {"household": "Household"})).collect()]
    assert got == ["Household", "Household", " household"]


def test_normalize_name():
    assert normalize_name("  no. of   commited crimes '95 ") == "no._of_commited_crimes_'95"
    assert normalize_name(normalize_name(" a  b ")) == "a_b"
