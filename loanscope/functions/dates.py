"""Column functions for the bank's integer dates.

Dates are stored as ``YYMMDD`` integers and birth numbers add 50 to the
month for women.  Everything here is plain Spark SQL arithmetic, so it stays
inside whole-stage code generation.  Invalid dates become null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parts(value: Column) -> tuple[Column, Column, Column]:
    yy = F.floor(value / 10000).cast("int")
    mm = (F.floor(value / 100) % 100).cast("int")
    dd = (value % 100).cast("int")
    return yy, mm, dd


def safe_make_date(year: Column, month: Column, day: Column) -> Column:
    """``make_date`` that gives null, never an error, for an impossible date."""
    valid = (
        year.between(1, 9999)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    )
    return F.when(valid, F.make_date(year, month, day))


def yymmdd_to_date(value: Column) -> Column:
    """``YYMMDD`` integer to a date: years 69-99 are 19xx, 00-68 are 20xx."""
    yy, mm, dd = _parts(value)
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    return F.when((value >= 0) & (value <= 999999), safe_make_date(year, mm, dd))


def birth_number_parts(value: Column) -> tuple[Column, Column]:
    """Birth number to ``(gender, birth_date)``.

    The year is always 1900 + YY.  A month part of 50 or more means a woman
    (gender 0) and the real month is 50 less; otherwise a man (gender 1).
    An invalid date gives null for both.
    """
    yy, mm, dd = _parts(value)
    female = mm >= 50
    month = F.when(female, mm - 50).otherwise(mm)
    birth = F.when((value >= 0) & (value <= 999999), safe_make_date(yy + 1900, month, dd))
    gender = F.when(birth.isNotNull(), F.when(female, F.lit(0)).otherwise(F.lit(1)))
    return gender, birth


def whole_years(later: Column, earlier: Column) -> Column:
    """floor(days between the two dates / 365), as an int."""
    return F.floor(F.datediff(later, earlier) / 365).cast("int")


def calendar_years(later: Column, earlier: Column) -> Column:
    """Whole calendar years from ``earlier`` to ``later``: the year difference,
    less one when ``later``'s (month, day) falls before ``earlier``'s."""
    before_anniversary = (F.month(later) < F.month(earlier)) | (
        (F.month(later) == F.month(earlier)) & (F.dayofmonth(later) < F.dayofmonth(earlier))
    )
    return (F.year(later) - F.year(earlier) - F.when(before_anniversary, 1).otherwise(0)).cast("int")
