"""Column functions for cleaning text values and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a regular-expression class that both
# Java and RE2 accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

def blank_to_null(value: Column) -> Column:
    """Null for strings that are empty or only white space; others unchanged."""
    return F.when(~value.rlike(f"^{WHITESPACE_CLASS}*$"), value)


def strip_whitespace(value: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(value, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def to_number(value: Column) -> Column:
    """Text to double: surrounding white space ignored, anything unparsable
    (such as ``?``) null.  NaN and infinities count as unparsable."""
    number = strip_whitespace(value).try_cast("double")
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def recode(value: Column, mapping: dict[str, str]) -> Column:
    """Replace exact matches by dictionary; other values pass through."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(value == old, F.lit(new)) if expr is None else expr.when(value == old, F.lit(new)))
    return value if expr is None else expr.otherwise(value)


def normalize_name(name: str) -> str:
    """Trim a header and join its words with single underscores."""
    return "_".join(name.split())
