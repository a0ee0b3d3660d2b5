"""Feature standardisation with population statistics.

Means and population standard deviations are one bounded summary (two
numbers per column) computed by a single aggregate; applying them is a
plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    """Fitted column means and population standard deviations."""

    columns: list[str]
    means: list[float | None]
    stds: list[float | None]

    def scaled(self, column: str) -> Column:
        i = self.columns.index(column)
        mean, sd = self.means[i], self.stds[i]
        value = F.col(column).cast("double")
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.when(value.isNotNull(), F.lit(0.0))
        return (value - F.lit(mean)) / F.lit(sd)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column by its standardised value; nulls stay null."""
        return df.withColumns({c: self.scaled(c) for c in self.columns})

    def array(self, df: DataFrame, output: str = "features", keep: list[str] | None = None) -> DataFrame:
        """Keep ``keep`` columns and put the standardised columns in one array, in order."""
        keep = keep or []
        return df.select(*keep, F.array(*[self.scaled(c) for c in self.columns]).alias(output))


def fit_standardizer(df: DataFrame, columns: list[str]) -> Standardizer:
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    return Standardizer(list(columns), [row[f"m{i}"] for i in range(len(columns))],
                        [row[f"s{i}"] for i in range(len(columns))])


def standardize(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Columns ``keep`` unchanged plus ``features``: the standardised ``columns`` as an array."""
    return fit_standardizer(df, columns).array(df, "features", keep)
