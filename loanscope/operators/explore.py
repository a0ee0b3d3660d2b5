"""Exploratory statistics, each returned as a long-format DataFrame.

Every statistic over many columns is computed in one pass: the columns are
unpivoted into ``(column_name, value)`` rows and reduced by one grouped
aggregate, instead of one job per column.  Statistics that need per-group
parameters first (histogram bins, box-plot fences, density bandwidths)
compute those in a small aggregate and join them back on the group keys;
that parameter table has one row per (feature, class) and is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.operators import metrics
from loanscope.operators.quantiles import add_quantiles, exact_quantiles
from loanscope.session import materialize

HISTOGRAM_FEATURES = [
    "amount", "payments", "duration", "avg_balance", "min_balance", "avg_amount_withdrawal",
    "credit_ratio", "age_at_loan", "days_between",
]

def _quartiles() -> Column:
    return F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))


def long_values(df: DataFrame, columns: list[str], ids: list[str] | None = None, name: str = "column_name",
                value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into ``(ids..., name, value)`` rows with a common type."""
    ids = ids or []
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot(ids, columns, name, "value")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, Spark SQL type, non-null count and row count."""
    parts = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
        stack = F.explode(F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).alias("column_position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ])).alias("p")
        parts.append(counts.select(F.lit(table_name).alias("table_name"), stack, F.col("__rows").alias("row_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "table_name", "p.column_name", F.col("p.column_position").cast("int").alias("column_position"),
        "p.data_type", F.col("p.non_null").cast("long").alias("non_null"), F.col("row_count").cast("long"),
    )


def value_counts(columns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Frequency and share of each non-null value of small categorical columns,
    over distinct rows of each table."""
    parts = []
    for label, (df, column) in columns.items():
        parts.append(
            df.distinct().select(F.lit(label).alias("column_name"), F.col(column).cast("string").alias("value"))
            .filter(F.col("value").isNotNull())
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("n") / total)


def _describe(values: DataFrame, keys: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    value = F.col("value")
    aggs = [F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"), F.max(value).alias("max")]
    if exact:
        values = materialize(values)
        stats = add_quantiles(values.groupBy(*keys).agg(*aggs), values, "value", keys)
    else:
        stats = values.groupBy(*keys).agg(*aggs, F.percentile_approx(value, _quartiles(), accuracy).alias("quantiles"))
    quartiles = [F.col("quantiles")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])]
    return stats.select(*keys, "count", "mean", "std", "min", *quartiles, "max")


def describe_numeric(df: DataFrame, columns: list[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column."""
    return _describe(long_values(df, columns), ["column_name"], exact)


def describe_by_class(df: DataFrame, columns: list[str], label: str = "status") -> DataFrame:
    """``describe_numeric`` for each value of ``label``."""
    return _describe(long_values(df, columns, ids=[label]), [label, "column_name"])


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, distinct count, commonest value (ties: smallest) and its frequency per text column."""
    values = long_values(df, columns, value_type="string")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    order = F.when(present, F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v")))
    return counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count("value").cast("long").alias("unique"),
        F.min_by("value", order).alias("top"),
        F.min_by(F.when(present, F.col("n")), order).cast("long").alias("freq"),
    )


def class_crosstab(df: DataFrame, flags: list[str], label: str = "status", positive=1, negative=-1) -> DataFrame:
    """Paid and defaulted counts for each value of each flag; null flags form their own row."""
    values = long_values(df, flags, ids=[label], value_type="string")
    return values.groupBy("column_name", "value").agg(
        F.count_if(F.col(label) == positive).cast("long").alias("n_paid"),
        F.count_if(F.col(label) == negative).cast("long").alias("n_default"),
    )


_PAIR_MOMENTS = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("sa", T.DoubleType()), T.StructField("sb", T.DoubleType()),
    T.StructField("saa", T.DoubleType()), T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
    T.StructField("amin", T.DoubleType()), T.StructField("amax", T.DoubleType()),
    T.StructField("bmin", T.DoubleType()), T.StructField("bmax", T.DoubleType()),
])


def _pair_moments(shift: list[float]):
    """Per-partition co-moments of every column pair over rows where both are present."""
    shift_arr = np.asarray(shift, dtype="float64")
    k = len(shift)
    iu, ju = np.triu_indices(k, 1)

    def run(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        mins = np.full((k, k), np.inf)
        maxs = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shift_arr
            m = ~np.isnan(x)
            xm = np.where(m, x, 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            sa += xm.T @ mf            # [a, b]: sum of a over rows where a and b are present
            saa += (xm * xm).T @ mf
            sab += xm.T @ xm
            for b in range(k):
                rows = x[m[:, b]]
                if len(rows):
                    mins[:, b] = np.fmin(mins[:, b], np.nanmin(np.where(np.isnan(rows), np.inf, rows), axis=0))
                    maxs[:, b] = np.fmax(maxs[:, b], np.nanmax(np.where(np.isnan(rows), -np.inf, rows), axis=0))
        yield pd.DataFrame({
            "i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju].astype("int64"),
            "sa": sa[iu, ju], "sb": sa[ju, iu], "saa": saa[iu, ju], "sbb": saa[ju, iu], "sab": sab[iu, ju],
            "amin": mins[iu, ju], "amax": maxs[iu, ju], "bmin": mins[ju, iu], "bmax": maxs[ju, iu],
        })

    return run


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every pair of columns, over rows where both are non-null.

    Each partition reduces its rows to the co-moment matrices of all pairs
    (numpy inside the task, columns shifted by their means for accuracy);
    a grouped sum then combines the partitions.  r is null with fewer than
    two rows or when either column is constant on the pair's rows, and is
    clamped to [-1, 1] against rounding.
    """
    num = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = num.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in columns]
    partial = num.mapInPandas(_pair_moments(shift), _PAIR_MOMENTS)
    sums = partial.groupBy("i", "j").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("sa", "sb", "saa", "sbb", "sab")],
        F.min("amin").alias("amin"), F.max("amax").alias("amax"), F.min("bmin").alias("bmin"), F.max("bmax").alias("bmax"),
    )
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    varying = (F.col("amax") > F.col("amin")) & (F.col("bmax") > F.col("bmin"))
    r = F.when((F.col("n") >= 2) & varying & (var_a > 0) & (var_b > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(var_a * var_b))))
    names = F.array(*[F.lit(c) for c in columns])
    return sums.select(
        F.element_at(names, F.col("i") + 1).alias("column_a"), F.element_at(names, F.col("j") + 1).alias("column_b"),
        F.col("n").cast("long").alias("n"), r.alias("r"),
    )


def linear_trend(df: DataFrame, measures: dict[str, tuple[str, str]]) -> DataFrame:
    """Least-squares line of y on x per measure: n, slope, intercept, r2 and the slope's standard error."""
    aggs, rows = [], []
    for k, (x, y) in enumerate(measures.values()):
        yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
        aggs += [
            F.regr_count(yc, xc).alias(f"n{k}"), F.regr_sxx(yc, xc).alias(f"sxx{k}"),
            F.regr_syy(yc, xc).alias(f"syy{k}"), F.regr_sxy(yc, xc).alias(f"sxy{k}"),
            F.regr_avgx(yc, xc).alias(f"ax{k}"), F.regr_avgy(yc, xc).alias(f"ay{k}"),
        ]
    moments = df.agg(*aggs)
    for k, name in enumerate(measures):
        n, sxx, syy, sxy = (F.col(f"{p}{k}") for p in ("n", "sxx", "syy", "sxy"))
        slope = F.when(sxx > 0, sxy / sxx)
        intercept = F.col(f"ay{k}") - slope * F.col(f"ax{k}")
        r2 = F.when((sxx > 0) & (syy > 0), (sxy * sxy) / (sxx * syy))
        rss = F.greatest(F.lit(0.0), syy - F.when(sxx > 0, sxy * sxy / sxx))
        se = F.when((n > 2) & (sxx > 0), F.sqrt(rss / (n - 2) / sxx))
        rows.append(F.struct(F.lit(name).alias("measure"), n.cast("long").alias("n"), slope.alias("slope"),
                             intercept.alias("intercept"), r2.alias("r2"), se.alias("se_slope")))
    return moments.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def _equal_bin(value: Column, low: Column, width: Column, bins: Column) -> Column:
    """Index of the equal-width bin holding ``value``: lower <= v < upper, the
    last bin closed; float rounding at an edge is corrected against the edges."""
    raw = F.floor((value - low) / width).cast("int")
    lower = low + raw * width
    upper = low + (raw + 1) * width
    fixed = F.when(value < lower, raw - 1).when(value >= upper, raw + 1).otherwise(raw)
    return F.when(width <= 0, F.lit(0)).otherwise(F.greatest(F.lit(0), F.least(bins - 1, fixed)))


def class_histogram(df: DataFrame, features: list[str] = HISTOGRAM_FEATURES, label: str = "status") -> DataFrame:
    """Percent histograms per (feature, class) with automatic equal-width bins.

    Width is the smaller of Sturges' R / (log2 n + 1) and Freedman-Diaconis'
    2 IQR n^(-1/3) (the latter ignored when IQR is 0).  Empty bins are kept.
    """
    values = long_values(df, features, ids=[label], name="feature").filter(F.col("value").isNotNull())
    values = materialize(values)
    stats = values.groupBy("feature", label).agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = add_quantiles(stats, values, "value", ["feature", label])
    r = F.col("hi") - F.col("lo")
    iqr = F.col("quantiles")[2] - F.col("quantiles")[0]
    sturges = r / (F.log2(F.col("n").cast("double")) + 1)
    fd = 2 * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3))
    h = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(r <= 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(r / h).cast("int")))
    stats = stats.withColumn("bins", bins).withColumn("width", r / F.col("bins"))
    stats = stats.select("feature", label, "n", "lo", "hi", "bins", "width")
    binned = values.join(F.broadcast(stats), ["feature", label]).withColumn(
        "bin", _equal_bin(F.col("value"), F.col("lo"), F.col("width"), F.col("bins"))
    )
    counts = binned.groupBy("feature", label, "bin").agg(F.count(F.lit(1)).alias("cnt"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    out = grid.join(counts, ["feature", label, "bin"], "left")
    cnt = F.coalesce(F.col("cnt"), F.lit(0)).cast("long")
    upper = F.when(F.col("bin") == F.col("bins") - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("width"))
    return out.select(
        "feature", F.col(label).cast("int").alias(label), F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"), upper.alias("upper"),
        cnt.alias("n"), (100.0 * cnt / F.col("n")).alias("percent"),
    )


def class_density(df: DataFrame, features: list[str] = HISTOGRAM_FEATURES, label: str = "status",
                  points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` per (feature, class),
    bandwidth s * n^(-1/5).  Each row contributes to every grid point and the
    contributions are summed with map-side combining."""
    values = long_values(df, features, ids=[label], name="feature").filter(F.col("value").isNotNull())
    stats = values.groupBy("feature", label).agg(
        F.count("value").alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("step", (F.col("hi") - F.col("lo")) / (points - 1))
    contrib = values.join(F.broadcast(stats), ["feature", label]).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    x = F.when(F.col("i") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("i") * F.col("step"))
    z = (x - F.col("value")) / F.col("h")
    contrib = contrib.withColumn("x", x).withColumn("phi", F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi))
    summed = contrib.groupBy("feature", label, "i").agg(
        F.first("x").alias("x"), F.sum("phi").alias("_s"), F.first("n").alias("n"), F.first("h").alias("h")
    )
    return summed.select(
        "feature", F.col(label).cast("int").alias(label), F.col("i").cast("int").alias("i"), "x",
        (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"),
    )


def category_share_by_class(df: DataFrame, category: str = "region", label: str = "status") -> DataFrame:
    """Percent of each class falling in each category value."""
    counts = df.groupBy(label, category).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(label))
    return counts.select(label, category, "n", (100.0 * F.col("n") / total).alias("percent"))


def joint_share(df: DataFrame, first: str = "gender", label: str = "status") -> DataFrame:
    """Share of all rows in each (first, label) cell."""
    counts = df.groupBy(first, label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(first, label, "n", (100.0 * F.col("n") / total).alias("percent"))


def box_stats(df: DataFrame, features: list[str] = HISTOGRAM_FEATURES, label: str = "status",
              whisker: float = 1.5) -> DataFrame:
    """Quartiles, inclusive whiskers and outlier counts per (feature, class)."""
    values = long_values(df, features, ids=[label], name="feature").filter(F.col("value").isNotNull())
    values = materialize(values)
    q = F.col("quantiles")
    stats = exact_quantiles(values, "value", ["feature", label]).select(
        "feature", label, q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"))
    stats = stats.withColumn("_lo", F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + whisker * (F.col("q3") - F.col("q1"))
    )
    v = F.col("value")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    return values.join(F.broadcast(stats), ["feature", label]).groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"), F.count_if(~inside).cast("long").alias("n_outliers"),
    ).select("feature", F.col(label).cast("int").alias(label), "n", "q1", "median", "q3",
             "lower_whisker", "upper_whisker", "n_outliers")


def category_paths(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Row counts along each combination of the given categorical columns."""
    return df.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("n"))


def pair_density(df: DataFrame, x: str = "avg_balance", y: str = "min_balance", bins: int = 20,
                 label: str = "status") -> DataFrame:
    """Counts on a bins x bins grid spanning both measures' ranges over all kept rows."""
    kept = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        label, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    lo_x, hi_x, lo_y, hi_y = kept.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    if lo_x is None:
        return kept.select(F.col(label).cast("int").alias(label), F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"),
                           F.lit(0).cast("long").alias("n")).limit(0)
    nb = F.lit(bins)
    xb = _equal_bin(F.col("_x"), F.lit(lo_x), F.lit((hi_x - lo_x) / bins), nb)
    yb = _equal_bin(F.col("_y"), F.lit(lo_y), F.lit((hi_y - lo_y) / bins), nb)
    return kept.groupBy(F.col(label).cast("int").alias(label), xb.alias("x_bin"), yb.alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n")
    )


def population_drift(training: DataFrame, scoring: DataFrame, columns: list[str]) -> DataFrame:
    """How far two tables differ in each column: counts, null shares, means and the greatest distance of their distributions.

    The distance is the largest difference, over all numbers, between the
    tables' shares of values up to that number.  Equal values are counted
    first, and running sums within ranges of values need no global sort.
    """
    spark = training.sparkSession

    def long(df: DataFrame, side: int) -> DataFrame:
        values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        return values.unpivot([], columns, "feature", "value").withColumn("side", F.lit(side))

    both = long(training, 1).unionByName(long(scoring, 0))
    of_side = lambda side, found: F.when(F.col("side") == side, found)
    figures = []
    for side, name in ((1, "training"), (0, "scoring")):
        rows = F.count(of_side(side, F.lit(1)))
        figures += [F.count(of_side(side, F.col("value"))).alias(f"n_{name}"),
                    F.try_divide(rows - F.count(of_side(side, F.col("value"))), rows).alias(f"null_share_{name}"),
                    F.avg(of_side(side, F.col("value"))).alias(f"mean_{name}")]
    totals = both.groupBy("feature").agg(*figures)
    counts = materialize(metrics.score_counts(both, "side", "value", ["feature"]))
    apart = metrics.running_counts(counts, ["feature"]).join(totals.select("feature", "n_training", "n_scoring"), "feature")
    gap = F.abs(F.try_divide("cum_pos", "n_training") - F.try_divide("cum_neg", "n_scoring"))
    distances = apart.groupBy("feature").agg(F.max(gap).alias("distance"))
    names = spark.createDataFrame([(c,) for c in columns], "feature string")
    found = names.join(totals, "feature", "left").join(distances, "feature", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return found.select("feature", count("n_training"), count("n_scoring"), "null_share_training", "null_share_scoring",
                        "mean_training", "mean_scoring", "distance")
