"""Classification metrics as distributed aggregates.

ROC points and AUC need running sums over scores in descending order.  They
are computed per group (for example per grid point and fold) without
putting a whole group in one task: distinct scores fall into buckets with
fixed boundaries, each bucket's per-group totals form a small offsets table,
and running sums are taken only within a bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, actual: str, predicted: str, groups: list[str] | None = None) -> DataFrame:
    """Counts per (actual, predicted) in {0, 1} x {0, 1}; empty cells are 0."""
    groups = groups or []
    a, p = F.col(actual), F.col(predicted)
    agg = df.groupBy(*groups).agg(*[
        F.count_if((a == i) & (p == j)).alias(f"c{i}{j}") for i in (0, 1) for j in (0, 1)
    ])
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("actual"), F.lit(j).alias("predicted"), F.col(f"c{i}{j}").cast("long").alias("n"))
        for i in (0, 1) for j in (0, 1)
    ])).alias("cell")
    return agg.select(*groups, cells).select(*groups, "cell.*")


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and
    weighted averages from a four-cell confusion table; undefined ratios are 0."""
    c = {(r["actual"], r["predicted"]): r["n"] for r in confusion.collect()}
    total = sum(c.values())
    rows, per = [], {}
    for cls in (0, 1):
        other = 1 - cls
        tp, fp, fn = c.get((cls, cls), 0), c.get((other, cls), 0), c.get((cls, other), 0)
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        support = tp + fn
        per[cls] = (precision, recall, f1, support)
        rows.append((str(cls), precision, recall, f1, support))
    accuracy = (c.get((0, 0), 0) + c.get((1, 1), 0)) / total if total else 0.0
    rows.append(("accuracy", accuracy, accuracy, accuracy, total))
    rows.append(("macro avg", *[(per[0][i] + per[1][i]) / 2 for i in range(3)], total))
    weighted = [(per[0][i] * per[0][3] + per[1][i] * per[1][3]) / total if total else 0.0 for i in range(3)]
    rows.append(("weighted avg", *weighted, total))
    return confusion.sparkSession.createDataFrame(
        rows, "label string, precision double, recall double, f1 double, support long"
    )


def score_counts(df: DataFrame, label: str, score: str, groups: list[str] | None = None) -> DataFrame:
    """Positives and negatives per (groups, distinct score), combined map-side."""
    groups = groups or []
    return df.filter(F.col(score).isNotNull()).groupBy(*groups, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


SCORE_BUCKETS = 256


def running_counts(counts: DataFrame, groups: list[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add ``cum_pos`` and ``cum_neg``: positives and negatives with score >= this one, per group.

    The boundaries are computed once and become a column, so every reading of
    the plan puts a score into the same bucket.
    """
    inner = counts.filter(~F.isnan("score")).approxQuantile("score", [k / buckets for k in range(1, buckets)], 0.1 / buckets)
    splits = [-math.inf, *(sorted(set(inner) - {-math.inf, math.inf}) or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="score", outputCol="_part", handleInvalid="keep")
    # Higher scores come first.
    ordered = bucketizer.transform(counts).withColumn("_part", -F.col("_part").cast("int"))
    totals = ordered.groupBy(*groups, "_part").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_part",
        F.coalesce(F.sum("_p").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_on"),
    )
    within = Window.partitionBy(*groups, "_part").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    joined = ordered.join(F.broadcast(offsets), [*groups, "_part"])
    return joined.select(
        *groups, "score", "pos", "neg",
        (F.col("_op") + F.sum("pos").over(within)).alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(within)).alias("cum_neg"),
    )


def roc_curve(df: DataFrame, label: str, score: str, groups: list[str] | None = None) -> DataFrame:
    """One row per distinct score: the false and true positive rates at threshold >= score."""
    keep = groups or []
    if not groups:
        df, groups = df.withColumn("_all", F.lit(0)), ["_all"]
    counts = score_counts(df, label, score, groups)
    run = running_counts(counts, groups)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_tp"), F.sum("neg").alias("_tn"))
    out = run.join(F.broadcast(totals), groups)
    return out.select(
        *keep, F.col("score").alias("threshold"),
        F.when(F.col("_tn") > 0, F.col("cum_neg") / F.col("_tn")).alias("fpr"),
        F.when(F.col("_tp") > 0, F.col("cum_pos") / F.col("_tp")).alias("tpr"),
    )


def roc_auc(df: DataFrame, label: str, score: str, groups: list[str] | None = None) -> DataFrame:
    """Area under the ROC curve per group, with tied scores counting one half.

    Equals the trapezoid area under the ROC points; null when a class is empty.
    """
    keep = groups or []
    if not groups:
        df, groups = df.withColumn("_all", F.lit(0)), ["_all"]
    counts = score_counts(df, label, score, groups)
    run = running_counts(counts, groups)
    # Negatives strictly below this score = cumulative negatives of the whole group minus cum_neg.
    per = run.groupBy(*groups).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg"))).alias("_above"),
        F.sum(F.col("pos") * F.col("neg")).alias("_ties"),
    )
    # pos * (negatives with higher score) counts wrongly ordered pairs; AUC = 1 - (above + ties/2) / (P N).
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 1.0 - (F.col("_above") + 0.5 * F.col("_ties")) / (F.col("n_pos") * F.col("n_neg")))
    return per.select(*keep, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))
