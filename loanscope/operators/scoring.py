"""The scoring model, default probabilities from models that didn't see the loan, and what they are worth.

The model is fitted on unscaled features: SMOTE, forward selection, then a
balanced logistic regression with C = 0.01.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.operators import metrics, models, neighbours, rules, sampling
from loanscope.operators.features import FEATURE_COLUMNS
from loanscope.operators.scaling import fit_standardizer
from loanscope.operators.shared_fits import linear_weights
from loanscope.session import materialize

SCORING_MODEL = models.ModelSpec("logistic_regression", False, ({"penalty": "l2", "C": 0.01, "class_weight": "balanced"},), kind="linear")
UNKNOWN = 0.5  # the prediction without loans of both classes to learn from


def imputed(train: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``rows`` (by default ``train``) as key, status and feature array, nulls replaced by the means of ``train``."""
    means = fit_standardizer(train, FEATURE_COLUMNS).means
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(float(m or 0.0))) for c, m in zip(FEATURE_COLUMNS, means)]
    return (train if rows is None else rows).select("loan_id", "status", F.array(*cols).alias("features"))


def selection_folds(rows: DataFrame, n_folds: int = 5) -> list[tuple[DataFrame, DataFrame]]:
    """Training and validation rows of each fold; none if there is a single fold."""
    assigned = materialize(sampling.stratified_folds(rows, folds=n_folds))
    present = sorted(r["fold"] for r in assigned.select("fold").distinct().collect())
    if len(present) < 2:
        return []
    return [(assigned.filter(F.col("fold") != f), assigned.filter(F.col("fold") == f)) for f in present]


def predicted_defaults(train: DataFrame, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(loan_id, predicted)`` for ``rows`` by the scoring model fitted on ``train``, and the features it chose."""
    over = materialize(neighbours.smote(imputed(train), keyed=True).drop("synthetic"))
    chosen = [s[1] for s in rules.forward_selection(selection_folds(over), FEATURE_COLUMNS)]
    pick = F.array(*[F.col("features")[FEATURE_COLUMNS.index(name)] for name in chosen])
    # Saved first: the fit gathers these rows in few tasks, which must not do the work of preparing them too.
    target = materialize(imputed(train, rows).withColumns({"status": F.lit(0), "features": pick}))
    scored = models.fit_and_score(SCORING_MODEL, over.withColumn("features", pick), target, [(0, SCORING_MODEL.grid[0])])
    return scored.select("loan_id", F.col("score").alias("predicted")), chosen


def _with_predictions(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted``, which is ``UNKNOWN`` if ``train`` lacks a class."""
    if train.select("status").distinct().count() < 2:
        return rows.withColumn("predicted", F.lit(UNKNOWN))
    return materialize(rows.join(predicted_defaults(train, rows)[0], "loan_id"))


def held_out_predictions(train: DataFrame, n_folds: int = 5) -> DataFrame:
    """Every labelled loan with the default probability that a model fitted on the loans outside its fold gives it."""
    folds = selection_folds(train, n_folds)
    if not folds:
        return train.withColumn("predicted", F.lit(UNKNOWN))
    parts = models.run_parallel([lambda f=f: _with_predictions(*f) for f in folds], len(folds))
    return reduce(DataFrame.unionByName, parts).drop("fold")


def equal_groups(rows: DataFrame, column: str, key: str, groups: int) -> DataFrame:
    """Add ``group``, from 1: rows in order of ``column``, ties by ``key``, cut into groups whose sizes differ by at most one.

    Larger groups come first.  Rows are dealt into ranges of about equal size
    and ranked within them, so no task sorts the whole table.
    """
    ranges = materialize(rows.repartitionByRange(F.col(column), F.col(key)).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_all"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(column, key)) - 1
    size, larger = F.floor(F.col("_all") / groups), F.col("_all") % groups
    in_larger = larger * (size + 1)
    group = F.when(F.col("_rank") < in_larger, F.floor(F.col("_rank") / (size + 1))).otherwise(larger + F.floor((F.col("_rank") - in_larger) / size))
    ranked = ranges.join(F.broadcast(offsets), "_range").withColumn("_rank", rank)
    return ranked.withColumn("group", (group + 1).cast("int")).drop("_range", "_before", "_all", "_rank")


def calibration_table(predictions: DataFrame, groups: int = 10) -> DataFrame:
    """Predicted against observed default rate in equal groups of loans, from the lowest predictions to the highest."""
    default = F.count_if(F.col("status") == 1)
    return equal_groups(predictions.select("loan_id", "status", "predicted"), "predicted", "loan_id", groups).groupBy(F.col("group").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.min("predicted").alias("min_predicted"), F.avg("predicted").alias("mean_predicted"),
        F.max("predicted").alias("max_predicted"), default.alias("n_default"), (default / F.count(F.lit(1))).alias("observed_rate"))


def approval_cutoffs(predictions: DataFrame) -> DataFrame:
    """What each approval limit from 0 to 100 percent lets through and refuses.

    Loans are counted by the lowest limit that approves them; running sums
    over these 101 counts give the rest.
    """
    near = F.ceil(F.col("predicted") * 100).cast("int")  # may be one off where the product was rounded
    lowest = F.when(F.col("predicted") <= (near - 1) / 100, near - 1).when(F.col("predicted") > near / 100, near + 1).otherwise(near)
    counts = predictions.groupBy(lowest.alias("cutoff_percent")).agg(F.count_if(F.col("status") == 0).alias("_paid"), F.count_if(F.col("status") == 1).alias("_default"))
    limits = predictions.sparkSession.range(101).select(F.col("id").cast("int").alias("cutoff_percent"))
    upto = Window.partitionBy(F.lit(0)).orderBy("cutoff_percent")
    rows = limits.join(counts, "cutoff_percent", "left").fillna(0).select(
        "cutoff_percent", F.sum("_paid").over(upto).alias("_granted"), F.sum("_default").over(upto).alias("n_default_approved"),
        *[F.sum(c).over(Window.partitionBy(F.lit(0))).alias(f"{c}_all") for c in ("_paid", "_default")])
    approved, refused_default = F.col("_granted") + F.col("n_default_approved"), F.col("_default_all") - F.col("n_default_approved")
    return rows.select(
        "cutoff_percent", approved.alias("n_approved"), "n_default_approved", (F.col("_paid_all") - F.col("_granted")).alias("n_paid_refused"),
        F.try_divide(F.col("_granted") + refused_default, F.col("_paid_all") + F.col("_default_all")).alias("accuracy"),
        F.try_divide(F.col("n_default_approved"), approved).alias("approved_default_rate"))


def decisions_by_group(predictions: DataFrame, attributes: dict[str, Column], limit: float = 0.5) -> DataFrame:
    """Who is wrongly refused (``predicted`` above ``limit``) or wrongly granted a loan, for each value of each attribute."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), value.cast("string").alias("value")) for name, value in attributes.items()]))
    refused, default = F.col("predicted") > limit, F.col("status") == 1
    counts = predictions.select("status", "predicted", pairs.alias("pair")).groupBy("pair.attribute", "pair.value").agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_if(default).alias("n_default"), F.avg("predicted").alias("mean_predicted"),
        F.count_if(refused & ~default).alias("n_paid_refused"), F.count_if(~refused & default).alias("n_default_granted"))
    return counts.withColumn("paid_refused_rate", F.try_divide(F.col("n_paid_refused"), F.col("n_loans") - F.col("n_default")))


def later_loans_test(known: DataFrame) -> DataFrame:
    """Each year's loans predicted by the scoring model fitted on the loans of all earlier years.

    ``known`` has the labelled loans with their ``year``; null years are left
    out.  Mean and AUC are null where the earlier loans lack a class.
    """
    known = materialize(known.where(F.col("year").isNotNull()))
    years = {}
    for r in known.groupBy("year", "status").count().collect():
        years.setdefault(r.year, {})[r.status] = r["count"]

    def one(year: int) -> tuple:
        earlier = [counts for y, counts in years.items() if y < year]
        n_test, n_default = sum(years[year].values()), years[year].get(1, 0)
        mean = auc = None
        if len({status for counts in earlier for status in counts}) == 2:
            tested = _with_predictions(known.where(F.col("year") < year), known.where(F.col("year") == year))
            mean, auc = tested.agg(F.avg("predicted")).first()[0], metrics.roc_auc(tested, "status", "predicted").first()["auc"]
        return year, sum(sum(c.values()) for c in earlier), n_test, n_default, n_default / n_test, mean, auc

    rows = models.run_parallel([lambda y=y: one(y) for y in sorted(years)], 5)
    return known.sparkSession.createDataFrame(rows, "year int, n_train long, n_test long, n_default long, observed_rate double, mean_predicted double, roc_auc double")


def decision_reasons(train: DataFrame, rows: DataFrame) -> DataFrame:
    """How far each feature of each loan in ``rows`` raises or lowers its default probability.

    The model is a logistic regression on all features after SMOTE. A feature
    contributes its weight times its distance from the mean of ``train``, and
    nothing where it is null.  Rank 1 speaks most against the loan.  If
    ``train`` lacks a class, nothing contributes and the probability is ``UNKNOWN``.
    """
    weights, intercept = [0.0] * len(FEATURE_COLUMNS), 0.0
    means = [float(m or 0.0) for m in fit_standardizer(train, FEATURE_COLUMNS).means]
    if train.select("status").distinct().count() == 2:
        weights, intercept = linear_weights(materialize(neighbours.smote(imputed(train), keyed=True).drop("synthetic")), 1.0)
    parts = []
    for place, (name, weight, mean) in enumerate(zip(FEATURE_COLUMNS, weights, means)):
        value = F.col(name).cast("double")
        part = F.coalesce(F.lit(weight) * (value - F.lit(mean)), F.lit(0.0))
        parts.append(F.struct((-part).alias("order"), F.lit(place).alias("place"), F.lit(name).alias("feature"), value.alias("value"), part.alias("contribution")))
    usual = intercept + sum(w * m for w, m in zip(weights, means))
    margin = F.aggregate("parts", F.lit(usual), lambda total, part: total + part["contribution"])
    ranked = rows.select("loan_id", F.array_sort(F.array(*parts)).alias("parts")).select("loan_id", (1 / (1 + F.exp(-margin))).alias("predicted"), F.posexplode("parts").alias("at", "part"))
    return ranked.select("loan_id", "part.feature", "part.value", "part.contribution", (F.col("at") + 1).alias("rank"), "predicted")
