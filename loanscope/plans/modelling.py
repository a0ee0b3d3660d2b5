"""Runnable model jobs: tuning, cross-validation, comparison, rules and scoring.

Each job starts from the training table built from the raw tables under
``data_dir``; ``loan_id`` is the row key and never a feature.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import cleaning, features, models, rules, sampling, scoring, tuning
from loanscope.operators.features import FEATURE_COLUMNS
from loanscope.operators.scaling import fit_standardizer
from loanscope.plans.common import bank, materialize
from loanscope.session import output_root, run_stamp
from loanscope.sources.features import write_predictions, write_run_log

log = logging.getLogger(__name__)


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.training_table(bank(spark, data_dir)))


def _save_rows(spark: SparkSession, name: str, rows: list[tuple], schema: str) -> None:
    root = output_root(spark)
    if root is not None and rows:
        spark.createDataFrame(rows, schema).write.mode("errorifexists").json(f"{root}/{name}/run={run_stamp()}")


def cross_validation(spark: SparkSession, data_dir: str, model: str = "logistic_regression",
                     variant: str = "none") -> DataFrame:
    """Tune on the tuning sample, then five-fold accuracy, AUC and precision on the other loans."""
    train = _training(spark, data_dir)
    ev = tuning.tune_and_evaluate(train, models.MODELS[model], variant, FEATURE_COLUMNS)
    rows = []
    for r in ev.folds:
        rows += [(r["fold"], "accuracy", r["accuracy"]), (r["fold"], "roc_auc", r["auc"] if r["auc"] is not None else 0.5),
                 (r["fold"], "precision", r["precision"])]
    for metric, key in (("accuracy", "accuracy"), ("roc_auc", "auc"), ("precision", "precision")):
        rows.append((-1, metric, ev.mean(key)))
    _save_rows(spark, "cross_validation_times", [(model, variant, r["fold"], r["fit_seconds"], r["score_seconds"])
                                                 for r in ev.folds],
               "model string, variant string, fold int, fit_seconds double, score_seconds double")
    return spark.createDataFrame(rows, "fold int, metric string, value double")


def holdout_evaluation(spark: SparkSession, data_dir: str, model: str = "logistic_regression") -> DataFrame:
    """Tune on the tuning sample, then fit on 70% of the rest and test on 30%."""
    train = _training(spark, data_dir)
    spec = models.MODELS[model]
    sample = materialize(sampling.stratified_sample(train))
    rest = materialize(sampling.sample_complement(train, sample))
    folds = tuning.make_folds(sample, FEATURE_COLUMNS, spec.scaled, "none")
    best = tuning.grid_scores(spec, folds)[0]["params"] if len(spec.grid) > 1 and folds else spec.grid[0]
    split = sampling.holdout_split(rest)
    tr, te, _ = tuning.prepare_fold(split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test"),
                                    FEATURE_COLUMNS, spec.scaled, False, False)
    preds = materialize(models.fit_and_score(spec, tr, te, [(0, best)]))
    from loanscope.operators import metrics

    cells = {(r["actual"], r["predicted"]): r["n"] for r in
             metrics.confusion_counts(preds.withColumn("predicted", F.col("prediction").cast("int")), "status",
                                      "predicted").collect()}
    auc = metrics.roc_auc(preds, "status", "score").first()["auc"]
    tn, fp, fn, tp = (float(cells.get(k, 0)) for k in ((0, 0), (0, 1), (1, 0), (1, 1)))
    total = tn + fp + fn + tp

    def ratio(a, b):
        return a / b if b else 0.0

    def f1(p, r):
        return 2 * p * r / (p + r) if p + r else 0.0

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    rows = [("tn", tn), ("fp", fp), ("fn", fn), ("tp", tp), ("accuracy", ratio(tn + tp, total)),
            ("roc_auc", auc if auc is not None else 0.5), ("precision_1", p1), ("recall_1", r1), ("f1_1", f1(p1, r1)),
            ("precision_0", p0), ("recall_0", r0), ("f1_0", f1(p0, r0))]
    return spark.createDataFrame(rows, "metric string, value double")


def grid_search(spark: SparkSession, data_dir: str, model: str = "decision_tree", variant: str = "none") -> DataFrame:
    """Every grid point of a family ranked by mean fold AUC on the tuning sample."""
    train = _training(spark, data_dir)
    spec = models.MODELS[model]
    sample = materialize(sampling.stratified_sample(train))
    folds = tuning.make_folds(sample, FEATURE_COLUMNS, spec.scaled, variant)
    scores = tuning.grid_scores(spec, folds)
    rows, rank, prev = [], 0, None
    for i, r in enumerate(scores):
        if r["mean_auc"] != prev:
            rank, prev = i + 1, r["mean_auc"]
        rows.append((models.params_json(r["params"]), r["mean_auc"], r["std_auc"], rank))
    return spark.createDataFrame(rows, "params string, mean_auc double, std_auc double, rank int")


def _family(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    train = _training(spark, data_dir)
    cache = tuning.FoldCache()
    rows = tuning.variant_rows(train, models.MODELS[model], FEATURE_COLUMNS, cache=cache)
    cache.release()
    _save_rows(spark, f"{model}_folds", [(model, v, r["fold"], r["auc"], r["accuracy"], r["precision"])
                                         for v, _, _, _, ev in rows for r in ev.folds],
               "model string, variant string, fold int, roc_auc double, accuracy double, precision double")
    return spark.createDataFrame([r[:4] for r in rows], "variant string, roc_auc double, accuracy double, params string")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "decision_tree")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "logistic_regression")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "naive_bayes")


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "knn_classifier")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "random_forest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "gradient_boosting")


def support_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "support_vector")


def neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "neural_network")


def regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "regularized_boosting")


def _compared(spark: SparkSession, data_dir: str) -> tuple[list[tuple], DataFrame]:
    """Mean AUC of every family in every variant, and the saved results of their folds.

    The families run side by side, since most of them wait for many short jobs.
    """
    train = _training(spark, data_dir)
    rows, folds = [], []
    cache = tuning.FoldCache()
    found = models.run_parallel([lambda s=s: tuning.variant_rows(train, s, FEATURE_COLUMNS, cache=cache) for s in models.MODELS.values()], len(models.MODELS))
    for name, variants in zip(models.MODELS, found):
        for variant, auc, _, _, ev in variants:
            rows.append((name, variant, auc))
            folds += [(name, variant, r["fold"], models.mean_or([r["auc"]]), r["accuracy"], r["precision"]) for r in ev.folds]
    cache.release()
    schema = "model string, variant string, fold int, roc_auc double, accuracy double, precision double"
    _save_rows(spark, "model_comparison_folds", folds, schema)
    return rows, spark.createDataFrame(folds, schema)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated AUC of every family in every variant."""
    return spark.createDataFrame(_compared(spark, data_dir)[0], "model string, variant string, roc_auc double")


def fold_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy and precision of every family and variant on every fold behind ``model_comparison``."""
    return _compared(spark, data_dir)[1]


def tree_rules(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Decision tree on all standardised complete training rows, as a node table."""
    train = _training(spark, data_dir)
    st = fit_standardizer(train, FEATURE_COLUMNS)
    complete = train.dropna(subset=FEATURE_COLUMNS)
    rows = materialize(st.array(complete, "features", ["loan_id", "status"]))
    work = output_root(spark) or spark.sparkContext.getCheckpointDir()
    return rules.tree_nodes(spark, rows, FEATURE_COLUMNS, work, max_depth)


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy forward selection of features for logistic regression by five-fold accuracy."""
    rows = materialize(scoring.imputed(_training(spark, data_dir)))
    steps = rules.forward_selection(scoring.selection_folds(rows), FEATURE_COLUMNS)
    return spark.createDataFrame(steps, "step int, feature string, accuracy double, gain double")


def score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit SMOTE, forward selection and balanced logistic regression (C = 0.01,
    run to its end) on every labelled loan, unscaled, and give each unlabelled
    loan its probability of default."""
    tables = bank(spark, data_dir)
    train = materialize(features.training_table(tables))
    preds, chosen = scoring.predicted_defaults(train, features.scoring_table(tables))
    result = preds.select(F.col("loan_id").alias("Id"), F.col("predicted").alias("Predicted"))
    root = output_root(spark)
    if root is not None:
        run_id = run_stamp()
        result = materialize(result)
        write_predictions(result, f"{root}/predictions/run_id={run_id}")
        write_run_log(spark, f"{root}/run_log", run_id, "logistic_regression", True, True,
                      json.dumps(scoring.SCORING_MODEL.grid[0]), ",".join(chosen))
    return result


def _held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(scoring.held_out_predictions(_training(spark, data_dir)))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed default rate per tenth of the labelled loans, by models that didn't see them."""
    return scoring.calibration_table(_held_out(spark, data_dir))


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad loans let through and good loans refused at each approval limit."""
    return scoring.approval_cutoffs(_held_out(spark, data_dir))


def decisions_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong refusals and wrong grants by gender, age and region."""
    regions = features.loan_regions(bank(spark, data_dir)).select("loan_id", "region")
    gender = F.when(F.col("gender") == 1, "male").when(F.col("gender") == 0, "female")
    decade = (F.floor(F.col("age_at_loan") / 10) * 10).cast("int")
    rows = _held_out(spark, data_dir).join(regions, "loan_id", "left")
    return scoring.decisions_by_group(rows, {"gender": gender, "age": decade, "region": F.col("region")})


def later_loans_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring model tested on each year's loans after learning from earlier years, on what was known before each loan."""
    tables = bank(spark, data_dir)
    years = cleaning.prepare_loans(tables.loan).select("loan_id", F.year("loan_date").alias("year"))
    return scoring.later_loans_test(features.history_cut_table(tables, True).join(years, "loan_id"))


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of each unlabelled loan raises or lowers its default probability."""
    tables = bank(spark, data_dir)
    return scoring.decision_reasons(materialize(features.training_table(tables)), features.scoring_table(tables))
