"""Grid search and cross-validation with every fitted step inside the training folds.

A *variant* switches ANOVA feature selection and SMOTE oversampling on or
off.  For each fold the preparation (mean imputation, standardisation when
the family needs it, selection, oversampling) is fitted on the training
rows only and materialised once; every grid point then reuses it.  All
grid points and folds are scored in one distributed job: predictions are
unioned and AUC, accuracy and precision come from grouped aggregates.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators import metrics, neighbours, sampling, selection
from loanscope.operators.models import MODELS, ModelSpec, fit_and_score, mean_or, params_json, run_parallel, shared_scores
from loanscope.operators.scaling import fit_standardizer
from loanscope.session import materialize

log = logging.getLogger(__name__)

VARIANTS = {
    "none": (False, False),
    "selection": (True, False),
    "oversampling": (False, True),
    "both": (True, True),
}


@dataclass
class Fold:
    fold: int
    train: DataFrame
    valid: DataFrame
    features: list[str]


def prepare_fold(train: DataFrame, valid: DataFrame, features: list[str], scaled: bool, select: bool,
                 oversample: bool, key: str = "loan_id", label: str = "status", seed: int = 0,
                 k_best: int = 10) -> tuple[DataFrame, DataFrame, list[str]]:
    """Fit imputation, scaling, selection and oversampling on ``train`` and apply them.

    Missing values take the training mean (0 after standardisation).
    Returns training and validation rows as ``(key, label, features array)``
    and the chosen feature names.
    """
    st = fit_standardizer(train, features)

    def prepared(df: DataFrame) -> DataFrame:
        cols = []
        for c, mean in zip(features, st.means):
            if scaled:
                cols.append(F.coalesce(st.scaled(c), F.lit(0.0)).alias(c))
            else:
                cols.append(F.coalesce(F.col(c).cast("double"), F.lit(float(mean or 0.0))).alias(c))
        return df.select(key, label, *cols)

    tr, va = prepared(train), prepared(valid)
    chosen = list(features)
    if select:
        chosen = selection.select_k_best(tr, features, label, k_best) or chosen
    tr = tr.select(key, label, F.array(*[F.col(c) for c in chosen]).alias("features"))
    va = va.select(key, label, F.array(*[F.col(c) for c in chosen]).alias("features"))
    if oversample:
        tr = neighbours.smote(tr, label, key, "features", seed=seed, keyed=True).drop("synthetic")
    return materialize(tr), materialize(va), chosen


def make_folds(rows: DataFrame, features: list[str], scaled: bool, variant: str, n_folds: int = 5,
               key: str = "loan_id", label: str = "status", seed: int = 0) -> list[Fold]:
    """Stratified folds of ``rows`` with the variant's preparation fitted per training fold.

    None if a class has a single row, since the only fold would leave no rows to train on.
    """
    select, oversample = VARIANTS[variant]
    assigned = materialize(sampling.stratified_folds(rows, key, label, n_folds, seed))
    sizes = {r["fold"]: r["n"] for r in assigned.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    present = sorted(sizes) if len(sizes) > 1 else []

    def one(f: int) -> Fold:
        tr, va, chosen = prepare_fold(assigned.filter(F.col("fold") != f), assigned.filter(F.col("fold") == f),
                                      features, scaled, select, oversample, key, label, seed)
        return Fold(f, tr, va, chosen)

    return run_parallel([lambda f=f: one(f) for f in present], FOLD_PARALLELISM)


def release(folds: list[Fold]) -> None:
    for f in folds:
        f.train.unpersist()
        f.valid.unpersist()


FOLD_PARALLELISM = 5
POINT_PARALLELISM = 6


def score_folds(spec: ModelSpec, folds: list[Fold], points: list[tuple[int, dict]], key: str = "loan_id",
                label: str = "status", seed: int = 0) -> list[dict]:
    """Fit and score every point on every fold; per (point, fold): auc, accuracy, precision and times."""
    if not folds:
        return []
    timings = {}

    def one(f: Fold) -> DataFrame:
        start = time.time()
        p = fit_and_score(spec, f.train, f.valid, points, key, label, seed, POINT_PARALLELISM)
        p = materialize(p.withColumn("fold", F.lit(f.fold)))
        timings[f.fold] = time.time() - start
        return p

    start = time.time()
    allp = shared_scores(spec, [(f.fold, f.train, f.valid) for f in folds], points, key, label, seed)
    if allp is not None:
        allp = materialize(allp)
        timings = {f.fold: (time.time() - start) / len(folds) for f in folds}
    else:
        preds = run_parallel([lambda f=f: one(f) for f in folds], FOLD_PARALLELISM)
        allp = preds[0]
        for p in preds[1:]:
            allp = allp.unionByName(p)
    start = time.time()
    auc = metrics.roc_auc(allp, label, "score", ["point", "fold"]).select("point", "fold", "auc")
    hits = allp.groupBy("point", "fold").agg(
        F.avg((F.col("prediction") == F.col(label).cast("double")).cast("double")).alias("accuracy"),
        F.count_if((F.col("prediction") == 1) & (F.col(label) == 1)).alias("tp"),
        F.count_if(F.col("prediction") == 1).alias("pp"),
    )
    rows = hits.join(auc, ["point", "fold"], "left").collect()
    scoring = time.time() - start
    out = []
    for r in rows:
        out.append({
            "point": r["point"], "fold": r["fold"], "auc": r["auc"], "accuracy": r["accuracy"],
            "precision": (r["tp"] / r["pp"]) if r["pp"] else 0.0,
            "fit_seconds": timings.get(r["fold"]), "score_seconds": scoring / max(len(folds), 1),
        })
    for f in folds:
        log.info("%s fold %s: fit %.2fs", spec.name, f.fold, timings[f.fold])
    return out


def grid_scores(spec: ModelSpec, folds: list[Fold], grid: tuple[dict, ...] | None = None, seed: int = 0) -> list[dict]:
    """Mean and population standard deviation of fold AUC for every grid point, best first.

    Without folds all points tie at 0.5, the value of an undefined AUC.
    """
    grid = grid if grid is not None else spec.grid
    points = list(enumerate(grid))
    results = score_folds(spec, folds, points, seed=seed)
    out = []
    for pid, params in points:
        aucs = [r["auc"] for r in results if r["point"] == pid and r["auc"] is not None]
        mean = mean_or(aucs)
        std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else 0.0
        out.append({"point": pid, "params": params, "mean_auc": mean, "std_auc": std})
    out.sort(key=lambda r: (-r["mean_auc"], r["point"]))
    return out


@dataclass
class Evaluation:
    params: dict
    folds: list[dict]

    def mean(self, metric: str) -> float:
        return mean_or([r[metric] for r in self.folds], 0.5 if metric == "auc" else 0.0)


class FoldCache:
    """Prepared folds shared by several families: folds depend only on the
    rows, the variant and whether inputs are standardised, not on the model.

    Families may ask side by side; the first to ask prepares, the others wait."""

    def __init__(self) -> None:
        self._folds: dict[tuple, list[Fold]] = {}
        self._splits: dict[int, tuple[DataFrame, DataFrame]] = {}
        self._locks: dict[object, threading.Lock] = {}

    def _once(self, kept: dict, k: object, make: Callable[[], object]):
        with self._locks.setdefault(k, threading.Lock()):
            if k not in kept:
                kept[k] = make()
            return kept[k]

    def split(self, train: DataFrame, seed: int, key: str, label: str) -> tuple[DataFrame, DataFrame]:
        def make() -> tuple[DataFrame, DataFrame]:
            sample = materialize(sampling.stratified_sample(train, key, label, 0.3, seed))
            return sample, materialize(sampling.sample_complement(train, sample, key))

        return self._once(self._splits, seed, make)

    def folds(self, phase: str, rows: DataFrame, features: list[str], scaled: bool, variant: str, seed: int,
              key: str, label: str) -> list[Fold]:
        return self._once(self._folds, (phase, scaled, variant, seed),
                          lambda: make_folds(rows, features, scaled, variant, key=key, label=label, seed=seed))

    def release(self) -> None:
        for folds in self._folds.values():
            release(folds)
        self._folds.clear()


def tune_and_evaluate(train: DataFrame, spec: ModelSpec, variant: str, features: list[str],
                      grid: tuple[dict, ...] | None = None, seed: int = 0, key: str = "loan_id",
                      label: str = "status", cache: FoldCache | None = None) -> Evaluation:
    """Search the grid on folds of the tuning sample, then score the chosen
    point by stratified folds of the remaining rows."""
    own = cache is None
    cache = cache or FoldCache()
    sample, rest = cache.split(train, seed, key, label)
    grid = grid if grid is not None else spec.grid
    if len(grid) > 1:
        tune_folds = cache.folds("tune", sample, features, spec.scaled, variant, seed, key, label)
        best = grid_scores(spec, tune_folds, grid, seed)[0]["params"] if tune_folds else grid[0]
    else:
        best = grid[0]
    eval_folds = cache.folds("eval", rest, features, spec.scaled, variant, seed, key, label)
    results = score_folds(spec, eval_folds, [(0, best)], key, label, seed) if eval_folds else []
    if own:
        cache.release()
    return Evaluation(best, sorted(results, key=lambda r: r["fold"]))


def variant_rows(train: DataFrame, spec: ModelSpec, features: list[str], grid=None, seed: int = 0,
                 cache: FoldCache | None = None) -> list[tuple]:
    """(variant, roc_auc, accuracy, params, evaluation) for the four variants of one family.

    The variants run side by side, since the many short jobs of one leave most of a cluster idle.
    """
    cache = cache or FoldCache()
    cache.split(train, seed, "loan_id", "status")

    def one(variant: str) -> tuple:
        ev = tune_and_evaluate(train, spec, variant, features, grid, seed, cache=cache)
        return variant, ev.mean("auc"), ev.mean("accuracy"), params_json(ev.params), ev

    return run_parallel([lambda v=v: one(v) for v in VARIANTS], len(VARIANTS))


def model_spec(name: str) -> ModelSpec:
    return MODELS[name]
