"""Classifier families, their parameter grids, and fitting/scoring on prepared folds.

Grid points share work wherever one fit can serve several. Logistic
regression, support vectors, networks and shallow boosted trees move all points of all folds in one
pass per step (``shared_fits``). Trees and forests are grown once per impurity,
to the greatest depth and number of trees, and smaller models are read from
their inner nodes. Deep boosted trees get a task for each setting and fold.
The nearest-neighbour vote is the exact neighbour join of ``neighbours``.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators.boosting import score_boosting, score_deep_boosting
from loanscope.operators.neighbours import knn_scores
from loanscope.operators.shared_fits import score_linear, score_networks
from loanscope.session import output_root

SEED = 0


def _product(**axes) -> tuple[dict, ...]:
    keys = list(axes)
    return tuple(dict(zip(keys, values)) for values in itertools.product(*axes.values()))


@dataclass(frozen=True)
class ModelSpec:
    """A classifier family: name, whether inputs are standardised, and its grid."""

    name: str
    scaled: bool
    grid: tuple[dict, ...]
    kind: str = "mllib"
    fixed: dict = field(default_factory=dict)


def _kernels() -> tuple[dict, ...]:
    """Kernels and their widths; ``auto`` is 1 / features, ``scale`` also divides by the features' variance."""
    widths, offsets = [0.0001, 0.001, 0.01, 1.0, "scale", "auto"], [0.0, 0.5]
    return ({"kernel": "linear"}, *_product(kernel=["rbf"], gamma=widths), *_product(kernel=["sigmoid"], gamma=widths, coef0=offsets),
            *_product(kernel=["poly"], gamma=widths, coef0=offsets, degree=[1, 2, 3, 4, 5, 6, 7]))


DECISION_TREE = ModelSpec("decision_tree", False, _product(impurity=["gini", "entropy"], max_depth=[1, 2, 3, 4, 5, 6]), kind="trees")
# Without a penalty C has no effect. Fits end long before the smallest of the usual iteration caps.
LOGISTIC_REGRESSION = ModelSpec("logistic_regression", True, _product(penalty=["none"], class_weight=["balanced", "equal"])
                                + _product(penalty=["l2"], C=[0.01, 0.05, 0.1, 0.2, 0.5, 1.0], class_weight=["balanced", "equal"]), kind="linear")
NAIVE_BAYES = ModelSpec("naive_bayes", True, ({},))
KNN = ModelSpec("knn_classifier", True, _product(k=[4, 5, 6, 7, 10, 15]), kind="knn")
RANDOM_FOREST = ModelSpec("random_forest", False, _product(num_trees=[10, 50, 100, 200], max_depth=[5, 10, 30], impurity=["gini", "entropy"]), kind="trees")
GRADIENT_BOOSTING = ModelSpec("gradient_boosting", True, _product(
    rounds=[2, 4, 6, 8, 10, 12], learning_rate=[0.1, 0.3, 0.5, 0.7], min_leaf=[2, 4, 6]), kind="shallow boosting",
    fixed={"max_depth": 3})
SUPPORT_VECTOR = ModelSpec("support_vector", True, tuple({"C": c, **k, "class_weight": w} for c in (1.0, 10.0, 50.0)
                                                         for k in _kernels() for w in ("balanced", "equal")), kind="kernel")
NEURAL_NETWORK = ModelSpec("neural_network", True, _product(activation=["identity", "logistic", "tanh", "relu"], early_stopping=[False, True]), kind="network")
REGULARIZED_BOOSTING = ModelSpec("regularized_boosting", True, _product(
    min_child=[1, 3, 5], min_gain=[0.0, 0.2, 0.5, 1.0, 1.5, 3.0], max_depth=[5, 8, 10, 15]), kind="boosting",
    fixed={"rounds": 100, "learning_rate": 0.3})

MODELS = {m.name: m for m in (DECISION_TREE, LOGISTIC_REGRESSION, NAIVE_BAYES, KNN, RANDOM_FOREST,
                              GRADIENT_BOOSTING, SUPPORT_VECTOR, NEURAL_NETWORK, REGULARIZED_BOOSTING)}


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


def _prob(col: str = "probability") -> Column:
    return F.coalesce(F.try_element_at(vector_to_array(F.col(col)), F.lit(2)), F.lit(0.0))


# Declares the label as binary so every fold's model has two classes, even a fold holding one.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


def _vectorise(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("fv", array_to_vector("features")).withColumn(
        "label", F.col(label).cast("double").alias("label", metadata=_BINARY_LABEL))


def run_parallel(tasks, parallelism: int):
    """Run independent Spark actions from a few driver threads, as cross-validators do."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _boosting_scores(spec: ModelSpec, train: DataFrame, valid: DataFrame, points: list[tuple[int, dict]],
                     key: str, label: str, seed: int, parallelism: int) -> list[DataFrame]:
    """One fit per setting, scored after each round count.

    The greatest depth is fitted first.  If its trees stay shallower than the
    next depth, that depth gives the same model and needs no fit of its own.
    """
    groups: dict[str, list[tuple[int, dict]]] = {}
    for pid, p in points:
        full = {**spec.fixed, **p}
        shape = {k: v for k, v in full.items() if k not in ("rounds", "max_depth")}
        groups.setdefault(params_json(shape), []).append((pid, full))

    def task(members):
        model, outs = None, []
        for depth in sorted({p["max_depth"] for _, p in members}, reverse=True):
            same = [m for m in members if m[1]["max_depth"] == depth]
            if model is None or max(tree.depth for tree in model.trees) > depth:
                model = fit(same[0][1], max(p["rounds"] for _, p in members))
            outs += scores(model, same)
        return outs

    def fit(full, rounds):
        return GBTClassifier(
            featuresCol="fv", labelCol="label", maxIter=rounds, stepSize=full["learning_rate"],
            maxDepth=full["max_depth"], minInstancesPerNode=full.get("min_leaf", full.get("min_child", 1)),
            minInfoGain=full.get("min_gain", 0.0), seed=seed, lossType="logistic",
        ).fit(train)

    def scores(model, members):
        trees, weights = model.trees, model.treeWeights
        scored = valid
        for i, tree in enumerate(trees):
            scored = tree.setFeaturesCol("fv").setPredictionCol(f"_t{i}").transform(scored)
        outs = []
        for pid, p in members:
            k = min(p["rounds"], len(trees))
            margin = sum((F.lit(weights[i]) * F.col(f"_t{i}") for i in range(k)), F.lit(0.0))
            prob = 1.0 / (1.0 + F.exp(-2.0 * margin))
            outs.append(scored.select(F.lit(pid).alias("point"), key, label, prob.alias("score"),
                                      (prob > 0.5).cast("double").alias("prediction")))
        return outs

    results = run_parallel([lambda m=m: task(m) for m in groups.values()], parallelism)
    return [df for group in results for df in group]


def _tree_arrays(spark: SparkSession, model, work_dir: str) -> dict[str, np.ndarray]:
    """The nodes of a fitted tree or forest as flat arrays, trees in order, read from its saved form."""
    path = f"{work_dir.rstrip('/')}/trees-{uuid.uuid4().hex}"
    model.write().save(path)
    saved = spark.read.parquet(f"{path}/data")
    if "nodeData" in saved.columns:
        saved = saved.select(F.col("treeID").alias("tree"), "nodeData.*")
    else:
        saved = saved.withColumn("tree", F.lit(0))
    rows = saved.select("tree", "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
                        F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)).alias("limit"),
                        (F.try_element_at("impurityStats", F.lit(2)) / F.aggregate("impurityStats", F.lit(0.0), lambda a, x: a + x)).alias("share")).orderBy("tree", "id").toArrow()
    out = {name: rows[name].to_numpy() for name in rows.column_names}
    first = np.searchsorted(out["tree"], np.arange(out["tree"][-1] + 1))
    for side in ("leftChild", "rightChild"):
        out[side] = np.where(out[side] >= 0, out[side] + first[out["tree"]], -1)
    return {**out, "first": first, "share": np.nan_to_num(out["share"].astype(float)), "limit": np.nan_to_num(out["limit"].astype(float))}


def _leaves(nodes: dict[str, np.ndarray], depth: int) -> np.ndarray:
    """Which nodes are leaves in the same trees grown to ``depth`` only.

    A node whose children would both be leaves with one prediction is a leaf itself, as in a tree fitted alone.
    """
    left, right = nodes["leftChild"], nodes["rightChild"]
    leaf, levels = left < 0, [nodes["first"]]
    while len(levels) <= depth and len(levels[-1]):
        inner = levels[-1][left[levels[-1]] >= 0]
        levels.append(np.concatenate([left[inner], right[inner]]))
    leaf[levels[depth] if len(levels) > depth else []] = True
    for at in levels[:depth][::-1]:
        k = at[left[at] >= 0]
        a, b = left[k], right[k]
        leaf[k] = leaf[a] & leaf[b] & (nodes["prediction"][a] == nodes["prediction"][b])
    return leaf


def tree_chances(nodes: dict[str, np.ndarray], leaf: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row and tree the share of class 1 in the leaf that the row falls into."""
    at, place = np.tile(nodes["first"], (len(rows), 1)), np.arange(len(rows))[:, None]
    while not leaf[at].all():
        below = rows[place, np.maximum(nodes["feature"][at], 0)] <= nodes["limit"][at]
        at = np.where(leaf[at], at, np.where(below, nodes["leftChild"][at], nodes["rightChild"][at]))
    return nodes["share"][at]


def _tree_scores(spec: ModelSpec, train: DataFrame, valid: DataFrame, points: list[tuple[int, dict]], key: str, label: str, seed: int) -> DataFrame:
    """One fit per impurity; shallower trees and smaller forests are parts of it."""
    spark, fits = train.sparkSession, []
    for impurity in dict.fromkeys(p["impurity"] for _, p in points):
        members = [(pid, p.get("num_trees", 1), p["max_depth"]) for pid, p in points if p["impurity"] == impurity]
        common = {"featuresCol": "fv", "labelCol": "label", "impurity": impurity, "maxDepth": max(m[2] for m in members), "seed": seed}
        grower = DecisionTreeClassifier(**common) if spec.name == "decision_tree" else RandomForestClassifier(
            numTrees=max(m[1] for m in members), featureSubsetStrategy="sqrt", **common)
        nodes = _tree_arrays(spark, grower.fit(_vectorise(train, label)), spark.sparkContext.getCheckpointDir() or output_root(spark))
        fits.append((nodes, {depth: (_leaves(nodes, depth), [m for m in members if m[2] == depth]) for depth in {m[2] for m in members}}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for nodes, depths in fits:
                for leaf, members in depths.values():
                    sums = tree_chances(nodes, leaf, rows).cumsum(1)
                    for pid, trees, _ in members:
                        chance = sums[:, trees - 1] / trees
                        yield pa.record_batch([np.full(len(rows), pid, np.int32), batch[key], batch[label], chance, (chance > 0.5).astype(float)], names=["point", key, label, "score", "prediction"])

    rows = valid.select(F.col(key).cast("long").alias(key), F.col(label).cast("int").alias(label), "features")
    return rows.mapInArrow(score, f"point int, {key} long, {label} int, score double, prediction double")


def shared_scores(spec: ModelSpec, folds: list[tuple[int, DataFrame, DataFrame]], points: list[tuple[int, dict]],
                  key: str = "loan_id", label: str = "status", seed: int = SEED) -> DataFrame | None:
    """``fit_and_score`` over all folds together, with ``fold``, for families trained together; else None."""
    if spec.kind in ("linear", "kernel"):
        return score_linear(folds, points, spec.kind == "kernel", key, label)
    if spec.kind == "shallow boosting":
        return score_boosting(folds, [(pid, {**spec.fixed, **p}) for pid, p in points], key, label)
    if spec.kind == "boosting":
        return score_deep_boosting(folds, [(pid, {**spec.fixed, **p}) for pid, p in points], key, label)
    return score_networks(folds, points, key, label, seed) if spec.kind == "network" else None


def fit_and_score(spec: ModelSpec, train: DataFrame, valid: DataFrame, points: list[tuple[int, dict]],
                  key: str = "loan_id", label: str = "status", seed: int = SEED,
                  parallelism: int = 8) -> DataFrame:
    """Fit every grid point on ``train`` and score ``valid``.

    ``train`` and ``valid`` hold ``key``, ``label`` and an array column
    ``features``.  Returns ``(point, key, label, score, prediction)`` where
    score is the default probability (the signed margin for the SVM).
    """
    shared = shared_scores(spec, [(0, train, valid)], points, key, label, seed)
    if shared is not None:
        return shared.drop("fold")
    if spec.kind == "trees":
        return _tree_scores(spec, train, valid, points, key, label, seed)
    if spec.kind == "knn":
        ks = [p["k"] for _, p in points]
        scores = knn_scores(train, valid, ks, key, label)
        ids = F.create_map(*[x for pid, p in points for x in (F.lit(p["k"]), F.lit(pid))])
        return scores.select(ids[F.col("k")].alias("point"), key, label, "score",
                             (F.col("score") > 0.5).cast("double").alias("prediction"))
    tr, va = _vectorise(train, label), _vectorise(valid, label)
    if spec.kind == "boosting":
        outs = _boosting_scores(spec, tr, va, points, key, label, seed, parallelism)
    else:
        model = NaiveBayes(modelType="gaussian", featuresCol="fv", labelCol="label").fit(tr)
        outs = [model.transform(va).select(F.lit(pid).alias("point"), key, label, _prob().alias("score"), "prediction") for pid, _ in points]
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def mean_or(values: list[float | None], default: float = 0.5) -> float:
    """Mean of the defined values; ``default`` when none is defined."""
    got = [v for v in values if v is not None and not math.isnan(v)]
    return sum(got) / len(got) if got else default
