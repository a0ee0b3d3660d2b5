"""Decision-tree node tables and greedy forward feature selection."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.operators.models import _vectorise
from loanscope.operators.shared_fits import score_linear

NODE_SCHEMA = T.StructType([
    T.StructField("node_id", T.IntegerType()), T.StructField("parent_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()), T.StructField("is_left", T.BooleanType()),
    T.StructField("feature", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("impurity", T.DoubleType()), T.StructField("n_paid", T.LongType()),
    T.StructField("n_default", T.LongType()),
])


def tree_nodes(spark: SparkSession, rows: DataFrame, feature_names: list[str], work_dir: str, max_depth: int = 5,
               label: str = "status", seed: int = 0) -> DataFrame:
    """Fit a gini decision tree on ``rows`` (``label`` and array ``features``)
    and return one row per node.

    The node structure is read back from the model's saved form, whose
    ``data`` folder holds one record per node; the tree has at most
    2^(depth+1) nodes, so it is assembled on the driver.
    """
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="gini", maxDepth=max_depth,
                                   seed=seed).fit(_vectorise(rows, label))
    path = f"{work_dir.rstrip('/')}/tree-{uuid.uuid4().hex}"
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").collect()
    by_id = {n["id"]: n for n in nodes}
    parent, left = {}, {}
    for n in nodes:
        if n["leftChild"] >= 0:
            parent[n["leftChild"]], left[n["leftChild"]] = n["id"], True
            parent[n["rightChild"]], left[n["rightChild"]] = n["id"], False
    out = []
    for nid in sorted(by_id):
        n = by_id[nid]
        depth, cur = 0, nid
        while cur in parent:
            cur, depth = parent[cur], depth + 1
        is_leaf = n["leftChild"] < 0
        split = n["split"]
        stats = list(n["impurityStats"]) + [0.0, 0.0]
        out.append((
            nid, parent.get(nid), depth, left.get(nid),
            None if is_leaf else feature_names[split["featureIndex"]],
            None if is_leaf else float(split["leftCategoriesOrThreshold"][0]),
            float(n["impurity"]), int(round(stats[0])), int(round(stats[1])),
        ))
    return spark.createDataFrame(out, NODE_SCHEMA)


def forward_selection(folds: list[tuple[DataFrame, DataFrame]], feature_names: list[str], tol: float = 0.07,
                      key: str = "loan_id", label: str = "status") -> list[tuple[int, str, float, float]]:
    """Greedy forward selection by the fold accuracy of logistic regression.

    At each step every remaining feature is tried alongside the chosen ones,
    all of them on all folds in shared passes; the best is added.  The first
    feature is always taken; afterwards selection stops when the gain in
    accuracy falls below ``tol``.  Returns ``(step, feature, accuracy, gain)``.
    Without folds, accuracy counts as 0.
    """
    numbered = [(k, train, valid) for k, (train, valid) in enumerate(folds)]
    chosen: list[int] = []
    steps: list[tuple[int, str, float, float]] = []
    while len(chosen) < len(feature_names):
        rest = [c for c in range(len(feature_names)) if c not in chosen]
        points = [(c, {"penalty": "none", "class_weight": "equal", "columns": (*chosen, c)}) for c in rest]
        accuracy = dict.fromkeys(rest, 0.0)
        if numbered:
            hit = (F.col("prediction") == F.col(label)).cast("double")
            of_fold = score_linear(numbered, points, False, key, label).groupBy("point", "fold").agg(F.avg(hit).alias("hits"))
            accuracy |= {r.point: r.hits for r in of_fold.groupBy("point").agg(F.avg("hits").alias("hits")).collect()}
        pick = max(rest, key=lambda c: (accuracy[c], -c))
        gain = accuracy[pick] - (steps[-1][2] if steps else 0.0)
        if chosen and gain < tol:
            break
        chosen.append(pick)
        steps.append((len(chosen), feature_names[pick], accuracy[pick], gain))
    return steps
