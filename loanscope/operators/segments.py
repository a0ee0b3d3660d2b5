"""Borrower segmentation: principal components, k-means and cluster summaries.

The covariance matrix of the standardised columns is one aggregate (a few
numbers per column pair), so its eigen-decomposition runs on the driver and
projecting rows is a plain projection.  k-means is MLlib's, best of several
seeds; a final exact assignment step makes every centre the mean of its
rows, and clusters are numbered by their centres.  The silhouette measures
distances to a bounded, seeded set of anchor rows per cluster (every row
when clusters are small).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.operators.models import run_parallel
from loanscope.operators.sampling import hash_ranks
from loanscope.operators.scaling import fit_standardizer

DEMOGRAPHIC = ["gender", "age", "average_salary", "criminality_growth", "avg_balance"]
ECONOMIC = ["avg_amount_credit", "avg_amount_withdrawal", "average_salary"]
BALANCE = ["min_balance", "avg_balance", "avg_amount_withdrawal", "std_balance", "avg_amount_total", "credit_ratio"]


@dataclass
class Projection:
    columns: list[str]
    loadings: np.ndarray  # columns x 2
    eigenvalues: np.ndarray


def pca_projection(df: DataFrame, columns: list[str], key: str = "loan_id", keep: list[str] | None = None,
                   components: int = 2) -> tuple[DataFrame, Projection]:
    """Rows complete in ``columns`` projected on the top principal components
    of the standardised columns; each component's largest loading is positive."""
    keep = keep or []
    rows = df.dropna(subset=columns)
    st = fit_standardizer(rows, columns)
    z = rows.select(key, *keep, *[st.scaled(c).alias(c) for c in columns])
    k = len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    cov_row = z.agg(*[F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((k, k))
    for i, j in pairs:
        v = cov_row[f"c{i}_{j}"] or 0.0
        cov[i, j] = cov[j, i] = v
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:components]
    load = vectors[:, order]
    for c in range(load.shape[1]):
        if load[np.argmax(np.abs(load[:, c])), c] < 0:
            load[:, c] = -load[:, c]
    comps = [
        sum((F.lit(float(load[i, c])) * F.col(columns[i]) for i in range(k)), F.lit(0.0)).alias(f"comp{c + 1}")
        for c in range(load.shape[1])
    ]
    return z.select(key, *keep, *comps), Projection(columns, load, values[order])


def _nearest(centres: list[tuple[float, float]]) -> Column:
    d = [(F.col("comp1") - F.lit(a)) ** 2 + (F.col("comp2") - F.lit(b)) ** 2 for a, b in centres]
    best = F.least(*d) if len(d) > 1 else d[0]
    expr = None
    for i, di in enumerate(d):
        expr = F.when(di == best, F.lit(i)) if expr is None else expr.when(di == best, F.lit(i))
    return expr.cast("int")


def _centres(points: DataFrame, k: int) -> list[tuple[float, float]]:
    rows = points.groupBy("cluster").agg(F.avg("comp1").alias("a"), F.avg("comp2").alias("b")).collect()
    got = {r["cluster"]: (r["a"], r["b"]) for r in rows}
    return [got[i] for i in sorted(got)]


def kmeans(points: DataFrame, k: int = 3, seed: int = 0, starts: int = 3, max_iter: int = 50,
           max_steps: int = 1000) -> tuple[DataFrame, list[tuple[float, float]], float]:
    """k-means on ``comp1, comp2``: best MLlib run over ``starts`` seeds, then
    exact assignment steps until stable.  Returns rows with ``cluster`` (numbered
    by centre comp1, then comp2), the centres and the inertia.  Rows that still
    move after ``max_steps`` steps raise an error."""
    vec = points.withColumn("fv", array_to_vector(F.array("comp1", "comp2")))

    def fit(s: int) -> tuple[float, int, list[tuple[float, ...]]]:
        model = KMeans(k=k, seed=s, maxIter=max_iter, tol=0.0, featuresCol="fv").fit(vec)
        return model.summary.trainingCost, s, [tuple(float(x) for x in c) for c in model.clusterCenters()]

    centres = min(run_parallel([lambda s=s: fit(s) for s in range(seed, seed + starts)], starts))[2]
    assigned = points.withColumn("cluster", _nearest(centres))
    for _ in range(max_steps):
        centres = _centres(assigned, k)
        if assigned.filter(F.col("cluster") != _nearest(centres)).isEmpty():
            break
        assigned = points.withColumn("cluster", _nearest(centres))
    else:
        raise RuntimeError(f"k-means rows still change their cluster after {max_steps} steps")
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    relabel = F.create_map(*[x for new_id, old in enumerate(order) for x in (F.lit(old), F.lit(new_id))])
    sorted_centres = [centres[i] for i in order]
    out = assigned.withColumn("cluster", relabel[F.col("cluster")].cast("int"))
    cx = F.array(*[F.lit(c[0]) for c in sorted_centres])
    cy = F.array(*[F.lit(c[1]) for c in sorted_centres])
    out = out.withColumn("centre_comp1", F.element_at(cx, F.col("cluster") + 1)).withColumn(
        "centre_comp2", F.element_at(cy, F.col("cluster") + 1))
    inertia = out.agg(F.sum((F.col("comp1") - F.col("centre_comp1")) ** 2
                            + (F.col("comp2") - F.col("centre_comp2")) ** 2)).first()[0] or 0.0
    return out, sorted_centres, float(inertia)


def _best_cost(points: DataFrame, k: int, seed: int, starts: int, max_iter: int = 50) -> float:
    vec = points.withColumn("fv", array_to_vector(F.array("comp1", "comp2")))
    costs = [KMeans(k=k, seed=s, maxIter=max_iter, tol=0.0, featuresCol="fv").fit(vec).summary.trainingCost
             for s in range(seed, seed + starts)]
    return float(min(costs))


def elbow_curve(points: DataFrame, ks=range(1, 10), seed: int = 0, starts: int = 3) -> list[tuple[int, float]]:
    """Inertia for each k; k = 1 is exact: n times the summed population variances.

    For k > 1 the cost is MLlib's, whose final centres are the means of their
    rows, so it never exceeds the k = 1 value.  The k values are fitted
    concurrently.
    """
    n, v1, v2 = points.agg(F.count(F.lit(1)), F.var_pop("comp1"), F.var_pop("comp2")).first()
    base = float(n * ((v1 or 0.0) + (v2 or 0.0))) if n else 0.0
    distinct = points.select("comp1", "comp2").distinct().count()

    def one(k: int) -> tuple[int, float]:
        if k == 1 or n == 0:
            return k, base
        if k >= distinct:
            return k, 0.0
        return k, min(_best_cost(points, k, seed, starts), base)

    return run_parallel([lambda k=k: one(k) for k in ks], 4)


def silhouette(clustered: DataFrame, key: str = "loan_id", anchors: int = 300, seed: int = 0) -> tuple[int, int, float]:
    """Mean silhouette with Euclidean distance, measured against up to
    ``anchors`` seeded rows per cluster (exact when clusters are no larger)."""
    ranked = hash_ranks(clustered, key, ["cluster"], seed).withColumn("_anchor", F.col("_rank") < anchors)
    anchor_rows = ranked.filter("_anchor").select("cluster", "comp1", "comp2").collect()
    by_cluster: dict[int, list[tuple[float, float]]] = {}
    for r in anchor_rows:
        by_cluster.setdefault(r["cluster"], []).append((r["comp1"], r["comp2"]))
    clusters = sorted(by_cluster)
    if len(clusters) < 2:
        n = clustered.count()
        return n, len(clusters), 0.0
    means = {}
    for c in clusters:
        arr = F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in by_cluster[c]])
        total = F.aggregate(arr, F.lit(0.0), lambda acc, p: acc + F.sqrt(
            (F.col("comp1") - p[0]) ** 2 + (F.col("comp2") - p[1]) ** 2))
        means[c] = (total, len(by_cluster[c]))
    own_total = F.lit(None).cast("double")
    own_count = F.lit(None).cast("double")
    other_best = None
    for c in clusters:
        total, cnt = means[c]
        own_total = F.when(F.col("cluster") == c, total).otherwise(own_total)
        own_count = F.when(F.col("cluster") == c, F.lit(float(cnt))).otherwise(own_count)
        mean_c = F.when(F.col("cluster") != c, total / cnt)
        other_best = mean_c if other_best is None else F.least(other_best, mean_c)
    denom = own_count - F.when(F.col("_anchor"), 1.0).otherwise(0.0)
    a = F.when(denom > 0, own_total / denom)
    b = other_best
    s = F.when(a.isNull(), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    s = F.when(F.greatest(a, b) == 0, F.lit(0.0)).otherwise(s)
    n, mean_s = ranked.agg(F.count(F.lit(1)), F.avg(s)).first()
    return int(n), len(clusters), float(mean_s or 0.0)


def segment_profile(clustered: DataFrame, table: DataFrame, columns: list[str], key: str = "loan_id") -> DataFrame:
    """Size and mean unscaled values of ``columns`` per cluster."""
    joined = clustered.select(key, "cluster").join(table.select(key, *columns), key)
    return joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                         *[F.avg(F.col(c).cast("double")).alias(c) for c in columns])
