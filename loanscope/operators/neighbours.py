"""Exact k-nearest-neighbour joins, SMOTE oversampling and the kNN vote.

Queries and reference rows are dealt into blocks of about BLOCK_ROWS rows.
Each pair of blocks is compared on its own and keeps the k nearest rows of
every query, so no task holds more than two blocks and their best matches;
the k nearest of these are the result.  It is exact: ties in distance are
broken by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.operators.sampling import hash_order, hash_ranks

BLOCK_ROWS = 2_000
_ROWS_AT_ONCE = 64


def _blocks(rows: DataFrame, id_: str, vector: str, name: str, count: int | None = None) -> tuple[DataFrame, int]:
    """The rows as ``count`` lists, by default of about BLOCK_ROWS, and the number of lists."""
    count = count or 1 + rows.count() // BLOCK_ROWS
    block = F.pmod(hash_order(F.col(id_), 0), F.lit(count))
    return rows.groupBy(block.alias("_block")).agg(F.collect_list(F.struct(F.col(id_).cast("long").alias("id"), F.col(vector).alias("vector"))).alias(name)).select(name), count


def _members(block: pa.ListScalar) -> tuple[pa.Array, np.ndarray]:
    """Ids in ascending order and the vectors as a matrix."""
    ids = block.values.field("id")
    order = pc.sort_indices(ids)
    vectors = block.values.field("vector").take(order)
    return ids.take(order), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def _nearest(queries: np.ndarray, references: np.ndarray, k: int, same: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each query's k nearest references, and their distances; ties go to the first. ``same`` marks pairs to leave out."""
    distance = np.zeros((len(queries), len(references)))
    for a, b in zip(queries.T, references.T):
        distance += (a[:, None] - b) ** 2
    distance = np.sqrt(distance)
    keep = np.ones(distance.shape, dtype=bool) if same is None else ~same
    if k < len(references):
        limit = np.partition(np.where(keep, distance, np.inf), k - 1, axis=1)[:, k - 1 : k]
        keep &= ~(distance > limit)
    at, near = np.nonzero(keep)
    found = distance[at, near]
    order = np.lexsort((near, found, at))
    at, near, found = at[order], near[order], found[order]
    best = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[best], near[best], found[best]


def knn_join(queries: DataFrame, references: DataFrame, k: int, exclude_self: bool = False,
             pivots: int | None = None) -> DataFrame:
    """Exact k nearest references of every query.

    ``queries`` has ``(qid, qvec)`` and ``references`` ``(rid, rvec)``; vectors
    are ``array<double>`` of one length.  Returns ``(qid, rank, rid, distance)``
    with rank 1 nearest.  ``exclude_self`` drops pairs with ``qid == rid``.
    ``pivots`` sets the number of reference blocks.
    """
    if exclude_self:
        queries, references = queries.where("qid IS NOT NULL"), references.where("rid IS NOT NULL")
    (asked, n_asked), (known, n_known) = _blocks(queries, "qid", "qvec", "asked"), _blocks(references, "rid", "rvec", "known", pivots)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["asked"], batch["known"]):
                (qids, qvecs), (rids, rvecs) = _members(left), _members(right)
                for start in range(0, len(qids), _ROWS_AT_ONCE):
                    part = qids.slice(start, _ROWS_AT_ONCE)
                    same = part.to_numpy()[:, None] == rids.to_numpy() if exclude_self else None
                    at, near, distance = _nearest(qvecs[start : start + _ROWS_AT_ONCE], rvecs, k, same)
                    yield pa.record_batch([part.take(pa.array(at)), rids.take(pa.array(near)), distance], names=["qid", "rid", "distance"])

    pairs = asked.crossJoin(known).repartition(n_asked * n_known)
    best = Window.partitionBy("qid").orderBy("distance", "rid")
    ranked = pairs.mapInArrow(compare, "qid long, rid long, distance double").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("qid", "rank", "rid", "distance")


def minority_neighbours(df: DataFrame, features: list[str], k: int = 5, key: str = "loan_id",
                        label: str = "status", minority=1) -> DataFrame:
    """Each minority row's k nearest other minority rows (unscaled features, complete rows only)."""
    rows = df.filter(F.col(label) == minority).dropna(subset=features)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    q = rows.select(F.col(key).alias("qid"), vec.alias("qvec"))
    r = rows.select(F.col(key).alias("rid"), vec.alias("rvec"))
    out = knn_join(q, r, k, exclude_self=True)
    return out.select(F.col("qid").alias(key), "rank", F.col("rid").alias("neighbour_id"), "distance")


def _uniform(seed: int, *cols: Column) -> Column:
    """Deterministic uniform value in [0, 1) from a seeded hash."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def smote(df: DataFrame, label: str = "status", key: str = "loan_id", vector: str = "features", k: int = 5,
          seed: int = 0, keyed: bool = False) -> DataFrame:
    """Add synthetic minority rows until both classes have equal counts.

    ``df`` has ``key``, ``label`` and an ``array<double>`` column ``vector``.
    Output: every input row (``synthetic`` false) plus majority - minority new
    minority rows x + u * (z - x), z one of x's k nearest other minority rows
    and u in [0, 1).  New rows are spread evenly over the minority rows in
    seeded hash order; neighbour and u come from a seeded hash of the draw.
    New rows have a null key, or with ``keyed`` the keys -1, -2 and so on, so
    that later steps can tell them apart.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = df.select(key, label, F.lit(False).alias("synthetic"), vector)
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return base
    minority_label = min(counts, key=lambda c: (counts[c], c))
    majority_label = max(counts, key=lambda c: (counts[c], -c))
    m, needed = counts[minority_label], counts[majority_label] - counts[minority_label]
    minority = df.filter(F.col(label) == minority_label).select(key, vector)
    q = minority.select(F.col(key).alias("qid"), F.col(vector).alias("qvec"))
    r = minority.select(F.col(key).alias("rid"), F.col(vector).alias("rvec"))
    nn = knn_join(q, r, k, exclude_self=True)
    nn = nn.join(r, "rid").groupBy("qid").agg(
        F.array_sort(F.collect_list(F.struct("rank", "rvec"))).alias("_nbrs")
    )
    ranked = hash_ranks(minority.withColumn("_all", F.lit(0)), key, ["_all"], seed)
    per_row = F.lit(needed // m) + F.when(F.col("_rank") < needed % m, 1).otherwise(0)
    draws = ranked.withColumn("_draws", per_row).filter(F.col("_draws") > 0)
    draws = draws.withColumn("_d", F.explode(F.sequence(F.lit(1), F.col("_draws"))))
    draws = draws.join(nn, draws[key] == nn["qid"], "left")
    n_nbrs = F.coalesce(F.size("_nbrs"), F.lit(0))
    pick = (F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), F.col("_d")), F.greatest(n_nbrs, F.lit(1))) + 1).cast("int")
    z = F.when(n_nbrs > 0, F.element_at("_nbrs", pick)["rvec"]).otherwise(F.col(vector))
    u = _uniform(seed + 2, F.col(key), F.col("_d"))
    new_key = -1 - F.col("_rank") - (F.col("_d") - 1) * m if keyed else F.lit(None)
    synth = draws.select(
        new_key.cast(df.schema[key].dataType).alias(key),
        F.lit(minority_label).cast(df.schema[label].dataType).alias(label),
        F.lit(True).alias("synthetic"),
        F.zip_with(F.col(vector), z, lambda a, b: a + u * (b - a)).alias(vector),
    )
    return base.unionByName(synth)


def knn_scores(train: DataFrame, test: DataFrame, ks: list[int], key: str = "loan_id", label: str = "status",
               vector: str = "features") -> DataFrame:
    """Share of positives among each test row's k nearest training rows, for every k in ``ks``.

    One neighbour search with the largest k serves every smaller k. Training
    rows need distinct keys. Returns ``(key, label, k, score)``.
    """
    kmax = max(ks)
    q = test.select(F.col(key).alias("qid"), F.col(vector).alias("qvec"))
    refs = train.select(F.col(key).alias("rid"), F.col(vector).alias("rvec"), F.col(label).alias("_y"))
    nn = knn_join(q, refs.select("rid", "rvec"), kmax)
    nn = nn.join(refs.select("rid", "_y"), "rid")
    ks_arr = F.array(*[F.lit(k) for k in ks])
    exploded = nn.withColumn("k", F.explode(ks_arr)).filter(F.col("rank") <= F.col("k"))
    votes = exploded.groupBy("qid", "k").agg(F.avg(F.col("_y").cast("double")).alias("score"))
    labels = test.select(F.col(key).alias("qid"), label)
    return votes.join(labels, "qid").select(F.col("qid").alias(key), label, "k", "score")
