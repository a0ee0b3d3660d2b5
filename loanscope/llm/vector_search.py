"""Exact search for the vectors with the largest inner products.

Vectors are dealt into groups of bounded size and queries into blocks; each pair
of them is one task's work. Inside a group the vectors lie in buckets of similar
length, longest first. A bucket can only hold a result if some vector in it has a
cosine of at least (best score so far) / (query length x bucket length). Above 1
the search ends; at a high threshold the query's strongest coordinates rule out
most vectors, at a low one only their length does. Products of the rest decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP, BLOCK = 16_384, 512
BUCKET = 1_024
#: Cosine from which coordinates prune better than length, and how many are looked at.
STEEP, FOCUS = 0.6, 3


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _products(rows: np.ndarray, queries: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products; sums below 2**53 are exact in floating point, longer ones need integers."""
    return (rows.astype(np.float64) @ queries.T.astype(np.float64)).astype(np.int64) if exact else rows @ queries.T


def search_group(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` best rows: highest score first, ties to smaller ids."""
    lengths = np.sqrt((rows.astype(np.float64) ** 2).sum(1))
    order = np.lexsort((ids, -lengths))
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    reach = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    exact = bool(len(ids) and len(queries) and lengths[0] * reach.max() < 2**52)
    buckets = [(a, min(a + BUCKET, len(ids))) for a in range(0, len(ids), BUCKET)]
    units = rows / np.maximum(lengths, 1e-300)[:, None]
    start = _products(rows[:BUCKET], queries, exact)
    for q, (own, query) in enumerate(zip(query_ids, queries)):
        best_ids, best = _best(ids[:BUCKET], start[:, q], own, k)
        unit = query / max(reach[q], 1e-300)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        for a, b in buckets[1:]:
            low = best[-1] if len(best) == k else -np.inf
            cosine = low / max(reach[q] * lengths[a], 1e-300) - 1e-9
            if cosine > 1:
                break
            if cosine > STEEP:
                slack = np.sqrt((1 - cosine**2) * (1 - unit[focus] ** 2)) + 1e-9
                near = units[a:b, focus]
                # Above the threshold cosine, each coordinate lies in this range.
                inside = (near >= np.minimum(cosine * unit[focus], unit[focus]) - slack) & (near <= np.maximum(cosine * unit[focus], unit[focus]) + slack)
                at = a + np.flatnonzero(inside.all(1))
            elif cosine > 0:
                at = slice(a, a + int(np.searchsorted(-lengths[a:b], -(low / max(reach[q], 1e-300)) * (1 - 1e-9), side="right")))
            else:
                at = slice(a, b)
            scores = _products(rows[at], query[None], exact)[:, 0]
            good = scores >= low
            if good.any():
                best_ids, best = _best(np.concatenate([best_ids, ids[at][good]]), np.concatenate([best, scores[good]]), own, k)
        yield own, best_ids, best


def _best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    other = ids != own
    ids, scores = ids[other], scores[other]
    if len(scores) > 4 * k:
        good = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[good], scores[good]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows of ``vectors`` for each query.

    Both tables have ``vec_id`` and ``vector``, an array of integers of one
    length. A query never finds its own id. Rows with a null id or vector take
    no part, repeated rows count once, and other columns are ignored.
    """
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).dropna().dropDuplicates(["vec_id"]) for t in (vectors, queries))
    groups, blocks = (max(1, -(-t.count() // size)) for t, size in ((vectors, GROUP), (queries, BLOCK)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("*", part(groups).alias("group"), every(blocks).alias("block"))
    right = queries.select("*", part(blocks).alias("block"), every(groups).alias("group"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [] if rows.empty or asked.empty else list(search_group(rows["vec_id"].to_numpy(), _matrix(rows["vector"]), asked["vec_id"].to_numpy(), _matrix(asked["vector"]), k))
        return pd.DataFrame({
            "query_id": np.concatenate([np.full(len(ids), own) for own, ids, _ in found] or [np.zeros(0, np.int64)]),
            "vec_id": np.concatenate([ids for _, ids, _ in found] or [np.zeros(0, np.int64)]),
            "score": np.concatenate([scores for *_, scores in found] or [np.zeros(0, np.int64)])})

    found = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_steps(vectors: DataFrame, steps: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component of ``embedding`` in whole steps of 1/``steps``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    usable = F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(steps * x.cast("double")).cast("long")).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches in the whole ``embeddings`` table for every 20th id."""
    vectors = whole_steps(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
