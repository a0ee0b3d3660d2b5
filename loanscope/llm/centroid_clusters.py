"""Exact centroid clustering of vectors through a file of small approximations.

Each component of a vector is also kept as a cell, a number of a few bits. A table
per centroid gives the least and greatest squared distance that each cell allows, so
the sums over a vector's cells bound its distance to every centroid. Most vectors are
assigned by these bounds alone. The full vector is decoded where they overlap, and
where a vector has changed its cluster, since only then the centroids' sums change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.storage import stored

CELL_BITS = 6
#: Cells are cut between this many equal steps of a dimension's range, or between its integers if there are fewer.
FINEST = 4096
#: Squared distances of vectors within this range fit into 64 bits.
GREATEST = 1 << 27


class Cells:
    """For each dimension the values at which its cells begin, and the greatest value."""

    def __init__(self, begins: list[np.ndarray], greatest: list[int]) -> None:
        self.begins = begins
        self.ends = [np.append(b[1:] - 1, most) for b, most in zip(begins, greatest)]

    def of(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, rows[:, at], side="right") - 1 for at, b in enumerate(self.begins)], 1).astype(np.uint8)

    def bounds(self, centroids: np.ndarray) -> list[np.ndarray]:
        """For each dimension and cell the least squared distance to each centroid, then the greatest ones."""
        out = []
        for at, (low, high) in enumerate(zip(self.begins, self.ends)):
            below, above = low[:, None] - centroids[:, at], centroids[:, at] - high[:, None]
            out.append(np.hstack([np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(abs(below), abs(above)) ** 2]))
        return out


def cell_starts(values: list[int], counts: list[int], cells: int) -> np.ndarray:
    """Cut sorted ``values`` into at most ``cells`` runs so that the largest shared run has few rows.

    Common values keep a cell of their own, and rare neighbours share one.
    """

    def runs(most: int) -> list[int]:
        starts, held = [], most
        for value, count in zip(values, counts):
            held += count
            if held > most:
                starts.append(value)
                held = count
        return starts

    low, high = 0, sum(counts)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(runs(middle)) <= cells else (middle + 1, high)
    return np.array(runs(low), dtype=np.int64)


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows and centroids."""
    return np.stack([((rows - c) ** 2).sum(1) for c in centroids], 1)


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def nearest(batch: pa.RecordBatch, centroids: np.ndarray, bounds: list[np.ndarray]) -> np.ndarray:
    """The nearest centroid of each row, ties to the smaller number."""
    cells = _matrix(batch["cells"], "u1")
    reach = sum(table[cells[:, at]] for at, table in enumerate(bounds))
    low, high = reach[:, : len(centroids)].copy(), reach[:, len(centroids) :]
    best, rows = high.argmin(1), np.arange(len(cells))
    low[rows, best] = np.iinfo(np.int64).max
    open_ = np.flatnonzero(high[rows, best] >= low.min(1))
    best[open_] = distances(_matrix(batch["steps"].take(pa.array(open_)), "<i4").astype(np.int64), centroids).argmin(1)
    return best


def _index(vectors: DataFrame, size: int, steps: int) -> tuple[DataFrame, Cells | None]:
    """``vec_id``, the vector in whole ``steps`` and its cells."""
    usable = F.expr(f"size(embedding) = {size} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {GREATEST // steps})")
    kept = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", "embedding")
    value = kept.select(F.posexplode(F.transform("embedding", lambda x: F.floor(steps * x.cast("double")).cast("long"))).alias("at", "x"))
    ranges = value.groupBy("at").agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("at").collect()
    if not ranges:
        return kept, None
    low, step = [r.low for r in ranges], [1 + (r.high - r.low) // FINEST for r in ranges]
    bucket = F.expr("cast((x - low[at]) div step[at] as int)")
    literals = [F.lit(np.array(v, dtype=np.int64)).alias(name) for v, name in ((low, "low"), (step, "step"))]
    rows = value.select("at", "x", *literals).groupBy("at", bucket.alias("bucket")).count().orderBy("at", "bucket").collect()
    found = [[r for r in rows if r.at == at] for at in range(size)]
    cells = Cells([cell_starts([low[at] + step[at] * r.bucket for r in rs], [r["count"] for r in rs], 1 << CELL_BITS) for at, rs in enumerate(found)], [r.high for r in ranges])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.floor(steps * batch["embedding"].flatten().to_numpy().astype(np.float64)).astype(np.int32).reshape(-1, size)
            yield pa.record_batch([batch["vec_id"], [c.tobytes() for c in cells.of(rows)], [r.tobytes() for r in rows]], names=["vec_id", "cells", "steps"])

    return stored(kept.mapInArrow(encode, "vec_id long, cells binary, steps binary"), "cells"), cells


def _changes(index: DataFrame, cells: Cells, now: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """How the sums and sizes of all clusters change from the assignment to ``before`` to that to ``now``."""
    tables, old = cells.bounds(now), None if before is None else cells.bounds(before)
    width = now.shape[1] + 1

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(now), width), dtype=np.int64)
        for batch in batches:
            cluster = nearest(batch, now, tables)
            was = np.full(len(cluster), -1) if before is None else nearest(batch, before, old)
            moved = np.flatnonzero(cluster != was)
            rows = np.pad(_matrix(batch["steps"].take(pa.array(moved)), "<i4").reshape(len(moved), -1).astype(np.int64), ((0, 0), (0, 1)), constant_values=1) if len(moved) else np.zeros((0, width), np.int64)
            for c in range(len(now)):
                total[c] += rows[cluster[moved] == c].sum(0) - rows[was[moved] == c].sum(0)
        at = np.flatnonzero(total)
        yield pa.record_batch([at, total.ravel()[at]], names=["at", "change"])

    sums = index.mapInArrow(move, "at long, change long").groupBy("at").agg(F.sum("change").alias("change")).toArrow()
    out = np.zeros(len(now) * width, dtype=np.int64)
    out[sums["at"].to_numpy()] = sums["change"].to_numpy()
    return out.reshape(-1, width)[:, :-1], out.reshape(-1, width)[:, -1]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, steps: int = 64) -> DataFrame:
    """Each usable row's nearest of ``clusters`` centroids after ``rounds`` of moving them to the means of their rows.

    ``vectors`` has ``vec_id`` and ``embedding``; components count in whole
    steps of 1/``steps``, rounded down. Vectors that are null, have another
    number of components than ``size``, or hold a null or non-finite component
    or one beyond two million take no part. The first centroids are the rows
    with the smallest SHA-256 of their id; with fewer rows than ``clusters``
    there are fewer centroids. Repeated rows count each time, ties go to the
    smaller cluster, and a cluster without rows keeps its centroid. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    index, cells = _index(vectors, size, steps)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if cells is None:
        return spark.createDataFrame([], schema)
    first = index.select("steps", F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).alias("order")).orderBy("order", "steps").limit(clusters).collect()
    centroids = np.stack([np.frombuffer(r.steps, "<i4") for r in first]).astype(np.int64)
    sums, sizes, before = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64), None
    for _ in range(rounds):
        more, rows = _changes(index, cells, centroids, before)
        sums, sizes, before = sums + more, sizes + rows, centroids
        centroids = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
    tables = cells.bounds(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = nearest(batch, centroids, tables)
            away = ((_matrix(batch["steps"], "<i4") - centroids[cluster]) ** 2).sum(1)
            yield pa.record_batch([batch["vec_id"], cluster.astype(np.int32), away], names=["vec_id", "cluster", "distance"])

    assigned = stored(index.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    each = spark.createDataFrame([(c, n, sum(inertia.values()), digest[c]) for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` in 16 clusters."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
