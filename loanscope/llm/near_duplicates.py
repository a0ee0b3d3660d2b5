"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles. Each of several independent trees sends a
document down a path of minwise tokens: documents that chose the same tokens so
far share a node. A node small enough is compared exhaustively on compact
sketches; a larger one branches by its next token. Candidate links are then
confirmed on the full sets, so only true links count.

Equal sets are merged first, so exact copies cost one row each. A node that is
still large at the end of the paths, such as thousands of near copies, is dealt
into cells of bounded size that all hold its smallest document; documents that
this doesn't connect meet every other one in a second pass.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.components import components
from loanscope.llm.shingles import mixed, shingle_sets, text_groups
from loanscope.llm.storage import stored

DEPTH, SKETCH = 5, 256
#: Share of the pairs just at the threshold that meet in a node, even if all their nodes branch to the end.
RECALL = 0.999
#: Most documents of a node that is compared exhaustively.
LEAF = 800

_RANDOM = np.random.default_rng(7)
_PIVOTS = _RANDOM.integers(0, 1 << 64, SKETCH, dtype=np.uint64)

def trees_for(similarity: float) -> int:
    """Trees that reach the recall: in each one, a pair chooses the same token at every level with its similarity."""
    missed = 1 - min(similarity, 0.99) ** DEPTH
    return math.ceil(math.log(1 - RECALL) / math.log(missed))


def _minwise(shingles: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot the first shingle hash from there on, in a circle: a minwise sample of the set."""
    at = np.searchsorted(shingles, pivots)
    at[at == len(shingles)] = 0
    return shingles[at]


def _features(width: int, trees: int):
    """Set size, digest, sketch and the node ids along each tree's path, for every document with words."""
    tokens = np.random.default_rng(8).integers(0, 1 << 64, trees * DEPTH, dtype=np.uint64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            sets = shingle_sets(batch["text"], width)
            digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            sketches = [mixed(_minwise(s, _PIVOTS)).astype(np.uint8).tobytes() if len(s) else None for s in sets]
            paths = np.zeros((len(sets), trees, DEPTH), dtype=np.uint64)
            for k, s in enumerate(sets):
                if len(s):
                    paths[k] = _minwise(s, tokens).reshape(trees, DEPTH)
            node = np.arange(1, trees + 1, dtype=np.uint64)
            for level in range(DEPTH):
                node = paths[:, :, level] = mixed(paths[:, :, level] + mixed(node + np.uint64(level)))
            flat = pa.array(paths.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(map(len, sets)), pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * trees * DEPTH, pa.int32()), flat)],
                names=["doc_id", "n", "digest", "sketch", "paths"])

    return rows


def _nodes(sets: DataFrame, leaf: int, trees: int) -> DataFrame:
    """``cell`` and ``doc`` of every node with two documents or more that needs no further branching.

    ``whole`` is the node and ``cells`` the number of cells into which it is dealt; 1 for most.
    """
    paths = F.explode(F.expr(f"transform(sequence(0, {trees - 1}), t -> slice(paths, t * {DEPTH} + 1, {DEPTH}))"))
    open_nodes, leaves = sets.select("doc", paths.alias("path")), None
    for level in range(1, DEPTH + 1):
        step = open_nodes.select(F.col("path")[0].alias("whole"), "doc", F.expr(f"slice(path, 2, {DEPTH})").alias("path"))
        sizes = step.groupBy("whole").agg(F.count("*").alias("size")).where("size > 1")
        shared = stored(step.join(sizes, "whole"), "nodes")
        small = shared.where(F.col("size") <= leaf) if level < DEPTH else shared
        small = small.select("whole", "doc", F.ceil(F.col("size") / leaf).cast("int").alias("cells"))
        leaves = small if leaves is None else leaves.union(small)
        open_nodes = shared.where(F.col("size") > leaf).select("doc", "path")
        if open_nodes.isEmpty():
            break
    return leaves.withColumn("cell", F.when(F.col("cells") == 1, F.col("whole")).otherwise(
        F.xxhash64("whole", F.pmod(F.xxhash64("doc"), "cells"))))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``cell``, cut only between cells."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        cell = table["cell"].to_numpy()
        whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        held = table.slice(whole)
        if whole:
            yield table.slice(0, whole)
    if held is not None and len(held):
        yield held


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell", "doc")


def _alike(table: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers and likely similarity of all pairs of one cell, but of two components, whose sketches nearly agree."""
    cell, component, n = (table[name].to_numpy() for name in ("cell", "component", "n"))
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(cell), SKETCH)
    at, lag, found = np.arange(len(cell)), 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    while len(at):
        lag += 1
        at = at[at + lag < len(cell)]
        at = at[cell[at] == cell[at + lag]]
        for part in np.array_split(at, len(at) // 20_000 + 1):
            small, large = np.minimum(n[part], n[part + lag]), np.maximum(n[part], n[part + lag])
            part = part[(small >= similarity * large - 1e-6) & (component[part] != component[part + lag])]
            if len(part):
                alike = (sketch[part] == sketch[part + lag]).mean(axis=1)
                # A sketch strays from the true similarity by more than this in one of 10,000 cases.
                error = 4 * np.sqrt(similarity * (1 - similarity) / np.minimum(SKETCH, n[part] / 2 + 1))
                near = alike >= similarity - error
                found.append((part[near], part[near] + lag, alike[near]))
    return tuple(np.concatenate([f[k] for f in found]) for k in range(3))


def _likely_links(rows: DataFrame, similarity: float) -> DataFrame:
    """For each document of a cell its smallest and its likeliest partner, enough to connect most groups."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            a, b, alike = _alike(table, similarity)
            keep = np.zeros(len(a), dtype=bool)
            for order in (np.lexsort((a, alike < similarity, b)), np.lexsort((a, -alike, b))):
                keep[order[np.diff(b[order], prepend=-1) != 0]] = True
            doc = table["doc"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(doc[a[keep]]), pa.array(doc[b[keep]])], names=["a", "b"])

    return _by_cell(rows.select("cell", "doc", "component", "n", "sketch")).mapInArrow(pairs, "a long, b long")


def _remaining_links(rows: DataFrame, texts: DataFrame, similarity: float, width: int) -> DataFrame:
    """True links between components that share a cell, as many as it takes to connect them."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            a, b, _ = _alike(table, similarity)
            for batch in table.select(["cell", "doc", "component"]).take(np.union1d(a, b)).to_batches():
                yield batch

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            cell, found = table["cell"].to_numpy(), []
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for a, b in zip(cuts, cuts[1:]):
                part = table.slice(a, b - a)
                sets = [s for text in part["text"].chunks for s in shingle_sets(text, width)]
                found += _connected(part["doc"].to_pylist(), part["component"].to_numpy().copy(), sets, similarity)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    likely = _by_cell(rows.select("cell", "doc", "component", "n", "sketch")).mapInArrow(near, "cell long, doc long, component long")
    return _by_cell(likely.join(texts, "doc").select("cell", "doc", "component", "text")).mapInArrow(links, "a long, b long")


def _connected(docs: list[int], component: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links between full sets that join two components, each of which is joined once."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts, links = np.concatenate([[0], np.cumsum(sizes)[:-1]]), []
    marked = np.zeros(int(flat.max()) + 1, dtype=np.int32)
    for k, start in enumerate(starts.tolist()):
        if (component == component[k]).all():
            continue
        own = flat[start : start + sizes[k]]
        marked[own] = 1
        both = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        for other in np.flatnonzero(100 * both >= round(100 * similarity) * (sizes + sizes[k] - both)).tolist():
            if component[other] != component[k]:
                links.append((docs[k], docs[other]))
                component[component == component[other]] = component[k]
    return links


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float, width: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    percent = round(100 * similarity)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(b.rename_columns(["a", "b", "text", "other"]) for b in batches):
            kept = []
            for x, y in zip(shingle_sets(batch["text"], width), shingle_sets(batch["other"], width)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    joined = (pairs.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
              .join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, leaf: int = LEAF) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have at least this Jaccard
    similarity; a component is named after its smallest ``doc_id``, and that
    document is kept. ``similarity`` is taken in whole percent. Documents
    without words are linked with nothing. Rows without a ``doc_id`` are left
    out, rows that repeat one count once, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    trees = trees_for(similarity)
    features = stored(docs.mapInArrow(_features(width, trees), "doc_id long, n long, digest binary, sketch binary, paths array<long>"), "features")
    classes = stored(features.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("doc")), "classes")
    sets = features.join(classes.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "doc")
    nodes = _nodes(sets.select("doc", "paths"), leaf, trees)
    sketches = sets.select("doc", "n", "sketch")

    # Nodes dealt into several cells get their smallest document in each of them.
    large = nodes.where("cells > 1")
    cells = large.select("whole", "cell").distinct()
    hubs = large.groupBy("whole").agg(F.min("doc").alias("doc"))
    first = nodes.select("cell", "doc").union(cells.join(hubs, "whole").select("cell", "doc")).distinct()
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    links = stored(_confirmed(_likely_links(first.join(sketches, "doc").withColumn("component", F.col("doc")), similarity), texts, similarity, width), "links")

    # Second pass: what the first links left apart, each pair of components that share a node.
    groups = components(links)
    placed = nodes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    split = placed.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(split.select("cell"), "cell", "left_semi").select("cell", "doc", "component")
    main = placed.where("cells > 1").join(hubs.withColumnRenamed("doc", "hub"), "whole").join(groups.selectExpr("node hub", "component main"), "hub", "left")
    strays = main.where("component <> coalesce(main, hub)").select("whole", "doc", "component", F.col("cell").alias("block"))
    blocks = strays.select("whole", "block").distinct()
    grid = (strays.join(cells, "whole").select(F.xxhash64("cell", "block").alias("cell"), "doc", "component")
            .union(placed.where("cells > 1").join(blocks, "whole").select(F.xxhash64("cell", "block").alias("cell"), "doc", "component")))
    more = _remaining_links(apart.union(grid.distinct()).join(sketches, "doc"), texts, similarity, width)
    groups = components(links.union(more))

    members = features.select("doc_id", "n", "digest").dropDuplicates(["doc_id"]).join(classes, ["digest", "n"], "left")
    return (members.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the whole ``documents`` table, at 85 percent."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), similarity=0.85)
