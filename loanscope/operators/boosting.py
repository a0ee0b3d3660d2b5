"""Boosted trees of many settings and folds trained together.

* ``score_boosting`` is for few shallow trees: a pass over the rows grows one level
  of the current tree of every model. In a pass each task sums the targets of its
  rows by node, feature and bin for all models, and the best splits follow from
  the sums over all tasks.
* ``score_deep_boosting`` is for many deep trees, whose sums would outgrow the
  rows: each setting of each fold is a task of its own, which holds the fold's
  rows. Folds of more than FOLD_ROWS rows are left to distributed fits.

Feature values are dealt into bins. Targets, node values and the choice of splits
are those of MLlib's gradient-boosted trees on logistic loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.shared_fits import Folds, Rows, scored, stacked, summed

BINS = 32
FOLD_ROWS = 100_000
_NODES_AT_ONCE = 256


def bin_limits(rows: DataFrame) -> dict[int, list[np.ndarray]]:
    """For each fold and feature the upper end of every bin but the last, halfway between two of its values."""
    shares = [k / (BINS - 1) for k in range(BINS)]
    values = rows.select("fold", F.posexplode("features").alias("feature", "value"))
    found = values.groupBy("fold", "feature").agg(F.percentile_approx("value", shares, 10_000).alias("limits"))
    limits: dict[int, list[np.ndarray]] = {}
    for r in found.orderBy("fold", "feature").collect():
        ends = np.unique(r.limits)
        limits.setdefault(r.fold, []).append((ends[:-1] + ends[1:]) / 2)
    return limits


def binned(limits: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(at, rows[:, k]) for k, at in enumerate(limits)])


def _variance(count: np.ndarray, total: np.ndarray, squares: np.ndarray) -> np.ndarray:
    count = np.maximum(count, 1)
    return (squares - total * total / count) / count


@dataclass
class Tree:
    """Split feature (-1 at leaves), last bin of the left side and value of each node; the children of k are 2k + 1 and 2k + 2."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        size = 2 ** (depth + 1) - 1
        return cls(np.full(size, -1), np.zeros(size, dtype=int), np.zeros(size))

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The lowest node that each row reaches."""
        at, rows = np.zeros(len(bins), dtype=int), np.arange(len(bins))
        while (self.feature[at] >= 0).any():
            feature = self.feature[at]
            at = np.where(feature >= 0, 2 * at + 1 + (bins[rows, feature] > self.limit[at]), at)
        return at


@dataclass
class Booster:
    """The trees of one fold for one setting; each point uses the first of them, as many as it has rounds."""

    fold: int
    rounds: dict[int, int]
    rate: float
    depth: int
    min_rows: int
    min_gain: float
    trees: list[Tree] = field(default_factory=list)

    def margins(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """The margin before the first tree and after each one."""
        total = np.zeros(len(bins))
        yield total
        for k, tree in enumerate(self.trees):
            total = total + (self.rate if k else 1.0) * tree.value[tree.nodes(bins)]
            yield total

    def sums(self, bins: np.ndarray, label: np.ndarray, level: int) -> np.ndarray:
        """Rows, targets and squared targets by node of the newest tree's lowest level, feature and bin."""
        side, first = 2 * label - 1, 2**level - 1
        *_, margin, _ = self.margins(bins)
        target = side if len(self.trees) == 1 else 4 * side / (1 + np.exp(np.clip(2 * side * margin, -700, 700)))
        node = self.trees[-1].nodes(bins) - first
        here, width = node >= 0, bins.shape[1]
        cells = ((node[here, None] * width + np.arange(width)) * BINS + bins[here]).ravel()
        size = 2**level * width * BINS
        return np.concatenate([np.bincount(cells, np.repeat(target[here] ** power, width), size) for power in range(3)])

    def split(self, sums: np.ndarray, level: int) -> None:
        """Split the nodes of the lowest level where that lowers the variance of their targets most."""
        tree, sums = self.trees[-1], sums.reshape(3, 2**level, -1, BINS)
        below = sums.cumsum(3)
        whole = below[:, :, :1, -1:]
        (left, left_sum, _), (right, right_sum, _), (n, s, _) = below, whole - below, whole
        # Written as in MLlib, so that equally good splits are told apart in the same way.
        gain = _variance(*whole) - left / np.maximum(n, 1) * _variance(*below) - right / np.maximum(n, 1) * _variance(*(whole - below))
        gain[(left < self.min_rows) | (right < self.min_rows)] = -np.inf
        for k, best in enumerate(gain.reshape(len(gain), -1).argmax(1)):
            at, (feature, limit) = 2**level - 1 + k, divmod(int(best), BINS)
            if level == 0:
                tree.value[at] = s[k, 0, 0] / max(n[k, 0, 0], 1)
            if gain[k, feature, limit] > 1e-12 and gain[k, feature, limit] >= self.min_gain:
                tree.feature[at], tree.limit[at] = feature, limit
                tree.value[2 * at + 1] = left_sum[k, feature, limit] / left[k, feature, limit]
                tree.value[2 * at + 2] = right_sum[k, feature, limit] / right[k, feature, limit]


def score_boosting(folds: Folds, points: list[tuple[int, dict]], key: str = "loan_id", label: str = "status") -> DataFrame:
    """Fit boosted trees at all ``points`` on every fold and score the validation rows.

    Points that differ only in their rounds share one fit.
    """
    rows, valid = stacked([(f, t) for f, t, _ in folds], key, label), stacked([(f, v) for f, _, v in folds], key, label)
    limits = bin_limits(rows)
    shapes: dict[tuple, dict[int, int]] = {}
    for pid, p in points:
        shapes.setdefault((p["learning_rate"], p["max_depth"], p.get("min_leaf", 1), p.get("min_gain", 0.0)), {})[pid] = p["rounds"]
    models = [Booster(fold, rounds, *shape) for fold in limits for shape, rounds in shapes.items()]
    for done in range(max(p["rounds"] for _, p in points)):
        growing = {k: m for k, m in enumerate(models) if max(m.rounds.values()) > done}
        for m in growing.values():
            m.trees.append(Tree.empty(m.depth))
        for level in range(max(m.depth for m in growing.values())):

            def part(fold: int, found: Rows) -> dict[int, np.ndarray]:
                bins = binned(limits[fold], found[0])
                return {k: m.sums(bins, found[1], level) for k, m in growing.items() if m.fold == fold and m.depth > level}

            for k, sums in summed(rows, part).items():
                models[k].split(sums, level)

    def score(fold: int, features: np.ndarray) -> Iterator[tuple[int, np.ndarray, float]]:
        bins = binned(limits[fold], features)
        for m in models:
            if m.fold == fold:
                margins = list(m.margins(bins))
                for pid, rounds in m.rounds.items():
                    yield pid, 1 / (1 + np.exp(-np.clip(2 * margins[rounds], -700, 700))), 0.5

    return scored(valid, score, key, label)


def value_limits(values: np.ndarray) -> np.ndarray:
    """The upper ends of the bins but the last: halfway between neighbours, or nearest to equal shares of the rows if there are too many."""
    found, counts = np.unique(values, return_counts=True)
    between = (found[:-1] + found[1:]) / 2
    if len(between) < BINS:
        return between
    share, chosen, below = len(values) / BINS, [], counts.cumsum()
    for k in range(len(between)):
        target = share * (len(chosen) + 1)
        if abs(below[k] - target) < abs(below[k + 1] - target):
            chosen.append(k)
    return between[chosen]


def _best_splits(node: np.ndarray, bins: np.ndarray, target: np.ndarray, count: int, min_rows: int) -> tuple[np.ndarray, ...]:
    """For each of ``count`` nodes the best split: gain, feature, last bin of the left side, and value, rows and variance of both sides."""
    width = bins.shape[1]
    cells = ((node[:, None] * width + np.arange(width)) * BINS + bins).ravel()
    below = np.stack([np.bincount(cells, np.repeat(target**power, width), count * width * BINS) for power in range(3)]).reshape(3, count, width, BINS).cumsum(3)
    whole = below[..., -1:]
    above = whole - below
    n, left, right = np.maximum(whole[0], 1), _variance(*below), _variance(*above)
    gain = _variance(*whole[:, :, :1]) - below[0] / n * left - above[0] / n * right
    gain[(below[0] < min_rows) | (above[0] < min_rows)] = -np.inf
    best = gain.reshape(count, -1).argmax(1)
    at = (np.arange(count), *np.divmod(best, BINS))
    sides = [np.stack([a[at], b[at]], 1) for a, b in ((below[1] / np.maximum(below[0], 1), above[1] / np.maximum(above[0], 1)), (below[0], above[0]), (left, right))]
    return gain[at], at[1], at[2], *sides


def tree_values(bins: np.ndarray, target: np.ndarray, depth: int, min_rows: int, min_gain: float) -> tuple[np.ndarray, int]:
    """What a tree fitted to ``target`` gives each row, and its depth. Rows beyond the targets are only passed down the tree."""
    value, node = np.full(len(bins), target.mean()), np.zeros(len(bins), dtype=int)
    count = 1
    for level in range(depth):
        fitted = np.flatnonzero(node[: len(target)] >= 0)
        fitted = fitted[np.argsort(node[fitted], kind="stable")]
        parts = []
        for first in range(0, count, _NODES_AT_ONCE):
            last = min(first + _NODES_AT_ONCE, count)
            rows = fitted[slice(*np.searchsorted(node[fitted], (first, last)))]
            parts.append(_best_splits(node[rows] - first, bins[rows], target[rows], last - first, min_rows))
        gain, feature, limit, values, sizes, variances = (np.concatenate(p) for p in zip(*parts))
        split = (gain > 1e-12) & (gain >= min_gain)
        if not split.any():
            return value, level
        rows = np.flatnonzero(node >= 0)
        rows = rows[split[node[rows]]]
        above = node[rows]
        side = (bins[rows, feature[above]] > limit[above]).astype(int)
        value[rows] = values[above, side]
        # Nodes without variance or with too few rows for two sides stay leaves.
        open_ = split[:, None] & (sizes >= 2 * min_rows) & (variances > 1e-12)
        number = np.where(open_, open_.cumsum().reshape(open_.shape) - 1, -1)
        node[:] = -1
        node[rows] = number[above, side]
        count = int(open_.sum())
        if not count:
            return value, level + 1
    return value, depth


def boosted_margins(bins: np.ndarray, label: np.ndarray, rounds: int, rate: float, depth: int, min_rows: int, min_gain: float) -> tuple[np.ndarray, int]:
    """Margins of the rows beyond the labelled ones after each round, and the depth of the deepest tree."""
    side, margin, margins, deepest = 2.0 * label - 1, np.zeros(len(bins)), [], 0
    for k in range(rounds):
        target = 4 * side / (1 + np.exp(np.clip(2 * side * margin[: len(side)], -700, 700))) if k else side
        value, reached = tree_values(bins, target, depth, min_rows, min_gain)
        margin = margin + (rate if k else 1.0) * value
        margins.append(margin[len(side) :])
        deepest = max(deepest, reached)
    return np.array(margins), deepest


def score_deep_boosting(folds: Folds, points: list[tuple[int, dict]], key: str = "loan_id", label: str = "status") -> DataFrame | None:
    """Fit boosted trees at all ``points`` on every fold and score the validation rows; None if a fold is too large for one task.

    Points that differ only in rounds or depth share a task. The greatest depth is
    fitted first; if its trees stay within the next depth, that one gives the same model.
    """
    tables = [t.select(F.lit(fold).alias("fold"), F.struct(F.lit(asked).alias("asked"), F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"), "features").alias("row"))
              for fold, train, valid in folds for asked, t in ((False, train), (True, valid))]
    rows = reduce(DataFrame.unionByName, tables)
    if rows.groupBy("fold").count().agg(F.max("count")).first()[0] > FOLD_ROWS:
        return None
    shapes: dict[tuple, list[tuple[int, int, int]]] = {}
    for pid, p in points:
        shapes.setdefault((p["learning_rate"], p.get("min_child", 1), p.get("min_gain", 0.0)), []).append((pid, p["max_depth"], p["rounds"]))
    settings = list(shapes.items())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, setting, found in zip(batch["fold"].to_pylist(), batch["setting"].to_pylist(), batch["rows"]):
                table = pa.Table.from_struct_array(found.values).sort_by([("asked", "ascending"), ("key", "ascending")]).combine_chunks()
                asked, labels = table["asked"].to_numpy(), table["label"].to_numpy()
                count = int((~asked).sum())
                if count in (0, len(asked)):
                    continue
                features = table["features"].combine_chunks().flatten().to_numpy().reshape(len(asked), -1)
                bins = binned([value_limits(v) for v in features[:count].T], features)
                (rate, min_rows, min_gain), members = settings[setting]
                deepest = None
                for depth in sorted({m[1] for m in members}, reverse=True):
                    if deepest is None or deepest > depth:
                        margins, deepest = boosted_margins(bins, labels[:count], max(m[2] for m in members), rate, depth, min_rows, min_gain)
                    for pid, _, rounds in (m for m in members if m[1] == depth):
                        chance = 1 / (1 + np.exp(-np.clip(2 * margins[rounds - 1], -700, 700)))
                        yield pa.record_batch([np.full(len(chance), pid, np.int32), np.full(len(chance), fold, np.int32), table["key"].to_numpy()[count:], labels[count:], chance, (chance > 0.5).astype(float)],
                                              names=["point", "fold", key, label, "score", "prediction"])

    whole = rows.groupBy("fold").agg(F.collect_list("row").alias("rows"))
    work = whole.crossJoin(rows.sparkSession.range(len(settings)).select(F.col("id").alias("setting"))).repartition(len(folds) * len(settings))
    return work.mapInArrow(fit, f"point int, fold int, {key} long, {label} int, score double, prediction double")
