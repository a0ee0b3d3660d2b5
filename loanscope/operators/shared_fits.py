"""Many models trained together: every pass over the rows moves all models of all folds one step.

The rows of all training folds lie in one table with their fold's number. In a
pass each task adds up what its rows say about every model that is still being
fitted, and Spark sums these numbers over the tasks; the driver holds only models.

* ``LinearModel`` covers logistic regression and support vector machines, fitted
  by Newton steps. Kernels become features through landmark rows (Nystroem's
  method): products of these features equal the kernel between landmarks and
  come nearer to it elsewhere the more landmarks there are.
* ``Network`` is a feed-forward network with six hidden layers. In a pass each
  task takes several optimiser steps on its own rows, and the weights are then
  averaged by the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.operators.sampling import hash_order
from loanscope.session import materialize

Folds = list[tuple[int, DataFrame, DataFrame]]
Rows = tuple[np.ndarray, np.ndarray, np.ndarray]

ROWS_A_TASK = 50_000
LANDMARKS = 64
NEWTON_STEPS = 500
HALVINGS = 40
LENGTHS = 0.5 ** np.arange(1, HALVINGS + 1)
HIDDEN = (3, 5, 8, 13, 21, 34)
PASSES, STEPS, PATIENCE, RATE = 20, 20, 5, 0.01


def stacked(tables: list[tuple[int, DataFrame]], key: str, label: str) -> DataFrame:
    """The rows of all folds in one table; a tenth of them, by their key, is ``held`` for early stopping.

    Each fold has tasks of its own, so its models are worked on beside those of the others.
    """
    held = F.pmod(hash_order(F.col(key), 7), F.lit(10)) == 0
    numbered = [t.select(F.lit(fold).alias("fold"), F.col(key).cast("long").alias("key"), F.col(label).cast("double").alias("label"), held.alias("held"), "features") for fold, t in tables]
    parts = 1 + reduce(DataFrame.unionByName, numbered).count() // (len(tables) * ROWS_A_TASK)
    return materialize(reduce(DataFrame.unionByName, (t.coalesce(parts) for t in numbered)))


def _by_fold(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Rows]]:
    """For each fold the places of its rows, and their features, labels and held marks."""
    folds, lists = batch["fold"].to_numpy(), batch["features"]
    label, held = batch["label"].to_numpy(), batch["held"].to_numpy(zero_copy_only=False)
    for fold in np.unique(folds).tolist():
        at = np.flatnonzero(folds == fold)
        yield fold, at, (lists.take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1), label[at], held[at])


def summed(rows: DataFrame, part: Callable[[int, Rows], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each number that ``part`` returns for some fold's rows, the sum of its arrays over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, _, found in _by_fold(batch):
                for model, values in part(fold, found).items():
                    total[model] = total[model] + values if model in total else values
        yield from packed(total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for model, values in unpacked(batch):
                total[model] = total[model] + values if model in total else values
        yield from packed(total)

    def packed(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for model, values in total.items():
            yield pa.record_batch([pa.array([model], pa.int64()), pa.array([np.asarray(values, dtype=float).tobytes()], pa.binary())], names=["model", "sums"])

    def unpacked(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        return ((model, np.frombuffer(values)) for model, values in zip(table["model"].to_pylist(), table["sums"].to_pylist()))

    schema = "model long, sums binary"
    return dict(unpacked(rows.mapInArrow(add, schema).repartition("model").mapInArrow(merge, schema).toArrow()))


@dataclass(frozen=True)
class Kernel:
    """Features whose products stand for a kernel: values at landmark rows times the inverse root of theirs."""

    landmarks: np.ndarray
    root: np.ndarray
    name: str
    gamma: float
    degree: int
    offset: float

    @staticmethod
    def values(a: np.ndarray, b: np.ndarray, name: str, gamma: float, degree: int, offset: float) -> np.ndarray:
        if name == "rbf":
            return np.exp(-gamma * ((a[:, None] - b) ** 2).sum(2))
        product = gamma * (a @ b.T) + offset
        return np.tanh(product) if name == "sigmoid" else product**degree

    @classmethod
    def fitted(cls, landmarks: np.ndarray, name: str, gamma: float = 0.0, degree: int = 1, offset: float = 0.0) -> Kernel:
        size, directions = np.linalg.eigh(cls.values(landmarks, landmarks, name, gamma, degree, offset))
        good = size > 1e-9 * max(size.max(initial=0.0), 1e-300)
        return cls(landmarks, directions[:, good] / np.sqrt(size[good]), name, gamma, degree, offset)

    @property
    def width(self) -> int:
        return self.root.shape[1]

    def features(self, rows: np.ndarray) -> np.ndarray:
        return self.values(rows, self.landmarks, self.name, self.gamma, self.degree, self.offset) @ self.root


@dataclass(frozen=True)
class Chosen:
    """Some of the features as they are."""

    columns: tuple[int, ...]

    @property
    def width(self) -> int:
        return len(self.columns)

    def features(self, rows: np.ndarray) -> np.ndarray:
        return rows[:, self.columns]


@dataclass
class LinearModel:
    """Models of one fold on the same features; each has its cost of errors, penalty and class weights."""

    fold: int
    points: list[int]
    loss: str
    cost: np.ndarray
    penalty: np.ndarray
    weights: np.ndarray
    mapping: Kernel | Chosen | None = None

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        mapped = rows if self.mapping is None else self.mapping.features(rows)
        return np.hstack([mapped, np.ones((len(rows), 1))])

    def sums(self, rows: Rows, at: np.ndarray, step: np.ndarray) -> np.ndarray:
        """Loss, gradient and curvature of all these models for coefficients ``at``, which end ``step``.

        The losses after each of HALVINGS shorter steps come first.
        """
        x, label = self.inputs(rows[0]), rows[1][:, None]
        score, weight = x @ at.T, self.weights[:, label[:, 0].astype(int)].T * self.cost
        if self.loss == "logistic":
            chance = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
            slope, bend = chance - label, chance * (1 - chance)
        else:
            side = 2 * label - 1
            short = np.maximum(1 - side * score, 0)
            slope, bend = -2 * side * short, 2.0 * (short > 0)
        curve = np.stack([(x.T * w) @ x for w in (weight * bend).T])
        half = np.triu_indices(x.shape[1])
        back = x @ step.T
        losses = [(weight * self.losses(score - (1 - length) * back, label)).sum(0) for length in (*LENGTHS, 1.0)]
        return np.concatenate([*losses, ((weight * slope).T @ x).ravel(), curve[:, half[0], half[1]].ravel()])

    def losses(self, score: np.ndarray, label: np.ndarray) -> np.ndarray:
        if self.loss == "logistic":
            return np.logaddexp(0, score) - label * score
        return np.maximum(1 - (2 * label - 1) * score, 0) ** 2


def fit_linear(rows: DataFrame, models: list[LinearModel], sizes: list[int]) -> list[np.ndarray]:
    """Coefficients of all models by damped Newton steps; ``sizes`` gives the number of features of each.

    A pass also tries shorter steps, so that a step that was too long is made good in the next pass.
    """
    best = [np.zeros((len(m.points), size + 1)) for m, size in zip(models, sizes)]
    step, value = [b.copy() for b in best], [np.full(len(m.points), np.inf) for m in models]
    active = list(range(len(models)))
    for _ in range(NEWTON_STEPS):
        trial = {k: best[k] + step[k] for k in active}
        moving = [(k, models[k], trial[k], step[k]) for k in active]  # tasks get only what is still fitted
        found = summed(rows, lambda fold, part: {k: model.sums(part, at, by) for k, model, at, by in moving if model.fold == fold})
        unfinished = []
        for k in active:
            m, size, at = len(models[k].points), sizes[k] + 1, trial[k]
            if k not in found:
                continue
            shorter, loss, slope, curve = np.split(found[k], [m * HALVINGS, m * (HALVINGS + 1), m * (HALVINGS + 1) + m * size])
            free = np.append(np.ones(sizes[k]), 0.0) * models[k].penalty[:, None]
            total = loss + (free * at**2).sum(1) / 2
            slope = slope.reshape(m, size) + free * at
            half = np.triu_indices(size)
            full = np.zeros((m, size, size))
            full[:, half[0], half[1]] = full[:, half[1], half[0]] = curve.reshape(m, -1)
            curve = full + free[:, :, None] * np.eye(size)
            better = total <= value[k] + 1e-9 * (1 + total)  # sums over tasks differ in their last digits
            # Scaled to a unit diagonal, since features may differ by orders of magnitude.
            unit = 1 / np.sqrt(np.maximum(np.diagonal(curve, axis1=1, axis2=2), 1e-12))
            curve = curve * unit[:, :, None] * unit[:, None] + 1e-9 * np.eye(size)
            move = -np.linalg.solve(curve, (slope * unit)[:, :, None])[:, :, 0] * unit
            best[k][better], value[k] = at[better], np.where(better, total, value[k])
            gain = -(slope * move).sum(1)
            tried = best[k] + LENGTHS[:, None, None] * step[k]
            least = (shorter.reshape(HALVINGS, m) + (free * tried**2).sum(2) / 2).argmin(0)
            step[k] = np.where(better[:, None], move, step[k] * LENGTHS[least][:, None])
            step[k][better & (gain < 1e-7 * (1 + total))] = 0
            step[k][abs(step[k]).max(1) < 1e-12] = 0
            if step[k].any():
                unfinished.append(k)
        active = unfinished
        if not active:
            break
    return best


def scored(rows: DataFrame, score: Callable[[int, np.ndarray], Iterator[tuple[int, np.ndarray, float]]], key: str, label: str) -> DataFrame:
    """One row per row and model of its fold: the score, and 1 where it passes the model's limit."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, at, (features, labels, _) in _by_fold(batch):
                keys = batch["key"].take(pa.array(at))
                for point, values, limit in score(fold, features):
                    yield pa.record_batch([np.full(len(at), point, np.int32), np.full(len(at), fold, np.int32), keys, labels.astype(np.int32), values, (values > limit).astype(float)], names=["point", "fold", key, label, "score", "prediction"])

    return rows.mapInArrow(task, f"point int, fold int, {key} long, {label} int, score double, prediction double")


def _balanced(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each fold the weight of both classes: rows / (classes x rows of the class)."""
    counts = summed(rows, lambda fold, part: {fold: np.bincount(part[1].astype(int), minlength=2).astype(float)})
    return {fold: n.sum() / np.maximum((n > 0).sum() * n, 1) for fold, n in counts.items()}


def score_linear(folds: Folds, points: list[tuple[int, dict]], kernels: bool, key: str = "loan_id", label: str = "status", landmarks: int = LANDMARKS) -> DataFrame:
    """Fit logistic regressions, or support vector machines with ``kernels``, at all ``points`` on every fold.

    The score is the probability of class 1, for support vectors the signed
    margin. A point with ``columns`` uses only the features at these places.
    """
    rows, valid = stacked([(f, t) for f, t, _ in folds], key, label), stacked([(f, v) for f, _, v in folds], key, label)
    balanced, models, sizes = _balanced(rows), [], []
    order = Window.partitionBy("fold").orderBy(hash_order(F.col("key"), 0), "key")
    marks: dict[int, list] = {}
    for r in rows.withColumn("at", F.row_number().over(order)).where(F.col("at") <= (landmarks if kernels else 1)).orderBy("fold", "at").select("fold", "features").collect():
        marks.setdefault(r.fold, []).append(r.features)
    shapes: dict[tuple, list[tuple[int, dict]]] = {}
    for pid, p in points:
        shapes.setdefault((p.get("kernel", "linear"), p.get("gamma", 0.0), p.get("degree", 1), p.get("coef0", 0.0), p.get("columns")), []).append((pid, p))
    for fold, found in marks.items():
        near = np.array(found, dtype=float)
        widths = {"auto": 1 / near.shape[1], "scale": 1 / (near.shape[1] * max(near.var(), 1e-12))}
        for (name, gamma, degree, offset, columns), members in shapes.items():
            mapping = Chosen(columns) if columns else None
            if name != "linear":
                mapping = Kernel.fitted(near, name, widths.get(gamma, gamma), degree, offset)
            cost = np.array([p.get("C", 1.0) for _, p in members])
            penalty = np.array([0.0 if p.get("penalty") == "none" else 1.0 for _, p in members])
            weights = np.array([balanced[fold] if p["class_weight"] == "balanced" else np.ones(2) for _, p in members])
            models.append(LinearModel(fold, [pid for pid, _ in members], "hinge" if kernels else "logistic", cost, penalty, weights, mapping))
            sizes.append(near.shape[1] if mapping is None else mapping.width)
    fits = list(zip(models, fit_linear(rows, models, sizes)))

    def score(fold: int, features: np.ndarray) -> Iterator[tuple[int, np.ndarray, float]]:
        for model, at in fits:
            if model.fold == fold:
                margins = model.inputs(features) @ at.T
                values = margins if kernels else 1 / (1 + np.exp(-np.clip(margins, -700, 700)))
                yield from zip(model.points, values.T, [0.0 if kernels else 0.5] * len(model.points))

    return scored(valid, score, key, label)


def linear_weights(rows: DataFrame, cost: float, key: str = "loan_id", label: str = "status") -> tuple[list[float], float]:
    """Weights and intercept of a logistic regression with equally heavy classes; ``cost`` is the inverse strength of its penalty."""
    numbered, width = stacked([(0, rows)], key, label), len(rows.first().features)
    model = LinearModel(0, [0], "logistic", np.array([cost]), np.array([1.0]), np.array([_balanced(numbered)[0]]), None)
    found = fit_linear(numbered, [model], [width])[0]
    # The margin of nothing is the intercept, that of one unit of a feature adds its weight.
    margins = (model.inputs(np.vstack([np.zeros(width), np.eye(width)])) @ found.T)[:, 0]
    return (margins[1:] - margins[0]).tolist(), float(margins[0])


ACTIVATIONS: dict[str, tuple[Callable, Callable]] = {
    "identity": (lambda z: z, lambda a: np.ones_like(a)),
    "logistic": (lambda z: 1 / (1 + np.exp(-np.clip(z, -700, 700))), lambda a: a * (1 - a)),
    "tanh": (np.tanh, lambda a: 1 - a**2),
    "relu": (lambda z: np.maximum(z, 0), lambda a: (a > 0).astype(float)),
}


@dataclass(frozen=True)
class Network:
    """A feed-forward network whose single output is the probability of class 1; its weights are one flat array."""

    inputs: int
    activation: str
    hidden: tuple[int, ...] = HIDDEN

    @property
    def shapes(self) -> list[tuple[int, int]]:
        sizes = (self.inputs, *self.hidden, 1)
        return [(a + 1, b) for a, b in zip(sizes, sizes[1:])]

    def start(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        layers = [rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)) for shape in self.shapes]
        return np.concatenate([layer.ravel() for layer in layers])

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([a * b for a, b in self.shapes])
        return [w.reshape(shape) for w, shape in zip(np.split(weights, ends[:-1]), self.shapes)]

    def _values(self, layers: list[np.ndarray], rows: np.ndarray) -> list[np.ndarray]:
        values = [rows]
        for k, layer in enumerate(layers):
            sums = values[-1] @ layer[:-1] + layer[-1]
            values.append(sums if k == len(layers) - 1 else ACTIVATIONS[self.activation][0](sums))
        return values

    def margins(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._values(self._layers(weights), rows)[-1][:, 0]

    def loss(self, weights: np.ndarray, rows: np.ndarray, label: np.ndarray) -> float:
        margin = self.margins(weights, rows)
        return float((np.logaddexp(0, margin) - label * margin).sum())

    def gradient(self, weights: np.ndarray, rows: np.ndarray, label: np.ndarray) -> np.ndarray:
        layers = self._layers(weights)
        values = self._values(layers, rows)
        error, out = 1 / (1 + np.exp(-np.clip(values[-1], -700, 700))) - label[:, None], []
        for k in range(len(layers) - 1, -1, -1):
            out.append(np.vstack([values[k].T @ error, error.sum(0)]).ravel())
            if k:
                error = (error @ layers[k][:-1].T) * ACTIVATIONS[self.activation][1](values[k])
        return np.concatenate(out[::-1])

    def steps(self, weights: np.ndarray, rows: np.ndarray, label: np.ndarray, count: int, rate: float) -> np.ndarray:
        """``count`` steps of the Adam optimiser on successive blocks of the rows."""
        blocks = max(1, min(count, len(rows) // 64))
        weights, mean, square = weights.copy(), np.zeros_like(weights), np.zeros_like(weights)
        for k in range(count):
            slope = self.gradient(weights, rows[k % blocks :: blocks], label[k % blocks :: blocks]) / len(rows[k % blocks :: blocks])
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weights -= rate * (mean / (1 - 0.9 ** (k + 1))) / (np.sqrt(square / (1 - 0.999 ** (k + 1))) + 1e-8)
        return weights


def score_networks(folds: Folds, points: list[tuple[int, dict]], key: str = "loan_id", label: str = "status", seed: int = 0) -> DataFrame:
    """Fit a network at all ``points`` on every fold and score the validation rows.

    With early stopping the held tenth of the training rows judges each pass,
    training ends after PATIENCE passes without progress, and the best weights count.
    """
    rows, valid = stacked([(f, t) for f, t, _ in folds], key, label), stacked([(f, v) for f, _, v in folds], key, label)
    width = {r.fold: r.width for r in rows.groupBy("fold").agg(F.max(F.size("features")).alias("width")).collect()}
    runs = [(fold, pid, Network(size, p["activation"]), p["early_stopping"]) for fold, size in sorted(width.items()) for pid, p in points]
    weights = [net.start(seed) for _, _, net, _ in runs]
    best, least, since = list(weights), [np.inf] * len(runs), [0] * len(runs)
    active = set(range(len(runs)))
    for _ in range(PASSES):

        def part(fold: int, found: Rows) -> dict[int, np.ndarray]:
            out = {}
            for k in active:
                own, _, net, early = runs[k]
                use = ~found[2] if early else np.ones(len(found[1]), dtype=bool)
                if own == fold:
                    judged = net.loss(weights[k], found[0][~use], found[1][~use])
                    moved = net.steps(weights[k], found[0][use], found[1][use], STEPS, RATE) if use.any() else weights[k]
                    out[k] = np.concatenate([[use.sum(), (~use).sum(), judged], use.sum() * moved])
            return out

        for k, (used, held, judged, *total) in summed(rows, part).items():
            if held and judged < least[k]:
                least[k], best[k], since[k] = judged, weights[k], 0
            elif held:
                since[k] += 1
            if used:
                weights[k] = np.array(total) / used
            if not held:
                best[k] = weights[k]
            if not used or since[k] >= PATIENCE:
                active.discard(k)
        if not active:
            break

    def score(fold: int, features: np.ndarray) -> Iterator[tuple[int, np.ndarray, float]]:
        for (own, pid, net, _), at in zip(runs, best):
            if own == fold:
                yield pid, 1 / (1 + np.exp(-np.clip(net.margins(at, features), -700, 700))), 0.5

    return scored(valid, score, key, label)
