"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's own vector is the mean of
the random vectors of its neighbours, gathered from the training texts, and a
document is the mean of its words. Words are taken twice: as written, and as a
shape that only tells letters, capitals, digits and marks, in which a repeated
word is a shape of its own. A two-layer network turns the pooled vector into a
probability, and a temperature fitted on texts it did not train on calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.shingles import flat, mixed, text_groups, word_hashes
from loanscope.llm.storage import stored

#: At most about this many labelled documents are used for training.
SAMPLE = 12_000
#: Words share a fixed number of vectors, so the model has the same size for every corpus.
WORDS, SHAPES, WIDTH = 1 << 14, 1 << 12, 48
HIDDEN, EPOCHS, KEEP_FROM = 32, 60, 0.7

_SHAPE = np.frombuffer(bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256)), b"\x01" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128), np.uint8)


def _random_vectors() -> np.ndarray:
    """Two entries of +1 and two of -1 per word."""
    places = np.argsort(np.random.default_rng(11).random((WORDS + SHAPES, WIDTH), dtype=np.float32), axis=1)[:, :4]
    vectors = np.zeros((WORDS + SHAPES, WIDTH), dtype=np.float32)
    np.put_along_axis(vectors, places, np.array([[1, 1, -1, -1]], dtype=np.float32), axis=1)
    return vectors


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector numbers of all words and of their shapes, and each text's first word."""
    data, bounds = flat(texts)
    words, first = word_hashes(data, bounds)
    shapes, _ = word_hashes(_SHAPE[data], bounds)
    again = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    shapes = np.where(again, np.uint64(1), shapes)
    return (words % np.uint64(WORDS)).astype(np.int64), (shapes % np.uint64(SHAPES)).astype(np.int64) + WORDS, first


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector and the mean shape vector of each text; zeros without words."""
    words, shapes, first = _tokens(texts)
    out = np.zeros((len(texts), 2 * WIDTH), dtype=np.float32)
    for k, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
        if b > a:
            for side, numbers in enumerate((words, shapes)):
                kinds, counts = np.unique(numbers[a:b], return_counts=True)
                out[k, side * WIDTH : (side + 1) * WIDTH] = counts @ vectors[kinds] / (b - a)
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text."""
        return _sigmoid(_logits(self.layers, (_pooled(texts, self.vectors) - self.mean) / self.scale) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logits(layers: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.tanh(x @ layers[0] + layers[1]) @ layers[2] + layers[3]


def _train(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Fit the network with Adam on the mean log loss."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            hidden = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (_sigmoid(hidden @ layers[2] + layers[3]) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for w, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    Rows with another or no label are ignored. From more than ``sample`` rows an
    even share is drawn by a hash of ``doc_id``. Labels of one kind give every
    text that label; without any labelled text nothing speaks against a text, so all are good.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").alias("label")).dropDuplicates(["doc_id"])
    part = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    # The sample bounds this broadcast.
    rows = stored(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id"), "quality-sample").coalesce(6)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, sums, counts = _random_vectors(), np.zeros((WORDS + SHAPES, WIDTH), np.float32), np.zeros(WORDS + SHAPES, np.float32)
        for batch in text_groups(batches):
            words, shapes, first = _tokens(batch["text"])
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for numbers in (words, shapes):
                for lag in (1, 2):
                    near = np.flatnonzero(owner[lag:] == owner[:-lag])
                    for a, b in ((near, near + lag), (near + lag, near)):
                        order = np.argsort(numbers[a], kind="stable")
                        kinds, start = np.unique(numbers[a][order], return_index=True)
                        if len(kinds):
                            sums[kinds] += np.add.reduceat(random[shapes[b][order]] + random[numbers[b][order]], start)
                            counts[kinds] += np.diff(np.append(start, len(order)))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()]), pa.array([counts.tobytes()])], names=["sums", "counts"])

    # At most six tables of fixed size reach the driver.
    parts = rows.mapInArrow(contexts, "sums binary, counts binary").collect()
    size = (WORDS + SHAPES, WIDTH)
    sums = sum((np.frombuffer(p.sums, np.float32).reshape(size) for p in parts), np.zeros(size, np.float32))
    vectors = sums / np.maximum(1, sum((np.frombuffer(p.counts, np.float32) for p in parts), np.zeros(size[0], np.float32)))[:, None]
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            x = _pooled(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["label"].cast(pa.int32()), pa.array([r.tobytes() for r in x])], names=["doc_id", "label", "x"])

    known = rows.mapInArrow(pooled, "doc_id long, label int, x binary").toPandas().sort_values("doc_id")
    if known["label"].nunique() < 2:
        always = -30.0 if known["label"].eq(0).any() else 30.0
        return QualityModel(vectors, np.zeros(1), np.ones(1), [np.zeros((2 * WIDTH, 1)), np.zeros(1), np.zeros(1), np.array([always])], 1.0)
    x, y = np.frombuffer(b"".join(known["x"]), np.float32).reshape(len(known), -1), known["label"].to_numpy(float)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x, aside = (x - mean) / scale, np.arange(len(x)) % 5 == 4
    if aside.sum() == 0:
        aside[:] = True
    layers = _train(x[~aside] if (~aside).any() else x, y[~aside] if (~aside).any() else y)
    logits = _logits(layers, x[aside])
    loss = lambda t: -np.mean(np.where(y[aside] == 1, np.log(_sigmoid(logits / t)), np.log(_sigmoid(-logits / t))))
    return QualityModel(vectors, mean, scale, layers, min(np.geomspace(0.25, 8, 60), key=loss))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every row of ``docs``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            score = shared.value.score(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score, pa.float64()), pa.array((score >= KEEP_FROM).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents whose labels are never learned, a quarter of all."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table with a model learned from ``labels``."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train_quality(docs, labels.where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
