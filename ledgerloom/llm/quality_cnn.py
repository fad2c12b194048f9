"""Text quality from a small convolutional network over bytes, written in numpy.

Each text is cut into overlapping chunks that cover all of it.  Learned
filters run over a chunk's bytes, each filter keeps its strongest response
(max pooling), and the chunks' scores are averaged into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.common import fold_of, labelled_sample, table, text_pieces

CHUNK, OVERLAP = 512, 64
WIDTH, FILTERS = 6, 16
# What the network learns from: at most this many labelled documents, and chunks of each.
SAMPLE_DOCS, SAMPLE_CHUNKS = 3000, 12
EPOCHS, BATCH, RATE = 12, 32, 0.02
SEED = 7


def chunks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start of each chunk, chunks per text); every byte is in one chunk at least, an empty text has one."""
    size = np.diff(at)
    counts = np.maximum(1, -(-(size - OVERLAP) // (CHUNK - OVERLAP)))
    row = np.repeat(np.arange(len(size)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return at[row] + place * (CHUNK - OVERLAP), counts


def windows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of each chunk; zeros follow the end of its text."""
    index = start[:, None] + np.arange(CHUNK)
    inside = index < end[:, None]
    return np.where(inside, data[np.minimum(index, max(len(data) - 1, 0))] if len(data) else 0, 0).astype(np.uint8)


@dataclass
class Network:
    """Weights of the filters by place and byte, and of the filters' strongest responses."""

    filters: np.ndarray
    lift: np.ndarray
    out: np.ndarray
    bias: float

    def respond(self, x: np.ndarray) -> np.ndarray:
        """Responses of all filters at all places of the chunks ``x``."""
        n = x.shape[1] - WIDTH + 1
        total = self.filters[0][x[:, :n]]
        for k in range(1, WIDTH):
            total += self.filters[k][x[:, k : k + n]]
        return total

    def chunk_scores(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(self.respond(x).max(1) + self.lift, 0) @ self.out + self.bias


def fit(x: np.ndarray, row: np.ndarray, y: np.ndarray) -> Network:
    """Learn from chunks ``x`` of texts ``row`` with labels ``y``, by Adam on the log loss."""
    random = np.random.default_rng(SEED)
    net = Network(random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), random.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    at = np.searchsorted(row, np.arange(len(y) + 1))
    moments = [[np.zeros_like(np.asarray(w, np.float32)) for w in (net.filters, net.lift, net.out, net.bias)] for _ in range(2)]
    step, steps = 0, EPOCHS * -(-len(y) // BATCH)
    for _ in range(EPOCHS):
        for texts in np.array_split(random.permutation(len(y)), -(-len(y) // BATCH)):
            pick = np.concatenate([np.arange(at[t], at[t + 1]) for t in texts])
            own = np.repeat(np.arange(len(texts)), at[texts + 1] - at[texts])
            b = x[pick]
            response = net.respond(b)
            best = response.argmax(1)
            raw = np.take_along_axis(response, best[:, None], 1)[:, 0] + net.lift
            pooled = np.maximum(raw, 0)
            counts = np.bincount(own, minlength=len(texts))
            logit = np.bincount(own, pooled @ net.out + net.bias, len(texts)) / counts
            slope = ((1 / (1 + np.exp(-logit)) - y[texts]) / len(texts) / counts)[own].astype(np.float32)
            inner = slope[:, None] * net.out * (raw > 0)
            grad = np.zeros_like(net.filters)
            for k in range(WIDTH):
                np.add.at(grad[k], (np.take_along_axis(b, best + k, 1), np.arange(FILTERS)), inner)
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            new = []
            for i, (w, g) in enumerate(zip((net.filters, net.lift, net.out, net.bias), (grad, inner.sum(0), slope @ pooled, slope.sum()))):
                moments[0][i] = 0.9 * moments[0][i] + 0.1 * g
                moments[1][i] = 0.99 * moments[1][i] + 0.01 * np.square(g)
                new.append(w - rate * (moments[0][i] / (1 - 0.9**step)) / (np.sqrt(moments[1][i] / (1 - 0.99**step)) + 1e-6))
            net = Network(new[0].astype(np.float32), new[1].astype(np.float32), new[2].astype(np.float32), float(new[3]))
    return net


def probabilities(text: pa.Array, net: Network) -> np.ndarray:
    """Probability of good quality for each text."""
    out = [np.zeros(0)]
    for _, _, data, at in text_pieces(text):
        start, counts = chunks(data, at)
        end = np.repeat(at[1:], counts)
        scores = [net.chunk_scores(windows(data, start[i : i + 256], end[i : i + 256])) for i in range(0, len(start), 256)]
        out.append(np.add.reduceat(np.concatenate(scores), np.cumsum(counts) - counts) / counts)
    return 1 / (1 + np.exp(-np.concatenate(out)))


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit the network to ``labels.quality`` (1 good, 0 poor) of a bounded sample of ``docs``.

    Of each sampled text, evenly spaced chunks are used.  Without any label
    every text gets the probability 0.5.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for _, _, data, at in text_pieces(batch.column("text")):
                start, counts = chunks(data, at)
                first = np.cumsum(counts) - counts
                for k, n in enumerate(counts.tolist()):
                    own = start[first[k] + np.unique(np.linspace(0, n - 1, min(n, SAMPLE_CHUNKS)).astype(int))]
                    packed.append(windows(data, own, np.full(len(own), at[k + 1])).tobytes())
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())], names=["doc_id", "label", "packed"])

    rows = sorted(labelled_sample(docs, labels, "quality", SAMPLE_DOCS).mapInArrow(cut, "doc_id long, label int, packed binary").collect())
    if not rows:
        return Network(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), 0.0)
    x = [np.frombuffer(r["packed"], np.uint8).reshape(-1, CHUNK) for r in rows]
    return fit(np.concatenate(x), np.repeat(np.arange(len(x)), [len(c) for c in x]), np.array([r["label"] for r in rows], float))


def add_quality(docs: DataFrame, net: Network, column: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability that the whole text is of good quality.

    A null text counts as empty.  A column that already has the name ``column`` is replaced.
    """
    kept = docs.drop(column)
    net = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(probabilities(batch.column("text"), net.value))], names=[*batch.schema.names, column])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, having learned from two thirds of the labels.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).  A
    document without doc_id is held out.
    """
    docs, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    net = train(docs, labels.where(fold_of("doc_id", 3) != 1))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(fold_of("doc_id", 3) == 1, F.lit(True)).alias("held_out"))
    return add_quality(docs, net).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
