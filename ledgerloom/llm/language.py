"""Language of texts from averaged subword embeddings, written in numpy.

A text is the average of the embeddings of its hashed subwords (runs of three
and four bytes of the lower-cased text, spaces included, so that beginnings
and ends of words count).  A linear softmax turns that average into one
probability per language.  Both are learned by stochastic gradient descent.
Documents kept back from learning calibrate the probabilities and set the one
below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.common import fold_of, table, text_pieces

UNKNOWN = "und"
BUCKETS, SIZE = 1 << 16, 16
# Each text counts this many more subwords that say nothing, so that a few letters give no certainty.
SILENT = 16
# What is learned from: at most about this many documents, the same number of each language.
SAMPLE_DOCS = 2000
EPOCHS, BATCH, RATE = 15, 16, 0.5
# One sampled document in five calibrates; of its accepted predictions this share may be wrong, and one more.
CALIBRATE, MOST_WRONG = 5, 0.01
SEED = 5


def subwords(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashed subwords of all texts, where each text starts in them and the end).

    ``data`` holds the texts' bytes and ``at`` their starts.  Each text is
    read with a space before it and three after it, so even an empty one has subwords.
    """
    rows = len(at) - 1
    shifted = at + 4 * np.arange(rows + 1)
    padded = np.full(shifted[-1] + 3, 32, np.uint32)
    padded[np.arange(len(data)) + 4 * np.repeat(np.arange(rows), np.diff(at)) + 1] = data
    three = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16
    four = three | padded[3:] << 24
    # Multiplicative hashing: the upper bits of the products are well mixed.
    both = np.stack([(three * np.uint32(2654435761)) >> 16, ((four ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)) >> 16], 1)
    return both.ravel(), 2 * shifted


@dataclass
class Model:
    """What each hashed subword says for each language, their lift, and the calibration."""

    languages: list[str]
    weights: np.ndarray
    lift: np.ndarray
    sharpness: float
    least: float

    def probabilities(self, text: pa.Array) -> np.ndarray:
        """Calibrated probability of each language (columns) for each whole text (rows)."""
        out = [np.zeros((0, len(self.languages)))]
        for _, _, data, at in text_pieces(pc.utf8_lower(pc.fill_null(text.cast(pa.large_string()), ""))):
            keys, start = subwords(data, at)
            sums = np.stack([np.add.reduceat(w[keys], start[:-1], dtype=np.float64) for w in self.weights], 1)
            out.append(softmax(self.sharpness * (sums / (np.diff(start) + SILENT)[:, None] + self.lift)))
        return np.concatenate(out)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, languages: list[str]) -> Model:
    """Learn from texts given as (subwords, share of each) with the language number ``y``."""
    random = np.random.default_rng(SEED)
    held = np.arange(len(y)) % CALIBRATE == CALIBRATE - 1
    words = random.uniform(-1, 1, (BUCKETS, SIZE)) / SIZE
    out, lift = random.normal(0, 0.5, (SIZE, len(languages))), np.zeros(len(languages))
    learn = np.flatnonzero(~held)
    step, steps = 0, EPOCHS * -(-len(learn) // BATCH)
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(learn), -(-len(learn) // BATCH)):
            mean = np.stack([texts[i][1] @ words[texts[i][0]] for i in batch])
            wrong = softmax(mean @ out + lift)
            wrong[np.arange(len(batch)), y[batch]] -= 1
            rate = RATE * (1 - step / steps)
            step += 1
            back = wrong @ out.T
            out -= rate * mean.T @ wrong
            lift -= rate * wrong.mean(0)
            # A subword's share of a text is small, so its embedding takes longer steps.
            for i, slope in zip(batch, back):
                words[texts[i][0]] -= 20 * rate * texts[i][1][:, None] * slope
    weights = words @ out
    kept = np.flatnonzero(held) if held.any() else learn
    raw = np.stack([texts[i][1] @ weights[texts[i][0]] for i in kept]) + lift
    # Languages told apart without error would make any sharpness look good, so a higher one must earn it.
    loss = {s: 0.001 * s - np.log(softmax(s * raw)[np.arange(len(kept)), y[kept]] + 1e-12).mean() for s in 2.0 ** np.arange(-4, 7)}
    sharpness = min(loss, key=loss.get)
    p = softmax(sharpness * raw)
    order = np.argsort(-p.max(1), kind="stable")
    wrong = np.cumsum(p.argmax(1)[order] != y[kept][order])
    reliable = np.flatnonzero(wrong <= 1 + MOST_WRONG * np.arange(1, len(kept) + 1))
    return Model(languages, np.ascontiguousarray(weights.T.astype(np.float32)), lift, float(sharpness), float(p.max(1)[order][reliable[-1]]))


def train(docs: DataFrame, most: int = SAMPLE_DOCS) -> Model:
    """Learn the languages named by ``docs.lang`` from a bounded sample with equal shares.

    A language with fewer documents than its share gives all of them.  Rows
    without doc_id or lang are left out.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("doc_id is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), 1.0, 1.0)
    # Hashed ids below a language's rate are its sample, which needs neither a sort nor a shuffle.
    rates = docs.sparkSession.createDataFrame([(lang, most / len(counts) / n) for lang, n in counts.items()], "lang string, rate double")
    chosen = known.join(F.broadcast(rates), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("rate") * 1_000_000).drop("rate")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for _, _, data, at in text_pieces(pc.utf8_lower(pc.fill_null(batch.column("text"), ""))):
                keys, start = subwords(data, at)
                for lo, hi in zip(start[:-1], start[1:]):
                    own, n = np.unique(keys[lo:hi], return_counts=True)
                    found.append(own.astype(np.uint16).tobytes())
                    shares.append((n / (n.sum() + SILENT)).astype(np.float32).tobytes())
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), pa.array(found, pa.binary()), pa.array(shares, pa.binary())], names=["doc_id", "lang", "found", "shares"])

    rows = sorted(chosen.select("doc_id", "lang", "text").mapInArrow(count, "doc_id long, lang string, found binary, shares binary").collect())
    # In the order of hashed ids every stretch mixes languages, so the documents kept back do too.
    rows = [rows[i] for i in np.random.default_rng(SEED).permutation(len(rows))]
    texts = [(np.frombuffer(r["found"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows]
    return fit(texts, np.array([languages.index(r["lang"]) for r in rows]), languages)


def add_language(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` with lang_pred, score and accepted; columns so named are replaced.

    ``score`` is the calibrated probability of the predicted language, and
    ``accepted`` whether it is high enough to rely on.  A text that is null or
    has no letter is ``und`` with score 0, as is every text if no language was learned.
    """
    kept = docs.drop("lang_pred", "score", "accepted")
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            letters = letters & bool(known.languages)
            p = known.probabilities(batch.column("text")) if known.languages else np.zeros((len(batch), 1))
            names = np.array([*known.languages, UNKNOWN], object)[np.where(letters, p.argmax(1), len(known.languages))]
            score = np.where(letters, p.max(1), 0.0)
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(letters & (score >= known.least))], names=[*batch.schema.names, "lang_pred", "score", "accepted"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, having learned from four fifths of them.

    Returns doc_id, held_out, lang_pred, score and accepted.  A document without doc_id is held out.
    """
    docs = table(spark, folder, "documents")
    model = train(docs.where(fold_of("doc_id", 5) != 0))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(fold_of("doc_id", 5) == 0, F.lit(True)).alias("held_out"))
    return add_language(docs, model).select("doc_id", "held_out", "lang_pred", "score", "accepted")
