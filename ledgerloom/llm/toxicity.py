"""Toxic texts, also where insults are disguised.

Disguised words are read as the output of a noisy channel: every character
stands for some letters (look-alike digits and signs), letters may be repeated
and spaced out.  The likeliest letters under a character language model of the
whole corpus restore the word (Viterbi search over the lattice of readings),
and a linear model scores the words and word beginnings of the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import fold_of, labelled_sample, table, text_pieces
from ledgerloom.llm.words import LOWER, PUNCTUATION, STEP, mix, span_hashes, word_spans

# Letters that a character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c"}
# Costs, as log probabilities, of a look-alike and of changing how often a letter stands.
DISGUISE, DOUBLE = -1.0, -1.0
# A word's first bytes count as a feature too, so that inflected forms are known.
BEGINNING = 6
SAMPLE_DOCS = 8000
# A feature needs this many texts and this many standard errors more toxic ones than expected.
LEAST_TEXTS, LEAST_ERRORS = 5, 6.0
ROUNDS, DECAY = 300, 0.02

# Character classes of the language model: 0 for a word boundary, 1-26 for a-z, 27 for other letters.
LETTER = np.zeros(256, np.int64)
LETTER[97:123] = np.arange(1, 27)
LETTER[128:] = 27
CLASSES = 28

MIXED = np.zeros(256, bool)
MIXED[[ord(c) for c in LOOK_ALIKES]] = True
BOUNDARY = PUNCTUATION & ~MIXED
SPACED = re.compile(rb"(?<![^\s.,;:*_-])(?:[a-z0-9@$!|+(][ .*_-]{1,3}){2,}[a-z0-9@$!|+(](?![^\s.,;:*!?_-])")


def letter_model(docs: DataFrame) -> np.ndarray:
    """log P(letter | two letters before) from the letters of all texts, as a table of 28 x 28 x 28."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for _, _, data, _ in text_pieces(batch.column("text")):
                x = LETTER[LOWER[data]]
                total += np.bincount((x[:-2] * CLASSES + x[1:-1]) * CLASSES + x[2:], minlength=CLASSES**3)
        full = np.flatnonzero(total)
        yield pa.record_batch([pa.array(full), pa.array(total[full])], names=["code", "times"])

    rows = docs.select("text").mapInArrow(count, "code long, times long").groupBy("code").agg(F.sum("times")).collect()
    counts = np.zeros(CLASSES**3)
    for code, times in rows:
        counts[code] = times
    counts = counts.reshape((CLASSES,) * 3)
    # Rare contexts lean on the pair, and pairs on the single letters.
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + CLASSES)
    two = (counts.sum(0) + 5 * one) / (counts.sum((0, 2))[:, None] + 5)
    return np.log((counts + 5 * two) / (counts.sum(2, keepdims=True) + 5))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain letters behind ``word``, a lower-case word with look-alikes or repeats."""
    # States are the last two letters read; each keeps its best score and text.
    states = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        sign = run[1]
        readings = [(c, DISGUISE) for c in LOOK_ALIKES.get(sign, "")] or [(sign, 0.0)]
        new: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in states.items():
            for letter, cost in readings:
                c = int(LETTER[ord(letter)]) if ord(letter) < 128 else 27
                once = score + cost + model[a, b, c]
                options = [((b, c), once, text + letter)]
                if len(run[0]) > 1:
                    options.append(((c, c), once + DOUBLE * (len(run[0]) > 2) + model[b, c, c], text + letter * 2))
                for state, value, out in options:
                    if state not in new or value > new[state][0]:
                        new[state] = (value, out)
        states = new
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in states.items())[1]


def _features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of their beginnings."""
    short = np.minimum(end - start, BEGINNING)
    return span_hashes(data, start, end), mix(span_hashes(data, start, start + short) + STEP)


def restored_features(text: pa.Array, model: np.ndarray, known: dict[bytes, bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row of each feature, feature) of runs of texts after restoring disguised words."""
    for lo, hi, data, at in text_pieces(text):
        data = LOWER[data]
        start, end, counts = word_spans(data, at, BOUNDARY)
        row = np.repeat(np.arange(hi - lo), counts)
        # Signs at the ends of a word are punctuation, not letters, unless the word has others inside.
        plain = np.concatenate([[0], np.cumsum(LETTER[data] > 0)])
        signs = np.concatenate([[0], np.cumsum(MIXED[data])])
        same = np.zeros(len(data) + 1, np.int64)
        if len(data) > 2:
            same[3:] = np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
        same = np.maximum.accumulate(same)
        letters = plain[end] - plain[start]
        odd = (letters > 0) & ((signs[end] > signs[start]) | ((end - start > 2) & (same[end] > same[np.minimum(start + 2, end)])))
        extra_row, extra = [], []
        for i in np.flatnonzero(odd).tolist():
            word = data[start[i] : end[i]].tobytes()
            if word not in known:
                if len(known) > 200_000:
                    known.clear()
                core = word.decode("utf-8", "replace")
                trimmed = core.strip("".join(LOOK_ALIKES)) or core
                known[word] = b" ".join({restore(x, model).encode() for x in (core, trimmed)})
            extra_row.append(i)
            extra.append(known[word])
        extra_row = row[np.array(extra_row, np.int64)]
        # Words written letter by letter.
        single = np.flatnonzero(end - start == 1)
        rows = np.unique(row[single[1:-1][(single[2:] - single[:-2] == 2)]]) if len(single) > 2 else []
        for r in np.asarray(rows, np.int64).tolist():
            for m in SPACED.finditer(data[at[r] : at[r + 1]].tobytes()):
                joined = re.sub(rb"[ .*_-]", b"", m[0]).decode()
                extra_row = np.append(extra_row, r)
                extra.append(restore(joined, model).encode())
        whole, begin = _features(data, start[~odd], end[~odd])
        out_row, out = [row[~odd]] * 2, [whole, begin]
        if extra:
            sizes = np.array([len(x) for x in extra])
            body = np.frombuffer(b"".join(extra), np.uint8)
            a, b, n = word_spans(body, np.concatenate([[0], np.cumsum(sizes)]))
            out += _features(body, a, b)
            out_row += [np.repeat(extra_row, n)] * 2
        yield lo, hi, np.concatenate(out_row), np.concatenate(out)


@dataclass
class Lexicon:
    """Features that mark toxic texts (sorted hashes), their weights, and the letter model."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    letters: np.ndarray

    def probabilities(self, text: pa.Array, known: dict[bytes, bytes]) -> np.ndarray:
        out = np.full(len(text), self.bias)
        if len(self.features):
            for lo, hi, row, feature in restored_features(text, self.letters, known):
                place = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
                hit = self.features[place] == feature
                found = np.unique(row[hit] * len(self.features) + place[hit])
                out[lo:hi] += np.bincount(found // len(self.features), self.weights[found % len(self.features)], hi - lo)
        return 1 / (1 + np.exp(-out))


def fit(rows: list[np.ndarray], y: np.ndarray, letters: np.ndarray) -> Lexicon:
    """Choose the features that toxic texts hold far too often, and weigh them by logistic regression."""
    share = y.mean() if len(y) else 0.5
    none = Lexicon(np.zeros(0, np.uint64), np.zeros(0), float(np.log((share + 1e-3) / (1 - share + 1e-3))), letters)
    if not rows or share in (0, 1):
        return none
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    names, own, texts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    toxic = np.bincount(own, y[row], len(names))
    marked = (texts >= LEAST_TEXTS) & (toxic - texts * share > LEAST_ERRORS * np.sqrt(texts * share * (1 - share)))
    marked &= toxic > texts / 2
    if not marked.any():
        return none
    use = marked[own]
    x = np.zeros((len(rows), marked.sum()))
    x[row[use], (np.cumsum(marked) - 1)[own[use]]] = 1
    weights, bias, speed = np.zeros(x.shape[1]), none.bias, np.full(x.shape[1] + 1, 1e-8)
    for _ in range(ROUNDS):
        slope = 1 / (1 + np.exp(-(x @ weights + bias))) - y
        grad = np.append(x.T @ slope + DECAY * weights, slope.sum())
        speed += grad**2
        move = 0.5 * grad / np.sqrt(speed)
        weights, bias = np.maximum(weights - move[:-1], 0), bias - move[-1]
    return Lexicon(names[marked], weights, float(bias), letters)


def train(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from ``labels.toxic`` (1 toxic, 0 not) of a bounded sample of ``docs``.

    The letter model comes from all texts.  Without labels of both kinds every
    text gets the share of toxic labels.
    """
    letters = letter_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(letters)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            packed = []
            for lo, hi, row, feature in restored_features(batch.column("text"), shared.value, known):
                order = np.argsort(row, kind="stable")
                at = np.searchsorted(row[order], np.arange(hi - lo + 1))
                packed += [np.unique(feature[order[a:b]]).tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())], names=["doc_id", "label", "packed"])

    rows = sorted(labelled_sample(docs, labels, "toxic", SAMPLE_DOCS).mapInArrow(describe, "doc_id long, label int, packed binary").collect())
    return fit([np.frombuffer(r["packed"], np.uint64) for r in rows], np.array([r["label"] for r in rows], float), letters)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, held_out, score) with the probability that each whole text is toxic; null texts are empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(shared.value.probabilities(batch.column("text"), known))], names=["doc_id", "held_out", "score"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, having learned from four fifths of the labels.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).  A
    document without doc_id is held out.
    """
    docs, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    lexicon = train(docs, labels.where(fold_of("doc_id", 5) != 0))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(fold_of("doc_id", 5) == 0, F.lit(True)).alias("held_out"))
    return score(docs, lexicon).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
