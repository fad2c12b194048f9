"""Texts scored by an interpolated modified Kneser-Ney bigram model.

The bigrams of the training documents are counted in Spark and written as
sorted arrays of hashes, one file per shard, in the shared work folder.
Workers memory-map these files and look up the bigrams of whole texts in them,
so a worker holds no copy of the model and needs only the pages it reads.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import fold_of, table, text_pieces
from ledgerloom.llm.words import STEP, mix, word_hashes

# Words are told apart by 48 bits of their hash; two values stand for the start and end of a text.
START, END = np.uint64(1), np.uint64(2)
TOKENS_PER_FLUSH = 1_000_000
BYTES_PER_SHARD = 8_000_000
# A word's successors are dealt to this many shards, as some words have very many.
SALTS = 8
# Weight of an unseen token in the unigram baseline.
ADDED = 0.1


def shared_folder(spark: SparkSession, folder: str | None = None) -> str:
    """A new local path for the model, below ``folder`` or the session's checkpoint folder.

    All machines must have that folder mounted under the same path, since
    memory mapping needs a file; a folder in another kind of store is refused.
    """
    from ledgerloom.session import new_work_dir

    url = urlparse(f"{folder.rstrip('/')}/bigrams-{uuid.uuid4().hex[:12]}" if folder else new_work_dir(spark, "bigrams"))
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model needs a mounted folder, not {url.scheme}://; name one in model_folder")
    return unquote(url.path)


def _write(path: str, *arrays: np.ndarray) -> None:
    """Write arrays one after the other; a repeated task replaces the file by the same bytes."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(part := f"{path}.{uuid.uuid4().hex}", "wb") as f:
        for x in arrays:
            f.write(np.ascontiguousarray(x).tobytes())
    os.replace(part, path)


def _tokens(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as (previous token, token, tokens per text); each text ends with END."""
    for _, _, data, at in text_pieces(text):
        words, counts = word_hashes(data, at)
        ends = np.cumsum(counts)
        token = np.insert(words >> np.uint64(16) | np.uint64(4), ends, END)
        before = np.empty_like(token)
        before[1:] = token[:-1]
        before[np.cumsum(counts + 1) - counts - 1] = START
        yield before, token, counts + 1


def _shard(before: np.ndarray, token: np.ndarray, shards: int) -> np.ndarray:
    """The shard of a bigram: by its first word and a salt from its second."""
    step = max(1, shards // SALTS)
    return ((mix(before) >> np.uint64(32)) + (token >> np.uint64(8)) % np.uint64(SALTS) * np.uint64(step)) % np.uint64(shards)


def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * STEP + token)


def _six(x: np.ndarray) -> bytes:
    """The low 6 bytes of each value, column by column, which packs well."""
    return np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _from_six(x: bytes) -> np.ndarray:
    out = np.zeros((len(x) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(x, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _sums(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of the columns for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[at], *(np.add.reduceat(c[order].astype(np.int64), at) for c in columns)


def _count(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Bigrams of the batches, counted, as packed rows (shard, before, token, times)."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        before, token = (np.concatenate(x) for x in zip(*held))
        held.clear()
        names, own = np.unique(np.concatenate([before, token]), return_inverse=True)
        both, times = np.unique(own[: len(before)].astype(np.uint64) << np.uint64(32) | own[len(before) :].astype(np.uint64), return_counts=True)
        before, token = names[both >> np.uint64(32)], names[both & np.uint64(0xFFFFFFFF)]
        shard = _shard(before, token, shards).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        before, token, times = before[order], token[order], times[order].astype(np.uint32)
        at = np.searchsorted(shard[order], np.arange(shards + 1))
        full = np.flatnonzero(np.diff(at))
        cut = [slice(at[s], at[s + 1]) for s in full]
        columns = [[_six(before[c]) for c in cut], [_six(token[c]) for c in cut], [times[c].tobytes() for c in cut]]
        return pa.record_batch([pa.array(full.astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)], names=["shard", "before", "token", "times"])

    for batch in batches:
        for before, token, _ in _tokens(batch.column("text")):
            held.append((before, token))
            if sum(len(x[0]) for x in held) >= TOKENS_PER_FLUSH:
                yield flush()
    if held:
        yield flush()


@dataclass
class Model:
    """Where the model lies and its overall figures; arrays are mapped on first use."""

    folder: str
    shards: int
    tokens: int
    words: int
    bigrams: int
    cuts: tuple[np.ndarray, np.ndarray]
    sizes: dict[str, np.ndarray]
    open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def _columns(self, kind: str, shard: int, types: list[str]) -> list[np.ndarray]:
        if (kind, shard) not in self.open:
            n, at, out = int(self.sizes[kind][shard]), 0, []
            for t in types:
                out.append(np.memmap(f"{self.folder}/{kind}-{shard}", t, "r", at, (n,)) if n else np.zeros(0, t))
                at += n * np.dtype(t).itemsize
            self.open[kind, shard] = out
        return self.open[kind, shard]

    def _look_up(self, kind: str, keys: np.ndarray, shard: np.ndarray, types: list[str]) -> list[np.ndarray]:
        """The columns stored for each key; zeros for keys that the model lacks."""
        out = [np.zeros(len(keys), np.float64) for _ in types[1:]]
        order = np.lexsort((keys, shard))
        at = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(at)).tolist():
            rows = order[at[s] : at[s + 1]]
            known, *columns = self._columns(kind, s, types)
            if len(known):
                place = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
                hit = known[place] == keys[rows]
                for o, c in zip(out, columns):
                    o[rows[hit]] = c[place[hit]]
        return out

    def score(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(log10 probability, known or not, baseline log10 probability) of each token after the one before."""
        names, own = np.unique(np.concatenate([before, token]), return_inverse=True)
        before_at, token_at = own[: len(before)], own[len(before) :]
        # Of each word: its count; how many words precede it; its successors seen once, twice and more; all its successors' counts.
        times, preceding, one, two, more, total = self._look_up("words", names, _word_shard(names, self.shards), WORD_COLUMNS)
        (seen,) = self._look_up("pairs", _pair(before, token), _shard(before, token, self.shards), PAIR_COLUMNS)
        high, low = self.cuts
        # The lower order: how many different words a token follows, smoothed towards all words alike.
        class_ = np.minimum(preceding, 3).astype(int)
        lower = (np.maximum(preceding - low[class_], 0) + low[4] / (self.words + 1)) / max(self.bigrams, 1)
        spare = high[1] * one + high[2] * two + high[3] * more
        after = total[before_at]
        with np.errstate(divide="ignore", invalid="ignore"):
            own_share = np.maximum(seen - high[np.minimum(seen, 3).astype(int)], 0) / after
            rest = np.where(after > 0, spare[before_at] / after, 1.0)
        p = np.where(after > 0, own_share, 0.0) + rest * lower[token_at]
        base = (times + ADDED) / (self.tokens + ADDED * (self.words + 1))
        return np.log10(p), times[token_at] > 0, np.log10(base)[token_at]


# Key, count, words before it, successors seen once, twice and more, and all their counts; key and count of a pair.
WORD_COLUMNS = ["<u8", "<u8", "<u4", "<u4", "<u4", "<u4", "<u8"]
PAIR_COLUMNS = ["<u8", "<f4"]


def _word_shard(names: np.ndarray, shards: int) -> np.ndarray:
    return mix(names) % np.uint64(shards)


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and from 3, from the numbers n of items counted once to four times."""
    y = n[0] / max(n[0] + 2 * n[1], 1)
    found = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] else 0.0 for k in range(3)]
    # Tiny corpora can give values outside the allowed range; half a count is always valid.
    return np.array([0.0] + [d if 0 < d < k + 1 else 0.5 for k, d in enumerate(found)])


def train(docs: DataFrame, model_folder: str | None = None) -> Model:
    """Count the bigrams of all ``text`` and write the model; returns its handle.

    Null and empty texts count as an end of text.  The model grows with the
    corpus; the driver sees only a few sums per shard.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, model_folder)
    docs = docs.select(F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(32, SALTS * -(-size // (BYTES_PER_SHARD * SALTS)))

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        before, token = (np.concatenate([_from_six(x) for x in rows[c]]) for c in ("before", "token"))
        times = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["times"]])
        order = np.lexsort((token, before))
        before, token = before[order], token[order]
        at = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (token[1:] != token[:-1])]))
        before, token, times = before[at], token[at], np.add.reduceat(times[order].astype(np.int64), at)
        keys = _pair(before, token)
        order = np.argsort(keys)
        shard = int(rows["shard"].iloc[0])
        _write(f"{folder}/pairs-{shard}", keys[order], times[order].astype(PAIR_COLUMNS[1]))
        none = np.zeros(len(times), np.int64)
        both = _sums(
            np.concatenate([token, before]),
            np.concatenate([times, none]),
            np.concatenate([none + 1, none]),
            *(np.concatenate([none, x]) for x in (times == 1, times == 2, times > 2, times)),
        )
        to = _word_shard(both[0], shards).astype(np.int64)
        order = np.argsort(to, kind="stable")
        at = np.searchsorted(to[order], np.arange(shards + 1))
        full = np.flatnonzero(np.diff(at))
        packed = [b"".join(c[order[at[s] : at[s + 1]]].astype(t).tobytes() for c, t in zip(both, WORD_COLUMNS)) for s in full]
        counts = [float((times == k).sum()) for k in range(1, 5)]
        figures = pd.DataFrame({"shard": [shard], "kind": ["pairs"], "packed": [b""], "n": [len(times)], "counts": [counts], "tokens": [0]})
        return pd.concat([figures, pd.DataFrame({"shard": full, "kind": "words", "packed": packed, "n": 0, "counts": None, "tokens": 0})])

    def words(rows: pd.DataFrame) -> pd.DataFrame:
        figures = rows[rows["kind"] == "pairs"]
        rows = rows[rows["kind"] == "words"]
        if rows.empty:
            return figures
        width = sum(np.dtype(t).itemsize for t in WORD_COLUMNS)
        parts: list[list[np.ndarray]] = [[] for _ in WORD_COLUMNS]
        for x in rows["packed"]:
            at = 0
            for part, t in zip(parts, WORD_COLUMNS):
                part.append(np.frombuffer(x, t, len(x) // width, at))
                at += part[-1].nbytes
        found = _sums(*(np.concatenate(part) for part in parts))
        shard = int(rows["shard"].iloc[0])
        _write(f"{folder}/words-{shard}", *(c.astype(t) for c, t in zip(found, WORD_COLUMNS)))
        times, preceding = found[1], found[2]
        counts = [float((preceding == k).sum()) for k in range(1, 5)] + [float((times > 0).sum())]
        own = pd.DataFrame({"shard": [shard], "kind": ["words"], "packed": [b""], "n": [len(times)], "counts": [counts], "tokens": [times.sum()]})
        return pd.concat([figures, own])

    schema = "shard int, kind string, packed binary, n long, counts array<double>, tokens long"
    counted = docs.mapInArrow(lambda batches: _count(batches, shards), "shard int, before binary, token binary, times binary")
    # The figures of each shard of pairs travel with its words.
    rows = counted.groupBy("shard").applyInPandas(pairs, schema).groupBy("shard").applyInPandas(words, schema).drop("packed").collect()

    sizes = {kind: np.zeros(shards, np.int64) for kind in ("pairs", "words")}
    for r in rows:
        sizes[r["kind"]][r["shard"]] = r["n"]
    of_pairs = sum((np.array(r["counts"]) for r in rows if r["kind"] == "pairs"), np.zeros(4))
    of_words = sum((np.array(r["counts"]) for r in rows if r["kind"] == "words"), np.zeros(5))
    low = _discounts(of_words[:4])
    # What the discounts take from the lower order goes to all words alike.
    freed = low[1] * of_words[0] + low[2] * of_words[1] + low[3] * (of_words[4] - of_words[0] - of_words[1])
    return Model(folder, shards, int(sum(r["tokens"] for r in rows)), int(of_words[4]), int(sizes["pairs"].sum()), (_discounts(of_pairs), np.append(low, freed)), sizes)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score, score and perplexity to (doc_id, held_out).

    ``score`` is the log10 probability of the whole text with its end,
    ``base_score`` that of an additively smoothed unigram model.  A null text
    is empty: it is scored as an end of text alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for before, token, counts in _tokens(batch.column("text")):
                at = np.cumsum(counts) - counts
                own, known, base = model.score(before, token)
                found.append((counts, np.add.reduceat(known.astype(np.int64), at), np.add.reduceat(base, at), np.add.reduceat(own, at)))
            if found:
                counts, known, base, own = (np.concatenate(x) for x in zip(*found))
                columns = [counts, known, np.full(len(batch), model.tokens), base, own, 10 ** (-own / counts)]
                yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), *map(pa.array, columns)], names=names)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select("doc_id", "text", "held_out").mapInArrow(run, schema)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of the nine tenths of them that are not held out.

    A document without doc_id is held out.
    """
    docs = table(spark, folder, "documents")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(fold_of("doc_id", 10) == 0, F.lit(True)).alias("held_out"))
    return score(docs, train(docs.where("not held_out")))
