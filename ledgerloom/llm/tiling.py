"""Benchmark passages hidden in documents, found by greedy string tiling.

Shared seeds (runs of a few words) name the candidates.  For each of them the
longest common runs of words that do not overlap are marked first, then ever
shorter ones, by rolling (Karp-Rabin) hashes of all windows of one length.
The share of the benchmark item that is covered by tiles decides, so a
passage whose parts were reordered is still caught.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import table, text_pieces
from ledgerloom.llm.words import PUNCTUATION, shingle_hashes, word_hashes

# The shortest tile, in words, and the share of an item's words that makes a leak.
TILE = 4
COVERAGE = 0.6
# Items are sent to the workers in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20
SEED_BITS = 20
BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Items:
    """One block of benchmark items: words in one array, and seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    at: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, text: pa.Array) -> Items:
        got = [word_hashes(data, at, PUNCTUATION) for _, _, data, at in text_pieces(text)]
        words, counts = (np.concatenate(x) for x in zip(*got))
        seeds, made = shingle_hashes(words, counts, TILE, whole_if_short=False)
        item = np.repeat(np.arange(len(ids)), made)
        place = np.arange(len(seeds)) - np.repeat(np.cumsum(made) - made, made)
        order = np.argsort(seeds)
        maybe = np.zeros(1 << SEED_BITS, bool)
        maybe[seeds >> np.uint64(64 - SEED_BITS)] = True
        return cls(ids, words, np.concatenate([[0], np.cumsum(counts)]), seeds[order], item[order], place[order], maybe)


def _windows(words: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every window of ``n`` words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    # Doubling: the hash of 2k words follows from two hashes of k words.
    have, size, power, begin = words, 1, np.array([BASE]), 0
    while n:
        if n & 1:
            out = out * power + have[begin : begin + len(out)] if begin else have[: len(out)].copy()
            begin += size
        n >>= 1
        if n:
            have = have[:-size] * power + have[size:]
            power, size = power * power, size * 2
    return out


def tile(passage: np.ndarray, text: np.ndarray, least: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the passage, start in the text, length) of at least ``least`` words."""
    free_p, free_t = np.ones(len(passage), bool), np.ones(len(text), bool)
    tiles, n = [], min(len(passage), len(text))
    while n >= least:
        ours, theirs = _windows(passage, n), _windows(text, n)
        sum_p, sum_t = (np.concatenate([[0], np.cumsum(x)]) for x in (free_p, free_t))
        ours_at = np.flatnonzero(sum_p[n:] - sum_p[:-n] == n)
        theirs_at = np.flatnonzero((sum_t[n:] - sum_t[:-n] == n) & np.isin(theirs, ours[ours_at]))
        found = []
        for j in theirs_at.tolist():
            for i in ours_at[ours[ours_at] == theirs[j]].tolist():
                size = n
                while i + size < len(passage) and j + size < len(text) and free_p[i + size] and free_t[j + size] and passage[i + size] == text[j + size]:
                    size += 1
                found.append((-size, i, j))
        for size, i, j in sorted(found):
            if free_p[i : i - size].all() and free_t[j : j - size].all():
                free_p[i : i - size] = free_t[j : j - size] = False
                tiles.append((i, j, -size))
        # Halving finds every tile of the longest lengths first; the last rounds go one by one.
        n = n // 2 if n >= 2 * least else least if n > least else 0
    return tiles


def leaks(text: pa.Array, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, covered words, tiles) of each text that holds enough of an item."""
    sizes = np.diff(items.at)
    for lo, _, data, at in text_pieces(text):
        words, counts = word_hashes(data, at, PUNCTUATION)
        seeds, made = shingle_hashes(words, counts, TILE, whole_if_short=False)
        likely = np.flatnonzero(items.maybe[seeds >> np.uint64(64 - SEED_BITS)])
        first, last = (np.searchsorted(items.seeds, seeds[likely], side) for side in ("left", "right"))
        hits = last - first
        entry = np.arange(hits.sum()) + np.repeat(first - (np.cumsum(hits) - hits), hits)
        row = np.repeat(np.searchsorted(np.cumsum(made), likely, "right"), hits)
        # What the seeds cover together bounds what tiles can cover.
        found = np.unique(np.stack([row, items.item[entry], items.place[entry]], 1), axis=0)
        if not len(found):
            continue
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
        gain = np.full(len(found), TILE)
        gain[1:] = np.where(fresh[1:], TILE, np.minimum(TILE, found[1:, 2] - found[:-1, 2]))
        begin = np.flatnonzero(fresh)
        most = np.add.reduceat(gain, begin)
        word_at = np.concatenate([[0], np.cumsum(counts)])
        for (r, i), bound in zip(found[begin, :2].tolist(), most.tolist()):
            if bound >= COVERAGE * sizes[i]:
                tiles = tile(items.words[items.at[i] : items.at[i + 1]], words[word_at[r] : word_at[r + 1]])
                covered = sum(t[2] for t in tiles)
                if covered >= COVERAGE * sizes[i]:
                    yield lo + r, i, covered, len(tiles)


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, dealt by the hash of their text."""
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for k in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == k).toArrow()
        if rows.num_rows:
            yield Items.of(rows["item_id"].to_numpy(), rows["text"].combine_chunks())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, n_words, n_covered, n_tiles, coverage) for every leak.

    A leak is a document that holds, in tiles of four words and more, at least
    0.6 of a benchmark item's words, in any order; letter case and ASCII
    punctuation do not count.  Null and empty texts and items of fewer than
    four words give no rows; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    names = ["doc_id", "item_id", "n_words", "n_covered", "n_tiles"]

    def search(items) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                got = np.array(list(leaks(batch.column("text"), items.value)), np.int64).reshape(-1, 4)
                ids = pa.array(items.value.ids[got[:, 1]], pa.int64(), from_pandas=True)
                words = np.diff(items.value.at)[got[:, 1]]
                yield pa.record_batch([batch.column("doc_id").take(pa.array(got[:, 0])), ids, pa.array(words), pa.array(got[:, 2]), pa.array(got[:, 3])], names=names)

        return run

    schema = ", ".join(f"{n} long" for n in names)
    out = spark.createDataFrame([], schema)
    for items in _blocks(benchmark):
        out = out.union(docs.mapInArrow(search(spark.sparkContext.broadcast(items)), schema))
    return out.withColumn("coverage", F.col("n_covered") / F.col("n_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item (see ``contaminated``)."""

    def keep(items) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[r for r, *_ in leaks(batch.column("text"), items.value)]] = False
                yield batch.filter(pa.array(clean))

        return run

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(keep(docs.sparkSession.sparkContext.broadcast(items)), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and its coverage."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
