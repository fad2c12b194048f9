"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Prefix filtering under several global token orders.  In any fixed order of all
shingles, two sets that are similar enough share one of their first shingles.
The first order finds the candidates: prefixes are dealt to shards as packed
arrays and met there.  128 further orders, each over a part of all shingles,
must agree as well: similar sets start with the same shingle in most of them.
A sketch of each set then bounds from below how many shingles two sets do not
share, which rules out most candidates under the threshold and no similar pair.
Whole sets are fetched and compared exactly only for candidates that pass.

The first order puts shingles that many documents hold last, after a
fixed-size table of counts over all documents; any order keeps the join exact,
this one keeps prefixes rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut, stored, table, text_pieces
from ledgerloom.llm.components import components, runs_apart
from ledgerloom.llm.words import STEP, distinct_per_text, mix, shingle_hashes, word_hashes

WORDS = 5
# Similarity as a fraction: 3/4.
NUM, DEN = 3, 4
# Of each further order one bit of the first shingle is kept.  At the least similarity 16 of 128
# bits differ on average; more than 40 do for fewer than one such pair in a hundred million.
ORDERS, MOST_APART = 128, 40
# A set's sketch tells for each of 1024 slots whether the set has an odd number of shingles there.
SKETCH_BITS = 10
# Members of a run compared in one piece; longer runs are cut, and the pieces compared two by two.
PIECE = 4096
ROWS_PER_TASK = 50_000
PAIRS_AT_ONCE = 1 << 20
SLOT_BITS = 20
WANTED_SLOTS = 1 << 22
ENTRIES_PER_SHARD = 500_000
ENTRIES_PER_FLUSH = 2_000_000


def _sets(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with their distinct shingles, set sizes and set ids (0: empty set)."""
    for lo, hi, data, at in text_pieces(text):
        values, sizes = distinct_per_text(*shingle_hashes(*word_hashes(data, at), WORDS))
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ STEP), dtype=np.uint64)])
        ends = np.cumsum(sizes)
        ids = mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64) * STEP) & ~np.uint64(1)
        yield lo, hi, values, sizes, np.where(sizes > 0, ids, np.uint64(0))


def _first(sizes: np.ndarray, num: int, den: int) -> np.ndarray:
    """Prefix length of sets that must share ``num / den`` of their shingles."""
    return np.where(sizes > 0, sizes - (num * sizes + den - 1) // den + 1, 0)


def _ordered(values: np.ndarray, sizes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Every set's shingles as keys of the first order, sorted."""
    common = rank[values >> np.uint64(64 - SLOT_BITS)].astype(np.uint64)
    keys = common << np.uint64(58) | mix(values + STEP) >> np.uint64(6)
    at = np.concatenate([[0], np.cumsum(sizes)])
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        keys[lo:hi].sort()
    return keys


def _starts(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One bit of each set's first shingle in each further order, as two integers a set."""
    part = np.repeat(np.arange(len(sizes)), sizes) * ORDERS + (values >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else part
    bits = np.zeros(len(sizes) * ORDERS, bool)
    bits[part[first]] = mix(values[first]) & np.uint64(1)
    return np.packbits(bits).view(np.int64).reshape(-1, 2)


def _sketches(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each set's sketch, as one row of bytes.

    A slot in which two sketches differ holds a shingle that only one of the sets has.
    """
    slot = np.repeat(np.arange(len(sizes)), sizes) << SKETCH_BITS | (values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    slot, counts = _counted(slot)
    slot = slot[counts % 2 == 1]
    byte, _ = _counted(slot >> 3)
    sketches = np.zeros(len(sizes) << SKETCH_BITS - 3, np.uint8)
    if len(slot):
        sketches[byte] = np.bitwise_or.reduceat((1 << (slot & 7)).astype(np.uint8), np.searchsorted(slot >> 3, byte))
    return sketches.reshape(len(sizes), -1)


def _counted(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    at = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[at], np.diff(np.append(at, len(ordered)))


def _within(sizes: np.ndarray, take: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the first ``take`` values of each set, their set, their place in it)."""
    row = np.repeat(np.arange(len(sizes)), take)
    place = np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
    return np.repeat(np.cumsum(sizes) - sizes, take) + place, row, place


def _describe(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, n_shingles, set_id, starts, sketch), and rows with counts of shingles by slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        kinds = [pa.int64()] * 5 + [pa.binary(), pa.int32(), pa.binary()]
        names = ["doc_id", "n_shingles", "set_id", "start_1", "start_2", "sketch", "part", "counts"]
        for batch in batches:
            sizes, ids, starts, sketches = [], [], [], []
            for _, _, values, n, own in _sets(batch.column("text")):
                counts += np.bincount((values >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=1 << SLOT_BITS).astype(np.uint32)
                sizes.append(n)
                ids.append(own.view(np.int64))
                starts.append(_starts(values, n))
                sketches += [x.tobytes() for x in _sketches(values, n)]
            if len(batch):
                none = pa.nulls(len(batch))
                columns = [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(ids)), *map(pa.array, np.ascontiguousarray(np.concatenate(starts).T)), pa.array(sketches, pa.binary()), none, none]
                yield pa.record_batch([c.cast(k) for c, k in zip(columns, kinds)], names=names)
        if counts.any():
            parts = [x.tobytes() for x in np.split(counts, 64)]
            none = pa.nulls(64, pa.int64())
            yield pa.record_batch([none] * 5 + [pa.nulls(64, pa.binary()), pa.array(range(64), pa.int32()), pa.array(parts, pa.binary())], names=names)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, start_1 long, start_2 long, sketch binary, part int, counts binary")


def _ranks(described: DataFrame) -> np.ndarray:
    """How common each slot's shingles are, on a log scale; 0 for what chance alone may fill."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.uint32).astype(np.uint64) for x in rows["counts"])
        return pd.DataFrame({"part": rows["part"][:1], "counts": [total.tobytes()]})

    summed = described.where("part is not null").select("part", "counts").groupBy("part").applyInPandas(add, "part int, counts binary").collect()
    counts = np.zeros(1 << SLOT_BITS)
    for row in summed:
        part = np.frombuffer(row["counts"], np.uint64)
        counts[row["part"] * len(part) :][: len(part)] = part
    usual = counts.mean() + 6 * np.sqrt(counts.mean()) + 2
    return np.clip(np.ceil(4 * np.log2(np.maximum(counts, 1) / usual)), 0, 63).astype(np.uint8)


def _prefixes(docs: DataFrame, rank, shards: int) -> DataFrame:
    """Prefixes under the first order: (shard, packed shingles and set ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            keys, ids = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
            keys = mix(keys[new])
            ids, shard = ids[new], (keys % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            low, ids = (keys >> np.uint64(32)).astype(np.uint32)[order], ids[order]
            at = np.searchsorted(shard[order], np.arange(shards + 1))
            full = np.flatnonzero(np.diff(at))
            packed = [low[at[s] : at[s + 1]].tobytes() + ids[at[s] : at[s + 1]].tobytes() for s in full]
            return pa.record_batch([pa.array(full.astype(np.int32)), pa.array(packed, pa.binary())], names=["shard", "packed"])

        for batch in batches:
            for _, _, values, sizes, ids in _sets(batch.column("text")):
                take = _first(sizes, NUM, DEN)
                index, row, place = _within(sizes, take)
                # The smaller set of a pair meets the other within a shorter prefix; the lowest bit marks it.
                short = place < _first(sizes, 2 * NUM, NUM + DEN)[row]
                held.append((_ordered(values, sizes, rank.value)[index], ids[row] | short.astype(np.uint64)))
                if sum(len(x[0]) for x in held) >= ENTRIES_PER_FLUSH:
                    yield flush()
        if held:
            yield flush()

    return docs.select("text").mapInArrow(run, "shard int, packed binary")


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Within one shard, the sets that share a prefix shingle.

    Neighbours in each shingle's run become pairs (a, b) at once.  Runs of
    three sets and more are also returned member by member (run, a), to be
    finished once the pairs have told which members belong together anyway.
    """
    low, ids = [], []
    for x in rows["packed"]:
        n = len(x) // 12
        low.append(np.frombuffer(x, np.uint32, n))
        ids.append(np.frombuffer(x, np.uint64, n, 4 * n))
    low, ids = np.concatenate(low), np.concatenate(ids)
    # A few different orders of the members, so that a set meets several others.
    order = np.lexsort((mix(ids + (low & np.uint32(3)) * STEP), low))
    low, ids = low[order], ids[order]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (ids[1:] != ids[:-1])
    low, ids = low[new], ids[new]
    at = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    size = np.diff(np.append(at, len(low)))
    useful = np.repeat((size > 1) & (np.add.reduceat((ids & np.uint64(1)).astype(np.int64), at) > 0), size)
    size = np.repeat(size, size)
    low, ids, size = low[useful], ids[useful], size[useful]
    near = np.flatnonzero(low[1:] == low[:-1])
    pairs = np.unique(np.stack([ids[near] & ~np.uint64(1), ids[near + 1] & ~np.uint64(1)], 1), axis=0).view(np.int64)
    open_ = size > 2
    run = low[open_].astype(np.int64) << 24 | int(rows["shard"].iloc[0])
    return pd.DataFrame(
        {
            "run": pd.array(np.concatenate([np.zeros(len(pairs), np.int64), run])),
            "a": np.concatenate([pairs[:, 0], ids[open_].view(np.int64)]),
            "b": np.concatenate([pairs[:, 1], np.zeros(open_.sum(), np.int64)]),
        }
    )


def _candidates(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs (a, b) of sets that share a run, are in different parts and may be similar by all filters."""
    rows = rows.sort_values(["run", "lo", "hi", "piece"], kind="stable")
    run, lo, hi, piece, ids, part, n, short = (rows[c].to_numpy() for c in ("run", "lo", "hi", "piece", "id", "part", "n_shingles", "short"))
    starts = rows[["start_1", "start_2"]].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
    new = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])]))
    length = np.diff(np.append(new, len(rows)))
    end = np.repeat(new + length, length)
    # Within a piece each member meets those after it, between two pieces those of the other one.
    other = np.repeat(new + np.add.reduceat((piece == lo).astype(np.int64), new), length)
    begin = np.where(lo == hi, np.arange(len(rows)) + 1, np.where(piece == lo, other, end))
    before = np.concatenate([[0], np.cumsum(end - begin)])
    found, at = [np.zeros((0, 2), np.int64)], 0
    while at < len(rows):
        to = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE, "right")) - 1)
        i = np.repeat(np.arange(at, to), (end - begin)[at:to])
        j = np.arange(before[at], before[to]) - before[i] + begin[i]
        at = to
        less, more = np.minimum(n[i], n[j]), np.maximum(n[i], n[j])
        use = (part[i] != part[j]) & (DEN * less >= NUM * more) & (short[i] & (n[i] <= n[j]) | short[j] & (n[j] <= n[i]))
        i, j = i[use], j[use]
        most = (DEN - NUM) * (n[i] + n[j]) // (DEN + NUM)
        use = np.bitwise_count(starts[i] ^ starts[j]).sum(1, np.int64) <= np.minimum(most, MOST_APART)
        i, j, most = i[use], j[use], most[use]
        use = np.bitwise_count(sketches[i] ^ sketches[j]).sum(1, np.int64) <= most
        pairs = np.stack([ids[i[use]], ids[j[use]]], 1)
        pairs.sort(1)
        found.append(np.unique(pairs, axis=0))
    return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])


def _still_apart(runs: DataFrame, links: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of a run's members that ``links`` don't connect and that may be similar."""
    runs = runs_apart(runs, links)
    pieces = runs.groupBy("run").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
    runs = runs.join(pieces, "run").withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
    runs = runs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    runs = runs.select("run", "id", "part", "short", "piece", F.least("piece", "other").alias("lo"), F.greatest("piece", "other").alias("hi"))
    tasks = runs.count() // ROWS_PER_TASK + 1
    runs = runs.join(classes.select(F.col("set_id").alias("id"), "n_shingles", "start_1", "start_2", "sketch"), "id")
    return runs.groupBy(F.pmod(F.xxhash64("run", "lo", "hi"), F.lit(tasks))).applyInPandas(_candidates, "a long, b long").distinct()


def _whole_sets(docs: DataFrame, wanted) -> DataFrame:
    """Set ids and shingles of the documents whose slot is wanted.

    Half of each hash tells the shingles of two documents apart well enough,
    and halves what is moved to compare them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value[batch.column("slot").to_numpy()]))
            for _, _, values, sizes, ids in _sets(batch.column("text")):
                cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                whole = pa.ListArray.from_arrays(cuts, pa.array((values >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.record_batch([pa.array(ids.view(np.int64)), whole], names=["set_id", "shingles"])

    return docs.select("text", _slot().alias("slot")).mapInArrow(run, "set_id long, shingles array<int>")


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_SLOTS)).cast("int")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough, after comparing whole sets."""
    pairs = cut(pairs)
    named = pairs.selectExpr("a as set_id").union(pairs.selectExpr("b as set_id")).distinct()
    slots = classes.join(named, "set_id", "left_semi").select(_slot().alias("slot")).distinct().toPandas()
    wanted = np.zeros(WANTED_SLOTS, bool)
    wanted[slots["slot"].to_numpy(np.int64)] = True
    sets = stored(_whole_sets(docs, docs.sparkSession.sparkContext.broadcast(wanted)), "compared-sets")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    shared = pairs.select("a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long").alias("shared"), (F.size("shingles_a") + F.size("shingles_b")).alias("total"))
    return cut(shared.where(DEN * F.col("shared") >= NUM * (F.col("total") - F.col("shared"))).select("a", "b").distinct())


def jaccard_components(docs: DataFrame) -> DataFrame:
    """Group documents linked by a Jaccard similarity of 3/4 or more of their 5-word shingles.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one row
    per row of ``docs``: doc_id, n_shingles (size of the document's set of
    distinct shingles) and component_id, the smallest doc_id reachable by
    links.  Null and blank texts have no shingles and are linked with nothing;
    texts of fewer than five words have one shingle.  Repeated rows are copies
    of each other.  A row without doc_id counts in no minimum.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(_describe(docs), "shingle-sets")
    rank = spark.sparkContext.broadcast(_ranks(described))
    rows = described.where("part is null").select("doc_id", "n_shingles", "set_id", "start_1", "start_2", "sketch")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    shards = max(64, int(total * (1 - NUM / DEN)) // ENTRIES_PER_SHARD)
    met = stored(_prefixes(docs, rank, shards).groupBy("shard").applyInPandas(_meet, "run long, a long, b long"), "shared-prefixes")

    classes = cut(rows.where("n_shingles > 0").groupBy("set_id").agg(*(F.min(c).alias(c) for c in ("doc_id", "n_shingles", "start_1", "start_2", "sketch"))))
    # A bit of the further orders differs only where one of the sets has a shingle of its own.
    most = f"least({MOST_APART}, {DEN - NUM} * (n_a + n_b) div {DEN + NUM})"
    apart = f"bit_count(start_1_a ^ start_1_b) + bit_count(start_2_a ^ start_2_b) <= {most} and {DEN} * least(n_a, n_b) >= {NUM} * greatest(n_a, n_b)"
    pairs = met.where("b <> 0").selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
    for s in "ab":
        pairs = pairs.join(classes.selectExpr(f"set_id as {s}", f"n_shingles as n_{s}", f"start_1 as start_1_{s}", f"start_2 as start_2_{s}"), s)
    links = _verified(pairs.where(apart).select("a", "b"), classes, docs)
    # Members of a run that are still apart: every pair across two groups is compared.
    runs = met.where("b = 0").selectExpr("run", "shiftleft(shiftright(a, 1), 1) as id", "a & 1 = 1 as short")
    links = links.union(_verified(_still_apart(runs, links, classes), classes, docs))

    groups = components(links).select(F.col("node").alias("set_id"), "component")
    named = classes.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = cut(named.join(least, "component").select("set_id", "component_id"))
    return rows.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id."""
    return jaccard_components(table(spark, folder, "documents"))
