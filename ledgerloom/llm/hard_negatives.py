"""Hard negatives for contrastive training, found exactly by an inverted multi-index.

Vectors are cut into two halves, each with a small codebook; a pair of entries
is a cell.  The inner product of an anchor with any vector of a cell is at
most the sum of two half bounds (product with the entry plus the anchor's
length times the entry's radius).  For each anchor a heap visits the cells in
falling order of that sum, and the search ends once the next bound certifies
that no better row is left.  Cells are stored in shards of bounded size, so a
cell that holds a large part of all rows is searched by many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import stored, table

SCALE, LABELS, RELABEL_EVERY, ANCHOR_EVERY = 256, 10, 7, 50
POSITIVES, NEGATIVES = 5, 3
# A negative scores between these percentages of its positive.
LOW, HIGH = 50, 95
ENTRIES, STEPS, SEED = 32, 10, 3
# The codebooks are fitted to at most this many vectors; every vector is indexed.
SAMPLE = 10_000
SHARD = 2048
# Rows that an anchor's first visit covers at least, and how much more each further one does.
FIRST, WIDER = 4096, 16
# Vectors longer than this could have inner products that are not exact in double precision.
LONGEST = 1 << 26


@dataclass
class Cells:
    """Two codebooks with the radius of each entry, and the shards and rows of each cell."""

    entries: tuple[np.ndarray, np.ndarray]
    radii: np.ndarray
    first: np.ndarray
    shards: np.ndarray
    rows: np.ndarray

    def visit(self, q: np.ndarray, seen: int, wanted: int) -> tuple[list[int], int, float]:
        """(cells, how many the heap has passed, bound of the next) after skipping ``seen`` cells.

        Takes cells in falling order of their bound until they hold ``wanted`` rows.
        """
        half = self.entries[0].shape[1]
        # Rounding must not make a bound too small.
        bounds = [e @ x + np.linalg.norm(x) * r * (1 + 1e-9) + 1e-3 for e, x, r in zip(self.entries, (q[:half], q[half:]), self.radii)]
        order = [np.argsort(-b, kind="stable") for b in bounds]
        a, b = (x[o].tolist() for x, o in zip(bounds, order))
        heap, cells, passed, held = [(-a[0] - b[0], 0, 0)], [], 0, 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            # Each pair enters once: to the right of its row, and downwards from the first column only.
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            passed += 1
            cell = int(order[0][i]) * len(b) + int(order[1][j])
            if passed > seen and self.rows[cell]:
                cells.append(cell)
                held += int(self.rows[cell])
        return cells, passed, -heap[0][0] if heap else -np.inf


def _matrix(column: pa.Array) -> np.ndarray:
    """Packed vectors as rows; all have one length."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, q) of the rows that take part; q packs the components times 256, rounded down.

    Rows without vec_id, label or vector and those with null or non-finite
    components take no part, nor do vectors longer than 2^18.  A shorter
    vector counts as filled up with zeros to an even length.  Of rows with the same vec_id one counts.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LONGEST / SCALE, F.lit(False))))
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    size += size % 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.diff(column.offsets.to_numpy())
            q = np.zeros((len(batch), size))
            q[np.arange(size) < sizes[:, None]] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False))
            fits = np.linalg.norm(q, axis=1) < LONGEST
            packed = pa.array([x.tobytes() for x in q[fits]], pa.binary())
            yield pa.record_batch([batch.column("vec_id").filter(pa.array(fits)), batch.column("label").filter(pa.array(fits)), packed], names=["vec_id", "label", "q"])

    packed = rows.mapInArrow(pack, "vec_id long, label long, q binary")
    return packed.groupBy("vec_id").agg(F.min(F.struct("label", "q")).alias("row")).select("vec_id", "row.label", "row.q")


def _codebook(sample: np.ndarray) -> np.ndarray:
    """At most 32 means of ``sample`` by Lloyd's algorithm."""
    entries = np.unique(sample, axis=0)
    entries = entries[np.random.default_rng(SEED).permutation(len(entries))[:ENTRIES]]
    for _ in range(STEPS):
        near = (np.square(entries).sum(1) - 2 * sample @ entries.T).argmin(1)
        entries = np.stack([sample[near == k].mean(0) if (near == k).any() else e for k, e in enumerate(entries)])
    return entries


def index(rows: DataFrame) -> tuple[DataFrame, Cells]:
    """``rows`` with their shard, and the cells that lead there.

    Only the codebooks, and radii and counts per entry and cell, reach the driver.
    """
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("q").toArrow()["q"].combine_chunks())
    half = sample.shape[1] // 2
    entries = (_codebook(sample[:, :half]), _codebook(sample[:, half:]))
    shared = rows.sparkSession.sparkContext.broadcast(entries)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                q = _matrix(batch.column("q"))
                near, far = [], []
                for e, x in zip(shared.value, (q[:, :half], q[:, half:])):
                    near.append((np.square(e).sum(1) - 2 * x @ e.T).argmin(1))
                    far.append(np.linalg.norm(x - e[near[-1]], axis=1))
                yield pa.record_batch([*batch.columns, *(pa.array(x) for x in (*near, *far))], names=[*batch.schema.names, "a", "b", "far_a", "far_b"])

    placed = stored(rows.mapInArrow(assign, "vec_id long, label long, q binary, a long, b long, far_a double, far_b double"), "half-space-cells")
    counts = placed.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("far_a").alias("far_a"), F.max("far_b").alias("far_b")).collect()
    size = max(len(e) for e in entries)
    radii, held = np.zeros((2, size)), np.zeros(len(entries[0]) * len(entries[1]), np.int64)
    for r in counts:
        held[r["a"] * len(entries[1]) + r["b"]] = r["n"]
        radii[0, r["a"]], radii[1, r["b"]] = max(radii[0, r["a"]], r["far_a"]), max(radii[1, r["b"]], r["far_b"])
    # Cells follow each other in shards of about the same number of rows; a large cell fills several.
    start = np.cumsum(held) - held
    first = start // SHARD
    shards = np.maximum(1, -(-held // SHARD))
    cells = Cells(entries, [r[: len(e)] for r, e in zip(radii, entries)], first, shards, held)
    places = rows.sparkSession.createDataFrame([(int(c) // len(entries[1]), int(c) % len(entries[1]), int(first[c]), int(shards[c])) for c in np.flatnonzero(held)], "a long, b long, first long, shards long")
    # One row per cell: at most 32 x 32.
    return placed.join(F.broadcast(places), ["a", "b"]).select((F.col("first") + F.pmod(F.xxhash64("vec_id"), "shards")).alias("shard"), "vec_id", "label", "q"), cells


FOUND = "anchor_id long, slot long, row_id long, score long"


def _best(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool, most: int) -> Iterator[pa.RecordBatch]:
    """The ``most`` best rows of one shard for each anchor and window of scores."""
    scores = anchors["q"] @ rows["q"].T
    fits = (anchors["label"][:, None] == rows["label"]) == same
    fits &= anchors["id"][:, None] != rows["id"]
    # Rows are in the order of their ids, which decides ties.
    rank = scores * len(rows["id"]) - np.arange(len(rows["id"]))
    most = min(most, len(rows["id"]))
    for slot in range(anchors["low"].shape[1]):
        inside = fits & (scores >= anchors["low"][:, slot, None]) & (scores <= anchors["high"][:, slot, None])
        kept = np.where(inside, rank, -np.inf)
        top = np.argpartition(kept, len(rows["id"]) - most, axis=1)[:, -most:]
        who, place = np.nonzero(np.isfinite(np.take_along_axis(kept, top, 1)))
        row = top[who, place]
        yield pa.record_batch([pa.array(x) for x in (anchors["id"][who], np.full(len(who), slot), rows["id"][row], scores[who, row].astype(np.int64))], names=["anchor_id", "slot", "row_id", "score"])


def _search(same: bool, most: int):
    """Search partitions sorted by shard in which each shard's rows precede the anchors that visit it.

    A task holds the rows of one shard; any number of anchors passes by in batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, rows = None, [], None
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
                piece = batch.slice(lo, hi - lo)
                if not len(piece):
                    continue
                if shards[lo] != shard:
                    shard, held, rows = shards[lo], [], None
                part = {"id": piece.column("id").to_numpy(), "label": piece.column("label").to_numpy(), "q": _matrix(piece.column("q"))}
                if not asks[lo]:
                    held.append(part)
                    continue
                if rows is None:
                    rows = {k: np.concatenate([x[k] for x in held]) for k in part}
                    order = np.argsort(rows["id"], kind="stable")
                    rows = {k: x[order] for k, x in rows.items()}
                for k in ("low", "high"):
                    part[k] = piece.column(k).flatten().to_numpy().reshape(len(piece), -1)
                for i in range(0, len(piece), 512):
                    yield from _best({k: x[i : i + 512] for k, x in part.items()}, rows, same, most)

    return run


def nearest_rows(anchors: DataFrame, rows: DataFrame, cells: Cells, same: bool, most: int) -> DataFrame:
    """The ``most`` best-scoring rows for each window of each anchor, exactly: (anchor_id, slot, row_id, score).

    ``anchors`` has (id, label, q, low, high); the arrays low and high bound
    the scores of each window.  Rows of the anchor's own label count if
    ``same``, else those of others.  Each pass visits more cells for the anchors that are not yet certified.
    """
    spark = anchors.sparkSession
    shared = spark.sparkContext.broadcast(cells)
    waiting = anchors.withColumn("seen", F.lit(0).cast("long"))
    found, wanted = None, FIRST

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            out = []
            for q, seen in zip(_matrix(batch.column("q")) if len(batch) else [], batch.column("seen").to_pylist()):
                own, passed, bound = known.visit(q, seen, wanted)
                out.append((sorted({int(s) for c in own for s in range(known.first[c], known.first[c] + known.shards[c])}), passed, bound))
            visits, passed, bound = zip(*out) if out else ((), (), ())
            columns = [batch.column(c) for c in ("id", "label", "q", "low", "high")]
            yield pa.record_batch([*columns, pa.array(passed, pa.int64()), pa.array(visits, pa.list_(pa.int64())), pa.array(bound, pa.float64())], names=["id", "label", "q", "low", "high", "seen", "visits", "bound"])

    while True:
        asked = stored(waiting.mapInArrow(plan, "id long, label long, q binary, low array<double>, high array<double>, seen long, visits array<long>, bound double"), "cell-visits")
        asks = asked.select(F.explode("visits").alias("shard"), F.lit(True).alias("asks"), "id", "label", "q", "low", "high")
        none = F.lit(None).cast("array<double>")
        both = rows.select("shard", F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "label", "q", none.alias("low"), none.alias("high")).unionByName(asks)
        new = both.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(_search(same, most), FOUND)
        # Shards hold several cells, so a row may be found in two passes.
        all_found = (new if found is None else new.unionByName(found)).distinct()
        place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id"))
        found = stored(all_found.withColumn("place", place).where(F.col("place") <= most).drop("place"), "best-rows")
        # A window is certified once it is full of better scores than the next cell can hold, or that cell lies
        # below it, or no cell is left.
        full = found.groupBy(F.col("anchor_id").alias("id"), "slot").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == most)
        left = asked.where(F.col("bound") > float("-inf"))
        windows = left.select("id", "bound", F.posexplode("low").alias("slot", "lowest")).where("bound >= lowest")
        open_ones = windows.join(full, ["id", "slot"], "left").where("least is null or bound >= least").select("id").distinct()
        waiting = stored(asked.join(open_ones, "id", "left_semi").drop("visits", "bound"), "open-anchors")
        wanted *= WIDER
        if waiting.isEmpty():
            return found


def hard_negatives(vectors: DataFrame, anchor_every: int = ANCHOR_EVERY) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Anchors are the rows whose vec_id is divisible by ``anchor_every``.  Their
    positives are the five best-scoring other rows of their label, and for
    each of these the three best-scoring rows of other labels are returned
    whose score is 50 to 95 % of the positive's.  Scores are inner products of
    the integer vectors, and the smaller vec_id wins ties.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; an
    anchor without positives or negatives has no rows.
    """
    whole = stored(whole_vectors(vectors), "whole-vectors")
    if whole.isEmpty():
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows, cells = index(whole)
    anchors = whole.where(F.col("vec_id") % anchor_every == 0).select(F.col("vec_id").alias("id"), "label", "q")
    anywhere = anchors.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    positives = nearest_rows(anywhere, rows, cells, True, POSITIVES).select("anchor_id", "row_id", "score")
    # Whole scores: 50 p <= 100 n and 100 n <= 95 p.
    listed = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("score", "row_id"))).alias("positives"))
    windows = listed.select(
        F.col("anchor_id").alias("id"),
        F.transform("positives", lambda p: F.ceil(p["score"] * LOW / F.lit(100.0)).cast("double")).alias("low"),
        F.transform("positives", lambda p: F.floor(p["score"] * HIGH / F.lit(100.0)).cast("double")).alias("high"),
        "positives",
    )
    windows = stored(windows, "score-windows")
    negatives = nearest_rows(anchors.join(windows.drop("positives"), "id"), rows, cells, False, NEGATIVES)
    named = windows.select(F.col("id").alias("anchor_id"), F.posexplode("positives").alias("slot", "positive"))
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id"))
    return negatives.withColumn("rank", place).join(named, ["anchor_id", "slot"]).selectExpr("anchor_id", "positive.row_id as positive_id", "rank", "row_id as negative_id", "positive.score as positive_score", "score as negative_score")


def relabelled(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the next of ten labels on every seventh row: false labels, as scraped data has them."""
    return vectors.withColumn("label", F.when(F.col("vec_id") % RELABEL_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label")))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, after every seventh label was moved on."""
    return hard_negatives(relabelled(table(spark, folder, "embeddings")))
