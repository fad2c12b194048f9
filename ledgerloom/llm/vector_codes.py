"""Vectors as four one-byte codes, with codebooks learned from all vectors.

Vectors are cut into four parts, and each part is replaced by the number of
its nearest codebook entry.  The codebooks come from Lloyd's rounds in which
the parts live where their entry is kept: they are partitioned by position,
entry and a salt, each partition sums its own members for the new entries,
and in the next shuffle only those parts travel whose nearest entry changed.
All arithmetic is on integers, so results do not depend on the partitioning.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.common import stored, table

PARTS, ENTRIES, SCALE, ROUNDS = 4, 256, 1024, 4
# Parts compared with a codebook at a time, which bounds a task's memory.
BLOCK = 8192
# The members of one entry are spread over one in so many partitions.
SPREAD = 8
# Integers up to this size have exact squared distances in double precision.
LARGEST = 1 << 23

# (vector length, position of the part) -> the codebook's entries, one a row.
Codebooks = dict[tuple[int, int], np.ndarray]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance to it) for each row of ``parts``; the lower entry wins ties."""
    x, e = parts.astype(np.float64), entries.astype(np.float64)
    far = np.square(e).sum(1) - 2 * x @ e.T
    best = far.argmin(1)
    return best, (far[np.arange(len(x)), best] + np.square(x).sum(1)).astype(np.int64)


def _cut(rows: np.ndarray) -> list[np.ndarray]:
    """The four consecutive parts of the rows; where four does not divide, the first ones are longer."""
    return np.array_split(rows, PARTS, axis=1)


def _lengths(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the batch, vectors) of the vectors of each length."""
    column = batch.column("vector")
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    start = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        places = np.flatnonzero(sizes == size)
        yield places, values[start[places][:, None] + np.arange(size)]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``vector``, the components times 1024 rounded down.

    Rows whose embedding is null or holds null or non-finite components are
    left out, and so are those with a component of 8192 or more, whose distances would not be exact.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & usable).withColumn("vector", scaled)


def first_codebooks(vectors: DataFrame) -> Codebooks:
    """The parts of the 256 vectors of each length with the smallest vec_ids."""
    books: Codebooks = {}
    for size in [r["size"] for r in vectors.select(F.size("vector").alias("size")).distinct().collect()]:
        rows = vectors.where(F.size("vector") == size).select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
        for position, part in enumerate(_cut(np.array([r["vector"] for r in rows], np.int64).reshape(len(rows), size))):
            books[size, position] = part
    return books


def _place(partition: int) -> int:
    return partition


def _homes(position: int, entries: np.ndarray, partitions: int) -> np.ndarray:
    """Partition of each part of ``entries``: by position, entry and a salt that takes turns."""
    salt = np.arange(len(entries)) % -(-partitions // SPREAD)
    return (entries * PARTS + position + SPREAD * salt) % partitions


def _sent(size: int, position: int, entries: np.ndarray, parts: np.ndarray, partitions: int) -> Iterator[tuple]:
    """The parts grouped by the partition that keeps their entry."""
    home = _homes(position, entries, partitions)
    order = np.argsort(home, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        if len(own):
            yield int(home[own[0]]), (size, position, entries[own].astype(np.int16), parts[own])


def _packed(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """The same members in fewer and larger blocks."""
    waiting: dict[tuple, list] = defaultdict(list)
    for home, (size, position, entries, parts) in blocks:
        own = waiting[home, size, position]
        own.append((entries, parts))
        if sum(len(e) for e, _ in own) >= BLOCK:
            yield home, (size, position, *(np.concatenate(x) for x in zip(*waiting.pop((home, size, position)))))
    for (home, size, position), own in waiting.items():
        yield home, (size, position, *(np.concatenate(x) for x in zip(*own)))


def _totals(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Number and sum of the members of each entry, per codebook."""
    found: dict[tuple, np.ndarray] = {}
    for _, (size, position, entries, parts) in blocks:
        columns = np.concatenate([np.ones((len(parts), 1)), parts], 1)
        sums = np.stack([np.bincount(entries, c, ENTRIES) for c in columns.T], 1).astype(np.int64)
        found[size, position] = found[size, position] + sums if (size, position) in found else sums
    yield from found.items()


def learn(vectors: DataFrame, books: Codebooks, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks after ``rounds`` of Lloyd's algorithm over all ``vectors``, starting from ``books``.

    Each entry becomes the mean of its parts, rounded down; an entry without
    parts stays.  Only codebooks and their sums reach the driver.  Lost
    partitions are computed again from the shuffles before them.
    """
    context = vectors.sparkSession.sparkContext
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = context.broadcast(books)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in _lengths(batch):
                parts = [(p, part[i : i + BLOCK]) for p, part in enumerate(_cut(rows)) for i in range(0, len(rows), BLOCK)]
                for p, part in parts:
                    entries, _ = nearest(part, shared.value[rows.shape[1], p])
                    sent = [(home, size, position, own.tobytes(), members.tobytes()) for home, (size, position, own, members) in _sent(rows.shape[1], p, entries, part, partitions)]
                    yield pa.record_batch([pa.array(x) for x in zip(*sent)], names=["home", "size", "position", "entries", "members"])

    def block(row) -> tuple:
        entries = np.frombuffer(row["entries"], np.int16)
        return row["home"], (row["size"], row["position"], entries, np.frombuffer(row["members"], np.int32).reshape(len(entries), -1))

    dealt = vectors.select("vector").mapInArrow(deal, "home long, size long, position long, entries binary, members binary")
    residents: RDD = dealt.rdd.map(block).partitionBy(partitions, _place)
    held = None
    for step in range(rounds):
        sums = residents.mapPartitions(_totals).reduceByKey(np.add, min(partitions, len(books))).collect()
        if held is not None:
            held.unpersist()
        for key, total in sums:
            used = np.flatnonzero(total[:, 0])
            books = books | {key: books[key].copy()}
            books[key][used] = total[used, 1:] // total[used, :1]
        if step < rounds - 1:
            residents, held = _moved(residents, context.broadcast(books), partitions)
    return books


def _moved(residents: RDD, books, partitions: int) -> tuple[RDD, RDD]:
    """(members with their entry under ``books``, what to release after the next round)."""

    def check(blocks: Iterable[tuple]) -> Iterator[tuple]:
        for home, (size, position, entries, parts) in _packed(blocks):
            yield home, (size, position, entries, nearest(parts, books.value[size, position])[0].astype(np.int16), parts)

    def stay(blocks: Iterable[tuple]) -> Iterator[tuple]:
        for home, (size, position, old, new, parts) in blocks:
            yield home, (size, position, new[old == new], parts[old == new])

    def leave(blocks: Iterable[tuple]) -> Iterator[tuple]:
        for _, (size, position, old, new, parts) in blocks:
            yield from _sent(size, position, new[old != new].astype(np.int64), parts[old != new], partitions)

    checked = residents.mapPartitions(check, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    # Both sides have the same partitioning, so the union keeps the members that stay where they are.
    return checked.mapPartitions(stay, preservesPartitioning=True).union(checked.mapPartitions(leave).partitionBy(partitions, _place)), checked


def digest(books: Codebooks, size: int) -> str:
    """SHA-256 of the integers of all entries of vectors of one length, by part, entry and place."""
    numbers = [str(x) for position in range(PARTS) for x in books[size, position].ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def add_codes(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with code (two hex digits a part), error and codebooks_sha256; columns so named are replaced."""
    kept = vectors.drop("code", "error", "codebooks_sha256")
    shared = vectors.sparkSession.sparkContext.broadcast((books, {size: digest(books, size) for size, _ in books}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors, sums = np.zeros(len(batch), object), np.zeros(len(batch), np.int64), np.zeros(len(batch), object)
            for places, rows in _lengths(batch):
                size = rows.shape[1]
                found = np.zeros((len(rows), PARTS), np.uint8)
                for position, part in enumerate(_cut(rows)):
                    for i in range(0, len(rows), BLOCK):
                        found[i : i + BLOCK, position], far = nearest(part[i : i + BLOCK], shared.value[0][size, position])
                        errors[places[i : i + BLOCK]] += far
                codes[places] = [row.tobytes().hex() for row in found]
                sums[places] = shared.value[1][size]
            yield pa.record_batch([*batch.columns, pa.array(codes, pa.string()), pa.array(errors), pa.array(sums, pa.string())], names=[*batch.schema.names, "code", "error", "codebooks_sha256"])

    added = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType()), T.StructField("codebooks_sha256", T.StringType())]
    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *added]))


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of all usable ``vectors`` (vec_id, embedding, label) and their errors.

    Returns vec_id, code, error (squared distance to the coded vector),
    label_error (errors summed over equal labels, nulls together) and
    codebooks_sha256.  Vectors of different lengths have codebooks of their
    own.  Repeated rows each count and are each returned; see
    ``whole_vectors`` for the rows left out.
    """
    whole = whole_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")).drop("embedding")
    books = learn(whole, first_codebooks(whole))
    coded = stored(add_codes(whole, books).drop("vector"), "vector-codes")
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings: vec_id, code, error, label_error, codebooks_sha256."""
    return compress(table(spark, folder, "embeddings"))
