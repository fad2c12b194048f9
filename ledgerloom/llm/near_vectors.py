"""Near-duplicate embeddings by iterative quantisation.

Learned rotations turn vectors into balanced binary codes.  Parts of these
codes are the keys of several Hamming tables; vectors that share an entry are
compared by the cosine of the original vectors.  The number of tables follows
from the recall wanted at the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import stored, table
from ledgerloom.llm.components import components

COSINE = 0.9
# The share of pairs at exactly that cosine that the tables find; closer pairs are found more surely.
RECALL = 0.98
SAMPLE = 10_000
ROTATION_STEPS = 30
PER_BUCKET = 16
# Buckets of more vectors are split, and the parts compared two by two in tasks of their own.
PART = 1024
SEED = 11


def rotations(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` rotations whose signs quantise ``sample`` with little loss, from different starts."""
    random = np.random.default_rng(SEED)
    size, found = sample.shape[1], []
    for _ in range(n):
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(ROTATION_STEPS if len(sample) else 0):
            codes = np.where(sample @ turn >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ codes)
            turn = left @ right
        found.append(turn)
    return np.concatenate(found, 1)


def _matrix(batch: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.to_pylist()), np.float64).reshape(-1, size)


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the usable vectors, as unit vectors in double precision."""
    for batch in batches:
        ids, sizes, out = [], [], []
        for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
            x = np.array(v, np.float64)
            top = np.abs(x).max() if np.isfinite(x).all() else 0
            if top > 0:
                ids.append(i)
                sizes.append(len(x))
                x = x / top
                out.append((x / np.linalg.norm(x)).tobytes())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(out, pa.binary())], names=["vec_id", "size", "unit"])


def _tables(units: DataFrame, size: int, count: int) -> tuple[int, int, int, np.ndarray | None]:
    """(bits of a code, tables, tables per rotation, rotations) for the ``count`` vectors of one length."""
    if count <= 2 * PER_BUCKET:
        # So few are all compared: one table with one bucket.
        return 0, 1, 1, None
    bits = min(size, 30, ceil(log2(count / PER_BUCKET)))
    tables = ceil(log(1 - RECALL) / log(1 - (1 - acos(COSINE) / pi) ** bits))
    per_rotation = size // bits
    sample = units.where(F.col("size") == size).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    return bits, tables, per_rotation, rotations(_matrix(sample["unit"], size), ceil(tables / per_rotation))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one bucket part or between two: per vector their number and a linked smaller one."""
    at, lo, hi = int(rows["bucket"].iloc[0] >> 40), rows["lo"].iloc[0], rows["hi"].iloc[0]
    rows = rows.sort_values("vec_id")
    ids, part = rows["vec_id"].to_numpy(), rows["part"].to_numpy()
    units = np.stack([np.frombuffer(x, np.float64) for x in rows["unit"]])
    buckets = np.stack(rows["buckets"].to_list())
    a, b = (np.arange(len(ids)), np.arange(len(ids))) if lo == hi else (np.flatnonzero(part == lo), np.flatnonzero(part == hi))
    i, j = np.nonzero(units[a] @ units[b].T >= COSINE)
    i, j = a[i], b[j]
    use = (i < j) if lo == hi else np.ones(len(i), bool)
    i, j = i[use], j[use]
    # Ids are sorted, so a smaller place is a smaller id.  Labels sink until linked vectors agree.
    label = np.arange(len(ids))
    while len(i):
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            break
    # A pair that also met in an earlier table was counted there.
    new = ~(buckets[i, :at] == buckets[j, :at]).any(1) if at else np.ones(len(i), bool)
    counts = np.bincount(i[new], minlength=len(ids)) + np.bincount(j[new], minlength=len(ids))
    keep = (counts > 0) | (label < np.arange(len(ids)))
    return pd.DataFrame({"vec_id": ids[keep], "n": counts[keep], "near": ids[label[keep]]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors with a cosine of 0.9 and more and group what is connected.

    Takes ``vec_id`` and ``embedding`` and returns, for each row, vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links) and kept (whether that is its own).  Vectors that are
    null, zero, or hold null or infinite components are linked with nothing, and
    vectors of different lengths not with each other.  ``vec_id`` names one vector; repeated
    rows count once, and rows without id stay alone.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where((F.size("embedding") > 0) & F.col("vec_id").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())).dropDuplicates(["vec_id"])
    units = stored(usable.mapInArrow(_unit, "vec_id long, size int, unit binary"), "unit-vectors")
    by_size = spark.sparkContext.broadcast({r["size"]: _tables(units, r["size"], r["n"]) for r in units.groupBy("size").agg(F.count("*").alias("n")).collect()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                bits, tables, per_rotation, turn = by_size.value[size]
                codes = np.zeros((len(same), 1), np.int64)
                if turn is not None:
                    powers = 1 << np.arange(bits)
                    signs = _matrix(same.column("unit"), size) @ turn >= 0
                    places = [(t // per_rotation) * size + (t % per_rotation) * bits for t in range(tables)]
                    codes = np.stack([signs[:, p : p + bits] @ powers + (t << 40) for t, p in enumerate(places)], 1)
                cuts = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * tables)
                yield pa.record_batch([*same.columns, pa.ListArray.from_arrays(cuts, pa.array(codes.ravel()))], names=["vec_id", "size", "unit", "buckets"])

    coded = stored(units.mapInArrow(encode, "vec_id long, size int, unit binary, buckets array<long>"), "hamming-tables")
    full = coded.select("size", F.explode("buckets").alias("bucket")).groupBy("size", "bucket").count().where("count > 1")
    members = coded.select("*", F.explode("buckets").alias("bucket")).join(full.selectExpr("size", "bucket", f"cast(ceil(count / {PART}) as int) as parts"), ["size", "bucket"])
    members = members.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select("size", "bucket", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"), "part", "vec_id", "unit", "buckets")
    links = stored(members.groupBy("size", "bucket", "lo", "hi").applyInPandas(_compare, "vec_id long, n long, near long"), "vector-links")

    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = components(links.where("near < vec_id"), "vec_id", "near").selectExpr("node as vec_id", "component as component_id")
    out = rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id, kept."""
    return near_vectors(table(spark, folder, "embeddings"))
