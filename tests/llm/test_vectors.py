"""Vector codes and hard negatives against plain versions of both."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives, vector_codes

ODD = [(900, 1, None), (901, 1, [float("nan")] * 16), (902, 1, [None] * 16), (903, 1, [0.5, None] * 8), (904, 1, [float("inf")] * 16)]


def vectors(spark, n: int = 700, copies: int = 200):
    """Random unit vectors and one that a good part of all rows repeat, with odd rows and a clashing column."""
    random = np.random.default_rng(8)
    x = random.normal(size=(n, 16))
    x[-copies:] = x[0]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, None if i % 97 == 5 else i * 7 % 10, v.tolist()) for i, v in enumerate(x)]
    return spark.createDataFrame(rows + ODD, "vec_id long, label int, embedding array<double>").withColumn("code", F.lit("clash")).withColumn("shard", F.lit(0)), x


def test_codes_match_plain_lloyd(spark):
    table, x = vectors(spark)
    whole = np.floor(1024 * x).astype(int)
    codes, errors, numbers = [], 0, []
    for part in np.split(whole, 4, axis=1):
        entries = part[:256].copy()
        for step in range(5):
            far = np.square(part[:, None] - entries).sum(2)
            near = far.argmin(1)
            for k in set(near.tolist()) if step < 4 else ():
                entries[k] = part[near == k].sum(0) // (near == k).sum()
        codes.append(near)
        errors = errors + far.min(1)
        numbers += entries.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    labels = np.array([-1 if i % 97 == 5 else i * 7 % 10 for i in range(len(x))])
    want = {(i, "".join(f"{c[i]:02x}" for c in codes), int(errors[i]), int(errors[labels == labels[i]].sum()), digest) for i in range(len(x))}
    assert {tuple(r) for r in vector_codes.compress(table).collect()} == want


def test_vectors_of_each_length_have_their_own_codebooks(spark):
    rows = [(1, 0, [0.1, 0.2, 0.3, 0.4]), (1, 0, [0.1, 0.2, 0.3, 0.4]), (2, 0, [0.5] * 4), (3, 0, [0.1] * 6), (None, None, [0.1] * 6), (4, None, []), (5, 0, [1e9] * 4)]
    found = sorted(vector_codes.compress(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect(), key=lambda r: r["vec_id"] or 0)
    assert [(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in found] == [(None, "00000000", 0, 0), (1, "00000000", 0, 0), (1, "00000000", 0, 0), (2, "02020202", 0, 0), (3, "00000000", 0, 0), (4, "00000000", 0, 0)]
    assert len({r["codebooks_sha256"] for r in found}) == 3
    assert vector_codes.compress(spark.createDataFrame([], "vec_id long, label int, embedding array<double>")).count() == 0


def test_only_parts_that_change_their_entry_leave_their_partition(spark):
    members = [(0, (8, 0, np.zeros(4, np.int16), np.array([[0, 0], [1, 1], [8, 8], [9, 9]], np.int32)))]
    start = spark.sparkContext.parallelize(members, 1).partitionBy(4, vector_codes._place)
    books = spark.sparkContext.broadcast({(8, 0): np.array([[0, 0], [9, 9]])})
    after, checked = vector_codes._moved(start, books, 4)
    # The union keeps the partitioning: members that stay are not dealt again.
    assert after.getNumPartitions() == 4 and after.partitioner == start.partitioner
    parts = after.flatMap(lambda block: zip(block[1][2].tolist(), block[1][3].tolist())).collect()
    assert sorted(parts) == [(0, [0, 0]), (0, [1, 1]), (1, [8, 8]), (1, [9, 9])]
    assert checked.map(lambda block: int((block[1][2] != block[1][3]).sum())).sum() == 2


def plain_negatives(ids, labels, q, every):
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = q @ q[a]
        order = np.lexsort((ids, -scores))
        positives = [i for i in order if labels[i] == labels[a] and i != a][:5]
        others = order[labels[order] != labels[a]]
        for p in positives:
            fits = (50 * scores[p] <= 100 * scores[others]) & (100 * scores[others] <= 95 * scores[p])
            found |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[n]), int(scores[p]), int(scores[n])) for k, n in enumerate(others[fits][:3])}
    return found


@pytest.mark.parametrize("first, shard", [(4096, 2048), (8, 64)])
def test_hard_negatives_match_a_full_search(spark, monkeypatch, first, shard):
    """Also when the search takes several passes and one cell fills several shards."""
    monkeypatch.setattr(hard_negatives, "FIRST", first)
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    table, x = vectors(spark, 500, 160)
    ids = np.arange(len(x))
    known = ids % 97 != 5
    want = plain_negatives(ids[known], (ids * 7 % 10)[known], np.floor(256 * x[known]).astype(int), 20)
    # Repeated rows count once.
    found = hard_negatives.hard_negatives(table.union(table.where("vec_id < 50")), 20).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_hard_negatives_of_empty_and_single_labels(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(empty).count() == 0
    one_label = spark.createDataFrame([(50, 1, [1.0, 0.5, 0.1]), (51, 1, [1.0]), (None, 2, [0.7]), (52, 1, [])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(one_label).count() == 0


def test_a_cell_visit_skips_what_was_seen_and_falls_in_bound():
    random = np.random.default_rng(1)
    cells = hard_negatives.Cells((random.normal(size=(5, 3)), random.normal(size=(4, 3))), [np.ones(5), np.ones(4)], np.arange(20), np.ones(20, int), np.ones(20, int))
    q = random.normal(size=6)
    every, passed, bound = cells.visit(q, 0, 100)
    assert sorted(every) == list(range(20)) and passed == 20 and bound == -np.inf
    near = [cells.entries[0][c // 4] @ q[:3] + cells.entries[1][c % 4] @ q[3:] for c in every]
    assert near == sorted(near, reverse=True)
    first, passed, bound = cells.visit(q, 0, 7)
    assert first == every[:7] and cells.visit(q, passed, 100)[0] == every[7:]
