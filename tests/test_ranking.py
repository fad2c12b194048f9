"""Distributed numbering and running totals against a sort in Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import ranking
from ledgerloom.functions.ranking import global_row_number, running_total


def test_numbering_splits_a_hot_leading_value(spark):
    rows = [(1 if i % 3 else i % 7 + 2, f"t{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "batch long, tid string")
    out = global_row_number(df, [("batch", True), ("tid", True)], "n", base=10)
    got = {(r["batch"], r["tid"]): r["n"] for r in out.collect()}
    want = {k: 11 + i for i, k in enumerate(sorted(rows))}
    assert got == want
    ranges = ranking._in_ranges(df, [F.col("batch"), F.col("tid")])
    per_range = [r[1] for r in ranges.groupBy("_bucket").count().collect()]
    assert max(per_range) < 1000


def test_rows_are_stored_with_their_place(spark):
    rows = ranking._in_ranges(spark.range(500).selectExpr("(id * 7) % 500 as a"), [F.col("a")]).collect()
    ranges = {}
    for r in sorted(rows, key=lambda r: r["a"]):
        ranges.setdefault(r["_bucket"], []).append(r["_place"])
    assert all(places == list(range(len(places))) for places in ranges.values())


def test_numbering_with_very_many_ranges(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        got = global_row_number(spark.range(5000).selectExpr("5000 - id as a"), [("a", True)], "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r["a"], r["n"]) for r in got) == [(i, i) for i in range(1, 5001)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text(min_size=1, max_size=3)), min_size=1, max_size=60, unique=True))
def test_numbering_matches_sorted_order(spark, rows):
    df = spark.createDataFrame(rows, "a long, b string")
    got = {(r["a"], r["b"]): r["n"] for r in global_row_number(df, [("a", True), ("b", True)], "n").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(rows))}


def test_running_total_descending(spark):
    rows = [(f"p{i}", float(v)) for i, v in enumerate([5, 3, 9, 1, 7])]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["c"] for r in running_total(df, "v", "v", "c", ascending=False).collect()}
    order = sorted(rows, key=lambda r: -r[1])
    acc, want = 0.0, {}
    for k, v in order:
        acc += v
        want[k] = acc
    assert got == want
