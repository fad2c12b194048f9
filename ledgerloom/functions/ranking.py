"""Distributed global numbering and running totals.

A plain ``Window.orderBy(...)`` without a partition moves every row into one
task.  These helpers deal the rows out in ranges of the full sort key, store
them with the number of their range and their place in it, and add each range's
offset from a tiny table of range totals (one row per shuffle partition,
broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import new_work_dir

# Spark's increasing ids hold the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def _in_ranges(df: DataFrame, sort: list[Column]) -> DataFrame:
    """The rows with ``_bucket``, the number of their range of the sort key, and ``_place``, from 0 in it.

    They are stored in the shared checkpoint folder, because ranges come from
    a sample and must be the same for counting and for numbering.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "ranges")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(ranges, *sort).sortWithinPartitions(*sort).withColumn("_id", F.monotonically_increasing_id())
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)
    return stored.withColumns({"_bucket": F.shiftright("_id", PLACE_BITS), "_place": F.col("_id").bitwiseAND(2**PLACE_BITS - 1)}).drop("_id")


def _bucket_offsets(bucketed: DataFrame, total: Column) -> DataFrame:
    per_bucket = bucketed.groupBy("_bucket").agg(total.alias("_bucket_total"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a single-partition window and a broadcast are bounded.
    return F.broadcast(
        per_bucket.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(w), F.lit(0))).drop("_bucket_total")
    )


def global_row_number(df: DataFrame, order: list[tuple[str, bool]], out: str, base: Column | int = 0) -> DataFrame:
    """Add ``out`` = base + 1-based position of each row in the total ``order``.

    ``order`` lists (column, ascending) pairs and must order rows totally.
    """
    sort = [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last() for c, a in order]
    bucketed = _in_ranges(df, sort)
    offsets = _bucket_offsets(bucketed, F.count(F.lit(1)))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        bucketed.join(offsets, "_bucket")
        .withColumn(out, (base_col + F.col("_offset") + F.col("_place") + 1).cast("bigint"))
        .drop("_bucket", "_place", "_offset")
    )


def running_total(df: DataFrame, key: str, value: str, out: str, ascending: bool = True) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows whose ``key`` comes at or before this row's.

    ``key`` must be unique per row (pre-aggregate ties first); the result is
    then the RANGE-frame running sum of a global window.
    """
    sort = F.col(key).asc() if ascending else F.col(key).desc()
    bucketed = _in_ranges(df, [sort])
    offsets = _bucket_offsets(bucketed, F.sum(value))
    w = Window.partitionBy("_bucket").orderBy(sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        bucketed.join(offsets, "_bucket")
        .withColumn(out, F.col("_offset") + F.sum(value).over(w))
        .drop("_bucket", "_place", "_offset")
    )
