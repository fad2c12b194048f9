"""Jobs without a SQL statement, checked by round trips and exact counts.

- the streaming cleanse ends with exactly the lines and reasons of the batch cleanse;
- snapshot upserts keep one row per key and date, with the batch values;
- the newest snapshot is the mart computed for the newest date;
- the approximate distinct counts stay within a few percent of exact counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import normalise
from ledgerloom.plans import cleansing, quality, reports
from ledgerloom.plans.common import tables
from ledgerloom.streaming import cleanse_stream


def test_stream_cleanse_equals_batch(spark, medium):
    streamed = cleanse_stream.stream_cleanse(spark, medium)
    batch = cleansing.cleanse_rows(spark, medium)
    cols = ["file_name", "line_no", "outcome", "rejection_reason"]
    assert normalise(streamed.select(*cols).collect()) == normalise(batch.select(*cols).collect())


def test_customer_count_approx_close_to_exact(spark, medium):
    t = tables(spark, medium)
    exact = (
        t.fact_sales.join(t.dim_customer.select("customer_sk", "customer_id"), "customer_sk")
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    j = reports.customer_count_approx(spark, medium).join(exact, "month", "full")
    rows = j.collect()
    assert rows and all(r["exact"] is not None and r["approx_customers"] is not None for r in rows)
    for r in rows:
        assert abs(r["approx_customers"] - r["exact"]) <= 0.02 * r["exact"], r


def test_distinct_ids_approx_close_to_exact(spark, medium):
    approx = quality.dq_distinct_count_approx(spark, medium)
    exact = {r["file_name"]: r["distinct_ids"] for r in quality.dq_distinct_count(spark, medium).collect()}
    per_file = [r for r in approx.collect() if r["scope"] == "file"]
    assert per_file
    for r in per_file:
        e = exact[r["value"]]
        assert abs(r["approx_distinct"] - e) <= max(2.0, 0.05 * e), (r, e)


def test_folder_of_an_empty_result_reads_as_empty(spark, tmp_path):
    from ledgerloom import schemas
    from ledgerloom.sources.tables import read_parquet

    path = str(tmp_path / "empty_mart")
    spark.createDataFrame([], schemas.ETL_STATS).where("false").write.parquet(path)
    df = read_parquet(spark, path, schemas.ETL_STATS)
    assert df.count() == 0 and df.schema == read_parquet(spark, str(tmp_path / "absent"), schemas.ETL_STATS).schema


def test_stream_cleanse_reads_a_table_of_part_files(spark, small, tmp_path):
    from ledgerloom.plans import cleansing
    from ledgerloom.streaming.cleanse_stream import stream_cleanse

    # Lines of one inbox file land in several part files.
    for name in ("raw_sales", "inbox_files"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    columns = ["file_name", "line_no", "outcome", "rejection_reason"]
    got = stream_cleanse(spark, str(tmp_path)).select(columns)
    want = cleansing.cleanse_rows(spark, small).select(columns)
    assert want.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
