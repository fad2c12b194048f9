"""Reports that explain loads, quality suites by name, and CSV files held as bytes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.quality import validate
from ledgerloom.plans import cleansing, quality, warehouse
from ledgerloom.plans.common import tables
from ledgerloom.sources.csv_content import read_csv_content


def test_suite_agrees_with_gate(spark, odd):
    rules = quality.validate_suite(spark, odd)
    suites = {r["suite_name"]: r["n"] for r in rules.groupBy("suite_name", "file_name").count().groupBy("suite_name").agg(F.max("count").alias("n")).collect()}
    assert suites == {"stg_sales_suite": 7, "feed_range_suite": 2}
    passed = rules.where("suite_name = 'stg_sales_suite'").groupBy("file_name").agg(F.bool_and("success").alias("passed"))
    assert sorted(passed.collect()) == sorted(quality.dq_gate(spark, odd).select("file_name", "passed").collect())


def test_unknown_suite_is_an_error():
    with pytest.raises(ValueError, match="unknown quality suite"):
        validate("no_such_suite", None, None, None)


def test_timeline_holds_all_versions_and_facts(spark, small):
    t = tables(spark, small)
    rows = warehouse.version_timeline(spark, small).collect()
    # A new fact without a version valid on its date is bound to none.
    added = warehouse.fact_load(spark, small).agg(F.count("customer_sk").alias("customer"), F.count("product_sk").alias("product")).first()
    for kind, dim in (("customer", t.dim_customer), ("product", t.dim_product)):
        own = [r for r in rows if r["dimension"] == kind]
        assert sum(r["change"] != "opened" for r in own) == dim.count()
        assert sum(r["facts"] for r in own) == t.fact_sales.count()
        assert sum(r["new_facts"] for r in own) == added[kind]
        assert all((r["interval"] == "inverted") == (r["end_date"] is not None and r["end_date"] < r["start_date"]) for r in own)


def test_records_of_csv_bytes(spark):
    # Files made up for the test: quotes over several lines, blank lines, short and long records.
    text = '﻿\r\nTRANSACTION ID,City,price,DISCOUNT\r\n1,"a, ""b""\nc",2,x\r\n \r\n2,NA\n"",d,"",x,y'
    when = dt.datetime(2026, 2, 1)
    rows = [("raw_sales_1.csv", when, text.encode()), ("raw_sales_2.csv", when, b"city\n\xff"), ("raw_sales_3.csv", when, b""), ("raw_sales_4.csv", when, b"city"), ("notes.csv", when, b"city\nx")]
    files, lines = read_csv_content(spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, content binary"))
    got = lines.select("file_name", "line_no", "transaction_id", "city", "price", "email", "field_count").orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [
        ("raw_sales_1.csv", 3, "1", 'a, "b"\nc', "2", None, 4),
        ("raw_sales_1.csv", 6, "2", "NA", None, None, 2),
        ("raw_sales_1.csv", 7, None, "d", None, None, 5),
    ]
    headers = {r["file_name"]: r["header"] for r in files.collect()}
    assert headers == {"raw_sales_1.csv": "TRANSACTION ID,City,price,DISCOUNT", "raw_sales_2.csv": None, "raw_sales_3.csv": None, "raw_sales_4.csv": "city", "notes.csv": None}


def test_csv_tables_are_read_whole(spark, small):
    rows = cleansing.csv_inbox_read(spark, small)
    assert rows.count() == rows.select("file_name", "line_no").distinct().count() > 0
