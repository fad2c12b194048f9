"""The one-batch load jobs store what several of their steps read, once and by column."""

from __future__ import annotations

import datetime as dt

from ledgerloom.operators.scd2 import CUSTOMER, changed_keys
from ledgerloom.plans.common import materialize


def reads_inbox(df) -> bool:
    return any("raw_sales.parquet" in f for f in df.inputFiles())


def test_changed_keys_with_several_current_versions(spark):
    # Made-up customers: C1 as stored, C2 moved and back again, C3 with a new name last, C4 with one before, C5 with two versions, C6 unknown.
    given = [("C1", "Ann", "Oslo"), ("C2", "Bo", "Rome"), ("C3", "Cy", "Bonn"), ("C4", "Di", "Bern"), ("C5", "Ed", "Lyon"), ("C5", "Ed", "Nice")]
    sales = [("C1", "Ann", "Oslo"), ("C2", "Bo", "Bari"), ("C2", "Bo", "Rome"), ("C3", "Cy", "Bonn"), ("C3", "Cyd", "Bonn"), ("C4", "Dee", "Bern"), ("C4", "Di", "Bern"), ("C5", "Ed", "Lyon"), ("C6", "Flo", "Kiel")]
    current = spark.createDataFrame([(*c, None) for c in given], "customer_id string, first_name string, city string, email string")
    day = dt.date(2026, 1, 10)
    rows = spark.createDataFrame(
        [("f", n, day, dt.datetime(2026, 1, 10), *s, None) for n, s in enumerate(sales)],
        "file_name string, line_no int, transaction_date date, load_timestamp timestamp_ntz, customer_id string, first_name string, city string, email string",
    )
    assert sorted(r["customer_id"] for r in changed_keys(rows, current, CUSTOMER, ["file_name"]).collect()) == ["C2", "C3", "C5"]


def test_stored_rows_are_a_table(spark):
    stored = materialize(spark.range(5).selectExpr("id", "id * 2 as twice"))
    assert stored.inputFiles() and sorted(r[0] for r in stored.select("twice").collect()) == [0, 2, 4, 6, 8]
