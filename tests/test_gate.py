"""The quality gate on hand-built files: each failing rule is named, sorted, per file."""

from __future__ import annotations

from ledgerloom import schemas
from ledgerloom.operators import cleanse as cl
from ledgerloom.operators import quality as q
from ledgerloom.sources import inbox

from test_cleanse import CANON, line

NO_EMAIL = "transaction_id,transaction_date,customer_id,first_name,city,product_id,product_name,product_category,price,quantity,load_timestamp"

# Made-up files for the test: one clean, one breaking both range rules, one
# whose header lacks a column.
FILES = {
    "raw_sales_2026-01-05_10-00-00_0000001.csv": (CANON, [line("A1"), line("A2", qty="1000")]),
    "raw_sales_2026-01-06_10-00-00_0000002.csv": (CANON, [line("B1", price="0.001", qty="0"), line("B2")]),
    "raw_sales_2026-01-07_10-00-00_0000003.csv": (NO_EMAIL, [line("C1", email=None)]),
}


def test_gate_names_failed_rules(spark):
    files, lines = [], []
    for name, (header, rows) in FILES.items():
        files.append((name, None, 100, header, b"x"))
        for i, r in enumerate(rows, start=2):
            lines.append((name, i, *[r[c] for c in schemas.SALES_COLUMNS], len(header.split(","))))
    fs = spark.createDataFrame(files, "file_name string, arrived_at timestamp_ntz, size_bytes bigint, header string, first_bytes binary")
    ls = spark.createDataFrame(lines, schemas.RAW_SALES)
    gated = q.gated_files(inbox.file_triage(fs, ls))
    clean = cl.clean_rows(cl.cleanse(inbox.scan_lines(fs, ls))).join(gated, "file_name", "left_semi")
    verdict = q.gate(gated, q.column_set(fs), q.row_rule_stats(gated, clean), q.distinct_ids(gated, clean))
    got = {r["file_name"]: (r["rules_failed"], r["failed_rules"], r["passed"]) for r in verdict.collect()}
    assert got == {
        "raw_sales_2026-01-05_10-00-00_0000001.csv": (0, "", True),
        "raw_sales_2026-01-06_10-00-00_0000002.csv": (2, "between:price,between:quantity", False),
        "raw_sales_2026-01-07_10-00-00_0000003.csv": (1, "column_set:*", False),
    }
