"""Cleansing on hand-built inbox files, checked against a plain Python version of the rules.

The rules: within a file only the physically last line of a transaction id
survives (earlier ones are duplicates, a missing id counting as one id); a
surviving line with any missing or unparseable value is rejected, naming the
first such column in the file's own header order.
"""

from __future__ import annotations

from ledgerloom import schemas
from ledgerloom.operators import cleanse as cl
from ledgerloom.sources import inbox

from test_coerce import py_price, py_quantity

COLS = schemas.SALES_COLUMNS
CANON = "transaction_id,transaction_date,customer_id,first_name,city,email,product_id,product_name,product_category,price,quantity,load_timestamp"
# Another header style and order, as some files carry.
SWAPPED = "Transaction-ID,TRANSACTION DATE,Customer-Id,first_name,city,email,product_id,product_name,product_category,quantity,price,load_timestamp"


def line(tid, date="20260105", price="10.00", qty="2", ts="2026-01-05 10:00:00", **kw):
    v = dict(
        transaction_id=tid, transaction_date=date, customer_id="a1b2c3d4", first_name="Ann", city="Oslo",
        email="ann@example.com", product_id="PROD-0000001", product_name="Lamp", product_category="Home",
        price=price, quantity=qty, load_timestamp=ts,
    )
    v.update(kw)
    return v


# Made-up lines for the test, with repeated ids, junk values and empty fields.
FILES = {
    "raw_sales_2026-01-05_10-00-00_0000001.csv": (CANON, [
        line("T1"), line("T2", price="four"), line("T1", qty="3.7"), line("T3", date="20260231"),
        line(None), line(None, price="1,299.00"), line("T4", city=None, email=None), line("T5", ts="2026/01/05 10:11"),
        line("T6", price="1e1"), line("T2", price=" 19.99"), line("T7", ts="wrong"),
    ]),
    "raw_sales_2026-01-06_10-00-00_0000002.csv": (SWAPPED, [
        line("T1", price=None, qty=None), line("T8", qty="-2"), line("T8", qty="NA"),
    ]),
}


def build(spark):
    files, lines = [], []
    for name, (header, rows) in FILES.items():
        files.append((name, None, 100, header, b"x"))
        for i, r in enumerate(rows, start=2):
            lines.append((name, i, *[r[c] for c in COLS], 12))
    fs = spark.createDataFrame(files, "file_name string, arrived_at timestamp_ntz, size_bytes bigint, header string, first_bytes binary")
    ls = spark.createDataFrame(lines, schemas.RAW_SALES)
    return fs, ls


def expected():
    out = {}
    for name, (header, rows) in FILES.items():
        order = [h.lower().replace(" ", "_").replace("-", "_") for h in header.split(",")]
        last = {}
        for i, r in enumerate(rows, start=2):
            last[r["transaction_id"]] = i
        for i, r in enumerate(rows, start=2):
            if last[r["transaction_id"]] != i:
                out[(name, i)] = ("rejected", cl.DUPLICATE_REASON)
                continue
            typed = dict(r)
            typed["price"] = py_price(r["price"])
            typed["quantity"] = py_quantity(r["quantity"])
            if r["transaction_date"] in ("20260231",) or r["transaction_date"] is None:
                typed["transaction_date"] = None
            if r["load_timestamp"] in ("wrong",):
                typed["load_timestamp"] = None
            bad = [c for c in order if typed[c] is None]
            out[(name, i)] = ("rejected", cl.null_reason(bad[0])) if bad else ("clean", None)
    return out


def test_every_line_once_with_its_reason(spark):
    fs, ls = build(spark)
    got = {
        (r["file_name"], r["line_no"]): (r["outcome"], r["rejection_reason"])
        for r in cl.outcomes(cl.cleanse(inbox.scan_lines(fs, ls))).collect()
    }
    assert got == expected()


def test_clean_rows_are_typed_and_rejects_keep_text(spark):
    fs, ls = build(spark)
    c = cl.cleanse(inbox.scan_lines(fs, ls))
    clean = {r["transaction_id"]: r for r in cl.clean_rows(c).collect()}
    assert clean["T6"]["price"] == 10 and "T8" not in clean
    assert clean["T2"]["price"] == py_price(" 19.99")
    rejected = {(r["file_name"], r["line_no"]): r for r in cl.rejected_rows(c).collect()}
    dup = rejected[("raw_sales_2026-01-05_10-00-00_0000001.csv", 3)]
    assert dup["price"] == "four"
