"""Reading real CSV files into the inbox tables, checked against the files as written."""

from __future__ import annotations

import os

from ledgerloom.operators import cleanse as cl
from ledgerloom.sources import inbox
from ledgerloom.sources.csv_files import read_csv_inbox

CANON = "transaction_id,transaction_date,customer_id,first_name,city,email,product_id,product_name,product_category,price,quantity,load_timestamp"
# Another header style and order, missing the email column.
SWAPPED = "Transaction-ID,TRANSACTION DATE,Customer-Id,first_name,city,product_id,product_name,product_category,quantity,price,load_timestamp"

# Made-up sales lines for the test, with quoted commas, junk and short and long lines.
GOOD = [
    CANON,
    "T1,20260105,a1b2c3d4,Ann,Oslo,ann@example.com,PROD-0000001,Lamp,Home,10.00,2,2026-01-05 10:00:00",
    'T2,20260105,a1b2c3d4,"Ann ""Jo""",Oslo,ann@example.com,PROD-0000001,Lamp,Home,"1,299.00",1,2026-01-05 10:00:00',
    "",
    "T3,20260105,a1b2c3d4,Ann,,ann@example.com,PROD-0000002,Desk,Home,5,1",
    "T4,20260105,a1b2c3d4,Ann,Oslo,ann@example.com,PROD-0000002,Desk,Home,5,1,2026-01-05 10:00:00,EXTRA",
]
SWAP = [
    SWAPPED,
    "T9,20260106,ffff0000,Bo,Rome,PROD-0000003,Pen,Office,3,0.50,2026-01-06 09:00:00",
]


def write(folder, name, content: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(content)


def make_inbox(folder):
    write(folder, "raw_sales_2026-01-05_10-00-00_0000001.csv", ("\n".join(GOOD) + "\n").encode())
    write(folder, "raw_sales_2026-01-06_10-00-00_0000002.csv", ("\r\n".join(SWAP) + "\r\n").encode())
    write(folder, "raw_sales_2026-01-07_10-00-00_0000003.csv", b"")
    write(folder, "raw_sales_2026-01-08_10-00-00_0000004.csv", b"\xff\xfe\x00junk\n\x80\x81,2\n")
    write(folder, "raw_sales_2026-01-09_10-00-00_0000005.csv", (CANON + "\n").encode())
    write(folder, "notes_2026-01-09.txt", b"not a sales file\n")


def test_files_are_listed_with_header_and_size(spark, tmp_path):
    make_inbox(str(tmp_path))
    files, _ = read_csv_inbox(spark, str(tmp_path))
    got = {r["file_name"]: r for r in files.collect()}
    assert set(got) == set(os.listdir(tmp_path))
    for name, r in got.items():
        assert r["size_bytes"] == os.path.getsize(tmp_path / name)
        assert r["arrived_at"] is not None
    assert got["raw_sales_2026-01-05_10-00-00_0000001.csv"]["header"] == CANON
    assert got["raw_sales_2026-01-06_10-00-00_0000002.csv"]["header"] == SWAPPED
    assert got["raw_sales_2026-01-07_10-00-00_0000003.csv"]["header"] is None
    assert got["raw_sales_2026-01-08_10-00-00_0000004.csv"]["header"] is None
    assert bytes(got["raw_sales_2026-01-08_10-00-00_0000004.csv"]["first_bytes"]) == b"\xff\xfe\x00junk"
    assert bytes(got["raw_sales_2026-01-05_10-00-00_0000001.csv"]["first_bytes"]) == CANON.encode()[:16]


def test_lines_bind_by_header_name(spark, tmp_path):
    make_inbox(str(tmp_path))
    _, lines = read_csv_inbox(spark, str(tmp_path))
    rows = {(r["file_name"], r["line_no"]): r.asDict() for r in lines.collect()}
    a = "raw_sales_2026-01-05_10-00-00_0000001.csv"
    b = "raw_sales_2026-01-06_10-00-00_0000002.csv"
    assert sorted(rows) == [(a, 2), (a, 3), (a, 5), (a, 6), (b, 2)]
    assert rows[(a, 3)]["first_name"] == 'Ann "Jo"' and rows[(a, 3)]["price"] == "1,299.00"
    assert rows[(a, 3)]["field_count"] == 12
    assert rows[(a, 5)]["city"] is None and rows[(a, 5)]["load_timestamp"] is None and rows[(a, 5)]["field_count"] == 11
    assert rows[(a, 6)]["field_count"] == 13
    assert rows[(b, 2)]["price"] == "0.50" and rows[(b, 2)]["quantity"] == "3" and rows[(b, 2)]["email"] is None
    assert rows[(b, 2)]["load_timestamp"] == "2026-01-06 09:00:00"


def test_triage_and_cleansing_on_read_files(spark, tmp_path):
    make_inbox(str(tmp_path))
    files, lines = read_csv_inbox(spark, str(tmp_path))
    classes = {r["file_name"]: r["error_class"] for r in inbox.file_triage(files, lines).collect()}
    assert classes == {
        "raw_sales_2026-01-05_10-00-00_0000001.csv": "malformed",
        "raw_sales_2026-01-06_10-00-00_0000002.csv": "ok",
        "raw_sales_2026-01-07_10-00-00_0000003.csv": "empty",
        "raw_sales_2026-01-08_10-00-00_0000004.csv": "undecodable",
        "raw_sales_2026-01-09_10-00-00_0000005.csv": "ok",
    }
    out = {r["line_no"]: r["rejection_reason"] for r in cl.outcomes(cl.cleanse(inbox.scan_lines(files, lines))).collect()
           if r["file_name"].endswith("0000002.csv")}
    assert out == {2: cl.null_reason("email")}


def test_line_numbers_across_splits(spark, tmp_path):
    body = [CANON] + [f"T{i},20260105,a1b2c3d4,Ann,Oslo,x@y.z,PROD-0000001,Lamp,Home,1.00,1,2026-01-05 10:00:00" for i in range(3000)]
    write(str(tmp_path), "raw_sales_2026-01-05_10-00-00_0000009.csv", ("\n".join(body) + "\n").encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        _, lines = read_csv_inbox(spark, str(tmp_path))
        got = {r["transaction_id"]: r["line_no"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {f"T{i}": i + 2 for i in range(3000)}
