"""Coercion of sales text, checked value by value against plain Python parsing."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal, InvalidOperation, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.coerce import to_date_strict, to_load_timestamp, to_price, to_quantity

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not NUMBER.fullmatch(t):
        return None
    # Values are read as decimal(38,18): at most 20 integer digits, fractions
    # rounded half up to 18 places.
    with localcontext(Context(prec=1000, Emax=10**6, Emin=-(10**6))):
        try:
            v = Decimal(t)
        except InvalidOperation:
            return None
        if abs(v) >= Decimal(10) ** 20:
            return None
        return v.quantize(Decimal(1).scaleb(-18), rounding=ROUND_HALF_UP)


def py_price(text):
    v = py_number(text)
    if v is None:
        return None
    r = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) < Decimal("100000000") else None


def py_quantity(text):
    v = py_number(text)
    if v is None:
        return None
    i = int(v.to_integral_value(rounding=ROUND_DOWN))
    return i if -(2**31) <= i < 2**31 else None


ODD_NUMBERS = [
    "19.99", " 19.99", "19.99 ", "1,299.00", "3.7", "-2.5", "1e1", "12.", ".5", "0", "-4.50",
    "True", "four", "NaN", "Infinity", "undefined", "", None, "1e400", "99999999.995", "2147483648", "+7",
]


def coerce_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select("v", to_price(F.col("v")).alias("p"), to_quantity(F.col("v")).alias("q")).collect()


def test_odd_numbers(spark):
    for r in coerce_rows(spark, ODD_NUMBERS):
        assert r["p"] == py_price(r["v"]), r
        assert r["q"] == py_quantity(r["v"]), r


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.from_regex(r"[ ]?[+-]?[0-9]{0,9}\.?[0-9]{0,4}([eE][+-]?[0-9])?[ ]?", fullmatch=True), st.text(max_size=6)), min_size=1, max_size=40))
def test_numbers_match_python(spark, values):
    for r in coerce_rows(spark, values):
        assert r["p"] == py_price(r["v"]), r
        assert r["q"] == py_quantity(r["v"]), r


def test_dates_are_strict(spark):
    cases = {
        "20250115": dt.date(2025, 1, 15),
        "20260231": None,
        "2026-01-07": None,
        "wrong_date": None,
        " 20250115": None,
        "2025011": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    for r in df.select("v", to_date_strict(F.col("v")).alias("d")).collect():
        assert r["d"] == cases[r["v"]], r


def test_timestamp_layouts(spark):
    cases = {
        "2026-01-05 10:11:12": dt.datetime(2026, 1, 5, 10, 11, 12),
        "2026-01-05T10:11:12": dt.datetime(2026, 1, 5, 10, 11, 12),
        "2026-01-05 10:11:12.5": dt.datetime(2026, 1, 5, 10, 11, 12, 500000),
        "2026/01/05 10:11": dt.datetime(2026, 1, 5, 10, 11, 0),
        "2026-02-30 10:11:12": None,
        "2026-01-05": None,
        "05/01/2026 10:11": None,
        "Error": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    for r in df.select("v", to_load_timestamp(F.col("v")).alias("t")).collect():
        assert r["t"] == cases[r["v"]], r
