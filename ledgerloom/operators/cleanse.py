"""Cleansing: split scanned lines into clean sales and rejected lines.

The steps, in order: coerce numbers, dates and timestamps (unparseable values
become null); within each file keep only the physically last line of a
transaction id; then reject any surviving line with a null value, naming the
first null column in the file's own header order.  Every line ends up exactly
once, either clean or rejected with one reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.coerce import to_date_strict, to_load_timestamp, to_price, to_quantity
from ledgerloom.schemas import SALES_COLUMNS

DUPLICATE_REASON = "duplicated transaction_id"
# The lines of one repeated transaction id are dealt to this many tasks.
SALTS = 32


def null_reason(column: str) -> str:
    return f'empty or wrong data in "{column}" column'


# Coerced value of each sales column; text columns stay as read.
_COERCE = {
    "transaction_date": to_date_strict,
    "price": to_price,
    "quantity": to_quantity,
    "load_timestamp": to_load_timestamp,
}


def coerced(column: str):
    f = _COERCE.get(column)
    return f(F.col(column)) if f else F.col(column)


def with_coerced(scan: DataFrame) -> DataFrame:
    """Add the typed values ``v_<column>`` next to the text columns."""
    return scan.select("*", *[coerced(c).alias(f"v_{c}") for c in SALES_COLUMNS])


def _id_key():
    # Null ids form one group of their own, apart from every real text.
    tid = F.col("transaction_id")
    return F.when(tid.isNull(), F.lit("\u0000null")).otherwise(F.concat(F.lit("="), tid))


def mark_duplicates(scan: DataFrame) -> DataFrame:
    """Flag ``_dup`` on every line of a file whose transaction id recurs later in that file.

    The last line of each repeated id comes from a grouped max, which is
    combined map-side.  It joins back once per salt, so that the lines of an id
    that fills half a file are spread over many tasks.
    """
    keyed = scan.withColumns({"_tid": _id_key(), "_salt": F.pmod("line_no", F.lit(SALTS))})
    repeated = keyed.groupBy("file_name", "_tid").agg(F.max("line_no").alias("_last_line"), F.count("*").alias("_lines")).where("_lines > 1")
    last = repeated.drop("_lines").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        keyed.join(last, ["file_name", "_tid", "_salt"], "left")
        .withColumn("_dup", F.coalesce(F.col("line_no") < F.col("_last_line"), F.lit(False)))
        .drop("_tid", "_salt", "_last_line")
    )


def with_first_null(scan: DataFrame) -> DataFrame:
    """Add the typed values, and in ``_null`` the first column in the file's own order that has none."""
    typed = scan.withColumns({f"v_{c}": coerced(c) for c in _COERCE})
    value = {c: f"v_{c}" if c in _COERCE else c for c in SALES_COLUMNS}
    nulls = [F.when(F.col(value[c]).isNull(), F.struct(F.col(f"_order.{c}").alias("rank"), F.lit(c).alias("name"))) for c in SALES_COLUMNS]
    return typed.withColumn("_null", F.least(*nulls)["name"]).drop("_order")


def cleanse(scan: DataFrame) -> DataFrame:
    """All scanned lines with coerced values, ``rejection_reason`` and ``outcome``.

    ``scan`` is the output of ``scan_lines`` (it carries the file's column order).
    Lines are judged before they are dealt out to find duplicates, so that only
    the columns a job returns are moved.
    """
    df = mark_duplicates(with_first_null(scan))
    reason = (
        F.when(F.col("_dup"), F.lit(DUPLICATE_REASON))
        .when(F.col("_null").isNotNull(), F.concat(F.lit('empty or wrong data in "'), "_null", F.lit('" column')))
    )
    return (
        df.withColumns({f"v_{c}": F.col(c) for c in SALES_COLUMNS if c not in _COERCE})
        .withColumn("rejection_reason", reason)
        .withColumn("outcome", F.when(F.col("rejection_reason").isNull(), "clean").otherwise("rejected"))
        .drop("_dup", "_null")
    )


def clean_rows(cleansed: DataFrame) -> DataFrame:
    """Typed clean sales lines."""
    return cleansed.where(F.col("rejection_reason").isNull()).select(
        "file_name",
        "line_no",
        "transaction_id",
        F.col("v_transaction_date").alias("transaction_date"),
        "customer_id",
        "first_name",
        "city",
        "email",
        "product_id",
        "product_name",
        "product_category",
        F.col("v_price").alias("price"),
        F.col("v_quantity").alias("quantity"),
        F.col("v_load_timestamp").alias("load_timestamp"),
    )


def rejected_rows(cleansed: DataFrame) -> DataFrame:
    """Rejected lines with their original text and the reason (the dead letters)."""
    return cleansed.where(F.col("rejection_reason").isNotNull()).select(
        "file_name", "line_no", *SALES_COLUMNS, "rejection_reason"
    )


def duplicates(cleansed: DataFrame) -> DataFrame:
    """Lines rejected because a later line of the same file has their id."""
    return cleansed.where(F.col("rejection_reason") == DUPLICATE_REASON).select(
        "file_name", "line_no", "transaction_id", "rejection_reason"
    )


def incomplete(cleansed: DataFrame) -> DataFrame:
    """Surviving lines rejected for a missing or unparseable value."""
    return cleansed.where(
        F.col("rejection_reason").isNotNull() & (F.col("rejection_reason") != DUPLICATE_REASON)
    ).select("file_name", "line_no", "rejection_reason")


def outcomes(cleansed: DataFrame) -> DataFrame:
    """One row per line: clean or rejected, with the reason."""
    return cleansed.select("file_name", "line_no", "outcome", "rejection_reason")


def reject_summary(cleansed: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with their share of the file's lines.

    One grouped count over (file, reason) feeds both the numerator and, through
    a window over that small per-file result, the file's line total.
    """
    counts = cleansed.groupBy("file_name", "rejection_reason").agg(F.count(F.lit(1)).alias("rejected"))
    per_file = Window.partitionBy("file_name")
    return (
        counts.withColumn("_lines", F.sum("rejected").over(per_file))
        .where(F.col("rejection_reason").isNotNull())
        .select(
            "file_name",
            "rejection_reason",
            "rejected",
            (F.col("rejected") / F.col("_lines")).cast("double").alias("share"),
        )
    )
