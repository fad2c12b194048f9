"""The inbox: which files are sales files, how their lines bind to columns.

The inbox arrives as two tables: ``inbox_files`` (one row per file with its
header line) and ``raw_sales`` (one row per data line, fields already bound to
the normalised column names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.coerce import na_to_null
from ledgerloom.functions.naming import header_fields, normalize_name, normalized_header
from ledgerloom.schemas import SALES_COLUMNS

INBOX_PREFIX = "raw_sales"
INBOX_SUFFIX = ".csv"


def is_sales_file(name: Column) -> Column:
    """Sales files start with "raw_sales" and end with ".csv", case-sensitive."""
    return name.startswith(INBOX_PREFIX) & name.endswith(INBOX_SUFFIX)


def inbox_scan(inbox_files: DataFrame) -> DataFrame:
    """Sales files waiting in the inbox; misnamed and foreign files are left out."""
    return inbox_files.where(is_sales_file(F.col("file_name"))).select("file_name", "arrived_at", "size_bytes")


def normalize_headers(inbox_files: DataFrame) -> DataFrame:
    """One row per header position of each readable sales file, raw and normalised."""
    return (
        inbox_files.where(is_sales_file(F.col("file_name")) & F.col("header").isNotNull())
        .select("file_name", F.posexplode(header_fields(F.col("header"))).alias("pos", "raw_name"))
        .select(
            "file_name",
            (F.col("pos") + 1).cast("int").alias("position"),
            "raw_name",
            normalize_name(F.col("raw_name")).alias("name"),
        )
    )


def column_order(names: Column) -> Column:
    """Struct of each sales column's rank in a file's normalised header ``names``.

    A column present in the header ranks by its (first) position; a missing one
    ranks after all present ones, in canonical order.
    """
    ranks = []
    for i, c in enumerate(SALES_COLUMNS):
        p = F.array_position(names, c)
        ranks.append(F.when(p > 0, p).otherwise(F.lit(100_000 + i)).cast("int").alias(c))
    return F.struct(*ranks)


def readable_files(inbox_files: DataFrame) -> DataFrame:
    """Sales files with a decodable header, with their column order."""
    return (
        inbox_files.where(is_sales_file(F.col("file_name")) & F.col("header").isNotNull())
        .select("file_name", normalized_header(F.col("header")).alias("_names"))
        .select("file_name", column_order(F.col("_names")).alias("_order"))
    )


def scan_lines(inbox_files: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Lines of readable sales files as text, missing-value tokens read as null.

    Besides the contract columns it keeps ``_order``, the file's column order,
    which the null check needs.  The join is keyed by file name; a hot file is
    split by adaptive skew-join handling since the file side has one row per key.
    """
    files = readable_files(inbox_files)
    lines = raw_sales.select(
        "file_name",
        "line_no",
        *[na_to_null(F.col(c)).alias(c) for c in SALES_COLUMNS],
        "field_count",
    )
    return lines.join(files, "file_name")


def csv_scan(inbox_files: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Every line of every readable inbox sales file, all fields as text."""
    return scan_lines(inbox_files, raw_sales).select("file_name", "line_no", *SALES_COLUMNS, "field_count")


def file_triage(inbox_files: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Classify each inbox sales file as ok, empty, undecodable or malformed.

    A line with more fields than the header makes its file malformed; shorter
    lines only lose their own row later.
    """
    files = inbox_files.where(is_sales_file(F.col("file_name"))).select(
        "file_name",
        "size_bytes",
        F.when(F.col("header").isNotNull(), F.size(header_fields(F.col("header")))).cast("int").alias("header_fields"),
    )
    wide = (
        raw_sales.select("file_name", "field_count")
        .join(files.where(F.col("header_fields").isNotNull()).select("file_name", "header_fields"), "file_name")
        .where(F.col("field_count") > F.col("header_fields"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )
    out = files.join(wide, "file_name", "left").withColumn("bad_lines", F.coalesce("bad_lines", F.lit(0)).cast("bigint"))
    return out.select(
        "file_name",
        "header_fields",
        "bad_lines",
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.col("header_fields").isNull(), "undecodable")
        .when(F.col("bad_lines") > 0, "malformed")
        .otherwise("ok")
        .alias("error_class"),
    )
