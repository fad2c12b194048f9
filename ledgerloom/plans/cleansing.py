"""Jobs over the inbox: scanning, coercion and the clean/rejected split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cleanse as cl
from ledgerloom.operators import dims
from ledgerloom.plans.common import cleansed, kept_by_file, tables, warehouse_root
from ledgerloom.session import new_work_dir
from ledgerloom.sources import inbox
from ledgerloom.sources.csv_content import read_csv_content


def inbox_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Sales files waiting in the inbox (by name only)."""
    return inbox.inbox_scan(tables(spark, folder).inbox_files)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every readable inbox sales file as text, missing tokens as null."""
    t = tables(spark, folder)
    return inbox.csv_scan(t.inbox_files, t.raw_sales)


def file_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Each inbox sales file classified as ok, empty, undecodable or malformed."""
    t = tables(spark, folder)
    return inbox.file_triage(t.inbox_files, t.raw_sales)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header names of each readable inbox file, raw and normalised, by position."""
    return inbox.normalize_headers(tables(spark, folder).inbox_files)


def _coerced(spark, folder):
    t = tables(spark, folder)
    return cl.with_coerced(inbox.scan_lines(t.inbox_files, t.raw_sales))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Price and quantity of every scanned line as numbers (null when unparseable)."""
    return _coerced(spark, folder).select(
        "file_name", "line_no", F.col("v_price").alias("price"), F.col("v_quantity").alias("quantity")
    )


def coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction date of every scanned line, parsed strictly as yyyyMMdd."""
    return _coerced(spark, folder).select("file_name", "line_no", F.col("v_transaction_date").alias("transaction_date"))


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Load timestamp of every scanned line in the accepted layouts."""
    return _coerced(spark, folder).select("file_name", "line_no", F.col("v_load_timestamp").alias("load_timestamp"))


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rejected because a later line of the same file repeats their transaction id."""
    return cl.duplicates(cleansed(tables(spark, folder)))


def reject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving lines rejected for a missing or unparseable value."""
    return cl.incomplete(cleansed(tables(spark, folder)))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter rows: rejected lines with their original text and reason."""
    return cl.rejected_rows(cleansed(tables(spark, folder)))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean sales lines of all inbox files."""
    return cl.clean_rows(cleansed(tables(spark, folder)))


def cleanse_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every scanned line as clean or rejected with its reason.

    The clean rows are kept for staging in ``clean_sales`` under ``root``, the
    rejected lines in ``failed_sales``; another call replaces the rows of its files.
    """
    c, root = cleansed(tables(spark, folder), reuse=True), warehouse_root(spark, root)
    kept_by_file(cl.clean_rows(c), f"{root}/clean_sales")
    kept_by_file(cl.rejected_rows(c), f"{root}/failed_sales")
    return cl.outcomes(c)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per file and reason with their share of the file."""
    return cl.reject_summary(cleansed(tables(spark, folder)))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids clean in several inbox files or already loaded."""
    t = tables(spark, folder)
    return dims.duplicate_transactions(cl.clean_rows(cleansed(t)), t.fact_sales)


def backdated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean inbox lines dated before their key's current version began."""
    t = tables(spark, folder)
    return dims.backdated_rows(cl.clean_rows(cleansed(t)), t.dim_customer, t.dim_product)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession", "SALES_COLUMNS")]


def csv_inbox_read(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the sales files held in ``inbox_csv``; both inbox tables are written and the lines returned."""
    out = new_work_dir(spark, "csv-inbox")
    for name, df in zip(("inbox_files", "raw_sales"), read_csv_content(tables(spark, folder).inbox_csv)):
        df.write.parquet(f"{out}/{name}.parquet")
    return tables(spark, out).raw_sales
