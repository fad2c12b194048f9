"""Jobs reporting on the load ledger, the dimensions and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import dims, ledger
from ledgerloom.plans.common import kept, materialize, tables, warehouse_root
from ledgerloom.plans.defaults import AS_OF_DAY


def daily_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger attempts per day and status."""
    return ledger.daily_load_counts(tables(spark, folder).etl_stats)


def daily_load_health(spark: SparkSession, folder: str) -> DataFrame:
    """Successes, failures and verdict for every day of the ledger's span."""
    return ledger.daily_load_health(tables(spark, folder).etl_stats)


def daily_etl_report(spark: SparkSession, folder: str, day=None, root: str | None = None) -> DataFrame:
    """The daily load report for ``day`` (default: the newest ledger day).

    The reports are kept in ``daily_etl_report`` under ``root``, one row for each day reported on.
    """
    report = materialize(ledger.daily_etl_report(tables(spark, folder).etl_stats, day))
    kept(report, f"{warehouse_root(spark, root)}/daily_etl_report", "report_date")
    return report


def failure_alerts(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Failed attempts of the report day with their error text."""
    return ledger.failure_alerts(tables(spark, folder).etl_stats, day)


def file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: attempts, latest status and whether it ever loaded."""
    return ledger.file_status(tables(spark, folder).etl_stats)


def ingest_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files of each ingest run by outcome and failure reason."""
    t = tables(spark, folder)
    return ledger.ingest_outcome_summary(t.etl_stats, t.ingest_runs)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox sales files never attempted, numbered in name order."""
    t = tables(spark, folder)
    return ledger.pending_files(t.inbox_files, t.etl_stats)


def inbox_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines and bytes still waiting, by arrival day."""
    t = tables(spark, folder)
    return ledger.inbox_backlog(ledger.pending_files(t.inbox_files, t.etl_stats), t.inbox_files, t.raw_sales)


def dim_customer_as_of(spark: SparkSession, folder: str, as_of=AS_OF_DAY) -> DataFrame:
    """The customer dimension as it stood at ``as_of``."""
    return dims.as_of(tables(spark, folder).dim_customer, dims.CUSTOMER, as_of)


def dim_product_as_of(spark: SparkSession, folder: str, as_of=AS_OF_DAY) -> DataFrame:
    """The product dimension as it stood at ``as_of``."""
    return dims.as_of(tables(spark, folder).dim_product, dims.PRODUCT, as_of)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Successive price changes of each product."""
    return dims.price_changes(tables(spark, folder).dim_product)


def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Successive attribute changes of each customer."""
    return dims.customer_changes(tables(spark, folder).dim_customer)


def scd2_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose version history breaks the type 2 invariants."""
    t = tables(spark, folder)
    return dims.scd2_audit(t.dim_customer, t.dim_product)


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose bound versions are missing or do not cover the sale date."""
    t = tables(spark, folder)
    return dims.fact_orphans(t.fact_sales, t.dim_customer, t.dim_product)


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with the attributes of their bound versions."""
    t = tables(spark, folder)
    return dims.sales_star(t.fact_sales, t.dim_customer, t.dim_product)


def customer_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    t = tables(spark, folder)
    return dims.customer_count_approx(t.fact_sales, t.dim_customer)


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the warehouse constraints in the star."""
    t = tables(spark, folder)
    return dims.integrity_audit(t.fact_sales, t.dim_customer, t.dim_product)
