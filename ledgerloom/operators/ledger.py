"""Reports over the load ledger (one row per attempt at a file)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.inbox import is_sales_file
from ledgerloom.functions.ranking import global_row_number

SUCCESS = "success"
FAILED = "failed"


def daily_load_counts(ledger: DataFrame) -> DataFrame:
    """Attempts per day and status; every attempt counts, retries included."""
    return (
        ledger.groupBy(F.to_date("processed_at").alias("day"), "status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    )


def _day_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(F.to_date("processed_at").alias("day")).agg(
        F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("successes"),
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("failures"),
    )


def _health(df: DataFrame) -> DataFrame:
    return df.withColumn("total", F.col("successes") + F.col("failures")).withColumn(
        "healthy", F.col("failures") == 0
    )


def daily_load_health(ledger: DataFrame) -> DataFrame:
    """Successes, failures and a verdict for every calendar day of the ledger's span.

    The calendar is generated from the span's two ends: its size is the number
    of days, not of ledger rows.
    """
    span = ledger.agg(F.min(F.to_date("processed_at")).alias("lo"), F.max(F.to_date("processed_at")).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    counts = _day_counts(ledger)
    out = days.join(counts, "day", "left").select(
        "day",
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )
    return _health(out).select("day", "successes", "failures", "total", "healthy")


def report_day(ledger: DataFrame) -> DataFrame:
    """One row holding the report day: the date of the newest ledger entry."""
    return ledger.agg(F.to_date(F.max("processed_at")).alias("report_date")).where(F.col("report_date").isNotNull())


def daily_etl_report(ledger: DataFrame, day=None) -> DataFrame:
    """The daily load report: successes, failures, total and health for the report day.

    ``day`` defaults to the date of the newest ledger entry.
    """
    target = report_day(ledger) if day is None else ledger.sparkSession.range(1).select(F.lit(day).cast("date").alias("report_date"))
    on_day = ledger.withColumn("report_date", F.to_date("processed_at")).join(F.broadcast(target), "report_date")
    counts = on_day.groupBy("report_date").agg(
        F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("successes"),
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("failures"),
    )
    out = target.join(counts, "report_date", "left").select(
        "report_date",
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )
    return _health(out).select("report_date", "successes", "failures", "total", "healthy")


def failure_alerts(ledger: DataFrame, day=None) -> DataFrame:
    """Failed attempts of the report day with their error text."""
    target = report_day(ledger) if day is None else ledger.sparkSession.range(1).select(F.lit(day).cast("date").alias("report_date"))
    return (
        ledger.where(F.col("status") == FAILED)
        .withColumn("report_date", F.to_date("processed_at"))
        .join(F.broadcast(target), "report_date")
        .select("id", "file_name", "error_message", "processed_at")
    )


def file_status(ledger: DataFrame) -> DataFrame:
    """Per file: attempts, latest status and time, and whether it ever loaded."""
    last = F.max(F.struct("processed_at", "id", "status"))
    return ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        last.alias("_last"),
        F.bool_or(F.col("status") == SUCCESS).alias("ever_succeeded"),
    ).select(
        "file_name",
        "attempts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.processed_at").alias("last_processed_at"),
        "ever_succeeded",
    )


def pending_files(inbox_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inbox sales files never attempted, numbered by name (batch_seq 1, 2, ...)."""
    pending = (
        inbox_files.where(is_sales_file(F.col("file_name")))
        .select("file_name", "arrived_at")
        .join(ledger.select("file_name"), "file_name", "left_anti")
    )
    return global_row_number(pending, [("file_name", True)], "batch_seq").select("file_name", "arrived_at", "batch_seq")


def inbox_backlog(pending: DataFrame, inbox_files: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Files, lines and bytes still waiting, by arrival day."""
    lines = raw_sales.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    files = pending.select("file_name", "arrived_at").join(
        inbox_files.select("file_name", "size_bytes"), "file_name"
    )
    return (
        files.join(lines, "file_name", "left")
        .groupBy(F.to_date("arrived_at").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
            F.min("arrived_at").alias("oldest_arrival"),
        )
    )


def ingest_outcome_summary(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Files of each ingest run by outcome and failure reason.

    A file counts once per run, by its last attempt there.  Attempts that no
    run made (files loaded by hand) count together as the run null.
    """
    attempts = ledger.join(runs.withColumnRenamed("ledger_id", "id"), "id", "left")
    last = F.max(F.struct("processed_at", "id", "status", F.coalesce("error_message", F.lit("")).alias("reason"))).alias("last")
    files = attempts.groupBy("run_id", "file_name").agg(last)
    counts = files.groupBy("run_id", F.col("last.status").alias("outcome"), F.col("last.reason").alias("reason")).agg(F.count("*").alias("files"))
    started = attempts.groupBy(F.col("run_id").alias("run")).agg(F.min("processed_at").alias("started_at"))
    return counts.join(started, F.col("run_id").eqNullSafe(F.col("run"))).select("run_id", "started_at", "outcome", "reason", "files")
