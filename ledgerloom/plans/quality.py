"""Jobs running the data-quality suite on the inbox files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.operators import cleanse as cl
from ledgerloom.operators import quality as q
from ledgerloom.plans.common import gated_clean, materialize, tables, warehouse_root
from ledgerloom.sources import inbox
from ledgerloom.sources.tables import conform, read_parquet

RESULTS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("tag", T.StringType()), T.StructField("success", T.BooleanType())])


def dq_column_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each readable inbox file's header against the twelve sales columns."""
    return q.column_set(tables(spark, folder).inbox_files)


def dq_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Email and date pattern rules per gated file."""
    gated, clean = gated_clean(tables(spark, folder))
    return q.regex_rules(q.row_rule_stats(gated, clean))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null transaction id rule per gated file."""
    gated, clean = gated_clean(tables(spark, folder))
    return q.not_null_rules(q.row_rule_stats(gated, clean))


def dq_between(spark: SparkSession, folder: str) -> DataFrame:
    """Price and quantity range rules per gated file."""
    gated, clean = gated_clean(tables(spark, folder))
    return q.between_rules(q.row_rule_stats(gated, clean))


def dq_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transaction ids per gated file against optional bounds."""
    gated, clean = gated_clean(tables(spark, folder))
    return q.distinct_ids(gated, clean)


def dq_gate(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The seven-rule suite per gated file and its pass verdict.

    The result of each rule is kept for the file in ``dq_results`` under
    ``root``; a further call checks only files without results there.
    """
    t, path = tables(spark, folder), f"{warehouse_root(spark, root)}/dq_results"
    known = read_parquet(spark, path, RESULTS).select("file_name").distinct()
    files = t.inbox_files.join(known, "file_name", "left_anti")
    lines = t.raw_sales.join(known, "file_name", "left_anti")
    gated = q.gated_files(inbox.file_triage(files, lines))
    clean = materialize(cl.clean_rows(cl.cleanse(inbox.scan_lines(files, lines))).join(gated, "file_name", "left_semi"))
    found = q.rule_results(gated, q.column_set(files), q.row_rule_stats(gated, clean), q.distinct_ids(gated, clean))
    conform(found, RESULTS).write.mode("append").parquet(path)
    return q.verdicts(read_parquet(spark, path, RESULTS))


def dq_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The row rules sliced by transaction day."""
    _, clean = gated_clean(tables(spark, folder))
    return q.rules_by_day(clean)


def dq_distinct_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct transaction ids per gated file and per day."""
    _, clean = gated_clean(tables(spark, folder))
    return q.approx_distinct_ids(clean)


def validate_suite(spark: SparkSession, folder: str, suites=("stg_sales_suite", "feed_range_suite")) -> DataFrame:
    """Each gated file against the quality suites named, one row per rule."""
    t = tables(spark, folder)
    gated, clean = gated_clean(t)
    return reduce(DataFrame.unionByName, [q.validate(name, gated, clean, t.inbox_files) for name in suites])
