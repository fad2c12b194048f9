"""The data-quality suite that gates each file before it reaches the warehouse.

Seven rules: the header's column set, two patterns (email and the ISO form of
the transaction date), a not-null id, a distinct-id count with optional
bounds, and two ranges (price and quantity).  No rule has a tolerance: one bad
row fails it.  The row rules reduce to one grouped aggregate per file (or per
day), unpivoted into one result row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.naming import normalized_header
from ledgerloom.schemas import SALES_COLUMNS

# Required email shape (whole value, case-sensitive).
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"
# Required transaction date shape, tested on its yyyy-MM-dd text.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


@dataclass(frozen=True)
class Between:
    column: str
    low: object = None
    high: object = None

    def outside(self) -> Column:
        c = F.col(self.column)
        cond = F.lit(False)
        if self.low is not None:
            cond = cond | (c < F.lit(self.low))
        if self.high is not None:
            cond = cond | (c > F.lit(self.high))
        return c.isNotNull() & cond


# The range rules of the suite: price at least 0.01, quantity from 1 to 1000.
PRICE_RANGE = Between("price", low=0.01)
QUANTITY_RANGE = Between("quantity", low=1, high=1000)

# Bounds of the distinct transaction-id count; both unset, so the rule always passes.
DISTINCT_ID_BOUNDS = (None, None)


def _rule_rows(grouped: DataFrame, key: list[str], rules: list[tuple[str, str, str, str]]) -> DataFrame:
    """Unpivot ``<tag>_obs``/``<tag>_bad`` aggregate columns into one row per rule."""
    entries = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(col).alias("column"),
                F.coalesce(F.col(obs), F.lit(0)).cast("bigint").alias("observed"),
                F.coalesce(F.col(bad), F.lit(0)).cast("bigint").alias("unexpected"),
            )
            for rule, col, obs, bad in rules
        ]
    )
    return (
        grouped.select(*key, F.inline(entries))
        .withColumn("success", F.col("unexpected") == 0)
    )


def _row_rule_aggregates() -> list[Column]:
    email_ok = F.col("email").rlike(EMAIL_PATTERN)
    date_text = F.date_format(F.col("transaction_date"), "yyyy-MM-dd")
    return [
        F.count("email").alias("email_obs"),
        F.count_if(F.col("email").isNotNull() & ~email_ok).alias("email_bad"),
        F.count("transaction_date").alias("date_obs"),
        F.count_if(F.col("transaction_date").isNotNull() & ~date_text.rlike(DATE_PATTERN)).alias("date_bad"),
        F.count(F.lit(1)).alias("rows_obs"),
        F.count_if(F.col("transaction_id").isNull()).alias("id_null"),
        F.count("price").alias("price_obs"),
        F.count_if(PRICE_RANGE.outside()).alias("price_bad"),
        F.count("quantity").alias("qty_obs"),
        F.count_if(QUANTITY_RANGE.outside()).alias("qty_bad"),
    ]


_REGEX_RULES = [
    ("match_regex", "email", "email_obs", "email_bad"),
    ("match_regex", "transaction_date", "date_obs", "date_bad"),
]
_NOT_NULL_RULES = [("not_null", "transaction_id", "rows_obs", "id_null")]
_BETWEEN_RULES = [
    ("between", "price", "price_obs", "price_bad"),
    ("between", "quantity", "qty_obs", "qty_bad"),
]


def gated_files(triage: DataFrame) -> DataFrame:
    """Files the suite runs on: those whose triage class is ok."""
    return triage.where(F.col("error_class") == "ok").select("file_name")


def row_rule_stats(gated: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per gated file with the aggregate columns of every row rule.

    Files with no clean rows keep a row (all counts zero).
    """
    stats = clean.groupBy("file_name").agg(*_row_rule_aggregates())
    return gated.join(stats, "file_name", "left")


def regex_rules(stats: DataFrame) -> DataFrame:
    return _rule_rows(stats, ["file_name"], _REGEX_RULES)


def not_null_rules(stats: DataFrame) -> DataFrame:
    return _rule_rows(stats, ["file_name"], _NOT_NULL_RULES)


def between_rules(stats: DataFrame) -> DataFrame:
    return _rule_rows(stats, ["file_name"], _BETWEEN_RULES)


def distinct_ids(gated: DataFrame, clean: DataFrame, bounds=DISTINCT_ID_BOUNDS) -> DataFrame:
    """Distinct non-null transaction ids per gated file, tested against optional bounds.

    Counted in two grouped steps (file and id, then file) so that no task holds a
    whole file's id set.
    """
    per_id = clean.where(F.col("transaction_id").isNotNull()).select("file_name", "transaction_id").distinct()
    counts = per_id.groupBy("file_name").agg(F.count(F.lit(1)).alias("distinct_ids"))
    low, high = bounds
    out = gated.join(counts, "file_name", "left").withColumn(
        "distinct_ids", F.coalesce("distinct_ids", F.lit(0)).cast("bigint")
    )
    ok = F.lit(True)
    if low is not None:
        ok = ok & (F.col("distinct_ids") >= F.lit(low))
    if high is not None:
        ok = ok & (F.col("distinct_ids") <= F.lit(high))
    return out.select("file_name", "distinct_ids", ok.alias("success"))


def _header_differences() -> tuple[Column, Column]:
    """The sales columns that ``header`` lacks, and the names it has beside them."""
    expected = F.array(*[F.lit(c) for c in SALES_COLUMNS])
    names = F.array_distinct(normalized_header(F.col("header")))
    return F.array_except(expected, names), F.array_except(names, expected)


def column_set(inbox_files: DataFrame) -> DataFrame:
    """Compare each readable sales file's normalised header with the twelve sales columns."""
    from ledgerloom.sources.inbox import is_sales_file

    missing, extra = (F.array_join(F.array_sort(names), ",") for names in _header_differences())
    return (
        inbox_files.where(is_sales_file(F.col("file_name")) & F.col("header").isNotNull())
        .select("file_name", missing.alias("missing_columns"), extra.alias("extra_columns"))
        .withColumn("success", (F.col("missing_columns") == "") & (F.col("extra_columns") == ""))
    )


def rule_results(gated: DataFrame, columns: DataFrame, stats: DataFrame, distinct: DataFrame) -> DataFrame:
    """Result of every rule for every gated file: (file_name, tag, success); the tag names rule and column."""
    rules = [
        _rule_rows(stats, ["file_name"], _REGEX_RULES + _NOT_NULL_RULES + _BETWEEN_RULES).select(
            "file_name", F.concat_ws(":", "rule", "column").alias("tag"), "success"
        ),
        distinct.select("file_name", F.lit("distinct_count:transaction_id").alias("tag"), "success"),
        gated.join(columns, "file_name", "left").select(
            "file_name", F.lit("column_set:*").alias("tag"), F.coalesce("success", F.lit(False)).alias("success")
        ),
    ]
    return rules[0].unionByName(rules[1]).unionByName(rules[2])


def verdicts(results: DataFrame) -> DataFrame:
    """Failing rules and the pass verdict of each file from the results of its rules."""
    failed = F.array_sort(F.collect_list(F.when(~F.col("success"), F.col("tag"))))
    return (
        results.groupBy("file_name")
        .agg(F.count_if(~F.col("success")).alias("rules_failed"), failed.alias("_failed"))
        .select(
            "file_name",
            F.col("rules_failed").cast("bigint"),
            F.array_join("_failed", ",").alias("failed_rules"),
            (F.col("rules_failed") == 0).alias("passed"),
        )
    )


def gate(gated: DataFrame, columns: DataFrame, stats: DataFrame, distinct: DataFrame) -> DataFrame:
    """The whole suite per gated file: failing rules and the pass verdict."""
    return verdicts(rule_results(gated, columns, stats, distinct))


def rules_by_day(clean: DataFrame) -> DataFrame:
    """The row rules sliced by transaction day instead of by file."""
    stats = clean.groupBy("transaction_date").agg(*_row_rule_aggregates())
    return _rule_rows(stats, ["transaction_date"], _REGEX_RULES + _NOT_NULL_RULES + _BETWEEN_RULES)


def approx_distinct_ids(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct transaction ids per file and per day (HyperLogLog++)."""
    est = F.approx_count_distinct("transaction_id", rsd).cast("double").alias("approx_distinct")
    by_file = clean.groupBy("file_name").agg(est).select(F.lit("file").alias("scope"), F.col("file_name").alias("value"), "approx_distinct")
    by_day = clean.groupBy("transaction_date").agg(est).select(
        F.lit("day").alias("scope"), F.date_format("transaction_date", "yyyy-MM-dd").alias("value"), "approx_distinct"
    )
    return by_file.unionByName(by_day)


@dataclass(frozen=True)
class Matches:
    column: str
    pattern: str

    def outside(self) -> Column:
        text = F.col(self.column).cast("string")
        return text.isNotNull() & ~text.rlike(self.pattern)


# Suites by name.  Beside the rules on values, "column_set", "distinct_count" and "not_null" stand as text.
SUITES = {
    "stg_sales_suite": [
        ("column_set", "*"),
        ("match_regex", Matches("email", EMAIL_PATTERN)),
        ("match_regex", Matches("transaction_date", DATE_PATTERN)),
        ("not_null", "transaction_id"),
        ("distinct_count", "transaction_id"),
        ("between", PRICE_RANGE),
        ("between", QUANTITY_RANGE),
    ],
    "feed_range_suite": [("between", Between("price", 10, 500)), ("between", Between("quantity", 1, 20))],
}


def validate(suite_name: str, gated: DataFrame, clean: DataFrame, inbox_files: DataFrame) -> DataFrame:
    """Every rule of the named suite on every gated file, with the rows that break it.

    One aggregate per file serves all rules.  The column set counts missing and
    extra header names; the distinct count has no bounds, so nothing breaks it.
    """
    if suite_name not in SUITES:
        raise ValueError(f"unknown quality suite {suite_name!r}; known are {', '.join(SUITES)}")
    counts, results = [], []
    for n, (rule, subject) in enumerate(SUITES[suite_name]):
        column = subject if isinstance(subject, str) else subject.column
        if rule == "column_set":
            unexpected = F.col("header_differences")
        elif rule == "distinct_count":
            unexpected = F.lit(0)
        else:
            broken = F.col(column).isNull() if rule == "not_null" else subject.outside()
            counts.append(F.count_if(broken).alias(f"broken_{n}"))
            unexpected = F.coalesce(f"broken_{n}", F.lit(0))
        results.append(F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"), unexpected.cast("bigint").alias("unexpected")))
    missing, extra = _header_differences()
    headers = inbox_files.select("file_name", (F.size(missing) + F.size(extra)).alias("header_differences"))
    files = gated.join(headers, "file_name").join(clean.groupBy("file_name").agg(*counts), "file_name", "left")
    return files.select(F.lit(suite_name).alias("suite_name"), "file_name", F.inline(F.array(*results))).withColumn("success", F.col("unexpected") == 0)
