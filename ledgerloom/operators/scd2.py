"""Type 2 history for the customer and product dimensions.

One batch of clean sales changes a dimension in three steps:

1. ``min_ts``, the batch's earliest transaction date at midnight, becomes the
   boundary of every change the batch makes.
2. A key is *changed* when it has a current version and any batch row differs
   from it in a watched column, or the key's latest batch row differs from it
   in any stored attribute.  Changed keys have their current versions closed
   at ``min_ts``.
3. Each key's latest batch row is inserted as a new open version starting at
   ``min_ts``, unless a still-current version already equals it.

Versions are addressed within their natural key by ``vid``: the surrogate key
for stored versions, ``-batch_seq`` for the version a batch creates (a batch
adds at most one per key).  Final surrogate keys are assigned in one
distributed numbering pass, so a run of many batches never ranks per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.ranking import global_row_number


@dataclass(frozen=True)
class DimSpec:
    """How a dimension maps onto the sales columns."""

    kind: str  # "customer" or "product"
    key: str  # natural key, same name in the sales rows
    sk: str  # surrogate key column of the dimension
    attrs: tuple  # (dimension column, sales column) pairs, in table order
    watched: tuple  # dimension columns whose change closes a version on any row
    widths: tuple  # (column, max characters) limits of the warehouse columns

    @property
    def dim_attrs(self) -> list[str]:
        return [d for d, _ in self.attrs]

    def from_sales(self) -> list[Column]:
        return [F.col(s).alias(d) for d, s in self.attrs]


CUSTOMER = DimSpec(
    kind="customer",
    key="customer_id",
    sk="customer_sk",
    attrs=(("first_name", "first_name"), ("city", "city"), ("email", "email")),
    watched=("city", "email"),
    widths=(("customer_id", 50), ("first_name", 100), ("city", 100), ("email", 100)),
)

PRODUCT = DimSpec(
    kind="product",
    key="product_id",
    sk="product_sk",
    attrs=(("name", "product_name"), ("price", "price"), ("category", "product_category")),
    watched=("price", "name"),
    widths=(("product_id", 50), ("name", 255), ("category", 100)),
)

SPECS = {"customer": CUSTOMER, "product": PRODUCT}

# Order of "latest" within one file, and across the files of a batch.
FILE_LATEST_ORDER = ("transaction_date", "load_timestamp", "line_no")
BATCH_LATEST_ORDER = ("transaction_date", "load_timestamp", "file_name", "line_no")


def latest_rows(rows: DataFrame, spec: DimSpec, group: list[str], order=BATCH_LATEST_ORDER) -> DataFrame:
    """Latest row per (group..., key): greatest by ``order``, as a grouped max.

    The max of a struct combines map-side, so a hot key costs no more than any
    other.  Returns the group columns, the key, the dimension attributes and
    the winning ``line_no`` / ``file_name``.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *spec.from_sales()))
    keep = [c for c in ("file_name", "line_no") if c in order]
    return rows.groupBy(*group, spec.key).agg(best.alias("_l")).select(
        *group, spec.key, *[F.col(f"_l.{c}").alias(c) for c in keep if c not in group],
        *[F.col(f"_l.{d}").alias(d) for d in spec.dim_attrs],
    )


def summarize(rows: DataFrame, spec: DimSpec, group: list[str], order=BATCH_LATEST_ORDER) -> DataFrame:
    """Per (group..., key): what type 2 detection needs from the rows, in one aggregate.

    ``l_<attr>``: the latest row's attributes (greatest by ``order``);
    ``w_lo`` / ``w_hi``: the smallest and greatest watched tuple.  All rows
    agree on the watched columns exactly when ``w_lo = w_hi``.  Every part is
    a max or min, so the aggregate combines map-side and a hot key is cheap.
    """
    watched = F.struct(*[F.col(s).alias(d) for d, s in spec.attrs if d in spec.watched])
    latest = F.max(F.struct(*[F.col(c) for c in order], *spec.from_sales()))
    return rows.groupBy(*group, spec.key).agg(
        latest.alias("_l"), F.min(watched).alias("w_lo"), F.max(watched).alias("w_hi")
    ).select(*group, spec.key, *[F.col(f"_l.{d}").alias(f"l_{d}") for d in spec.dim_attrs], "w_lo", "w_hi")


def judge(summary: DataFrame, current: DataFrame, spec: DimSpec, group: list[str]) -> DataFrame:
    """Join a batch summary with current versions and decide, per key, what changes.

    Output: one row per (summary row, matching current version) with
    ``c_vid`` / ``c_start`` of the current version (null when the key has none),
    ``changed`` (the key must close its current versions) and ``insert`` (the
    latest row becomes a new version).
    """
    k = spec.key
    cur = current.select(
        k, F.col("vid").alias("c_vid"), F.col("start_date").alias("c_start"),
        *[F.col(d).alias(f"c_{d}") for d in spec.dim_attrs],
    )
    j = summary.join(cur, k, "left")
    has = F.col("c_vid").isNotNull()
    cur_w = F.struct(*[F.col(f"c_{d}").alias(d) for d in spec.dim_attrs if d in spec.watched])
    by_rows = ~F.col("w_lo").eqNullSafe(cur_w) | ~F.col("w_hi").eqNullSafe(cur_w)
    by_latest = F.lit(False)
    for d in spec.dim_attrs:
        by_latest = by_latest | ~F.col(f"l_{d}").eqNullSafe(F.col(f"c_{d}"))
    per_key = Window.partitionBy(*group, k)
    changed = F.bool_or(has & (by_rows | by_latest)).over(per_key)
    return j.withColumn("changed", changed).withColumn("insert", F.col("changed") | ~F.bool_or(has).over(per_key))


def changed_keys(rows: DataFrame, current: DataFrame, spec: DimSpec, group: list[str], order=FILE_LATEST_ORDER) -> DataFrame:
    """Keys (per group) whose current version must close.

    Each row is compared with its key's current versions first, so that the
    grouping moves only the outcome and not the attributes.  A row equals all
    of those versions exactly when it equals the smallest and the greatest.
    """

    def values(pairs) -> tuple[Column, Column]:
        return F.struct(*[F.col(s).alias(d) for d, s in pairs]), F.struct(*[d for d, _ in pairs])

    def differs(row: Column, name: str) -> Column:
        return ~row.eqNullSafe(F.col(f"_{name}_lo")) | ~row.eqNullSafe(F.col(f"_{name}_hi"))

    watched, held_watched = values([(d, s) for d, s in spec.attrs if d in spec.watched])
    attrs, held = values(spec.attrs)
    versions = current.groupBy(spec.key).agg(
        F.min(held_watched).alias("_watched_lo"), F.max(held_watched).alias("_watched_hi"), F.min(held).alias("_attrs_lo"), F.max(held).alias("_attrs_hi")
    )
    compared = rows.join(versions, spec.key).select(*group, spec.key, *[c for c in order if c not in group], differs(watched, "watched").alias("_row"), differs(attrs, "attrs").alias("_latest"))
    outcome = compared.groupBy(*group, spec.key).agg(F.bool_or("_row").alias("_row"), F.max(F.struct(*order, "_latest")).alias("_last"))
    return outcome.where(F.col("_row") | F.col("_last._latest")).select(*group, spec.key)


def apply_batch(current: DataFrame, rows: DataFrame, spec: DimSpec, min_ts: Column, batch_seq: int):
    """Changes one batch makes to one dimension: ``(closures, inserts)``.

    ``current``: current versions (key, vid, start_date and attributes) of at
    least the keys the batch mentions.  Closures are (key, vid, start_date,
    end_date = min_ts); inserts are new versions (key, vid, attributes,
    start_date = min_ts).
    """
    return apply_summary(current, summarize(rows, spec, []), spec, min_ts, F.lit(-batch_seq))


def apply_summary(current: DataFrame, summary: DataFrame, spec: DimSpec, min_ts: Column, new_vid: Column):
    """``apply_batch`` from a stored batch summary; ``new_vid`` names a new version and may be a column of it."""
    k = spec.key
    judged = judge(summary, current, spec, [])
    closures = judged.where(F.col("changed") & F.col("c_vid").isNotNull()).select(
        k, F.col("c_vid").alias("vid"), F.col("c_start").alias("start_date"), min_ts.alias("end_date")
    )
    inserts = (
        judged.where(F.col("insert"))
        .select(k, new_vid.cast("bigint").alias("vid"), *[F.col(f"l_{d}").alias(d) for d in spec.dim_attrs])
        .dropDuplicates([k])
        .withColumn("start_date", min_ts)
    )
    return closures, inserts


def versions_view(dim: DataFrame, spec: DimSpec) -> DataFrame:
    """A stored dimension in the common version layout (vid = surrogate key)."""
    return dim.select(
        spec.key, F.col(spec.sk).alias("vid"), *spec.dim_attrs, "start_date", "end_date", "is_current"
    )


def close_versions(versions: DataFrame, closures: DataFrame, spec: DimSpec) -> DataFrame:
    """Apply closures (key, vid, end_date) to versions: set the end and clear current."""
    c = closures.select(spec.key, "vid", F.col("end_date").alias("_closed_at"), F.lit(True).alias("_closed"))
    j = versions.join(c, [spec.key, "vid"], "left")
    return j.select(
        spec.key,
        "vid",
        *spec.dim_attrs,
        "start_date",
        F.when(F.col("_closed"), F.col("_closed_at")).otherwise(F.col("end_date")).alias("end_date"),
        (F.col("is_current") & F.col("_closed").isNull()).alias("is_current"),
    )


def assign_surrogates(new_versions: DataFrame, spec: DimSpec, base_max) -> DataFrame:
    """Surrogate keys for new versions: base maximum + position in (batch, key) order.

    Within a batch this is the rank of the natural key; batches follow each
    other, so every key is above all earlier ones.  ``new_versions`` has
    ``batch_seq`` and the key; the result adds ``spec.sk``.
    """
    return global_row_number(new_versions, [("batch_seq", True), (spec.key, True)], spec.sk, base=F.lit(base_max).cast("bigint"))


def width_violations(versions: DataFrame, spec: DimSpec) -> Column:
    """Aggregate: number of versions with a column over its width limit."""
    cond = F.lit(False)
    for c, n in spec.widths:
        cond = cond | (F.length(c) > n)
    return F.count_if(cond)
