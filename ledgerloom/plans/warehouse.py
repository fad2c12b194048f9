"""Jobs of the warehouse load applied to the inbox as one batch.

The batch is the clean rows of every inbox file that passes the quality gate,
taken together.  These jobs show what one load would do to the given star:
the latest rows and changed keys, the new dimension versions and surrogate
keys, the point-in-time binding of each line, and the facts it would insert.
The serial, file-by-file load is in ``ingest``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.ranking import global_row_number
from ledgerloom.operators import cleanse as cl
from ledgerloom.operators import ledger as lg
from ledgerloom.operators import load, lookup, quality as q, scd2
from ledgerloom.operators.scd2 import CUSTOMER, PRODUCT
from ledgerloom.plans.common import cleansed, kept, materialize, tables, triage, warehouse_root
from ledgerloom.plans.defaults import RUN_CLOCK
from ledgerloom.plans.lasting import LOADS, Warehouse


def _clean(t) -> DataFrame:
    return cl.clean_rows(cleansed(t))


def passing_batch(t) -> DataFrame:
    """Clean rows of the inbox files that pass the quality gate (stored)."""
    gated = materialize(q.gated_files(triage(t)))
    clean = materialize(_clean(t).join(gated, "file_name", "left_semi"))
    verdict = q.gate(gated, q.column_set(t.inbox_files), q.row_rule_stats(gated, clean), q.distinct_ids(gated, clean))
    passing = verdict.where(F.col("passed")).select("file_name")
    return materialize(clean.join(passing, "file_name", "left_semi"))


def _scalar(df: DataFrame):
    return df.first()[0]


def _midnight(d):
    return None if d is None else dt.datetime.combine(d, dt.time())


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the latest clean line of each customer and each product."""
    clean = _clean(tables(spark, folder))
    parts = []
    for spec in (CUSTOMER, PRODUCT):
        lat = scd2.latest_rows(clean, spec, ["file_name"], scd2.FILE_LATEST_ORDER)
        parts.append(
            lat.select(F.lit(spec.kind).alias("key_kind"), "file_name", F.col(spec.key).alias("natural_key"), "line_no")
        )
    return parts[0].unionByName(parts[1])


def scd2_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the customers and products whose current version the file changes."""
    t = tables(spark, folder)
    # Stored, as each dimension compares the same lines.
    clean = materialize(_clean(t).drop("transaction_id", "quantity"))
    parts = []
    for spec, dim in ((CUSTOMER, t.dim_customer), (PRODUCT, t.dim_product)):
        current = scd2.versions_view(dim, spec).where(F.col("is_current"))
        changed = scd2.changed_keys(clean, current, spec, ["file_name"])
        parts.append(changed.select(F.lit(spec.kind).alias("key_kind"), "file_name", F.col(spec.key).alias("natural_key")))
    return parts[0].unionByName(parts[1])


def _apply(t, spec, rows, min_ts):
    dim = t.dim_customer if spec is CUSTOMER else t.dim_product
    versions = scd2.versions_view(dim, spec)
    if min_ts is None:
        empty = versions.limit(0)
        return versions, empty.select(spec.key, "vid", "start_date", "end_date"), empty.select(spec.key, "vid", *spec.dim_attrs, "start_date")
    closures, inserts = scd2.apply_batch(versions.where(F.col("is_current")), rows, spec, F.lit(_midnight(min_ts)).cast("timestamp_ntz"), 1)
    return versions, closures, inserts


def _with_new_sk(t, spec, inserts):
    """New versions with their surrogate keys as vids."""
    dim = t.dim_customer if spec is CUSTOMER else t.dim_product
    base = _scalar(dim.agg(F.coalesce(F.max(spec.sk), F.lit(0))))
    numbered = scd2.assign_surrogates(inserts.drop("vid").withColumn("batch_seq", F.lit(1).cast("bigint")), spec, base)
    return numbered.drop("batch_seq").withColumnRenamed(spec.sk, "vid")


def _snapshot(spark, folder, spec, root, clock) -> DataFrame:
    """The dimension after the batch, stored as the snapshot of its load beside earlier ones."""
    name = f"dim_{spec.kind}/loaded={clock:%Y%m%dT%H%M%S}"
    return kept(_dimension_after(tables(spark, folder), spec), f"{warehouse_root(spark, root)}/{name}")


def _dimension_after(t, spec) -> DataFrame:
    rows = passing_batch(t)
    min_ts = _scalar(rows.agg(F.min("transaction_date")))
    _, closures, inserts = _apply(t, spec, rows, min_ts)
    return _with_changes(t, spec, materialize(closures), _with_new_sk(t, spec, inserts))


def _with_changes(t, spec, closures, inserts) -> DataFrame:
    """The dimension once the batch's closures and numbered new versions are applied."""
    versions = scd2.versions_view(t.dim_customer if spec is CUSTOMER else t.dim_product, spec)
    left = scd2.close_versions(versions, closures, spec).select(
        F.col("vid").alias(spec.sk), spec.key, *spec.dim_attrs, "start_date", "end_date", "is_current"
    )
    new = inserts.select(
        F.col("vid").alias(spec.sk), spec.key, *spec.dim_attrs, "start_date",
        F.lit(None).cast("timestamp_ntz").alias("end_date"), F.lit(True).alias("is_current"),
    )
    return left.unionByName(new)


def scd2_customer(spark: SparkSession, folder: str, root: str | None = None, clock=RUN_CLOCK) -> DataFrame:
    """The customer dimension after applying the inbox batch as type 2 history, stored as a new snapshot."""
    return _snapshot(spark, folder, CUSTOMER, root, clock)


def scd2_product(spark: SparkSession, folder: str, root: str | None = None, clock=RUN_CLOCK) -> DataFrame:
    """The product dimension after applying the inbox batch as type 2 history, stored as a new snapshot."""
    return _snapshot(spark, folder, PRODUCT, root, clock)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stable keys for the batch's brand-new customers and products."""
    t = tables(spark, folder)
    rows = passing_batch(t)
    parts = []
    for spec, dim in ((CUSTOMER, t.dim_customer), (PRODUCT, t.dim_product)):
        base = _scalar(dim.agg(F.coalesce(F.max(spec.sk), F.lit(0))))
        fresh = rows.select(spec.key).distinct().join(dim.select(spec.key), spec.key, "left_anti")
        ranked = global_row_number(fresh, [(spec.key, True)], "new_sk", base=F.lit(base).cast("bigint"))
        parts.append(ranked.select(F.lit(spec.kind).alias("key_kind"), F.col(spec.key).alias("natural_key"), "new_sk"))
    return parts[0].unionByName(parts[1])


def point_in_time_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For each clean inbox line, the customer and product versions valid on its date."""
    t = tables(spark, folder)
    # Stored, as each lookup reads the lines and the days they ask for.
    rows = materialize(_clean(t).select("file_name", "line_no", "customer_id", "product_id", "transaction_date"))
    for spec, dim in ((CUSTOMER, t.dim_customer), (PRODUCT, t.dim_product)):
        v = scd2.versions_view(dim, spec)
        rows = lookup.bind(rows, v, spec.key, "transaction_date", spec.kind)
    return rows.select(
        "file_name",
        "line_no",
        "customer_matches",
        F.col("customer_vid").alias("customer_sk"),
        "product_matches",
        F.col("product_vid").alias("product_sk"),
    )


def _batch(t):
    rows = passing_batch(t)
    min_ts = _scalar(rows.agg(F.min("transaction_date")))
    ts = F.lit(_midnight(min_ts)).cast("timestamp_ntz")
    ch = load.plan_batch(
        scd2.versions_view(t.dim_customer, CUSTOMER),
        scd2.versions_view(t.dim_product, PRODUCT),
        t.fact_sales.select("transaction_id"),
        rows,
        ts,
        1,
        keep=materialize,
        number=lambda inserts, spec: _with_new_sk(t, spec, inserts),
    )
    return ch


def fact_load(spark: SparkSession, folder: str, clock=RUN_CLOCK, root: str | None = None) -> DataFrame:
    """The facts the inbox batch inserts, bound to the versions valid on their dates.

    They are stored under ``root`` beside the facts of other loads; repeating a load replaces its own.
    """
    t = tables(spark, folder)
    return _load_facts(t, _batch(t), clock, root)


def _load_facts(t, ch, clock=RUN_CLOCK, root: str | None = None) -> DataFrame:
    names = schemas.FACT_SALES.fieldNames()
    return kept(_new_facts(t, ch, clock).select(*names), f"{warehouse_root(t.spark, root)}/fact_sales/loaded={clock:%Y%m%dT%H%M%S}")


def _new_facts(t, ch, clock) -> DataFrame:
    """The facts of a planned batch with their keys."""
    f = ch.facts.withColumnsRenamed({"customer_vid": "customer_sk", "product_vid": "product_sk"})
    base = _scalar(t.fact_sales.agg(F.coalesce(F.max("sale_id"), F.lit(0))))
    f = global_row_number(f, [("transaction_id", True)], "sale_id", base=F.lit(base).cast("bigint"))
    return f.select(
        "sale_id",
        "transaction_id",
        F.col("customer_sk").cast("bigint"),
        F.col("product_sk").cast("bigint"),
        "sale_date",
        "amount",
        "quantity",
        F.lit(clock).cast("timestamp_ntz").alias("loaded_at"),
        "customer_id",
        "product_id",
    )


def load_batch(spark: SparkSession, folder: str, root: str | None = None, clock=RUN_CLOCK) -> DataFrame:
    """Load the inbox batch into the lasting warehouse ``root``, all or nothing.

    Returns whether it committed and what it added or closed.  The ledger row,
    written last, makes both dimensions and the facts visible together.
    """
    w = Warehouse(spark, folder, warehouse_root(spark, root))
    ch = _batch(w)
    v = materialize(load.batch_verdict(ch))
    verdict = v.first()
    load_id = w.etl_stats.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] + 1
    if verdict["committed"]:
        parts = []
        for spec, closures, inserts in ((CUSTOMER, ch.customer_closures, ch.customer_inserts), (PRODUCT, ch.product_closures, ch.product_inserts)):
            parts.append(w.after_load(spec, w.versions(spec), closures, inserts, load_id))
        facts = _new_facts(w, ch, clock).withColumns({"batch_seq": F.lit(1).cast("bigint"), "load_id": F.lit(load_id).cast("bigint")})
        kept(facts, w.path(f"fact_sales/part={load_id}"))
        w.store_versions(materialize(parts[0].unionByName(parts[1])))
    row = {
        "id": load_id,
        "file_name": "all files that pass the gate",
        "status": lg.SUCCESS if verdict["committed"] else lg.FAILED,
        "error_message": verdict["failure"],
        "processed_at": clock,
        "batch_seq": 1,
        "facts_added": verdict["facts_added"] if verdict["committed"] else 0,
        "part": load_id,
    }
    w.record(spark.range(1).select(*[F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in LOADS.fields]), load_id)
    counts = ["customers_closed", "customer_versions_added", "products_closed", "product_versions_added", "facts_added"]
    return v.select(
        "committed", *[F.when(F.col("committed"), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of each customer and product after the inbox batch, with the facts bound to them.

    Shows why a load fails on an inverted interval: the version closed before
    it began, and the sales that hang on it.
    """
    t = tables(spark, folder)
    ch = _batch(t)
    added = _load_facts(t, ch)
    parts = []
    for spec, dim, closures, inserts in ((CUSTOMER, t.dim_customer, ch.customer_closures, ch.customer_inserts), (PRODUCT, t.dim_product, ch.product_closures, ch.product_inserts)):
        old = t.fact_sales.groupBy(spec.sk).agg(F.count("*").alias("facts"), F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))
        new = added.groupBy(spec.sk).agg(F.count("*").alias("new_facts"))
        given = dim.select(spec.sk, F.col("is_current").alias("was_current"))
        rows = _with_changes(t, spec, closures, inserts).join(given, spec.sk, "left").join(old, spec.sk, "left").join(new, spec.sk, "left")
        order = Window.partitionBy(spec.key).orderBy("start_date", F.col("end_date").asc_nulls_last(), spec.sk)
        parts.append(
            rows.select(
                F.lit(spec.kind).alias("dimension"),
                F.col(spec.key).alias("natural_key"),
                F.row_number().over(order).alias("version_no"),
                F.col(spec.sk).cast("bigint").alias("version_sk"),
                "start_date",
                "end_date",
                F.when(F.col("end_date") < F.col("start_date"), "inverted").when(F.col("end_date") == F.col("start_date"), "empty").otherwise("valid").alias("interval"),
                F.when(F.col("was_current").isNull(), "opened").when(F.col("was_current") & ~F.col("is_current"), "closed").otherwise("kept").alias("change"),
                F.coalesce("facts", F.lit(0)).alias("facts"),
                "first_sale",
                "last_sale",
                F.coalesce("new_facts", F.lit(0)).alias("new_facts"),
            )
        )
    return parts[0].unionByName(parts[1])


def stage_batch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Staging rows of the first loadable file: its clean rows numbered by line.

    They replace whatever ``stg_raw_sales`` under ``root`` held.
    """
    t = tables(spark, folder)
    clean = _clean(t).join(q.gated_files(triage(t)), "file_name", "left_semi")
    first = clean.agg(F.min("file_name").alias("file_name"))
    rows = clean.join(first, "file_name", "left_semi")
    ranked = global_row_number(rows, [("line_no", True)], "raw_id")
    return kept(ranked.select(*schemas.STAGING.fieldNames()), f"{warehouse_root(spark, root)}/stg_raw_sales")

