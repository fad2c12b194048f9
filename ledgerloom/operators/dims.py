"""Reports over the type 2 dimensions and the star they form with the facts."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators import scd2

CUSTOMER = {"name": "customer", "key": "customer_id", "sk": "customer_sk", "attrs": ["first_name", "city", "email"]}
PRODUCT = {"name": "product", "key": "product_id", "sk": "product_sk", "attrs": ["name", "price", "category"]}


def _ts(value) -> Column:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value).cast("timestamp_ntz")


def valid_at(start: Column, end: Column, at: Column) -> Column:
    """Half-open validity: start <= at < end, an open end never closing."""
    return (start <= at) & (end.isNull() | (end > at))


def as_of(dim: DataFrame, spec: dict, when) -> DataFrame:
    """The version of each natural key valid at ``when`` (midnight of a day, or a timestamp).

    Empty versions (start = end) never qualify; when several qualify, the one
    with the greatest start, then the greatest surrogate key.  Picked with a
    grouped max of a struct, which combines map-side.
    """
    at = _ts(when)
    cols = [spec["sk"], *spec["attrs"], "start_date", "end_date"]
    best = F.max(F.struct("start_date", spec["sk"], *[F.col(c).alias(f"_{c}") for c in cols]))
    return (
        dim.where(valid_at(F.col("start_date"), F.col("end_date"), at))
        .groupBy(spec["key"])
        .agg(best.alias("_v"))
        .select(spec["key"], *[F.col(f"_v._{c}").alias(c) for c in cols])
    )


def _version_order(spec: dict):
    return Window.partitionBy(spec["key"]).orderBy(
        F.col("start_date").asc(), F.col("end_date").asc_nulls_last(), F.col(spec["sk"]).asc()
    )


def price_changes(dim_product: DataFrame) -> DataFrame:
    """Each product's successive price changes: old and new price and the day it changed."""
    w = _version_order(PRODUCT)
    return (
        dim_product.select("product_id", "product_sk", "price", "start_date", "end_date")
        .withColumn("old_price", F.lag("price").over(w))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
        .select(
            "product_id",
            F.to_date("start_date").alias("changed_on"),
            "old_price",
            F.col("price").alias("new_price"),
            ((F.col("price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double") * 100.0).alias(
                "pct_change"
            ),
        )
    )


def customer_changes(dim_customer: DataFrame) -> DataFrame:
    """Each customer's successive versions, naming which of name, city and email changed."""
    w = _version_order(CUSTOMER)
    prev = {c: F.lag(c).over(w) for c in ["first_name", "city", "email"]}
    return (
        dim_customer.select("customer_id", "customer_sk", "first_name", "city", "email", "start_date", "end_date")
        .withColumn("seq", F.row_number().over(w).cast("int"))
        .withColumn("_p_first_name", prev["first_name"])
        .withColumn("_p_city", prev["city"])
        .withColumn("_p_email", prev["email"])
        .where(F.col("seq") > 1)
        .select(
            "customer_id",
            "seq",
            F.to_date("start_date").alias("changed_on"),
            (~F.col("first_name").eqNullSafe(F.col("_p_first_name"))).alias("name_changed"),
            (~F.col("city").eqNullSafe(F.col("_p_city"))).alias("city_changed"),
            (~F.col("email").eqNullSafe(F.col("_p_email"))).alias("email_changed"),
        )
    )


def _audit_one(dim: DataFrame, spec: dict) -> DataFrame:
    w = _version_order(spec)
    nxt_start = F.lead("start_date").over(w)
    v = dim.select(spec["key"], spec["sk"], "start_date", "end_date", "is_current").withColumn("_next_start", nxt_start)
    has_next = F.col("_next_start").isNotNull()
    overlap = has_next & (F.col("end_date").isNull() | (F.col("end_date") > F.col("_next_start")))
    gap = has_next & F.col("end_date").isNotNull() & (F.col("end_date") < F.col("_next_start"))
    g = v.groupBy(spec["key"]).agg(
        F.count_if(F.col("is_current")).cast("bigint").alias("current_rows"),
        F.count_if(F.col("end_date").isNull()).cast("bigint").alias("open_rows"),
        F.count_if(overlap).cast("bigint").alias("overlaps"),
        F.count_if(gap).cast("bigint").alias("gaps"),
        F.count_if(F.col("end_date") < F.col("start_date")).cast("bigint").alias("inverted"),
        F.count_if(F.col("end_date") == F.col("start_date")).cast("bigint").alias("empty"),
    )
    bad = (
        (F.col("current_rows") != 1)
        | (F.col("open_rows") != 1)
        | (F.col("overlaps") > 0)
        | (F.col("gaps") > 0)
        | (F.col("inverted") > 0)
        | (F.col("empty") > 0)
    )
    return g.where(bad).select(
        F.lit(spec["name"]).alias("dimension"),
        F.col(spec["key"]).alias("natural_key"),
        "current_rows",
        "open_rows",
        "overlaps",
        "gaps",
        "inverted",
        "empty",
    )


def scd2_audit(dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Keys whose version history is not one clean, tiled, single-current chain."""
    return _audit_one(dim_customer, CUSTOMER).unionByName(_audit_one(dim_product, PRODUCT))


def fact_orphans(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts whose bound versions are missing or do not cover the sale date."""
    day = F.col("sale_date").cast("timestamp_ntz")
    c = dim_customer.select("customer_sk", F.col("start_date").alias("_cs"), F.col("end_date").alias("_ce"), F.lit(True).alias("_cf"))
    p = dim_product.select("product_sk", F.col("start_date").alias("_ps"), F.col("end_date").alias("_pe"), F.lit(True).alias("_pf"))
    j = fact.select("sale_id", "customer_sk", "product_sk", "sale_date").join(c, "customer_sk", "left").join(p, "product_sk", "left")
    cf = F.coalesce(F.col("_cf"), F.lit(False))
    pf = F.coalesce(F.col("_pf"), F.lit(False))
    cc = F.when(cf, valid_at(F.col("_cs"), F.col("_ce"), day))
    pc = F.when(pf, valid_at(F.col("_ps"), F.col("_pe"), day))
    out = j.select(
        "sale_id", cf.alias("customer_found"), cc.alias("customer_covers"), pf.alias("product_found"), pc.alias("product_covers")
    )
    return out.where(
        ~F.col("customer_found") | ~F.col("product_found") | ~F.col("customer_covers") | ~F.col("product_covers")
    )


def sales_star(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each fact with the attributes of the customer and product versions it is bound to."""
    c = dim_customer.select("customer_sk", "customer_id", "first_name", "city", "email")
    p = dim_product.select("product_sk", "product_id", "name", "price", "category")
    return (
        fact.select("sale_id", "transaction_id", "sale_date", "quantity", "amount", "customer_sk", "product_sk")
        .join(c, "customer_sk")
        .join(p, "product_sk")
        .select(
            "sale_id", "transaction_id", "sale_date", "quantity", "amount",
            "customer_id", "first_name", "city", "email", "product_id", "name", "price", "category",
        )
    )


def _current_start(dim: DataFrame, key: str) -> DataFrame:
    return dim.where(F.col("is_current")).groupBy(key).agg(F.to_date(F.max("start_date")).alias("_start"))


def backdated_rows(clean: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Clean lines dated before their customer's or product's current version began."""
    c = _current_start(dim_customer, "customer_id").withColumnRenamed("_start", "_cstart")
    p = _current_start(dim_product, "product_id").withColumnRenamed("_start", "_pstart")
    j = clean.select("file_name", "line_no", "transaction_date", "customer_id", "product_id").join(
        c, "customer_id", "left"
    ).join(p, "product_id", "left")
    cb = F.coalesce(F.col("transaction_date") < F.col("_cstart"), F.lit(False))
    pb = F.coalesce(F.col("transaction_date") < F.col("_pstart"), F.lit(False))
    return j.select("file_name", "line_no", "transaction_date", cb.alias("customer_behind"), pb.alias("product_behind")).where(
        F.col("customer_behind") | F.col("product_behind")
    )


def duplicate_transactions(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Transaction ids with clean lines in several files or already in the warehouse."""
    per_file = clean.select("transaction_id", "file_name").distinct()
    ids = per_file.groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.min("file_name").alias("first_file")
    )
    loaded = fact.select("transaction_id").distinct().withColumn("in_warehouse", F.lit(True))
    return (
        ids.join(loaded, "transaction_id", "left")
        .withColumn("in_warehouse", F.coalesce("in_warehouse", F.lit(False)))
        .where((F.col("files") >= 2) | F.col("in_warehouse"))
        .select("transaction_id", "files", "first_file", "in_warehouse")
    )


def customer_count_approx(fact: DataFrame, dim_customer: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, a standard error of about 0.4 %)."""
    per_sk = fact.select(F.trunc("sale_date", "month").alias("month"), "customer_sk").distinct()
    return (
        per_sk.join(dim_customer.select("customer_sk", "customer_id"), "customer_sk")
        .groupBy("month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


# Checks that one row breaks by itself; the others follow from all rows of a key.
ROW_CHECKS = ("fact_amount_min", "fact_quantity_min", "customer_width", "product_width", "product_price_min", "interval_inverted")


def _entry(tag: str, key: str, **counts):
    """One entry of the audit: a tagged key, and what its row adds to the counts of that key."""
    names = ("uses", "versions", "current", *ROW_CHECKS)
    return F.struct(F.lit(tag).alias("tag"), F.col(key).cast("string").alias("key"), *[F.coalesce(F.lit(counts.get(c, 0)).cast("bigint"), F.lit(0)).alias(c) for c in names])


def _versions(dim: DataFrame, spec: scd2.DimSpec, **checks) -> DataFrame:
    long = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in spec.widths])
    checks |= {f"{spec.kind}_width": long, "interval_inverted": F.col("end_date") < F.col("start_date")}
    return dim.select(F.inline(F.array(_entry(spec.sk, spec.sk, versions=1, **checks), _entry(spec.key, spec.key, current=F.col("is_current")))))


def integrity_audit(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Violation counts of the warehouse constraints, one row per check (zeros included).

    Every row gives an entry for each of its keys, and one aggregate by key
    holds all that the checks need, so each table is read once and a hot key is combined before the shuffle.
    """
    sale = _entry("transaction", "transaction_id", uses=1, fact_amount_min=F.col("amount") < F.lit(0.01), fact_quantity_min=F.col("quantity") <= 0)
    entries = fact.select(F.inline(F.array(sale, _entry("customer_sk", "customer_sk", uses=1), _entry("product_sk", "product_sk", uses=1))))
    entries = entries.unionByName(_versions(dim_customer, scd2.CUSTOMER)).unionByName(_versions(dim_product, scd2.PRODUCT, product_price_min=F.col("price") < F.lit(0.01)))
    keys = entries.groupBy("tag", "key").agg(*[F.sum(c).alias(c) for c in entries.columns[2:]])
    missing = F.when(F.col("versions") == 0, F.col("uses"))
    found = {c: F.sum(c) for c in ROW_CHECKS} | {
        "fact_transaction_unique": F.count_if((F.col("tag") == "transaction") & (F.col("uses") > 1)),
        "fact_customer_missing": F.sum(F.when(F.col("tag") == "customer_sk", missing)),
        "fact_product_missing": F.sum(F.when(F.col("tag") == "product_sk", missing)),
        "current_count": F.count_if(F.col("tag").isin("customer_id", "product_id") & (F.col("current") != 1)),
    }
    row = keys.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in found.items()])
    return row.unpivot([], list(found), "check_name", "violations")
