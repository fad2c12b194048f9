"""Jobs computing the marts from the star in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import marts as m
from ledgerloom.plans.common import tables
from ledgerloom.plans.defaults import RUN_DATE


def abc_analysis(spark: SparkSession, folder: str, ds=RUN_DATE) -> DataFrame:
    """Products classified A, B or C by cumulative revenue share."""
    t = tables(spark, folder)
    return m.abc_analysis(t.fact_sales, t.dim_product, ds)


def category_sales(spark: SparkSession, folder: str, ds=RUN_DATE) -> DataFrame:
    """All-time revenue and units per product category."""
    t = tables(spark, folder)
    return m.category_sales(t.fact_sales, t.dim_product, ds)


def category_sales_daily(spark: SparkSession, folder: str, ds=RUN_DATE) -> DataFrame:
    """Revenue and units per product category and sale day."""
    t = tables(spark, folder)
    return m.category_sales_daily(t.fact_sales, t.dim_product, ds)


def price_elasticity(spark: SparkSession, folder: str, ds=RUN_DATE) -> DataFrame:
    """Units per day for each price version of multi-version products."""
    t = tables(spark, folder)
    return m.price_elasticity(t.fact_sales, t.dim_product, ds)


def customer_retention(spark: SparkSession, folder: str, ds=RUN_DATE) -> DataFrame:
    """Share of customers who bought at least twice."""
    t = tables(spark, folder)
    return m.customer_retention(t.fact_sales, t.dim_customer, ds)


def revenue_by_city(spark: SparkSession, folder: str, ds=RUN_DATE) -> DataFrame:
    """Revenue by customer city and product category at the time of sale."""
    t = tables(spark, folder)
    return m.revenue_by_city(t.fact_sales, t.dim_customer, t.dim_product, ds)


def mart_reconcile(spark: SparkSession, folder: str, ds=RUN_DATE) -> DataFrame:
    """Whether ABC, category and city revenue each add up to the fact total."""
    t = tables(spark, folder)
    f, c, p = t.fact_sales, t.dim_customer, t.dim_product
    return m.mart_reconcile(f, m.abc_analysis(f, p, ds), m.category_sales(f, p, ds), m.revenue_by_city(f, c, p, ds))
