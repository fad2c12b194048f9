"""Fixed schemas of every table the warehouse reads or writes.

Nothing is inferred: each table has one StructType, and readers select and
cast to it so that a file with extra or reordered columns still binds by name.
"""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()
MONEY = T.DecimalType(10, 2)
REVENUE = T.DecimalType(20, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The twelve sales columns, in the canonical order of a well-formed file.
SALES_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "customer_id",
    "first_name",
    "city",
    "email",
    "product_id",
    "product_name",
    "product_category",
    "price",
    "quantity",
    "load_timestamp",
]

RAW_SALES = _schema(
    ("file_name", S),
    ("line_no", I),
    *[(c, S) for c in SALES_COLUMNS],
    ("field_count", I),
)

INBOX_FILES = _schema(
    ("file_name", S),
    ("arrived_at", TS),
    ("size_bytes", L),
    ("header", S),
    ("first_bytes", T.BinaryType()),
)

INGEST_RUNS = _schema(("ledger_id", L), ("run_id", L))

INBOX_CSV = _schema(("file_name", S), ("modified_at", TS), ("content", T.BinaryType()))

ETL_STATS = _schema(
    ("id", L),
    ("file_name", S),
    ("status", S),
    ("error_message", S),
    ("processed_at", TS),
)

LEDGER = _schema(*[(f.name, f.dataType) for f in ETL_STATS.fields], ("batch_seq", L))

DIM_CUSTOMER = _schema(
    ("customer_sk", L),
    ("customer_id", S),
    ("first_name", S),
    ("city", S),
    ("email", S),
    ("start_date", TS),
    ("end_date", TS),
    ("is_current", B),
)

DIM_PRODUCT = _schema(
    ("product_sk", L),
    ("product_id", S),
    ("name", S),
    ("price", MONEY),
    ("category", S),
    ("start_date", TS),
    ("end_date", TS),
    ("is_current", B),
)

FACT_SALES = _schema(
    ("sale_id", L),
    ("transaction_id", S),
    ("customer_sk", L),
    ("product_sk", L),
    ("sale_date", D),
    ("amount", MONEY),
    ("quantity", I),
    ("loaded_at", TS),
)

CLEAN_SALES = _schema(
    ("file_name", S),
    ("line_no", I),
    ("transaction_id", S),
    ("transaction_date", D),
    ("customer_id", S),
    ("first_name", S),
    ("city", S),
    ("email", S),
    ("product_id", S),
    ("product_name", S),
    ("product_category", S),
    ("price", MONEY),
    ("quantity", I),
    ("load_timestamp", TS),
)

STAGING = _schema(("raw_id", L), *[(f.name, f.dataType) for f in CLEAN_SALES.fields[2:]])

FAILED_SALES = _schema(
    ("batch_seq", L),
    ("file_name", S),
    ("line_no", I),
    *[(c, S) for c in SALES_COLUMNS],
    ("rejection_reason", S),
)

ABC_ANALYSIS = _schema(
    ("product_id", S),
    ("revenue", REVENUE),
    ("running_share", T.DecimalType(5, 4)),
    ("abc_category", S),
    ("load_date", D),
)

CATEGORY_SALES = _schema(
    ("category", S),
    ("total_revenue", REVENUE),
    ("total_quantity", L),
    ("load_date", D),
)

PRICE_ELASTICITY = _schema(
    ("product_id", S),
    ("name", S),
    ("price", MONEY),
    ("is_current", B),
    ("total_sold", L),
    ("days_on_sale", I),
    ("sales_per_day", T.DecimalType(10, 2)),
    ("price_start", D),
    ("price_end", D),
    ("load_date", D),
)

CUSTOMER_RETENTION = _schema(
    ("load_date", D),
    ("total_customers", L),
    ("returned", L),
    ("percentage", T.DecimalType(10, 2)),
)

REVENUE_BY_CITY = _schema(
    ("city", S),
    ("category", S),
    ("revenue", REVENUE),
    ("load_date", D),
)

# Warehouse tables by name: the eleven tables the loader and the marts keep.
WAREHOUSE = {
    "stg_raw_sales": STAGING,
    "failed_sales": FAILED_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
    "etl_stats": LEDGER,
    "abc_product_analysis": ABC_ANALYSIS,
    "category_sales_analysis": CATEGORY_SALES,
    "price_elasticity_analysis": PRICE_ELASTICITY,
    "customer_retention_rate_analysis": CUSTOMER_RETENTION,
    "revenue_by_city_analysis": REVENUE_BY_CITY,
}

# Input tables by name, as they arrive from the inbox and the existing warehouse.
INPUTS = {
    "raw_sales": RAW_SALES,
    "inbox_files": INBOX_FILES,
    "etl_stats": ETL_STATS,
    "ingest_runs": INGEST_RUNS,
    "inbox_csv": INBOX_CSV,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
}
