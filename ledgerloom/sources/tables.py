"""Reading the warehouse and inbox tables with fixed schemas.

Each table is a Parquet dataset ``<folder>/<name>.parquet``.  Columns are bound
by name and cast to the declared type; an absent table reads as an empty,
typed DataFrame, so a fresh warehouse behaves like an empty one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, casting each; missing ones are null."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet dataset bound to ``schema``; empty when absent.

    A folder written from an empty result holds no data files, so there is no
    schema to infer; it reads as empty too.
    """
    if not _exists(spark, path):
        return empty(spark, schema)
    try:
        return conform(spark.read.parquet(path), schema)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty(spark, schema)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table (``raw_sales``, ``inbox_files``, ...) from ``folder``."""
    return read_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", schemas.INPUTS[name])


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)
