"""Shared loading of the inbox and the warehouse for the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cleanse as cl
from ledgerloom.operators import quality as q
from ledgerloom.schemas import INPUTS
from ledgerloom.session import new_work_dir
from ledgerloom.sources import inbox
from ledgerloom.sources.tables import path_exists, read_input, read_parquet

# Partitions of tables that hold the lines of many inbox files.
FILE_PARTS = 64


@dataclass
class Tables:
    """Lazy readers of one folder's tables."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_input(self.spark, self.folder, name)
        raise AttributeError(name)


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and continue from the copy.

    Used where one result feeds several branches of a job: each branch then
    reads the stored rows instead of recomputing (and re-planning) the lineage,
    and a lost executor costs a re-read, not a recomputation.  The copy is
    compressed by column, and a branch reads only the columns it needs.
    """
    return kept(df, new_work_dir(df.sparkSession, "rows"))


def kept(rows: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Store ``rows`` as the table at ``path`` and return the stored rows.

    Replaces the whole table, or with ``by`` only the partitions that ``rows`` holds.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kept_by_file(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` in the table at ``path`` in place of those of the same inbox files; rows of other files stay.

    The files share ``FILE_PARTS`` partitions, as one for each of many small files takes longer to write than its rows.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("part", F.pmod(F.xxhash64("file_name"), F.lit(FILE_PARTS)).cast("int"))
    if path_exists(spark, path):
        stored = read_parquet(spark, path, rows.schema).join(rows.select("part").distinct(), "part", "left_semi")
        rows = materialize(rows.unionByName(stored.join(rows.select("file_name").distinct(), "file_name", "left_anti")))
    return kept(rows.hint("rebalance", "part"), path, "part")


def warehouse_root(spark: SparkSession, root: str | None) -> str:
    """The folder of lasting tables that the caller names, or a new one."""
    return (root or new_work_dir(spark, "warehouse")).rstrip("/")


def cleansed(t: Tables, reuse: bool = False) -> DataFrame:
    """Every scanned inbox line with coerced values and its outcome.

    With ``reuse`` the result is materialised once for jobs that read it in
    several branches.
    """
    df = cl.cleanse(inbox.scan_lines(t.inbox_files, t.raw_sales))
    return materialize(df) if reuse else df


def triage(t: Tables) -> DataFrame:
    return inbox.file_triage(t.inbox_files, t.raw_sales)


def gated_clean(t: Tables, c: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(gated files, their clean rows): the rows the quality suite judges."""
    gated = q.gated_files(triage(t))
    clean = cl.clean_rows(c if c is not None else cleansed(t, reuse=True))
    return gated, clean.join(gated, "file_name", "left_semi")
