"""Cleansing the inbox as a stream of arriving lines.

Each micro-batch is cleansed with the same operators as the batch job and
written to two sinks, clean rows and dead letters, each partitioned by the
micro-batch id and overwritten per id, so a batch replayed after a restart
replaces its own output instead of duplicating it.  Duplicates are judged
within a file, so the source must deliver every file whole within one
micro-batch (a file source with whole files per trigger does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import cleanse as cl
from ledgerloom.session import new_work_dir
from ledgerloom.sources import inbox
from ledgerloom.sources.tables import read_input, read_parquet


def start(spark: SparkSession, lines: DataFrame, inbox_files: DataFrame, out: str, checkpoint: str):
    """Start the cleansing stream over streaming ``lines``; returns the query."""

    def each(batch: DataFrame, batch_id: int) -> None:
        c = cl.cleanse(inbox.scan_lines(inbox_files, batch)).withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
        c = c.persist()
        for name, part in (("clean", cl.clean_rows(c)), ("rejected", cl.rejected_rows(c))):
            part.withColumn("micro_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("micro_batch").parquet(f"{out}/{name}")
        c.unpersist()

    return (
        lines.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Union of the two sinks as one outcome per line."""
    clean = read_parquet(spark, f"{out}/clean", schemas.CLEAN_SALES).select(
        "file_name", "line_no", F.lit("clean").alias("outcome"), F.lit(None).cast("string").alias("rejection_reason")
    )
    rejected_schema = schemas.FAILED_SALES
    rej = read_parquet(spark, f"{out}/rejected", rejected_schema).select(
        "file_name", "line_no", F.lit("rejected").alias("outcome"), "rejection_reason"
    )
    return clean.unionByName(rej)


def stream_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse the inbox lines as a stream; the final sinks hold every line once."""
    run = new_work_dir(spark, "stream-cleanse")
    # All files that have landed make one micro-batch, so that an inbox file
    # whose lines lie in several of them is judged whole.
    # A pattern matches the table both as one file and as a folder of part files.
    lines = spark.readStream.schema(schemas.RAW_SALES).parquet(f"{folder.rstrip('/')}/raw_sales[.]parquet")
    q = start(spark, lines, read_input(spark, folder, "inbox_files"), f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return outcomes(spark, f"{run}/out")
