"""A training corpus from raw documents: poor texts, repeats and leaks go, the rest is mixed.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels and
the benchmark, works on all documents that the stage before has kept, and
returns a DataFrame; all but the last return the columns of ``documents``.
Missing values and repeated rows are treated as the operators say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import jaccard_join, line_dedup, mixing, quality_cnn, tiling
from ledgerloom.llm.common import free_name, stored, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality network does not reject."""
    net = quality_cnn.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    score = free_name(docs, "good_quality")
    return quality_cnn.add_quality(docs, net, score).where(F.col(score) >= 0.5).drop(score)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shorten documents by lines that others have too; n_chars follows, and emptied documents go."""
    had_text = free_name(docs, "had_text")
    short = line_dedup.without_repeated_lines(docs.withColumn(had_text, F.length(F.trim("text")) > 0))
    short = short.where(f"not {had_text} or {had_text} is null or trim(text) <> ''").drop(had_text)
    return short.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near duplicates.

    Rows are told apart by the hash of id and text, as ids may be missing or
    repeated; of rows equal in both one stays.  Texts without words are in no group.
    """
    key = free_name(docs, "row_key")
    named = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string")))
    groups = jaccard_join.jaccard_components(named.select(F.col(key).alias("doc_id"), "text")).where("n_shingles > 0")
    groups = stored(groups.groupBy(F.col("doc_id").alias("row_key"), F.col("component_id").alias("part")).agg(F.count("*").alias("n")), "similar-documents")
    crowded = groups.join(groups.groupBy("part").agg(F.sum("n").alias("rows")).where("rows > 1").select("part"), "part")
    members = stored(crowded.join(named.select(F.col(key).alias("row_key"), "doc_id").distinct(), "row_key"), "similar-rows")
    first = members.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("first"))
    members = stored(members.join(first, "part").select("row_key", "n", (F.col("row_key") == F.col("first")).alias("stays")), "similar-choice")
    kept = named.join(members.where("not stays or n > 1").select(F.col("row_key").alias(key)), key, "left_anti")
    repeated = members.where("stays and n > 1").select(F.col("row_key").alias(key))
    if not repeated.isEmpty():
        kept = kept.unionByName(named.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return tiling.without_leaks(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares: one row per draw, numbered by ``draw`` (``draw_`` if taken)."""
    return mixing.mixed(docs).where("copies > 0").withColumn(free_name(docs, "draw"), F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


STAGES = [
    ("quality", good_quality),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_similar),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``, each result written before the next stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
