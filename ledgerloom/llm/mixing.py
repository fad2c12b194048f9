"""Mix a corpus to target shares of its sources, languages and topics.

Iterative proportional fitting rakes the token weights of all combinations
until every margin meets its targets; documents are then drawn at the rate of
their combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut, stored, table

MARGINS = ("source", "lang", "topic")
# Raking passes over all margins, and how many of them one plan holds.
PASSES, PASSES_PER_PLAN = 12, 3
# Targets are the shares in the corpus to this power: small groups gain, large ones lose.
TEMPER = 0.5
SEED = 17


def topic_of(text: Column) -> Column:
    """A coarse topic from marks that texts of that kind carry."""
    return (
        F.when(text.contains("License") | text.contains("Copyright"), "legal")
        .when(text.contains("@"), "contact")
        .when(text.contains(" | "), "listing")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, margin: str) -> DataFrame:
    """(margin, share): the corpus shares of a margin's values, drawn towards each other."""
    shares = cells.groupBy(margin).agg((F.sum("tokens") ** TEMPER).alias("share"))
    return shares.withColumn("share", F.col("share") / shares.agg(F.sum("share")).scalar())


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Add ``weight``, each cell's share of the mix, to cells with their ``tokens``.

    ``targets`` has (value, share) for each margin.  Values without a target
    get none of the mix.  Where targets can't all be met, the last margin is.
    """
    for margin, shares in targets.items():
        cells = cells.join(shares.withColumnRenamed("share", f"target_{margin}"), margin, "left")
    cells = cut(cells.withColumn("weight", F.col("tokens").cast("double")))
    for done in range(PASSES):
        for margin in targets:
            total = F.sum("weight").over(W.partitionBy(margin))
            cells = cells.withColumn("weight", F.when(total > 0, F.col("weight") * F.coalesce(f"target_{margin}", F.lit(0.0)) / total).otherwise(0.0))
        if done % PASSES_PER_PLAN == PASSES_PER_PLAN - 1:
            cells = cut(cells)
    return cells.drop(*(f"target_{m}" for m in targets))


def mixed(docs: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with topic, n_tokens, rate and copies.

    ``rate`` is how often a document is expected in a mix of the corpus' own
    size, ``copies`` how often it was drawn: the whole part of the rate, and
    one more with the rest as probability.  The draw depends on the document's
    id and text only.  Targets default to tempered shares.  Missing sources and
    languages count as the group "unknown"; texts without words are not drawn.
    Columns of ``docs`` with the names of new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("topic", "n_tokens", "rate", "copies")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    margins = {"source": F.coalesce(F.col("source").cast("string"), F.lit("unknown")), "lang": F.coalesce(F.col("lang").cast("string"), F.lit("unknown")), "topic": topic_of(text)}
    named = docs.select(F.struct(*kept).alias("doc"), F.regexp_count(text, F.lit(r"\S+")).alias("n_tokens"), *(c.alias(m) for m, c in margins.items()))
    cells = stored(named.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "mix-cells")
    raked = rake(cells, targets or {m: tempered_targets(cells, m) for m in MARGINS})
    size = cells.agg(F.sum("tokens")).scalar()
    rates = stored(raked.select(*MARGINS, (F.col("weight") * size / F.col("tokens")).alias("rate")), "mix-rates")
    draw = F.pmod(F.xxhash64(F.col("doc.doc_id").cast("string"), F.col("doc.text").cast("string"), F.lit(SEED)), F.lit(1 << 32)) / (1 << 32)
    out = named.join(rates, list(MARGINS), "left").withColumn("rate", F.when(F.col("n_tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(0.0))
    return out.select("doc.*", "topic", "n_tokens", "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters the mix: doc_id, source, lang, topic, n_tokens, rate, copies."""
    return mixed(table(spark, folder, "documents")).select("doc_id", "source", "lang", "topic", "n_tokens", "rate", "copies")
