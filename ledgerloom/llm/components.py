"""Connected components of a distributed graph, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component) for every node of ``edges``; component is its smallest node.

    Alternates two steps that hang each node on smaller ones ("large star" and
    "small star") until nothing changes; the number of rounds grows with the
    logarithm of the graph, not with its longest path.  A node's smallest
    neighbour comes from a partially aggregated minimum and is joined back, so
    that a node with very many links is never gathered in one place.  Self
    links and nulls are ignored; no edges give no rows.
    """
    links = cut(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").selectExpr("greatest(u, v) as u", "least(u, v) as v").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) as m")
        links = both.join(least, "u").where("v > u").selectExpr("v as u", "m as v").where("u <> v").distinct()
        links = cut(links)
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = cut(links.join(least, "u").selectExpr("v as u", "m as v").where("u <> v").union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.selectExpr("u as node", "v as component").union(links.selectExpr("v as node", "v as component").distinct())


def runs_apart(runs: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``runs`` (run, id, other columns) whose run is not yet connected by ``links``, with their ``part``.

    Members of one part are connected already and need no comparison with each other.
    """
    groups = components(links).selectExpr("node as id", "component as part")
    runs = runs.join(groups, "id", "left").withColumn("part", F.coalesce("part", "id"))
    split = runs.groupBy("run").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo <> hi").select("run")
    return cut(runs.join(split, "run", "left_semi"))
