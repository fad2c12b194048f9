"""Conversations rebuilt from messages that quote each other.

Quoted lines start with one ``>`` per level.  What a message quotes from some
level on is, without these marks, an earlier message with its own quotes.
Hashes of three levels in a row are looked up among all messages, as mails often
drop the deeper ones; the nearest level that is found names the parent, so a missing message is passed over.
Where no passage is whole, the writer of most quoted lines counts.  Messages
are then placed by their distance from the first one, without quotes.  All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut, stored

# A text and what it quotes down to this many levels, its own included, tell a message from others.
LEVELS = 3
MARKS = r"^(?:\s{0,3}>)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def _normal(line: Column) -> Column:
    """A line without quote marks, letter case and extra white space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def _latest_writers(quoted: DataFrame, written: DataFrame, within: list[str]) -> DataFrame:
    """``quoted`` (message_id, level, hash) with parent_id, the latest earlier message that wrote the same."""
    both = quoted.unionByName(written.withColumn("level", F.lit(0)))
    earlier = W.partitionBy(*within, "hash").orderBy("message_id").rangeBetween(W.unboundedPreceding, -1)
    return both.withColumn("parent_id", F.max(F.when(F.col("level") == 0, F.col("message_id"))).over(earlier)).where("level > 0 and parent_id is not null")


def parents(messages: DataFrame, within: list[str]) -> DataFrame:
    """(message_id, parent_id) and ``within`` for messages that quote an earlier one.

    The parent is the message quoted whole at the nearest level.  If there is
    none, it wrote most of the lines quoted at the nearest level with a known
    line; of equal ones, the latest counts.  Equal lines of one message count once.
    """
    ids = [*within, "message_id"]
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(_level(line).alias("level"), _normal(line).alias("plain")))
    parsed = stored(messages.select(*ids, F.filter(lines, lambda x: x["plain"] != "").alias("lines")).where("size(lines) > 0"), "message-lines")
    passages = parsed.select(*ids, "lines", F.explode(F.sequence(F.lit(0), F.array_max("lines.level"))).alias("level"))
    passages = passages.selectExpr(*ids, "level", f"xxhash64(transform(filter(lines, x -> x.level >= level and x.level < level + {LEVELS}), x -> struct(x.level - level as level, x.plain as plain))) as hash")
    whole = _latest_writers(passages.where("level > 0"), passages.where("level = 0").drop("level"), within)
    whole = cut(whole.groupBy(*ids).agg(F.min(F.struct("level", "parent_id"))["parent_id"].alias("parent_id")))

    single = parsed.select(*ids, F.explode("lines").alias("line")).select(*ids, "line.level", F.xxhash64("line.plain").alias("hash")).distinct()
    written = single.where("level = 0").drop("level")
    quoted = single.where("level > 0").join(whole, ids, "left_anti")
    writers = _latest_writers(quoted, written, within).select(*ids, "level", "parent_id").distinct()
    met = quoted.join(writers, [*ids, "level"]).join(written.withColumnRenamed("message_id", "parent_id"), [*within, "parent_id", "hash"])
    votes = met.groupBy(*ids, "level", "parent_id").agg(F.count("*").alias("n"))
    return whole.unionByName(votes.groupBy(*ids).agg(F.max(F.struct(-F.col("level"), "n", "parent_id"))["parent_id"].alias("parent_id")))


def conversations(messages: DataFrame) -> DataFrame:
    """Order messages by whom they answer and strip their quotes.

    Takes ``message_id`` (a distinct number that grows with time), ``role`` and
    ``text``.  If there is a column ``thread``, messages quote only within it
    and their ids are distinct only there.  Returns one row per message: thread
    if given, conversation_id (the message that the others go back to),
    position (answers between the two), message_id, parent_id, role and text.
    Sorting by thread, conversation_id, position and message_id gives the reply
    order.  A message that quotes nothing known starts a conversation; null
    texts are empty; rows without thread or message_id stay alone, and of rows
    with the same ids one counts.
    """
    within = ["thread"] if "thread" in messages.columns else []
    ids = [*within, "message_id"]
    rows = messages.select(*within, F.col("message_id").cast("long").alias("message_id"), F.col("role").cast("string").alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    whole = F.expr(" and ".join(f"{name} is not null" for name in ids))
    known = rows.where(whole).dropDuplicates(ids)
    linked = stored(known.select(*ids).join(parents(known, within), ids, "left"), "replies")
    # Jump twice as far towards the first message each time; those that reached theirs wait.
    up = linked.select(*ids, F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("position"), F.col("parent_id").isNotNull().alias("moves"))
    while up.where("moves").take(1):
        far = up.selectExpr(*within, "message_id as top", "top as next", "position as more", "moves as further")
        jumped = up.where("moves").join(far, [*within, "top"]).selectExpr(*ids, "next as top", "position + more as position", "further as moves")
        up = cut(up.where("not moves").unionByName(jumped))
    own = F.trim(F.array_join(F.filter(F.split("text", "\n"), lambda line: _level(line) == 0), "\n"), F.lit(" \n\r\t")).alias("text")
    placed = known.join(up.drop("moves"), ids).join(linked, ids)
    placed = placed.select(*within, F.col("top").alias("conversation_id"), "position", "message_id", "parent_id", "role", own)
    alone = rows.where(~whole).select(*within, F.col("message_id").alias("conversation_id"), F.lit(0).alias("position"), "message_id", F.lit(None).cast("long").alias("parent_id"), "role", own)
    return placed.union(alone)
