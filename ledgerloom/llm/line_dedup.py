"""Repeated lines of a corpus, also where they differ in a few words.

Every line gets a MinHash of its words: the least word in each of 30 orders,
which similar lines mostly share.  Lines that agree in one of ten groups of
three least words are candidates, the edit similarity of their texts decides,
and one occurrence is kept of each connected group.  Tasks compare the texts in
batches; all other steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.common import cut, stored, table
from ledgerloom.llm.components import components, runs_apart
from ledgerloom.llm.edits import close, letters, within

# Shorter lines are compared as a whole only: one changed word makes them another line.
LEAST_WORDS = 5
SIMILARITY = 0.8
# A run holds the lines that agree in one group of least words.
RUNS, WORDS_PER_RUN = 10, 3
ORDERS = RUNS * WORDS_PER_RUN
# Words of fewer letters come last in every order: many unlike lines share them.
LONG_WORD = 5
HASH_BITS = 30
# Two bits are kept of each least word.  Lines with a fifth of their words changed differ in 7 or 8 of
# the 30 places on average, unlike lines of one run in 20; only pairs up to this number are compared.
MOST_APART = 16
SAME_PLACES = f"bit_count(((sketch_a ^ sketch_b) | shiftrightunsigned(sketch_a ^ sketch_b, 1)) & {0x5555555555555555}L) <= {MOST_APART}"
# For each of 512 slots it is kept whether a line has a word there.  Lines differ in no more slots than
# they have words of their own, which rules out pairs with more than this share of words changed.
PARTS, MOST_CHANGED = 8, 0.4
OWN_WORDS = " + ".join(f"bit_count(words_{k}_a ^ words_{k}_b)" for k in range(PARTS))
SAME_WORDS = f"{OWN_WORDS} <= {2 * MOST_CHANGED} * greatest(words_a, words_b)"
SAME_LENGTH = f"least(length_a, length_b) >= {SIMILARITY} * greatest(length_a, length_b)"
NEAR = f"{SAME_LENGTH} and {SAME_PLACES} and {SAME_WORDS}"
SKETCH = ["sketch", "length", "words", *(f"words_{k}" for k in range(PARTS))]
PAIRS_PER_TASK = 4_000
# Letters of a run's lines in one piece, and of all lines in one task, which together fit its memory.
PIECE_LETTERS, TASK_LETTERS = 1_000_000, 4_000_000
# Lines compared with another one at a time.
AT_ONCE = 64
# Slots of the fixed-size table that names the lines or documents a step needs.
SLOTS = 1 << 22


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, place, line, key): the lines of each document that are not blank, normalised."""
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.select("doc", "place", F.trim(F.lower("line"), F.lit(" \t\r")).alias("line"))
    return lines.where("line <> ''").withColumn("key", F.xxhash64("line"))


def _sketches(lines: DataFrame) -> DataFrame:
    """(key, runs, columns of ``SKETCH``) of each different line that has enough words."""
    lines = lines.where(F.col("line").rlike(r"^\S+(\s+\S+){%d}" % (LEAST_WORDS - 1)))
    last = F.when(F.length("word") < LONG_WORD, F.lit(1 << HASH_BITS)).otherwise(F.lit(0)).cast("long")
    low = F.lit((1 << HASH_BITS) - 1).cast("long")
    # Measured before the line is taken apart, or each of its words would measure the whole line again.
    lines = lines.select("key", "line", F.length("line").alias("length"), F.size(F.split("line", " ")).alias("words"))
    words = lines.select("key", "length", "words", F.explode(F.split("line", " ")).alias("word"))
    words = words.select("key", "length", "words", F.xxhash64("word").alias("hash"), last.alias("last")).withColumn("h", F.col("hash").bitwiseAND(low))
    # Each odd factor puts the hashes in another order.
    random = Random(5)
    factors = [F.lit(random.getrandbits(HASH_BITS) | 1).cast("long") for _ in range(ORDERS)]
    slot = "shiftrightunsigned(hash, 55)"
    slots = [F.expr(f"bit_or(if({slot} div 64 = {k}, shiftleft(1L, cast({slot} % 64 as int)), 0L)) as words_{k}") for k in range(PARTS)]
    least = words.groupBy("key").agg(*(F.min((F.col("h") * x).bitwiseAND(low).bitwiseOR(F.col("last"))).alias(f"m{k}") for k, x in enumerate(factors)), F.min("length").alias("length"), F.min("words").alias("words"), *slots)
    runs = [F.xxhash64(F.lit(n), *(f"m{k}" for k in range(n, ORDERS, RUNS))) for n in range(RUNS)]
    sketch = F.lit(0).cast("long")
    for k in range(ORDERS):
        sketch = sketch.bitwiseOR(F.shiftleft(F.col(f"m{k}").bitwiseAND(F.lit(3).cast("long")), 2 * k))
    return least.select("key", F.array(*runs).alias("runs"), sketch.alias("sketch"), *SKETCH[1:])


def _slots(values: DataFrame) -> Column:
    """A table of bits, set for the slots of the single column ``values``, as one array of fixed size."""
    (name,) = values.columns
    bits = values.selectExpr(f"pmod({name}, {SLOTS}) as slot").selectExpr("slot div 64 as id", "shiftleft(1L, cast(slot % 64 as int)) as bit").groupBy("id").agg(F.bit_or("bit").alias("bits"))
    words = values.sparkSession.range(SLOTS // 64).join(bits, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("word"))
    table = cut(words.agg(F.transform(F.array_sort(F.collect_list("word")), lambda w: w["bits"]).alias("words")))
    return table.scalar()


def _in_slots(name: str, slots: Column) -> Column:
    slot = F.pmod(F.col(name), F.lit(SLOTS))
    word = F.get(slots, (slot / 64).cast("int"))
    return F.call_function("shiftrightunsigned", word, (slot % 64).cast("int")).bitwiseAND(F.lit(1).cast("long")) == 1


def _texts(named: DataFrame, lines: DataFrame) -> DataFrame:
    """(key, line) of the lines whose distinct ``key`` is in ``named``."""
    wanted = lines.where(_in_slots("key", _slots(named))).select("key", "line").join(named, "key", "left_semi")
    return stored(wanted.dropDuplicates(["key"]), "similar-lines")


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys whose lines have the edit similarity asked for."""
    pairs = cut(pairs)
    count = pairs.count()
    texts = _texts(pairs.selectExpr("a as key").union(pairs.selectExpr("b as key")).distinct(), lines)
    for side in "ab":
        pairs = pairs.join(texts.selectExpr(f"key as {side}", f"line as line_{side}"), side)
    longer, shorter = "greatest(length(line_a), length(line_b))", "least(length(line_a), length(line_b))"
    pairs = pairs.where(f"{shorter} >= {SIMILARITY} * {longer}").selectExpr("a", "b", f"cast({1 - SIMILARITY:.4f} * {longer} as int) as most", "line_a", "line_b")
    # Comparing takes far longer than reading, so the tasks are cut by the number of pairs.
    return cut(pairs.repartition(count // PAIRS_PER_TASK + 1, "a", "b").mapInArrow(_near, "a long, b long"))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose lines are at most ``most`` edits apart."""
    for batch in batches:
        near = [within(a.as_py(), b.as_py(), most.as_py()) for a, b, most in zip(*(batch.column(c) for c in ("line_a", "line_b", "most")))]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _apart(runs: DataFrame, sketches: DataFrame, links: DataFrame, lines: DataFrame) -> DataFrame:
    """Links (a, b) between members of a run that ``links`` leave unconnected, enough to connect all that belong together.

    Runs are cut into pieces, which are compared two by two.  Lines move once for
    each two pieces and not for each pair.
    """
    shape = sketches.selectExpr("key as id", *SKETCH)
    runs = cut(runs_apart(runs, links).join(shape, "id"))
    pieces = runs.groupBy("run").agg(F.ceil(F.sum("length") / PIECE_LETTERS).cast("int").alias("pieces"))
    runs = runs.join(pieces, "run").withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
    runs = runs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")
    runs = runs.withColumns({"lo": F.least("piece", "other"), "hi": F.greatest("piece", "other")}).drop("other")

    def in_tasks(rows: DataFrame, letters_: int, work: Callable, schema: str | T.StructType) -> DataFrame:
        return cut(rows.groupBy(F.pmod(F.xxhash64("run", "lo", "hi"), F.lit(letters_ // TASK_LETTERS + 1))).applyInPandas(work, schema))

    size = F.coalesce(F.sum("length"), F.lit(0))
    # Most members have no candidate, and their lines are not fetched.
    runs = in_tasks(runs, runs.agg(size).first()[0], _candidates, runs.schema)
    texts = _texts(runs.selectExpr("id as key").distinct(), lines).withColumnRenamed("key", "id")
    whole = runs.join(sketches.selectExpr("key as id", "runs"), "id").join(texts, "id")
    return in_tasks(whole, runs.agg(size).first()[0], _connected, "a long, b long").distinct()


def _partners(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row, those it is to be compared with, and the parts of all rows of its run, which may be changed meanwhile.

    ``rows`` are ordered by run and pieces.
    """
    run, lo, hi, piece, part, length, words = (rows[c].to_numpy() for c in ("run", "lo", "hi", "piece", "part", "length", "words"))
    part = part.copy()
    sketch = rows["sketch"].to_numpy(np.int64).view(np.uint64)
    slots = np.stack([rows[f"words_{k}"].to_numpy(np.int64).view(np.uint64) for k in range(PARTS)], 1)
    new = np.flatnonzero((run[1:] != run[:-1]) | (lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])) + 1
    for start, end in zip([0, *new.tolist()], [*new.tolist(), len(run)]):
        for i in range(start, end):
            if lo[i] == hi[i]:
                j = np.arange(i + 1, end)
            else:
                j = start + np.flatnonzero(piece[start:end] == hi[i]) if piece[i] == lo[i] else np.zeros(0, np.int64)
            j = j[part[j] != part[i]]
            if len(j):
                j = j[5 * np.minimum(length[i], length[j]) >= 4 * np.maximum(length[i], length[j])]
                differ = sketch[i] ^ sketch[j]
                j = j[np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)) <= MOST_APART]
                j = j[np.bitwise_count(slots[i] ^ slots[j]).sum(1, np.int64) <= 2 * MOST_CHANGED * np.maximum(words[i], words[j])]
            if len(j):
                yield i, j, part


def _candidates(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that are to be compared with others."""
    rows = rows.sort_values(["run", "lo", "hi"], ignore_index=True)
    wanted = np.zeros(len(rows), bool)
    for i, j, _ in _partners(rows):
        wanted[i] = wanted[j] = True
    return rows[wanted]


def _connected(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the members of each two pieces, but none within what is connected already."""
    rows = rows.sort_values(["run", "lo", "hi"], ignore_index=True)
    ids, run, length = (rows[c].to_numpy() for c in ("id", "run", "length"))
    line, runs = rows["line"].tolist(), np.stack(rows["runs"].to_numpy())
    found: list[tuple[int, int]] = []
    letters_of: dict[int, tuple[int, dict[str, bytes]]] = {}
    last = None
    for i, j, part in _partners(rows):
        if run[i] != last:
            letters_of, last = {}, run[i]
        # Lines that share several runs are compared in the first of them.
        before = int(np.argmax(runs[i] == run[i]))
        j = j[~(runs[j, :before] == runs[i, :before]).any(1)]
        for at in range(0, len(j), AT_ONCE):
            some = j[at : at + AT_ONCE]
            for k in some.tolist():
                if k not in letters_of:
                    letters_of[k] = letters(line[k])
            near = close(line[i], [letters_of[k] for k in some.tolist()], (np.maximum(length[i], length[some]) // 5).tolist())
            for k in some[near].tolist():
                if part[k] != part[i]:
                    found.append((ids[i], ids[k]))
                    part[(part == part[k]) & (run == run[i])] = part[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, place) of every line to drop, for ``docs`` with a distinct long ``doc`` and ``text``."""
    lines = _lines(docs)
    found = stored(lines.select("doc", "place", "key"), "line-places")
    distinct = stored(_sketches(lines), "line-sketches")
    runs = distinct.select(F.explode("runs").alias("run"), F.col("key").alias("id")).repartition("run")
    hubs = runs.groupBy("run").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last").select("run", "hub")
    runs = stored(runs.join(hubs, "run"), "similar-runs")

    pairs = runs.where("id <> hub").selectExpr("hub as a", "id as b").distinct()
    for side in "ab":
        pairs = pairs.join(distinct.select(F.col("key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in SKETCH)), side)
    links = _similar(pairs.where(NEAR).select("a", "b"), lines)
    links = links.union(_apart(runs.select("run", "id"), distinct, links, lines))

    groups = components(links).selectExpr("node as key", "component as part")
    again = found.groupBy("key").count().where("count > 1").select("key")
    again = cut(again.join(groups, "key", "full").select("key", F.coalesce("part", "key").alias("part")))
    places = found.join(again, "key")
    first = cut(places.groupBy("part").agg(F.min(F.struct("doc", "place")).alias("first")))
    return places.join(first, "part").where(F.struct("doc", "place") != F.col("first")).select("doc", "place")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop all but one occurrence of each line that returns, exactly or nearly, anywhere in ``docs``.

    Returns all rows and columns of ``docs`` with the shortened ``text``.
    Letter case and outer spaces do not count.  Blank lines stay, and lines of
    fewer than five words go only where they return exactly.  The occurrence kept is the one in the smallest document by
    the hash of its id and text, so copies of a row are shortened alike, and
    the same lines stay in each of them.  Null and empty texts stay as they are.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    texts = docs.select(key.alias("doc"), F.col("text").cast("string").alias("text")).where("text is not null")
    drops = stored(repeated_lines(texts).groupBy("doc").agg(F.collect_set("place").alias("places")), "repeated-lines")
    columns = docs.columns
    packed = docs.select(F.struct("*").alias("row"), key.alias("doc"))
    hit = _in_slots("doc", _slots(drops.select("doc")))
    # Only documents that may lose a line are shuffled.
    joined = packed.where(hit).join(drops, "doc", "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, place: ~F.array_contains("places", place)), "\n")
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(kept)
    short = joined.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in columns))
    return packed.where(~hit).select("row.*").union(short)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with one occurrence kept of each repeated or nearly repeated line: doc_id, text."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
