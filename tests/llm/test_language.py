"""Language identification on made-up languages: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm import language

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ein", "ung", "wer"], "xc": ["да", "не", "что", "ли"]}


def text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_documents_get_their_language(spark):
    draw = random.Random(4)
    rows = [(i, lang := draw.choice(["xa", "xa", "xa", "xb", "xc"]), text(draw, lang, draw.randint(3, 60))) for i in range(400)]
    learn = spark.createDataFrame(rows[:300] + rows[:20] + [(None, "xa", "ka"), (999, None, "lo")], "doc_id long, lang string, text string")
    model = language.train(learn)
    assert model.languages == ["xa", "xb", "xc"]
    odd = [(1000, None, None), (1001, None, ""), (1002, None, "12 34 !"), (1003, None, "sch" * 200_000), (1003, None, "sch" * 200_000)]
    docs = spark.createDataFrame(rows[300:] + odd, "doc_id long, lang string, text string").withColumn("score", F.lit("clash"))
    found = language.add_language(docs, model).collect()
    assert len(found) == 105
    assert sum(r["lang"] == r["lang_pred"] for r in found if r["doc_id"] < 1000) >= 98
    assert all(0 <= r["score"] <= 1 for r in found)
    assert [(r["lang_pred"], r["score"], r["accepted"]) for r in found if 1000 <= r["doc_id"] < 1003] == [("und", 0.0, False)] * 3
    assert [r["lang_pred"] for r in found if r["doc_id"] == 1003] == ["xb", "xb"]
    # Letters of no learned language are told apart from certain ones.
    unsure, sure = model.probabilities(pa.array(["ōōō", text(draw, "xb", 30)])).max(1)
    assert unsure < sure


def test_nothing_to_learn_from_gives_no_language(spark):
    docs = spark.createDataFrame([(1, None, "abc")], "doc_id long, lang string, text string")
    model = language.train(docs)
    assert [(r["lang_pred"], r["score"]) for r in language.add_language(docs, model).collect()] == [("und", 0.0)]
    assert language.add_language(docs.where("false"), model).count() == 0


def test_query_learns_from_four_fifths(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held"))
    found = language.document_languages(spark, medium)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(r["held"] == r["held_out"] for r in rows)
    held = [r["lang"] == r["lang_pred"] for r in rows if r["held"]]
    assert sum(held) >= 0.98 * len(held)
