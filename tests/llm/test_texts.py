"""Operators on texts: small rows with nulls, blanks, repeats and clashing column names."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import edits, jaccard_join, kneser_ney, line_dedup, mixing, quality_cnn, tiling, toxicity

LONG = " ".join(f"w{i * i % 9973}" for i in range(30_000))
SCHEMA = "doc_id long, text string, lang string, source string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    near = base[:50] + ["changed"] + base[51:]
    rows = [
        (1, " ".join(base), "en", "a"),
        (2, " ".join(near), "en", "a"),
        (3, " ".join(base).upper(), None, None),
        (4, " ".join(words(2, 60)), "de", "b"),
        (4, " ".join(words(2, 60)), "de", "b"),
        (5, None, "de", "b"),
        (6, "", "de", "b"),
        (7, " \n\t ", None, "b"),
        (8, "two words", "en", "c"),
        (9, "Two  words", "en", "c"),
        (10, LONG, "en", "c"),
        (None, " ".join(words(3, 40)), "en", "c"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_force_groups(rows: list) -> dict:
    sets = {}
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_similar_documents_match_brute_force(spark, docs):
    known = docs.where("doc_id is not null").withColumn("n_shingles", F.lit("clash"))
    got = [tuple(r) for r in jaccard_join.jaccard_components(known).collect()]
    want = brute_force_groups(known.collect())
    assert len(got) == known.count() and {k: (n, c) for k, n, c in got} == want
    assert jaccard_join.jaccard_components(docs.where("false")).count() == 0


def test_a_sketch_never_shows_more_differences_than_there_are():
    pick = np.random.default_rng(4)
    sets = [np.unique(pick.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2)) for n in (0, 1, 40, 900, 5000)]
    sets += [np.unique(np.concatenate([x[len(x) // 5 :], sets[2]])) for x in sets]
    sketches = jaccard_join._sketches(np.concatenate(sets), np.array([len(x) for x in sets]))
    for a, x in zip(sketches, sets):
        for b, y in zip(sketches, sets):
            assert np.bitwise_count(a ^ b).sum(dtype=int) <= len(np.setxor1d(x, y))


def test_long_runs_are_compared_in_pieces(spark, monkeypatch):
    base = words(80, 60)
    # A chain: each text differs from the one before in one more word.
    texts = [" ".join([f"new{k}" for k in range(i)] + base[i:]) for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = brute_force_groups(rows.collect())
    monkeypatch.setattr(jaccard_join, "PIECE", 4)
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.jaccard_components(rows).collect()} == want


def test_one_row_stays_of_each_group_of_similar_documents(spark, docs):
    extra = [(None, " ".join(words(3, 40)), "en", "c"), (None, " ".join(words(70, 40)), "en", "c"), (12, " ".join(words(70, 40)), "en", "c")]
    kept = corpus_pipeline.one_of_similar(spark, docs.unionByName(spark.createDataFrame(extra, SCHEMA)), "")
    assert kept.columns == docs.columns
    clash = corpus_pipeline.one_of_similar(spark, docs.withColumn("row_key", F.lit("mine")), "")
    assert {r["row_key"] for r in clash.collect()} == {"mine"}
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 4, 5, 6, 7, 8, 10, 12, None])


def test_tiles_find_reordered_parts():
    text = np.arange(100, dtype=np.uint64) ** 3
    passage = np.concatenate([text[60:75], text[10:30]])
    assert sorted(tiling.tile(passage, text)) == [(0, 60, 15), (15, 10, 20)]


def test_leaks_in_any_order_and_clean_texts(spark, docs):
    item = words(50, 30)
    leak = words(51, 80) + item[15:] + ["between"] + item[:15] + words(52, 80)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, " ".join(words(53, 20)))], "item_id long, text string")
    mixed = docs.unionByName(spark.createDataFrame([(99, " ".join(leak).title() + "!", "en", "a")], SCHEMA))
    found = tiling.contaminated(mixed, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["n_covered"], r["n_tiles"]) for r in found] == [(99, 7, 30, 2)]
    kept = tiling.without_leaks(mixed, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() and kept.where("doc_id = 99").count() == 0
    assert tiling.contaminated(mixed, benchmark.where("false")).count() == 0


def test_repeated_lines_keep_one_occurrence(spark):
    line = " ".join(words(5, 150))
    fuzzy = line.replace(line.split()[20], "other", 1)
    rows = [(1, f"{line}\nfirst"), (2, f"{line.upper()} \nsecond"), (3, f"third\n{fuzzy}"), (4, None), (5, ""), (6, f"{line}\n{line}"), (7, "first"), (7, "first"), (8, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("places", F.lit(1)).withColumn("doc", F.lit("x"))
    out = line_dedup.without_repeated_lines(docs)
    assert out.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert out.count() == len(rows) and got[4] is None and got[5] == "" and got[8] == LONG
    assert sum("first" in (t or "").split("\n") for t in got.values()) == 1
    left = [x for t in got.values() if t for x in t.lower().split("\n") if len(x.split()) == 150]
    assert len(left) == 1
    assert line_dedup.without_repeated_lines(docs.where("false")).count() == 0


def test_lines_with_one_changed_word_are_found_at_any_length(spark):
    lengths = (10, 15, 20, 27, 40)
    lines = {(n, i): words(1000 * n + i, n) for n in lengths for i in range(40)}
    rows = [(2 * k, " ".join(line)) for k, line in enumerate(lines.values())]
    rows += [(2 * k + 1, " ".join([*line[: n // 2], "other", *line[n // 2 + 1 :]])) for k, ((n, _), line) in enumerate(lines.items())]
    out = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    left = Counter(lengths[r["doc_id"] // 80] for r in out.where("text <> ''").collect())
    assert all(40 <= left[n] <= 42 for n in lengths), left


def test_long_lines_with_an_inserted_sentence_are_repeats(spark):
    line = words(60, 170)
    rows = [(1, " ".join(line)), (2, " ".join(words(61, 7) + line)), (3, " ".join(words(62, 170)))]
    out = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert out.where("text <> ''").count() == 2


def test_edit_limits_equal_the_plain_edit_distance():
    def distance(a, b):
        row = [*range(len(b) + 1)]
        for i, x in enumerate(a, 1):
            left = [i]
            for j, y in enumerate(b, 1):
                left.append(min(row[j] + 1, left[-1] + 1, row[j - 1] + (x != y)))
            row = left
        return row[-1]

    pick = random.Random(3)
    texts = ["".join(pick.choices("ab c", k=pick.randrange(150))) for _ in range(12)]
    texts += [t[:n] + "x y" + t[n + 2 :] for t in texts for n in (0, 40)] + [""]
    for a in texts[::3]:
        exact = [distance(a, b) for b in texts]
        for more in (-1, 0, 1, 20):
            most = [max(0, d + more) for d in exact]
            expected = [d <= m for d, m in zip(exact, most)]
            assert edits.close(a, [edits.letters(b) for b in texts], most) == expected
            assert [edits.within(a, b, m) for b, m in zip(texts, most)] == expected


def test_many_unlike_lines_of_one_run_are_not_paired_as_rows(spark, monkeypatch):
    # Made up for the test: chains of lines in which only neighbours are similar, around words that all share.
    monkeypatch.setattr(line_dedup, "PIECE_LETTERS", 10_000)
    monkeypatch.setattr(line_dedup, "TASK_LETTERS", 200_000)
    shared, rows = words(70, 24), []
    for chain in range(40):
        own = words(71 + chain, 60)
        rows += [(10 * chain + k, " ".join(shared + own[2 * k : 2 * k + 16])) for k in range(4)]
    compared = []
    similar = line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, lines: compared.append(pairs.count()) or similar(pairs, lines))
    out = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert out.where("text <> ''").count() == 40
    assert sum(compared) <= line_dedup.RUNS * len(rows)


def test_exact_repeats_go_at_any_length(spark):
    rows = [(1, "Read more\n\nalpha"), (2, "read more\n\nbeta"), (3, "这是一个没有空格的很长的句子\ngamma"), (4, "delta\n这是一个没有空格的很长的句子")]
    out = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    left = Counter(x for r in out.collect() for x in r["text"].lower().split("\n"))
    assert left == {x: 1 for x in ("read more", "这是一个没有空格的很长的句子", "alpha", "beta", "gamma", "delta")} | {"": 2}


def test_mix_meets_the_targets(spark, docs):
    out = mixing.mixed(docs.withColumn("rate", F.lit("clash")))
    assert out.count() == docs.count()
    rows = [r for r in out.collect() if r["n_tokens"]]
    size = sum(r["n_tokens"] for r in rows)
    got, have = Counter(), Counter()
    for r in rows:
        got[r["source"] or "unknown"] += r["rate"] * r["n_tokens"] / size
        have[r["source"] or "unknown"] += r["n_tokens"]
    total = sum(math.sqrt(n) for n in have.values())
    assert all(abs(got[k] - math.sqrt(n) / total) < 0.05 for k, n in have.items())
    assert all(math.floor(r["rate"]) <= r["copies"] <= math.ceil(r["rate"]) for r in rows)
    assert all(r["copies"] == 0 for r in out.where("n_tokens = 0").collect())
    assert mixing.mixed(docs.where("false")).count() == 0


def test_the_corpus_has_one_row_per_draw(spark):
    rows = [(i, " ".join(words(i, 20)), "en", "large" if i else "small") for i in range(30)]
    out = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    small = sorted(r["draw"] for r in out if r["source"] == "small")
    assert len(small) > 1 and small == list(range(1, len(small) + 1))


def test_likelihood_of_texts_sums_to_one_and_beats_the_baseline(spark):
    train = spark.createDataFrame([("a b a b a c",), ("b a b a",), (None,), ("",)], "text string")
    model = kneser_ney.train(train)
    assert (model.tokens, model.words) == (14, 4)
    vocabulary = [kneser_ney.END, *(t for _, token, _ in kneser_ney._tokens(train.limit(1).toArrow()["text"]) for t in set(token.tolist()) - {2}), 999]
    for before in (1, int(vocabulary[1]), 12345):
        scores = model.score(np.full(len(vocabulary), before, np.uint64), np.array(vocabulary, np.uint64))[0]
        assert abs(sum(10**scores) - 1) < 1e-9
    docs = spark.createDataFrame([(1, "a b a", True), (2, None, True)], "doc_id long, text string, held_out boolean")
    found = {r["doc_id"]: r for r in kneser_ney.score(docs, model).collect()}
    assert found[1]["score"] > found[1]["base_score"] and (found[2]["n_tokens"], found[2]["n_known"]) == (1, 1)
    assert kneser_ney.score(docs, kneser_ney.train(train.where("false"))).count() == 2


# Insults and their disguises below are made up for the test.
def test_toxic_words_are_found_behind_disguises(spark):
    rows = [(i, " ".join(words(i, 30) + ["you", "idiot" if i % 4 == 0 else "friend"] + words(i + 1000, 30))) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    lexicon = toxicity.train(docs, labels)
    texts = ["what an 1d10t", "an i d i o t here", "IDIOOOT!!", "a good friend", "", None, "a b c"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("held_out", F.lit(True))
    found = [r["score"] for r in sorted(toxicity.score(asked, lexicon).collect())]
    assert min(found[:3]) > 0.5 > max(found[3:])
    assert toxicity.score(asked, toxicity.train(docs, labels.where("false"))).count() == len(texts)


def test_quality_network_learns_and_keeps_columns(spark, docs):
    rows = [(i, " ".join(words(i, 80)) if i % 2 else "###%%% ".join(words(i, 80))) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    net = quality_cnn.train(texts.where("doc_id < 150"), texts.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
    right = quality_cnn.add_quality(texts.where("doc_id >= 150"), net).where("(score >= 0.5) = (doc_id % 2 = 1)").count()
    assert right >= 45
    scored = quality_cnn.add_quality(docs.withColumn("score", F.lit("clash")), net)
    assert scored.columns == [*docs.columns, "score"] and scored.where("score between 0 and 1").count() == docs.count()


def test_chunks_cover_every_byte():
    for size in (0, 1, 511, 512, 513, 960, 961, 5000):
        start, counts = quality_cnn.chunks(np.zeros(size, np.uint8), np.array([0, size]))
        covered = set()
        for s in start.tolist():
            covered |= set(range(s, min(size, s + quality_cnn.CHUNK)))
        assert len(covered) == size and counts[0] == len(start) >= 1
