"""Operators on pages, messages, vectors and graphs."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import page_text, quotation
from ledgerloom.llm.components import components
from ledgerloom.llm.near_vectors import near_vectors


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(5, 5), (None, 5)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_vectors_match_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + random.normal(scale=0.08, size=(20, 16)), np.tile(base[:1], (30, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("part", F.lit("clash"))
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert len(found) == len(rows) and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))
    assert sum(found[i]["n_links"] for i in range(len(x))) >= 0.95 * (links.sum() - len(x))
    assert all(found[i]["n_links"] <= links[i].sum() - 1 for i in range(len(x)))
    assert found[80]["component_id"] == found[109]["component_id"] == 0
    assert near_vectors(table.where("false")).count() == 0


def test_vectors_are_compared_with_those_of_their_length(spark):
    x = np.random.default_rng(4).normal(size=(40, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, x]))] + [(100, [1.0] * 17), (101, [1.0, 2.0]), (102, [2.0, 4.0])]
    found = {r["vec_id"]: r["component_id"] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {i: i % 40 for i in range(80)} | {100: 100, 101: 101, 102: 101}


PAGE = """<html><head><title>T</title><script>var x = "</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav>{body}<aside>More</aside><footer>&copy; us</footer>"""


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = PAGE.format(body="<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n <b>two</b><p>Three<div class='comments'>Nice!</div></article>")
    plain = [PAGE.format(body=f"<div>Welcome to the site</div><div>Story {k}</div><div>All rights</div>") for k in (1, 2)]
    rows = [(1, "http://a.example/x/1", marked), (2, "https://b.example/s/1", plain[0]), (3, "http://b.example/s/2?q", plain[1]), (4, None, None), (5, "c", ""), (6, "http://d.example/", "<p>" + "long text " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash")).coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r["page_id"]: r for r in page_text.extract_main_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [got[i]["text"] for i in range(1, 6)] == ["A & B\n\nOne two\n\nThree", "Story 1", "Story 2", "", ""]
    assert got[6]["n_chars"] == 499_999
    assert page_text.extract_main_text(pages.where("false")).count() == 0


# The messages below are made up for the test.
def test_replies_are_ordered_by_what_they_quote(spark):
    rows = [
        (1, 1, "ann", "Where shall we meet?\nIt may rain."),
        (1, 2, "bob", "> Where shall we meet?\n> It may rain.\nAt the station."),
        (1, 3, "cat", "> it may  rain.\nBring a coat."),
        (1, 4, "ann", ">> Where shall we meet?\n> At the station.\nFine."),
        (1, 5, "dan", "> never written by anyone\nHello"),
        (2, 1, "eve", None),
        (None, 1, "eve", "> x\nalone"),
    ]
    messages = spark.createDataFrame(rows, "thread long, message_id long, role string, text string").withColumn("position", F.lit("clash"))
    got = {(r["thread"], r["message_id"]): (r["conversation_id"], r["position"], r["text"]) for r in quotation.conversations(messages).collect()}
    assert got == {
        (1, 1): (1, 0, "Where shall we meet?\nIt may rain."),
        (1, 2): (1, 1, "At the station."),
        (1, 3): (1, 1, "Bring a coat."),
        (1, 4): (1, 2, "Fine."),
        (1, 5): (5, 0, "Hello"),
        (2, 1): (1, 0, ""),
        (None, 1): (1, 0, "alone"),
    }
    assert quotation.conversations(messages.where("false")).count() == 0


# The messages below are made up for the test.
def test_replies_are_found_among_all_messages_past_missing_ones(spark):
    rows = [
        (1, "ann", "Hello"),
        (2, "bob", "Is the shop open?"),
        (4, "ann", "Thanks.\n> Since nine.\n>> Is the shop open?"),
        (5, "bob", "> Hello\nHi"),
        (6, "cat", "See you.\n> \n>> Thanks.\n>>> Since nine.\n>>>> Is the shop open?"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, role string, text string")
    got = {r["message_id"]: (r["conversation_id"], r["position"], r["parent_id"]) for r in quotation.conversations(messages).collect()}
    assert got == {1: (1, 0, None), 2: (2, 0, None), 4: (2, 1, 2), 5: (1, 1, 1), 6: (2, 2, 4)}


def test_parts_are_named_by_whole_classes():
    kept = "".join(f'<p class="{c}">{c}</p><div class="{c}">{c}</div>' for c in ("form-factor", "social-history", "related-work"))
    gone = '<div class="cookie-banner">x</div><div class="site-nav">x</div><article class="comment">made-up remark</article>'
    found = page_text.main_text(page_text.lines(f"<article>{kept}{gone}</article>"), None)
    assert found.split("\n\n") == [c for c in ("form-factor", "social-history", "related-work") for _ in range(2)]


def test_time_to_parse_open_tags_grows_with_the_page():
    for tag in ("<a ", '<a "', "<script ", "<div>", "<div></x>"):
        start = time.process_time()
        page_text.lines(tag * (1_000_000 // len(tag)))
        assert time.process_time() - start < 20, tag
