"""The main text of web pages, with what neighbouring pages share taken out.

Pages of a host are sorted by URL path, and each is compared with the page
next to it.  Their lines are aligned by a longest common subsequence: lines
that both have are the site's template and go, unless the markup names them
as part of the article.  What the markup names as menu, footer, advert and the
like goes in any case.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import table

# Attributes end at the next tag too, so that tags left open cost no second look at what follows.
ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
# Markup up to the next tag; elements without readable text are passed over whole.
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({ATTRIBUTES})(?:>|(?=<)|\Z)|<[!?/][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav footer aside form button select textarea menu dialog".split())
MAIN = set("article main".split())
# Words in class, id and role that name parts around the main text.
AROUND = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside complementary contentinfo notice cookie cookies consent popup modal alert newsletter subscribe signup "
    "login search form share sharing social related recommended comment comments reply replies disqus respond pagination pager toolbar widget".split()
)
COMMENTS = set("comment comments reply replies disqus respond".split())
# Words that say where a part is or how it is laid out; beside others they change nothing.
LAYOUT = set("site page main global top bottom left right box bar list links section wrapper container slot unit block area inner outer item content wrap".split())


def _names_part(name: str, words: set[str]) -> bool:
    """Whether a class, id or role as a whole names one of these parts: ``cookie-banner``, but not ``form-factor``."""
    parts = set(re.split("[_-]+", name)) - {""}
    return bool(parts & words) and parts <= AROUND | LAYOUT


def _around(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds something other than main text."""
    if tag in ASIDE or tag == "header" and not in_main:
        return True
    if not attributes.strip():
        return False
    names = {w for m in NAMED.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}
    # An article is main text whatever it is called, unless it is a reader's comment.
    words = COMMENTS if tag in MAIN else set() if tag in ("body", "html") else AROUND
    hidden = HIDDEN.search(re.sub(r"\"[^\"]*\"", lambda m: m[0].replace(" hidden", ""), attributes))
    return any(_names_part(name, words) for name in names) or bool(hidden)


def lines(html: str) -> list[tuple[str, bool, bool]]:
    """(text, in the article, around the main text) of each block of a page, in order."""
    out: list[tuple[str, bool, bool]] = []
    open_: list[tuple[str, bool, bool]] = []
    held: list[str] = []
    count: Counter[str] = Counter()
    main = around = False

    def close() -> None:
        if text := " ".join(unescape("".join(held)).split()):
            out.append((text, main, around))
        held.clear()

    at = 0
    for m in TAG.finditer(html):
        held.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            held.append(" ")
        if not tag or tag in INLINE and not (m[4] and not m[2] and _around(tag, m[4], main)) and not any(t == tag for t, *_ in open_[-1:]):
            continue
        if m[2]:
            # An end tag closes what was left open inside it; without its start it closes nothing.
            depth = next(k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == tag) if count[tag] else None
            close()
            if depth is not None:
                _, main, around = open_[depth]
                count.subtract(t for t, *_ in open_[depth:])
                del open_[depth:]
        else:
            close()
            if tag in VOID or m[4].endswith("/") or tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and not _around(tag, m[4], main):
                continue
            open_.append((tag, main, around))
            count[tag] += 1
            around = around or _around(tag, m[4], main)
            main = main or tag in MAIN or 'role="main"' in m[4]
    held.append(html[at:])
    close()
    return out


def shared(ours: list[str], theirs: list[str]) -> set[int]:
    """Places in ``ours`` of a longest common subsequence with ``theirs``."""
    places = defaultdict(list)
    for j, line in enumerate(theirs):
        places[line].append(j)
    # The longest increasing chain of matching places: ends[k] is the lowest end of a chain of k + 1 matches.
    ends: list[int] = []
    links: list[tuple] = []
    for i, line in enumerate(ours):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            ends[k : k + 1], links[k : k + 1] = [j], [link]
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(page: list[tuple[str, bool, bool]], neighbour: list[tuple[str, bool, bool]] | None) -> str:
    """The page's blocks that are neither around the main text nor shared with its neighbour.

    Blocks inside a marked article stay even if shared, since articles are
    copied too; a page with a marked article has no main text outside of it.
    Two pages with all lines in common are copies and tell nothing.
    """
    ours, theirs = [x[0] for x in page], [x[0] for x in neighbour or ()]
    template = shared(ours, theirs) if theirs and ours != theirs else set()
    marked = any(main and not around for _, main, around in page)
    return "\n\n".join(text for k, (text, main, around) in enumerate(page) if not around and (main or not marked and k not in template))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of sorted pages: each is compared with the one before, a host's first with the one after."""
    before = held = None

    def result(row, page, neighbour) -> dict:
        text = main_text(page, neighbour)
        return {"page_id": row.page_id, "url": row.url, "text": text, "n_chars": len(text)}

    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            page = lines(row.html or "")
            same = before is not None and before[0].host == row.host
            if held is not None:
                out.append(result(*held, page if same else None))
                held = None
            if same:
                out.append(result(row, page, before[1]))
            else:
                held = (row, page)
            before = (row, page)
        yield pd.DataFrame(out, columns=["page_id", "url", "text", "n_chars"]).astype({"page_id": "Int64"})
    if held is not None:
        yield pd.DataFrame([result(*held, None)]).astype({"page_id": "Int64"})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line.  Null and empty pages have
    an empty text.  Pages are dealt in ranges of host and path, so a host of
    any size is split over tasks; a page alone in its range has no neighbour
    and is judged by its markup.  Repeated rows are extracted each.
    """
    address = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "")
    host, path = F.lower(F.regexp_extract(address, r"^[^/?#]*", 0)), F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"), path.alias("path"))
    order = ["host", "path", "page_id"]
    return named.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages: page_id, url, text, n_chars."""
    return extract_main_text(table(spark, folder, "pages"))
