"""Main text of web pages, with what a host repeats on its pages taken out.

A page is first reduced to its readable blocks: the article or main element if it has one,
without menus, headers, footers, forms, adverts, notices and comments, which their tags and
class names give away.  Template text that no markup gives away repeats from page to page.
To find it, the words of a host's pages are joined into one stream and its suffixes sorted
(by prefix doubling) as far as the shortest run of interest.  Runs that most distinct pages
of the group share are template text and go; what fewer pages share, such as quoted
passages or licence lines, belongs to the articles and stays.

A host with many pages is examined in groups of bounded size.  Template text is on most
pages of a host, and so on most pages of each group.

Defined cases: null and empty pages have no text; pages without a host form groups of
their own; equal pages count as one page, and so do pages whose articles have nearly the same
words, so a repeated article is not taken for template text; groups of fewer than four
distinct pages show no template.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.url_filter import url_parts
from pitlane.session import staged

RUN_WORDS = 8           # a power of two
GROUP_PAGES = 256
TEMPLATE_SHARE = 0.5
MIN_PAGES = 4
SAME_WORDS = 0.8        # articles that share more of their words are revisions of one
MOST_BROADCAST = 50_000     # host names sent to every task, a few megabytes at most

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b"
                  r".*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
                  r"|<[!?][^>]*>", re.I | re.S)
_OUTSIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select",
            "head", "object", "canvas"}
_MAIN = {"article", "main"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i",
           "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HINT = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|"
    r"popup|modal|newsletter|subscribe|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|"
    r"header|masthead|footer|comments?|replies|share|social|related|login|search|pagination|"
    r"complementary|contentinfo)(?:$|[\s_-])", re.I)
# Classes such as "has-sidebar" tell what an element contains, not what it is.
_STATE = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no|not|is)[-_]\S*", re.I)


def readable_text(html: str, hints: bool = True) -> tuple[str, bool]:
    """The words of a page's main part in order, single-spaced, and whether its tags mark it.

    Class names are not believed where they would hide nearly all of an unmarked page.
    """
    inside, everywhere, hidden, by_hint = [], [], 0, False
    skipped, depth, main = "", 0, 0
    last, found_main = 0, False
    for tag in _TAG.finditer(html):
        if not skipped and tag.start() > last:
            piece = html[last:tag.start()]
            everywhere.append(piece)
            if main:
                inside.append(piece)
        elif by_hint:
            hidden += tag.start() - last
        last = tag.end()
        name = (tag[3] or "").lower()
        closing = tag[2] == "/"
        if skipped == "p" and name and name not in _INLINE:
            skipped = ""                    # a paragraph ends at the next block, closed or not
            if closing and name == "p":
                everywhere.append(" ")
                inside.append(" ")
                continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if depth == 0 or (name in _MAIN and not closing and skipped not in _MAIN):
                skipped = ""
            if skipped or closing:
                everywhere.append(" ")
                inside.append(" ")
                continue
        if not name or name not in _INLINE:
            everywhere.append(" ")
            inside.append(" ")
        if not name or name in _VOID:
            continue
        if not closing:
            hint = hints and tag[4] and any(_HINT.search(_STATE.sub("", a or b or c))
                                            for a, b, c in _NAMED.findall(tag[4]))
            if name in _OUTSIDE or (hint and name not in ("html", "body")):
                skipped, depth, by_hint = name, 1, name not in _OUTSIDE
                continue
        if name in _MAIN:
            main = max(main + (-1 if closing else 1), 0)
            found_main = True
    if not skipped and last < len(html):
        everywhere.append(html[last:])
        if main:
            inside.append(html[last:])
    text = " ".join(unescape("".join(inside if found_main else everywhere)).split())
    if hints and not found_main and hidden > 10 * len(text):
        return readable_text(html, False)
    return text, found_main


def _revisions(split: list[list[str]], marked: list[bool]) -> np.ndarray:
    """Number of each text's group: marked articles with nearly the same words share one."""
    sets, group, firsts = [set(s) for s in split], np.arange(len(split)), []
    for i in np.flatnonzero(marked):
        same = next((j for j in firsts if len(sets[i] & sets[j]) > SAME_WORDS * max(
            len(sets[i]), len(sets[j]))), None)
        if same is None:
            firsts.append(i)
        else:
            group[i] = same
    return np.unique(group, return_inverse=True)[1]


def shared_runs(words: np.ndarray, pages: np.ndarray, least_pages: int,
                counted: np.ndarray | None = None) -> np.ndarray:
    """Mark the words under runs of RUN_WORDS words that ``least_pages`` pages or more share.

    Pages with one number in ``counted`` count as one page.
    Prefix doubling ranks all suffixes by their first 2, 4, 8 ... words; equal ranks are
    neighbours in the suffix array.
    """
    covered = np.zeros(len(words), dtype=bool)
    rank, length = words.astype(np.int64), 1
    while length < RUN_WORDS and len(rank) > length:
        pairs = rank[:-length] * (int(rank.max()) + 1) + rank[length:]
        rank = np.unique(pairs, return_inverse=True)[1]
        length *= 2
    n = len(rank)
    if length < RUN_WORDS or n == 0:
        return covered
    whole = np.flatnonzero(pages[:n] == pages[RUN_WORDS - 1:RUN_WORDS - 1 + n])
    counted = pages if counted is None else counted
    holders = np.unique(rank[whole] * (int(counted.max()) + 1) + counted[whole])
    spread = np.bincount(holders // (int(counted.max()) + 1), minlength=int(rank.max()) + 1)
    starts = whole[spread[rank[whole]] >= least_pages]
    for i in range(RUN_WORDS):
        covered[starts + i] = True
    return covered


def _extract(group: pa.Table) -> pa.Table:
    """Texts of one group of a host's pages, without the runs that most of them share."""
    found = [readable_text(h or "") for h in group.column("html").to_pylist()]
    texts, marked = [t for t, _ in found], {t for t, is_marked in found if is_marked}
    distinct = sorted(set(texts) - {""})
    if len(distinct) >= MIN_PAGES:
        split = [t.split(" ") for t in distinct]
        words = pd.factorize(np.array([w for s in split for w in s], dtype=object))[0]
        sizes = [len(s) for s in split]
        pages = np.repeat(np.arange(len(split)), sizes)
        least = max(MIN_PAGES, int(np.ceil(TEMPLATE_SHARE * len(split))))
        covered = shared_runs(words, pages, least)
        if covered.any() and marked:
            group_of = _revisions(split, [t in marked for t in distinct])
            least = max(MIN_PAGES, int(np.ceil(TEMPLATE_SHARE * (int(group_of.max()) + 1))))
            covered = shared_runs(words, pages, least, group_of[pages])
        if covered.any():
            marks = np.split(covered, np.cumsum(sizes)[:-1])
            clean = {t: " ".join(w for w, c in zip(s, m) if not c) if m.any() else t
                     for t, s, m in zip(distinct, split, marks)}
            texts = [clean.get(t, "") for t in texts]
    return pa.table({"key": group.column("key"), "url": group.column("url"),
                     "text": pa.array(texts, pa.string())})


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
               ) -> DataFrame:
    """(key, url, text) of every page; ``text`` is empty where a page has none."""
    host = url_parts(F.col(url))[0]
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
                        host.alias("host"))
    large = staged(rows.groupBy("host").agg(
        F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("parts")).filter("parts > 1"), "large-hosts")
    if large.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        large = F.broadcast(large)          # else a shuffle by host brings them together
    part = F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1)))
    kind = pages.schema[key].dataType.simpleString()
    return rows.join(large, "host", "left").withColumn("part", part).groupBy(
        "host", "part").applyInArrow(
        _extract, f"key {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_texts(pages).select(F.col("key").alias("page_id"), "url", "text",
                                    F.length("text").cast("long").alias("n_chars"))
