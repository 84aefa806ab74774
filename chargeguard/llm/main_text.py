"""Main text of web pages, with boilerplate found by a suffix array per host.

The words that a host's pages hold outside of their articles are put in one
stream and its suffixes sorted; runs of words that recur on several pages are
boilerplate, and blocks that they cover go.  What is unique stays, unless its
markup says that it is a menu, a form, an advert, a comment and so on.

Text inside an article element is never judged by repetition, since copies of
an article, and passages that articles share, are still main text.  Blocks
outside of it count only on pages that have no such element.

Large hosts are dealt out to parts of about a thousand pages.  A run has to
recur on a share of a part's pages, so parts judge as the whole host would.

Defined results: a null or empty page, and one without any text, gives an
empty text; white space, line breaks and table cells are one space within a
block; repeated rows are extracted alike, and a page without a host shares
its part with others of its kind; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.url_filters import url_host
from chargeguard.session import materialize, scratch_dir, table_path

ship_with_tasks(__name__)

#: Words of a recurring run at least, the least pages and share of pages that have it, and pages of a part.
#: Two pages that share a paragraph are often one article under two addresses.
RUN_WORDS = 6
LEAST_PAGES = 3
LEAST_SHARE = 0.005
PART_PAGES = 1000
BROADCAST_HOSTS = 500_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|select|title|button|object|video|audio|canvas)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*>",
    re.I | re.S,
)
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
GAPS = {"br", "td", "th", "img", "wbr"}
#: These contain others; the rest of the tags only separate text.
CONTAINERS = set("article aside dialog div dl details fieldset figure footer form header li main menu nav ol section span table ul".split())
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "navigation", "search"}
#: Words of class names and ids that mark an element, and those that do so for an article as well.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice notices notification pagination popup promo related share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
#: What may stand beside such a word in one name, as in ``share-buttons`` but not in ``share-price``.
LAYOUT_NAMES = set(
    "area bar block body bottom box btn button buttons col column container content global group head icon icons inner item items left link "
    "links list main mobile outer overlay page panel reader right row section site slot strip text thread title top unit user wrap wrapper".split()
)
ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


@dataclass
class Block:
    text: str
    main: bool
    marked: bool


def _marking_words(names: str) -> set[str]:
    """The words of those names that have no others than known ones."""
    known = BOILERPLATE_NAMES | COMMENT_NAMES | LAYOUT_NAMES
    parts = [set(re.findall(r"[a-z]+", name)) for name in names.split()]
    return set().union(*[words for words in parts if words <= known])


def _describe(tag: str, attributes: str, main: bool) -> tuple[bool, bool]:
    """Whether an element holds main text, and whether its markup says boilerplate."""
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = _marking_words(f"{values.get('class', '')} {values.get('id', '')}")
    article = tag in ("article", "main") or values.get("role") in ("main", "article") or values.get("itemprop") == "articlebody"
    marked = bool(names & COMMENT_NAMES) or "hidden" in values or tag in BOILERPLATE_TAGS or values.get("role") in BOILERPLATE_ROLES
    if not article:
        marked |= bool(names & (BOILERPLATE_NAMES - {"header"} if main else BOILERPLATE_NAMES)) or (tag == "header" and not main)
    return article, marked


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text, in order."""
    found: list[Block] = []
    open_elements: list[tuple[str, bool, bool]] = []
    main = marked = False
    parts: list[str] = []

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(Block(text, main, marked))

    at = 0
    for m in MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in GAPS:
            parts.append(" ")
        if tag in BLOCKS:
            finish()
        if tag not in CONTAINERS or (m["attributes"] or "").endswith("/"):
            continue
        if tag == "span" and not m["end"] and not m["attributes"]:
            open_elements.append((tag, main, marked))
        elif not m["end"]:
            article, own = _describe(tag, m["attributes"], main)
            if own and tag == "span":
                finish()
            open_elements.append((tag, main, marked))
            main, marked = main or article, marked or own
        elif any(e[0] == tag for e in open_elements):
            while True:
                name, was_main, was_marked = open_elements.pop()
                if was_marked != marked and tag == "span":
                    finish()
                main, marked = was_main, was_marked
                if name == tag:
                    break
    parts.append(page[at:])
    finish()
    return found


def recurring(words: np.ndarray, page: np.ndarray, run: int, least_pages: int) -> np.ndarray:
    """Which words lie in a run of ``run`` words that recurs on ``least_pages`` pages.

    The suffix array is built by doubling: ranks of suffixes by their first
    1, 2, 4 ... words, up to the length of a run.
    """
    n = len(words)
    covered = np.zeros(n + 1, "int64")
    if n < run:
        return covered[:n] > 0
    rank, length = np.unique(words, return_inverse=True)[1].astype("int64") + 1, 1
    while length < run:
        step = min(length, run - length)
        after = np.zeros(n, "int64")
        after[: n - step] = rank[step:]
        rank = np.unique(rank * (n + 2) + after, return_inverse=True)[1].astype("int64") + 1
        length += step
    whole = np.zeros(n, bool)
    whole[: n - run + 1] = page[run - 1 :] == page[: n - run + 1]
    at = np.flatnonzero(whole)
    suffixes = at[np.lexsort((page[at], rank[at]))]
    new_run = np.diff(rank[suffixes], prepend=-1) != 0
    new_page = new_run | (np.diff(page[suffixes], prepend=-1) != 0)
    group = np.cumsum(new_run) - 1
    pages = np.bincount(group, weights=new_page) if len(group) else np.zeros(0)
    starts = suffixes[pages[group] >= least_pages]
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + run, -1)
    return np.cumsum(covered)[:n] > 0


def main_texts(pages: Sequence[str]) -> Iterator[tuple[str, int]]:
    """The text of each page of a host, and how many blocks went because they recur.

    Copies of a whole page count as one page.
    """
    once = {page: i for i, page in enumerate(dict.fromkeys(pages))}
    parsed = [blocks_of(p) for p in once]
    outside = [(i, b) for i, blocks in enumerate(parsed) for b in blocks if not b.main]
    ids: dict[str, int] = {}
    words = [[ids.setdefault(w, len(ids)) for w in b.text.split()] for _, b in outside]
    sizes = np.array([len(w) for w in words], "int64")
    stream = np.array([w for part in words for w in part], "int64")
    covered = recurring(stream, np.repeat([i for i, _ in outside], sizes), RUN_WORDS, max(LEAST_PAGES, int(len(once) * LEAST_SHARE)))
    before = np.concatenate([[0], np.cumsum(covered)])
    ends = np.cumsum(sizes)
    share = (before[ends] - before[ends - sizes]) / np.maximum(sizes, 1)
    repeats = {id(b): s > 0.5 for (_, b), s in zip(outside, share)}
    for page in pages:
        blocks = parsed[once[page]]
        has_main = any(b.main and not b.marked for b in blocks)
        unique = [b for b in blocks if not repeats.get(id(b), False)]
        kept = [b.text for b in unique if not b.marked and (b.main or not has_main)]
        yield "\n\n".join(kept), len(blocks) - len(unique)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: id, url, text, n_chars, n_repeated (blocks that went because they recur on the host)."""
    rows = pages.select(
        F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("page"), F.col(html_col).alias("html"), url_host(F.col(url_col)).alias("host")
    )
    large = rows.groupBy("host").agg(F.count("*").alias("n")).where(F.col("n") > PART_PAGES)
    large = materialize(large, f"{scratch_dir(pages.sparkSession, 'main-text')}/large-hosts")
    if large.count() <= BROADCAST_HOSTS:
        large = F.broadcast(large)
    parts = F.coalesce(F.ceil(F.col("n") / PART_PAGES), F.lit(1))
    dealt = rows.join(large, "host", "left").select("page", "html", "host", F.pmod(F.xxhash64("page"), parts).alias("part"))
    dealt = dealt.repartition("host", "part")  # else a host's parts could stay in one task

    def extract(group: pd.DataFrame) -> pd.DataFrame:
        found = list(main_texts([h or "" for h in group["html"]]))
        return pd.DataFrame({"page": group["page"], "text": [t for t, _ in found], "n_repeated": [n for _, n in found]})

    kind = dealt.schema["page"].dataType.simpleString()
    found = dealt.groupBy("host", "part").applyInPandas(extract, f"page {kind}, text string, n_repeated long")
    return found.select(
        F.col("page.id").alias(id_col), F.col("page.url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"), "n_repeated"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
