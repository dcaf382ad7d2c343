"""Main text of web pages, with boilerplate found by a suffix array for each host.

A page is read as blocks of text. Elements that say what they are settle most of
them: text in an article is kept whole, text in menus, footers, forms or adverts
goes. The words of all other text are laid end to end for the pages of a host and
their suffixes sorted; runs that occur on several distinct pages are the site's
template. A block mostly covered by such runs is removed, and unique ones stay.
The pages of a large host are sorted in parts, and runs on pages of different
parts are found by an aggregation over the host.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.common import by_size, mixed, read, text_values, written

#: Pages of a host whose suffixes are sorted together, about.
PAGES = 500
#: Words of the shortest repeated run, a power of two; and the share of a block that such runs must cover.
RUN = 4
COVERED = 0.6

SILENT = {"head", "script", "style", "template", "noscript", "iframe", "svg", "object", "select", "button", "textarea"}
CHROME = {"nav", "footer", "aside", "form", "menu", "dialog"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
#: Parts of class, id and role values that name boilerplate, and those that name the content.
CHROME_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|"
                          r"newsletter|notices?|popup|promo|related|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
MAIN_NAMES = re.compile(r"(?:^|\s)(?:article|article-?body|content|entry-?content|main|main-?content|post|post-?(?:body|content)|story|story-?body)(?:$|\s)", re.I)


class Blocks(HTMLParser):
    """Collects (text, kind) of a page's blocks; kinds are "main", "chrome" and "open"."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, str]] = []
        self._open: list[tuple[str, str]] = [("", "open")]
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text and self._open[-1][1] != "silent":
            self.found.append((text, self._open[-1][1]))
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
            return
        self._end_block()
        if tag in VOID or tag == "p":
            return
        kind = self._open[-1][1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if tag in SILENT:
            kind = "silent"
        elif kind != "silent" and (tag in CHROME or (tag not in MAIN | {"html", "body"} and CHROME_NAMES.search(names)) or (tag == "header" and kind != "main")):
            kind = "chrome"
        elif kind == "open" and (tag in MAIN or MAIN_NAMES.search(names)):
            kind = "main"
        self._open.append((tag, kind))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self._end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """A page's blocks in order; a page that marks no content has open blocks in its place."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    marked = any(kind == "main" for _, kind in parser.found)
    return [(text, "aside" if marked and kind == "open" else kind) for text, kind in parser.found]


def repeated_words(streams: list[list[str]], run: int = RUN) -> list[np.ndarray]:
    """For each page's words, which lie in a run of ``run`` words or more that another, different page has too.

    Suffixes are sorted by prefix doubling, up to the length that matters.
    """
    distinct = {tuple(words): i for i, words in reversed(list(enumerate(streams)))}
    sizes = [len(words) for words in distinct]
    codes, _ = pd.factorize(np.array([w for words in distinct for w in words], object))
    pages = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(pages))
    rank, length = codes.astype(np.int64), 1
    while length < run and len(rank):
        after = np.full(len(rank), -1)
        after[:-length] = rank[length:]
        after[left <= length] = -1
        order = np.lexsort((after, rank))
        new = np.concatenate([[0], np.cumsum((np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0))])
        rank = np.empty_like(rank)
        rank[order] = new
        length *= 2
    covered = np.zeros(len(pages), bool)
    if len(pages):
        first, last = np.full(rank.max() + 1, len(sizes)), np.full(rank.max() + 1, -1)
        np.minimum.at(first, rank, pages)
        np.maximum.at(last, rank, pages)
        shared = np.flatnonzero((first[rank] != last[rank]) & (left >= run))
        for ahead in range(run):
            covered[shared + ahead] = True
    own = dict(zip(distinct, np.split(covered, np.cumsum(sizes)[:-1]) if sizes else [], strict=True))
    return [own[tuple(words)] for words in streams]


def run_hashes(words: list[str], run: int = RUN) -> np.ndarray:
    """A 64-bit hash of the run of ``run`` words from each word on, as far as there are so many."""
    codes, size = pd.util.hash_array(np.array(words, object)), max(len(words) - run + 1, 0)
    hashes = np.zeros(size, np.uint64)
    for ahead in range(run):
        hashes = mixed(hashes) + codes[ahead:ahead + size]
    return hashes.view(np.int64)


def loose_words(page: list[tuple[str, str]]) -> list[str]:
    """The words of a page's blocks that no element settles."""
    return [w for text, kind in page if kind in ("open", "aside") for w in text.split()]


def is_open(page: list[tuple[str, str]]) -> bool:
    """Whether repeated runs decide on any of the page's blocks."""
    return any(kind == "open" for _, kind in page)


def main_texts(pages: list[list[tuple[str, str]]], known: np.ndarray | None = None) -> list[str]:
    """The main text of each page of one host, given its blocks and the hashes of runs known to be repeated elsewhere."""
    streams = [loose_words(page) for page in pages]
    marks = repeated_words(streams)
    result = []
    for page, words, covered in zip(pages, streams, marks, strict=True):
        if known is not None and is_open(page):
            covered = covered.copy()
            shared = np.flatnonzero(np.isin(run_hashes(words), known))
            for ahead in range(RUN):
                covered[shared + ahead] = True
        kept, at = [], 0
        for text, kind in page:
            if kind in ("open", "aside"):
                size = len(text.split())
                unique = covered[at:at + size].mean() < COVERED
                at += size
                if unique and kind == "open":
                    kept.append(text)
            elif kind == "main":
                kept.append(text)
        result.append("\n".join(kept))
    return result


def _large_hosts(rows: DataFrame) -> DataFrame:
    """Hosts of more than one part: host, parts, and whether repeated runs decide on any of its pages (open)."""

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "html"):
            found = [is_open(page_blocks(x)) for x in text_values(batch.column("html"))]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.bool_())], ["host", "open"])

    looked = rows.select("host", "html").mapInArrow(look, "host string, open boolean")
    return written(looked.groupBy("host").agg(F.ceil(F.count("*") / PAGES).alias("parts"), F.max("open").alias("open")).where("parts > 1"), "large-hosts")


def _runs_across_parts(dealt: DataFrame) -> DataFrame:
    """Runs on distinct pages in different parts of a host: host, part and the hashes of those found in it."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "html"):
            pages = [loose_words(page_blocks(x)) for x in text_values(batch.column("html"))]
            runs = [np.unique(run_hashes(words)) for words in pages]
            sizes = [len(x) for x in runs]
            rows = pa.array(np.repeat(np.arange(len(pages)), sizes))
            copies = pd.util.hash_array(np.array([" ".join(words) for words in pages], object)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("host").take(rows), batch.column("part").take(rows), pa.array(np.repeat(copies, sizes)),
                                              pa.array(np.concatenate(runs))], ["host", "part", "copy", "run"])

    found = dealt.where("open").select("host", "part", "html").mapInArrow(find, "host string, part long, copy long, run long")
    parts = found.groupBy("host", "run").agg(F.min("copy").alias("low"), F.max("copy").alias("high"), F.collect_set("part").alias("parts"))
    return parts.where("low != high and size(parts) > 1").select("host", F.explode("parts").alias("part"), "run").groupBy("host", "part").agg(F.collect_list("run").alias("runs"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: the key, url and text, its blocks joined by line feeds.

    Null and empty pages give the empty text. Pages without a url form a host of
    their own, repeated rows are extracted each, and other columns are left out.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
                        F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))).alias("host"))
    part = F.coalesce(F.pmod(F.xxhash64("key", "url"), "parts"), F.lit(0)).alias("part")
    dealt = rows.join(_large_hosts(rows), "host", "left").select("key", "url", "html", "host", part, "open")

    def run(group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        known = np.concatenate(shared["runs"].tolist()) if len(shared) else None
        return pd.DataFrame({"key": group["key"], "url": group["url"], "text": main_texts([page_blocks(x) for x in group["html"]], known)})

    kind = pages.schema[key].dataType.simpleString()
    return dealt.drop("open").groupBy("host", "part").cogroup(_runs_across_parts(dealt).groupBy("host", "part")).applyInPandas(
        run, f"key {kind}, url string, text string").select(F.col("key").alias(key), F.col("url").alias(url), "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
