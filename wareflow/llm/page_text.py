"""Main text of web pages: what is left after comparing each page with its neighbour on the site.

Pages of a host whose URL paths are close share their template. Each page is aligned, line by line, with
the page of its host whose path is nearest, by their longest common subsequence; the lines that both have
are template and go. Lines of an element that a page marks as its article stay, since articles share
passages too. Elements that never hold the article (menus, footers, forms, scripts and the like) are left
out while reading the page, since their words can change from page to page.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Hashable, Sequence
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import tasks
from wareflow.operators.windows import number_rows
from wareflow.sources import tables

LEFT_OUT = frozenset(
    "head title script style template noscript nav header footer aside form button select textarea option iframe object svg canvas dialog menu".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
ARTICLE = frozenset(("article", "main"))

# Words of a class, id or role that mark an element as no part of the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form header menu modal nav "
    "navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_attribute_words = re.compile("[a-z]+").findall

# Two pages with more than this share of their text in common may be versions of one article.
COPY_SHARE = 0.5

# Pages before and after a page, by host and path, among which its nearest are looked for.
REACH = 2


class _Reader(HTMLParser):
    """Collects the text lines of a page with whether each stands in an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool]] = []  # elements not yet closed, and whether they are left out
        self.hidden = self.articles = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.parts).split())
        if line:
            self.lines.append((line, self.articles > 0))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        named = {word for name, value in attrs if name in ("class", "id", "role") for word in _attribute_words((value or "").lower())}
        hidden = tag in LEFT_OUT or (tag not in ARTICLE and tag not in ("html", "body") and not MARKS.isdisjoint(named))
        self.open.append((tag, hidden))
        self.hidden += hidden
        self.articles += tag in ARTICLE

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        if any(tag == name for name, _ in self.open):
            closed = None
            while closed != tag:
                closed, hidden = self.open.pop()
                self.hidden -= hidden
                self.articles -= closed in ARTICLE

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def read_lines(html: str | None) -> list[tuple[str, bool]]:
    """The lines of a page outside the elements that are left out, each with whether it is in an article."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    return reader.lines


def _common_lengths(lines: Sequence[Hashable], others: Sequence[Hashable]) -> np.ndarray:
    """Length of the longest common subsequence of ``lines`` and each beginning of ``others``.

    One bit stands for each of ``others``; a cleared bit means that the length grows there.
    """
    places: dict[Hashable, int] = {}
    for k, line in enumerate(others):
        places[line] = places.get(line, 0) | 1 << k
    every = (1 << len(others)) - 1
    bits = every
    for line in lines:
        matched = bits & places.get(line, 0)
        bits = (bits + matched | bits - matched) & every
    grows = np.unpackbits(np.frombuffer((every ^ bits).to_bytes(len(others) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(grows[: len(others)], dtype=np.int64)])


def common_subsequence(lines: Sequence[Hashable], others: Sequence[Hashable]) -> list[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``.

    The lines are halved and ``others`` cut where the two parts have most in common, so that memory
    stays in proportion to the lines.
    """
    if not lines or not others:
        return []
    if len(lines) == 1:
        return [0] if lines[0] in others else []
    half = len(lines) // 2
    behind = _common_lengths(lines[half:][::-1], others[::-1])[::-1]
    cut = int(np.argmax(_common_lengths(lines[:half], others) + behind))
    return common_subsequence(lines[:half], others[:cut]) + [half + k for k in common_subsequence(lines[half:], others[cut:])]


def shared_lines(lines: Sequence[Hashable], others: Sequence[Hashable]) -> set[int]:
    """Places of the lines that ``others`` has in the same order."""
    known, wanted = set(others), set(lines)
    places = [k for k, line in enumerate(lines) if line in known]
    return {places[k] for k in common_subsequence([lines[k] for k in places], [line for line in others if line in wanted])}


def template_lines(path: str, lines: Sequence[Hashable], sizes: Sequence[int], total: int, neighbours: Sequence[tuple[str, Sequence[Hashable]]]) -> list[int]:
    """Places of the lines that a page shares with the neighbour (path, lines) of the nearest path.

    If these are most of the page's ``total`` text, the two may be versions of one article; then only
    lines that the next nearest shares as well are template, and none if there is no other.
    """
    nearest = sorted(neighbours, key=lambda page: -len(commonprefix([path, page[0]])))
    shared = shared_lines(lines, nearest[0][1]) if nearest else set()
    if sum(sizes[k] for k in shared) > COPY_SHARE * total:
        shared = shared & shared_lines(lines, nearest[1][1]) if len(nearest) > 1 else set()
    return sorted(shared)


def _part_of_url(pattern: str) -> Column:
    return F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))


def find_templates(pages: DataFrame) -> DataFrame:
    """The template lines of each different page: ``content`` and ``template``, the lines' places among
    those outside an article.

    ``pages`` has ``content``, ``host``, ``path`` and ``html``. Equal pages of a host are one page, at the
    first of their paths. Only the hashes of lines are sorted and joined. Pages without template lines
    are left out.
    """

    def read(content, host, path, html):
        lines = read_lines(html)
        outside = [line for line, inside in lines if not inside]
        hashes = [xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in outside]
        return content, host, path, hashes, list(map(len, outside)), sum(len(line) for line, _ in lines)

    schema = "content long, host string, path string, lines array<long>, sizes array<int>, total long"
    versions = tasks.map_rows(pages.select("content", "host", "path", "html"), read, schema)
    single = versions.groupBy("content").agg(F.min(F.struct("host", "path", "lines", "sizes", "total")).alias("page")).select("content", "page.*")
    placed = number_rows(single, ["host", "path", "content"], "place")

    own = F.struct("place", *single.columns).alias("page")
    met = placed.select(F.explode(F.sequence(F.col("place") - REACH, F.col("place") + REACH)).alias("place"), own)

    def compare(place, pages):
        page = next((page for page in pages if page["place"] == place), None)
        if not page:  # a place before the first page or after the last
            return None, []
        pages = sorted((other for other in pages if other is not page and other["host"] == page["host"]), key=lambda other: other["place"])
        neighbours = [(other["path"], other["lines"]) for other in pages]
        return page["content"], template_lines(page["path"], page["lines"], page["sizes"], page["total"], neighbours)

    compared = tasks.map_rows(met.groupBy("place").agg(F.collect_list("page")), compare, "content long, template array<int>")
    return compared.where(F.size("template") > 0)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Null and empty pages have an empty text.
    Pages without a URL are neighbours of each other; a host's only page is compared with none.
    Repeated rows and other equal pages of a host have the same text.
    """
    host, path = _part_of_url("://([^/?#]*)"), _part_of_url("://[^/?#]*([^?#]*)")
    pages = pages.select("page_id", "url", "html", F.lower(host).alias("host"), path.alias("path"))
    pages = pages.withColumn("content", F.xxhash64("host", "html"))

    def write(page_id, url, html, template):
        gone, outside = set(template or ()), itertools.count()
        return page_id, url, " ".join(line for line, inside in read_lines(html) if inside or next(outside) not in gone)

    found = pages.select("page_id", "url", "html", "content").join(find_templates(pages), "content", "left").drop("content")
    texts = tasks.map_rows(found, write, f"page_id {tasks.type_of(pages, 'page_id')}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    tasks.configure(spark)
    return extract_text(tables.load(spark, tables_dir, "pages"))
