"""Main text of web pages, by container paths that the pages of a host agree on.

Each page scores its containers by how much of the page's prose they hold and how little
else.  A container is known by its path of tags and classes without numbers.  Spark adds up
the scores of a host's pages, and every page is read again with its host's winning path: it
gives the text there, unless another of its containers scores clearly better, as on a host
with several templates.

Tags and roles say for certain what is a menu or a form.  Words in class names only suggest
it: a word counts on a page only while what it marks is not the bulk of the page's prose.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from roadlens.llm.common import Memo, arrow_schema, batches, map_batches, saved, texts_of
from roadlens.sources.tables import load_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
CONTAINERS = frozenset("html body main article section div td table center form".split())
NO_TEXT = frozenset("head title script style noscript template iframe object svg canvas audio video math".split())
ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion disqus footer header login menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
DISCUSSION = frozenset("comment comments discussion disqus replies reply respond".split())
#: Of a page's prose, the share from which on a word no longer marks side matter; readers may write more than the author.
BULK, DISCUSSION_BULK = 0.5, 0.9
# What an opening tag closes if it is still open, and where the search for it ends.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
BOUNDS = frozenset("ul ol dl table body article section div main".split())
DEEPEST = 50  # levels of nesting that speak for a container
NEAR = 0.8  # of its best container's score, for a page to follow its host
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    """A place in a page: everything that follows from the tags and names down to it."""

    __slots__ = ("tag", "key", "depth", "aside", "doubts", "up", "in_article")

    def __init__(self, up: "_Element | None", tag: str, named: str = "", ident: str = "", role: str = "", hidden: bool = False):
        self.tag, self.up = tag, up
        within = up is not None and up.in_article
        self.in_article = within or tag in ("article", "main")
        self.aside = bool(up is not None and up.aside or hidden or tag in ASIDE or tag in NO_TEXT
                          or tag == "header" and not within or role.lower() in ASIDE_ROLES)
        self.doubts = up.doubts if up is not None else frozenset()
        if tag not in ("html", "body", "article", "main"):
            words = {name.lower() for name in NAME_PART.findall(f"{named} {ident}")}
            self.doubts |= words & ASIDE_WORDS - ({"header"} if within else set())
        label = ".".join([tag, *sorted(name.lower() for name in NAME_PART.findall(named))]).encode()
        above = up.key if up is not None else 0
        # Two checksums make a 63-bit key of the whole path, however deep it is.
        self.key = (zlib.crc32(label, above & 0xFFFFFFFF) | zlib.adler32(label, above >> 32 ^ zlib.crc32(label)) << 32) & (1 << 63) - 1
        self.depth = up.depth + 1 if up is not None else 0


ROOT = _Element(None, "html")
_PLACES = Memo(lambda key: _Element(*key), limit=100_000)


class _Page(HTMLParser):
    """Collects a page's blocks: text between block tags, with its element and link characters."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = ROOT
        self.blocks: list[tuple[str, _Element, int]] = []
        self.parts: list[str] = []
        self.links = self.link_chars = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            holder = self.at
            while holder.tag in INLINE and holder.up is not None:
                holder = holder.up
            self.blocks.append((text, holder, self.link_chars))
        self.parts, self.link_chars = [], 0

    def _leave(self, tags: tuple[str, ...], bounds: frozenset[str]) -> None:
        element = self.at
        while element.up is not None and element.tag not in tags:
            if element.tag in bounds:
                return
            element = element.up
        if element.up is not None:
            self._end_block()
            self.at = element.up

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        if tag == "html":
            return
        if tag == "body":
            self._leave(("head",), frozenset())
        if tag not in INLINE:
            self._end_block()
            self._leave(("p",), BOUNDS)
            if tag in CLOSES:
                self._leave(CLOSES[tag], BOUNDS)
        self.links += tag == "a"
        named = dict(attrs) if attrs else {}
        self.at = _PLACES[self.at, tag, named.get("class") or "", named.get("id") or "", named.get("role") or "",
                          "hidden" in named]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.links = max(0, self.links - (tag == "a"))
        element = self.at
        while element.up is not None and element.tag != tag:
            if tag in INLINE and element.tag not in INLINE:
                return  # a stray end of an inline element
            element = element.up
        if element.up is not None:
            if tag not in INLINE:
                self._end_block()
            self.at = element.up

    def handle_data(self, data: str) -> None:
        if not self.at.aside:
            self.parts.append(data)
            self.link_chars += len(data) if self.links else 0
        elif self.at.tag not in NO_TEXT and (text := data.strip()):
            self.blocks.append((text, self.at, len(text)))


def side_words(page: _Page) -> frozenset[str]:
    """The class words that mark side matter on this page: all of them if it says itself where its article is."""
    prose, total = defaultdict(int), 0
    for text, holder, link_chars in page.blocks:
        if not holder.aside:
            useful = max(0, len(text) - link_chars)
            if useful and holder.in_article and not holder.doubts:
                return ASIDE_WORDS
            total += useful
            for word in holder.doubts:
                prose[word] += useful
    return ASIDE_WORDS - {word for word, n in prose.items()
                          if n > (DISCUSSION_BULK if word in DISCUSSION else BULK) * total}


def main_blocks(page: _Page) -> list[tuple[str, _Element, int, bool]]:
    """The page's blocks, each with whether it may be main text."""
    marks = side_words(page)
    return [(text, holder, link_chars, not holder.aside and holder.doubts.isdisjoint(marks)
             and not (holder.doubts and 2 * link_chars > len(text)))
            for text, holder, link_chars in page.blocks]


def container_scores(blocks: list[tuple[str, _Element, int, bool]]) -> dict[int, tuple[float, int]]:
    """Keys of a page's containers with their share of its prose, less what else they hold, and their depth."""
    held: dict[_Element, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for text, holder, link_chars, useful in blocks:
        sums = held[holder]
        sums[0] += max(0, len(text) - link_chars) if useful else 0
        sums[1] += len(text)
    by_depth: dict[int, list[_Element]] = defaultdict(list)
    for element in held:
        by_depth[element.depth].append(element)
    for depth in range(max(by_depth, default=0), 0, -1):  # each element's sums go on to the one around it
        for element in by_depth[depth]:
            if element.up not in held:
                by_depth[depth - 1].append(element.up)
            above, own = held[element.up], held[element]
            above[0], above[1] = above[0] + own[0], above[1] + own[1]
    total = held[ROOT][0] if held else 0.0
    return {element.key: (prose / total * prose / everything + min(element.depth, DEEPEST) * 1e-3, element.depth)
            for element, (prose, everything) in held.items() if prose > 0 and element.tag in CONTAINERS}


def best_container(scores: dict[int, tuple[float, int]]) -> int | None:
    return max(scores, key=lambda key: (scores[key][0], key), default=None)


def main_text(html: str | None, agreed: int | None) -> str:
    """The text of a page's container at the path ``agreed``, or of its best one if that scores clearly better."""
    blocks = main_blocks(_Page(html or ""))
    scores = container_scores(blocks)
    best = best_container(scores)
    if best is None:
        return ""
    chosen = agreed if agreed in scores and scores[agreed][0] >= NEAR * scores[best][0] else best
    depth, inside = scores[chosen][1], Memo(lambda element: _within(element, chosen, depth))
    return "\n\n".join(text for text, holder, _, useful in blocks if useful and inside[holder])


def _within(element: _Element, key: int, depth: int) -> bool:
    while element.depth > depth:
        element = element.up
    return element.key == key


def host_of(url_col: str):
    """The host of a URL, lower case and without ``www.``; an empty string if there is none."""
    return F.coalesce(F.regexp_replace(F.lower(F.regexp_extract(
        F.col(url_col).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), r"^www\.", ""), F.lit(""))


def extracted(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without their HTML, as a struct ``row``, with the main ``text`` of each whole page.

    Blocks stand in page order with an empty line between them.  A page whose container at
    its host's path scores under ``NEAR`` of its own best one gives the text of the latter.
    Pages without text, null ones included, give an empty string; pages without a host vote
    together; repeated pages each give their text and vote; an empty table gives an empty
    result.  Memory grows with the length of a page, however deep its elements are nested.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html_col], F.lit(True).alias("_")).alias("row"),
                        host_of(url_col).alias("host"), F.col(html_col).cast("string").alias("html"))
    vote_schema = "host string, path long, score double"
    vote_arrow = arrow_schema(vote_schema)

    def voted(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches(((host, path, score) for part in parts
                        for host, html in zip(part.column(0).to_pylist(), texts_of(part.column(1)))
                        for path, (score, _) in container_scores(main_blocks(_Page(html or ""))).items()), vote_arrow)

    votes = map_batches(rows.select("host", "html"), voted, vote_schema).groupBy("host", "path").agg(
        F.round(F.sum("score"), 6).alias("score"))
    winners = saved(votes.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")), "host-paths")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
    arrow = arrow_schema(schema)

    def read(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches(((row, main_text(html, path)) for part in parts for row, path, html in zip(
            part.column(0).to_pylist(), part.column(1).to_pylist(), texts_of(part.column(2)))),
            arrow, size=lambda r: len(r[1]))

    return map_batches(rows.join(winners, "host", "left").select("row", "path", "html"), read, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extracted(pages).select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
