"""Main text of web pages by template deduction.

Pages of one host come from few templates.  A page is a set of tokens: its
containers, each named by its path, and the blocks of text in them.  A token's
occurrence vector says how often it stands on each page of the host.  Tokens
with the same vector form a class.  A text in the class of its own container
stands wherever the container does, so the template wrote it: a masthead, a
legal notice, a box in every article.  Classes nest as their containers do; the
texts that are in no class with their container fill the template's slots.

Which slots hold the article is judged by place: the page's article element, if
it has one, without the boxes whose name or links tell that they hold something
else.  A constant text that makes up most of its pages, or that stands in an
article outside any box, is an article that many pages share.

Vectors are never collected: their number of pages and a hash stand for them,
and both are summed up in parts, however many pages a host has.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.arrow import map_texts
from textloom.llm.staging import staged

# Elements that run inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose name and class tell where a text stands.
CONTAINERS = frozenset(
    "html head body article main section div aside nav header footer form menu dialog table ul ol dl figure fieldset "
    "script style noscript template iframe svg button select textarea title".split()
)
# Elements that never hold main text.
OUTSIDE = frozenset("head nav footer aside menu dialog script style noscript template iframe svg button select textarea title".split())
# Words in class, id or role of boxes that hold no main text, however long they are.
BOXES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion cookie cookies consent popup modal overlay newsletter subscribe "
    "navbar breadcrumb breadcrumbs widget comment comments reply replies respond disqus share sharing related signup".split()
)
# Elements and words that name such boxes, but also wrappers of whole pages.
DOUBTFUL = frozenset("nav header footer aside form menu dialog banner notice notices navigation sidebar social login search".split())
WHOLE = frozenset("html body main article".split())  # never boxes: their names tell of the page's layout
PARTS = WHOLE | {"section", "header"}  # elements that divide an article; others in it are boxes
MOST = 0.5  # more than this share of a text is most of it
NEARLY_ALL = 0.75  # links or constant text beyond this share of a page are what the page is about
LEAST_SHARE = 0.001  # share of a host's pages that a class needs; it bounds the size of a host's template
TOKENS = "tokens array<struct<path:string,text:long,times:int,chars:long>>, whole long, size long"
ANY_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)"


@lru_cache(maxsize=10_000)
def _named(tag: str, names: str, in_article: bool) -> tuple[str, bool, bool]:
    """An element's name without digits, and whether it names a box or a doubtful one.

    The header of an article holds its headline.
    """
    words = [tag, *(w for w in re.split(r"[^a-z]+", names.lower()) if w)]
    doubts = DOUBTFUL.intersection(words) - ({"header"} if in_article else set())
    return ".".join(words), tag not in WHOLE and not BOXES.isdisjoint(words), tag not in WHOLE and bool(doubts)


@lru_cache(maxsize=10_000)
def _path(above: str, name: str) -> str:
    """A container's path as 16 digits, so that deep pages take no more room."""
    return blake2b(f"{above}/{name}".encode("utf-8", "replace"), digest_size=8).hexdigest()


class _Element:
    """A container: where it stands, and what it holds with all containers in it."""

    __slots__ = ("tag", "up", "path", "box", "doubtful", "outside", "article", "chars", "links", "headline")

    def __init__(self, tag: str, up: _Element | None, names: str = ""):
        self.tag, self.up = tag, up
        name, self.box, self.doubtful = _named(tag, names, bool(up and up.article))
        self.path = _path(up.path if up else "", name)
        self.outside = tag in OUTSIDE or bool(up and up.outside)
        self.article = tag == "article" or bool(up and up.article)
        self.chars = self.links = 0
        self.headline = tag == "main"


class _Page(HTMLParser):
    """Blocks of text with their containers, tolerant of missing end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", None)]  # each after the one around it
        self.open = [self.elements[0]]
        self.unclosed: dict[str, int] = {}
        self.blocks: list[tuple[str, str]] = []  # path, text
        self.holders: list[_Element] = []
        self.headlines: list[bool] = []
        self.text: list[str] = []
        self.linked = 0  # characters of the block inside links
        self.link: _Element | None = None  # the container around an open link
        self.headline = False
        self.feed(html)
        self.close()
        self._end_block()
        for e in reversed(self.elements[1:]):
            e.up.chars += e.chars
            e.up.links += e.links
            if e.tag != "header" or e.article:  # a site's header holds the site's name
                e.up.headline |= e.headline
        self.chars = self.elements[0].chars

    def _end_block(self) -> None:
        if self.text:
            block = " ".join("".join(self.text).split())
            if block:
                holder = self.open[-1]
                self.blocks.append((holder.path, block))
                self.holders.append(holder)
                self.headlines.append(self.headline)
                holder.chars += len(block)
                holder.links += min(self.linked, len(block))
                holder.headline |= self.headline
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            elif tag == "a":
                self.link = self.open[-1]
            return
        self._end_block()
        self.headline = tag == "h1"
        if tag in CONTAINERS:
            self.open.append(_Element(tag, self.open[-1], " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))))
            self.elements.append(self.open[-1])
            self.unclosed[tag] = self.unclosed.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in CONTAINERS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link = None
            return
        self._end_block()
        self.headline = False
        if self.unclosed.get(tag):
            closed = None
            while closed is None or closed.tag != tag:
                closed = self.open.pop()
                self.unclosed[closed.tag] -= 1
                if closed is self.link:
                    self.link = None

    def handle_data(self, data: str) -> None:
        if not self.open[-1].outside:
            self.text.append(data)
            if self.link:
                self.linked += len(data)

    def shut(self) -> set[_Element]:
        """Containers that hold no main text, with all that stands in them."""
        out: set[_Element] = set()
        for e in self.elements[1:]:
            wrapper = e.chars > MOST * self.chars and e.headline == self.elements[0].headline
            links = MOST * e.chars < e.links and e.chars <= NEARLY_ALL * self.chars and e.tag not in WHOLE and (e.tag == "div" or not e.article)
            if e.up in out or links or (e.box and not e.headline) or (e.doubtful and not wrapper):
                out.add(e)
        return out


def main_text(html: str, template: frozenset[str] = frozenset()) -> str:
    """The page's main text, its blocks joined by empty lines.

    ``template`` holds the template's texts as path and checksum.  A page of
    nothing else keeps them.
    """
    page = _Page(html)
    out = page.shut()
    kept = [(e, t, h) for e, (_, t), h in zip(page.holders, page.blocks, page.headlines) if e not in out]
    inside = [(e, t, h) for e, t, h in kept if e.article]
    articles = sum(len(t) for _, t, _ in inside) > MOST * sum(len(t) for _, t, _ in kept) or any(h for _, _, h in inside)
    left = [
        t
        for e, t, h in kept
        if (e.article or h or not articles)
        and ((e.article and e.tag in PARTS) or f"{e.path}:{_checksum(t)}" not in template)
    ]
    return "\n\n".join(left or [t for _, t, _ in kept])


def _checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def host_of(url: str | Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    address = F.col(url) if isinstance(url, str) else url
    return F.lower(F.coalesce(F.regexp_extract(address, ANY_HOST, 1), F.lit("")))


def templates(pages: DataFrame, html: str = "html") -> DataFrame:
    """(host, template): the texts that the host's templates wrote, as path and
    checksum, parted by spaces."""

    def work(texts: list[str]) -> list[list]:
        tokens, wholes, sizes = [], [], []
        for text in texts:
            page = _Page(text)
            found: dict[tuple[str, int | None], list[int]] = {}
            for e in page.elements:
                if not e.outside:
                    found.setdefault((e.path, None), [0, 0])[0] += 1
            for path, block in page.blocks:
                token = found.setdefault((path, _checksum(block)), [0, 0])
                token[0] += 1
                token[1] += len(block)
            tokens.append([{"path": p, "text": t, "times": n, "chars": c} for (p, t), (n, c) in found.items()])
            wholes.append(_checksum(repr(page.blocks)))
            sizes.append(page.chars)
        return [tokens, wholes, sizes]

    found = map_texts(pages.select(host_of("url").alias("host"), F.col(html).alias("html")), work, TOKENS, "host", "html")
    tokens = found.select("host", "whole", "size", F.explode("tokens").alias("t")).select("host", "whole", "size", "t.*")
    vectors = tokens.groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("whole", "times")).alias("vector"),
        (F.min("whole") != F.max("whole")).alias("differ"),  # copies of one page show no template
        F.sum("chars").alias("chars"),
        F.sum("size").alias("size"),
    )
    vectors = staged(vectors.where("differ"), "webtext")
    hosts = vectors.groupBy("host").agg(F.max("pages").alias("host_pages"))
    frequent = vectors.join(hosts, "host").where(F.col("pages") >= LEAST_SHARE * F.col("host_pages"))
    same = ["host", "path", "pages", "vector"]
    constant = frequent.where("text is not null").join(frequent.where("text is null").select(same), same, "left_semi")
    written = constant.groupBy("host", "path").agg(
        F.collect_list(F.concat_ws(":", "path", "text")).alias("texts"), (F.sum("chars") / F.max("size")).alias("share")
    )
    by_host = written.where(F.col("share") <= NEARLY_ALL).groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"))
    return by_host.select("host", F.array_join(F.array_sort("texts"), " ").alias("template"))


@lru_cache(maxsize=1000)
def _texts(template: str) -> frozenset[str]:
    return frozenset(template.split())


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, url, text) of every page; a null or empty page has an empty text.

    Pages whose address has no host count as one host.
    """
    found = staged(templates(pages, html), "webtext")
    # Large hosts are dealt over many tasks: each page meets one of 64 copies of its host's row.
    salt = F.pmod(F.xxhash64(key), F.lit(64)).cast("int").alias("salt")
    copies = found.select("host", "template", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("salt"))
    placed = pages.select(key, "url", F.col(html).alias("html"), host_of("url").alias("host"), salt).join(copies, ["host", "salt"], "left")
    page = F.concat(F.coalesce("template", F.lit("")), F.lit("\n"), F.coalesce("html", F.lit("")))
    packed = placed.select(F.struct(F.col(key), "url").alias("at"), page.alias("page"))

    def work(texts: list[str]) -> list[list[str]]:
        return [[main_text(html, _texts(template)) for template, _, html in (t.partition("\n") for t in texts)]]

    return map_texts(packed, work, "text string", "at", "page").select("at.*", "text")
