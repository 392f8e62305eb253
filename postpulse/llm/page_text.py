"""Main text of web pages by what the pages of a host agree on.

Each page votes for the outermost container of its article, as a generalised
path of tags and classes.  Votes are counted per host.  Where most pages agree,
their path decides for every page that has most of its text there; any other page
gives the text of its own container, or of a wider one that wins on its host.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from .store import materialize, whole_rows

# Quotes hold a tag's end only where they open an attribute's value.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>", re.S)
UNFINISHED = re.compile(r"<[a-zA-Z!?/]")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose contents are not text.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "select", "object"}
NOISE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "td"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose start ends an open paragraph.
ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
# Elements that may lack an end tag: what starts them anew ends the open ones,
# but none outside the elements of the second set.
CELLS = {"td", "th"}
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir", "table"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table"})),
    **dict.fromkeys(CELLS, (CELLS, {"table"})),
    "tr": (CELLS | {"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (CELLS | {"tr", "thead", "tbody", "tfoot", "caption"}, {"table"})),
}
P_SHIELDS = {"button", "caption", "table", *CELLS}
# Words in class, id or role that mark what is not the article.
NOISE_WORDS = {"ad", "ads", "adsbygoogle", "advert", "advertisement", "adverts", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr",
               "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
               "popup", "promo", "recommended", "related", "replies", "share", "sharing", "sidebar", "social",
               "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Those of them that also name parts and wrappers of articles.  Inside a longer name
# they mark only blocks of links, or also of labels where people are asked to share.
UNSURE_WORDS = {"banner", "header", "notice", "related", "share", "sharing", "sidebar", "social", "widget"}
SHARING_WORDS = {"share", "sharing", "social"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
HREF = re.compile(r"\bhref\s*=", re.I)
# Text that ends like this, or is at least so long, is more than a label.
SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f]\W*\Z")
LABEL_CHARS = 40
NEGATED = {"has", "no", "with", "without"}
# A host's path wins with this share of its pages' votes, and rules with over that one.
WINNING_SHARE, RULING_SHARE = 0.1, 0.5
# Pages of a host below which no path rules.
RULED_PAGES = 5


def _is_noise(tag: str, attributes: str) -> bool | str:
    """Whether an element is not the article; what its text has to tell of otherwise."""
    if tag in NOISE:
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    unsure, before = "", ""
    for found in NAMES.finditer(attributes):
        for name in "".join(filter(None, found.groups())).split():
            words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
            for word in words:
                if word in NOISE_WORDS and before not in NEGATED:
                    if word not in UNSURE_WORDS or len(words) == 1 and tag not in HEADINGS:
                        return True
                    unsure = "labels" if unsure == "labels" or word in SHARING_WORDS else "links"
                before = word
        before = ""
    return unsure if unsure and tag not in HEADINGS and tag not in INLINE else False


def _step(tag: str, attributes: str) -> str:
    found = CLASS.search(attributes) if attributes else None
    classes = sorted(set(re.sub(r"\d+", "0", "".join(filter(None, found.groups()))).split())) if found else []
    return ".".join([tag, *classes])


class Block(NamedTuple):
    place: int  # number of its container
    text: str
    links: int  # characters of the text that are links
    tag: str  # that the text stands right behind; empty after an end tag


class Page:
    """Blocks of text outside noise, in page order, and the containers around them.

    Containers of one path, such as equal neighbours, count as one; number 0
    stands for the page.  Every step looks open elements up by name, so that
    time grows with the page however its tags are nested or left open."""

    def __init__(self, html: str | None):
        self.blocks: list[Block] = []
        self.above, self.steps, self.known = [0], [""], {}
        # Tag, container, noise, and what the text has to tell of, from which block on.
        self.stack: list[tuple[str, int, bool | str, int]] = []
        self.opened: dict[str, list[int]] = {}
        # Characters of text and links up to each block.
        self.sums = [(0, 0)]
        self._read(html or "")

    def _container(self, above: int, step: str) -> int:
        place = self.known.get((above, step))
        if place is None:
            place = self.known[above, step] = len(self.steps)
            self.above.append(above)
            self.steps.append(step)
        return place

    def _last(self, tags) -> int:
        return max((self.opened[t][-1] for t in tags if self.opened.get(t)), default=-1)

    def _shut(self, place: int) -> None:
        """End the open elements from this place of the stack on."""
        while len(self.stack) > place:
            tag, _, noise, begin = self.stack.pop()
            self.opened[tag].pop()
            if noise in ("links", "labels") and begin < len(self.blocks):
                size, links = (now - then for now, then in zip(self.sums[-1], self.sums[begin]))
                if 2 * links >= size or noise == "labels" and size < LABEL_CHARS and says_little(self.blocks[begin:], HEADINGS):
                    del self.blocks[begin:], self.sums[begin + 1:]

    def _start(self, tag: str) -> None:
        """End the elements that the start of ``tag`` does not leave open."""
        keep = len(self.stack)
        for ends, shields in filter(None, (SIBLINGS.get(tag), ({"p"}, P_SHIELDS) if tag in ENDS_P else None)):
            shield = self._last(shields)
            for end in ends:
                open_ones = self.opened.get(end, [])
                if open_ones and open_ones[-1] > shield:
                    keep = min(keep, open_ones[bisect_right(open_ones, shield)])
        self._shut(keep)

    def _read(self, html: str) -> None:
        held, at, link, links, element = [], 0, False, 0, ""

        def flush() -> None:
            nonlocal links
            if held:
                text = " ".join(unescape("".join(held)).split())
                if text:
                    place = self.stack[-1][1] if self.stack else 0
                    self.blocks.append(Block(place, text, min(links, len(text)), element))
                    size, linked = self.sums[-1]
                    self.sums.append((size + len(text), linked + self.blocks[-1].links))
                held.clear()
                links = 0

        end, last = len(html), html.rfind(">") + 1
        while at < end:
            found = TOKEN.search(html, at, last) if at < last else None
            noise = bool(self.stack) and self.stack[-1][2] is True
            if not noise:
                # What follows the last tag may break off within another.
                held.append(html[at:found.start()] if found else UNFINISHED.split(html[at:], maxsplit=1)[0])
                if link:
                    links += len(" ".join(unescape(held[-1]).split()))
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found.groups()
            if not tag:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    break
                continue
            tag = tag.lower()
            if tag == "a":
                link = not closing and HREF.search(attributes) is not None
            if tag == "br":
                held.append(" ")
            elif tag in RAW:
                if not closing and not attributes.endswith("/"):
                    close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                    at = close.end() if close else end
            elif closing:
                if tag not in INLINE:
                    flush()
                    element = ""
                shields = SIBLINGS[tag][1] if tag in SIBLINGS else P_SHIELDS if tag == "p" else ()
                open_one = self._last([tag])
                if open_one > self._last(shields):
                    self._shut(open_one)
            else:
                block = tag not in INLINE
                if block:
                    flush()
                    element = tag
                    self._start(tag)
                _, place, noise, _ = self.stack[-1] if self.stack else ("", 0, False, 0)
                noise = noise is True
                hidden = noise or _is_noise(tag, attributes)
                if tag not in VOID and (block or hidden):
                    if tag in CONTAINERS and not noise:
                        place = self._container(place, _step(tag, attributes))
                    self.opened.setdefault(tag, []).append(len(self.stack))
                    self.stack.append((tag, place, hidden, len(self.blocks)))
        flush()
        self._shut(0)

    def way(self, place: int) -> list[int]:
        """Containers from the page down to this one."""
        way = [place]
        while way[-1]:
            way.append(self.above[way[-1]])
        return way[::-1]

    def path(self, place: int) -> str:
        return ">".join(self.steps[p] for p in self.way(place))

    def find(self, path: str) -> int | None:
        """The container of a path, if the page has one."""
        place = 0
        for step in path.split(">")[1:]:
            place = self.known.get((place, step))
            if place is None:
                return None
        return place

    def weights(self) -> list[int]:
        """Characters of text in each container, added up the tree once."""
        weights = [0] * len(self.steps)
        for block in self.blocks:
            weights[block.place] += len(block.text)
        for place in range(len(weights) - 1, 0, -1):
            weights[self.above[place]] += weights[place]
        return weights

    def text(self, place: int) -> str:
        inside = [False] * len(self.steps)
        inside[place] = True
        for p in range(place + 1, len(inside)):
            inside[p] = inside[self.above[p]]
        return "\n".join(b.text for b in self.blocks if inside[b.place])


def says_little(blocks: list[Block], telling: set[str]) -> bool:
    """Whether blocks around an article are mostly links, or labels without a
    sentence or an element of the ``telling`` tags."""
    size = sum(len(b.text) for b in blocks)
    return 2 * sum(b.links for b in blocks) >= size or size < LABEL_CHARS and not any(
        b.tag in telling or SENTENCE.search(b.text) for b in blocks)


def best_container(page: Page) -> int:
    """The outermost container of a page's article.

    The deepest container with most of the page's text lies in the article.  An
    article element around it is taken whole.  Containers further out, up to a
    main element, are taken as long as they add more than links and labels."""
    weights = page.weights()
    # Containers with most of the text lie in each other.
    way = page.way(max((p for p, w in enumerate(weights) if 2 * w > weights[0]), default=0))
    tags = [page.steps[place].split(".")[0] for place in way]
    best = tags.index("article") if "article" in tags else len(way) - 1
    last = tags.index("main") if "main" in tags else best if "article" in tags else 0
    # Where the containers off the way leave it.
    leaves = [0] * len(page.steps)
    depth = {place: i for i, place in enumerate(way)}
    for place in range(1, len(leaves)):
        leaves[place] = depth.get(place, leaves[page.above[place]])
    added: dict[int, list[Block]] = {}
    for block in page.blocks:
        added.setdefault(leaves[block.place], []).append(block)
    for i in range(best - 1, last - 1, -1):
        if i in added and not says_little(added[i], HEADINGS | {"p"}):
            best = i
    return way[best]


def article_text(html: str | None, winners: list[str], ruling: str | None = None) -> str:
    """Text of the container that the host rules, if it holds most of the page's
    text; else of the page's own, or the widest of the host's winning ones around it."""
    page = Page(html)
    weights = page.weights()

    def holds_most(path: str) -> int | None:
        place = page.find(path)
        return place if place is not None and 2 * weights[place] > weights[0] else None
    if ruling and (place := holds_most(ruling)) is not None:
        return page.text(place)
    # Containers with most of the text lie in each other, and outer ones are numbered first.
    around = [place for path in winners if (place := holds_most(path)) is not None]
    return page.text(min([best_container(page), *around]))


def own_path(html: str | None) -> str:
    """What a page votes for."""
    page = Page(html)
    return page.path(best_container(page))


def host_of(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, winners, ruling): the container paths that the pages of a host vote
    for, and the one that most of them do, if any."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": [own_path(h) for h in batch["html"]]})
    votes = (pages.select(host_of("url").alias("host"), "html").mapInPandas(vote, "host string, path string")
             .where("path != ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    pages_of_host = F.sum("votes").over(Window.partitionBy("host"))
    share = F.col("votes") / F.col("all")
    rules = (share > RULING_SHARE) & (F.col("all") >= RULED_PAGES)
    return (votes.withColumn("all", pages_of_host).where(share >= WINNING_SHARE)
            .groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("winners"),
                                 F.max(F.when(rules, F.col("path"))).alias("ruling")))


def extract_articles(pages: DataFrame) -> DataFrame:
    """(row, text) for every page (url, html, ...); ``row`` holds its columns.

    A page without html, or without text outside menus and the like, has the
    empty text.  A page without url votes with all others that have none."""
    winners = bounded_broadcast(materialize(host_paths(pages), "host-paths"))
    rows = whole_rows(pages).withColumn("host", host_of("row.url")).join(winners, "host", "left").select(
        "row", "winners", "ruling")

    @F.pandas_udf("string")
    def text(html: pd.Series, paths: pd.Series, ruling: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, [] if p is None else list(p), r) for h, p, r in zip(html, paths, ruling)],
                         dtype=object)
    return rows.select("row", text("row.html", "winners", "ruling").alias("text"))
