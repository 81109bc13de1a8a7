"""Main text of web pages by tag-path ratios.

Every text node has a path of tags from the root. Text length and punctuation
are summed per path and divided by the path's nodes, smoothed over neighbouring
paths, fused into one score and held against a threshold. The paths that pass
mark the content; the smallest element that holds them all is the main text, so its
short lines and headings stay, while menus, adverts and the like go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from statistics import mean, pstdev

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
UNREAD = set("head script style noscript template svg math iframe object canvas audio video "
             "nav button select textarea menu".split())
# Elements that hold none unless they are wrapped around the page's content.
ASIDE = set("header footer aside form dialog".split())
ARTICLE = {"article", "main"}
# How much more the text on a path with an <article> or <main> counts.
ARTICLE_BONUS = 2
IN_HEAD = set("title base link meta script style noscript template".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Words in class, id or role that mean page furniture if a name begins or ends with one.
FURNITURE = re.compile(
    r"ads?|adverts?|advertis\w+|banners?|sponsor(?:s|ed|ship)?|promo(?:s|ted|tions?)?|nav|navbar|navigation|menu|breadcrumbs?|"
    r"header|masthead|footer|sidebar|aside|widgets?|cookies?|consent|notices?|alerts?|gdpr|popup|modal|overlay|"
    r"comments?(?:list|thread|form|area|box)?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|signup|"
    r"login|pagination|complementary|contentinfo|search")
# Words that only say where or what kind of box it is.
PLACE = set("site page main top bottom left right global primary secondary post article list box bar block area "
            "section container wrapper inner link links item items button buttons form text".split())
# After one of these, a name speaks of furniture that stands elsewhere or not at all.
ELSEWHERE = set("has with without no".split())
# Heads of the page are furniture, those of an article hold its headline.
HEADS = set("header masthead".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An open element of the left kind ends where one of the right kind begins.
ENDED_BY = {
    "p": set("p div ul ol dl table section article aside header footer nav main h1 h2 h3 h4 h5 h6 pre "
             "blockquote form hr figure address details fieldset".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option", "optgroup"},
}
# Parts of a text: the main text is at least the element around one.
PARTS = set("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd".split())
MARKS = re.compile(r"[.,;:!?…。，]")


def means_furniture(names: str, in_article: bool) -> bool:
    for name in names.split():
        words = [word.lower() for word in NAME_WORD.findall(name)]
        if ELSEWHERE.isdisjoint(words):
            words = [word for word in words if word not in PLACE]
            if any(FURNITURE.fullmatch(word) and not (in_article and word in HEADS) for word in {*words[:1], *words[-1:]}):
                return True
    return False


class Element:
    """An open or closed element. ``path`` is the number of its tag path, ``block`` the
    element itself or the nearest around it that isn't inline."""

    __slots__ = ("tag", "parent", "order", "depth", "path", "in_article", "block", "unread", "furniture", "size", "read")

    def __init__(self, tag: str, parent: Element | None, order: int = 0, path: int = 0, named: str = ""):
        self.tag, self.parent, self.order, self.path = tag, parent, order, path
        self.depth = parent.depth + 1 if parent else 0
        around = bool(parent and parent.in_article)
        self.in_article = around or tag in ARTICLE
        self.block = parent.block if parent and tag in INLINE else self
        self.furniture = tag in ASIDE and not (around and tag in HEADS) or bool(
            named and (around or tag not in ("html", "body", "main", "article")) and means_furniture(named, around))
        self.unread = bool(parent and parent.unread) or tag in UNREAD or self.furniture and tag in INLINE
        self.size, self.read = 0, True


class Blocks(HTMLParser):
    """The page's text as blocks: (element, text), unread parts left out, furniture not yet."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = Element("", None)
        self.elements = [self.open]
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[Element, str]] = []
        self.parts: list[str] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.holder, text))
        self.parts = []

    def enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        path = self.paths.setdefault((self.open.path, tag), len(self.paths) + 1)
        self.open = Element(tag, self.open, len(self.elements), path, self.named(attrs))
        self.elements.append(self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open.tag == "head" and tag not in IN_HEAD:
            self.open = self.open.parent
        if tag in INLINE and tag in VOID:
            self.parts.append(" ")
            return
        if tag in INLINE:
            self.enter(tag, attrs)
            return
        self.flush()
        if tag in VOID:
            return
        if tag in ENDED_BY.get(self.open.block.tag, ()):
            self.open = self.open.block.parent
        self.enter(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    @staticmethod
    def named(attrs: list[tuple[str, str | None]]) -> str:
        return " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        at = self.open
        while at.parent and at.tag != tag:
            if tag in INLINE and at.tag not in INLINE:
                return
            at = at.parent
        if at.parent:
            self.open = at.parent

    def handle_data(self, data: str) -> None:
        if self.open.unread:
            return
        if not self.parts:
            self.holder = self.open.block
        self.parts.append(data)


def outside_furniture(elements: list[Element], blocks: list[tuple[Element, str]]) -> list[tuple[Element, str]]:
    """The blocks that no furniture holds. An element around the page's longest <article>
    or <main>, or without one around most of its text, is a wrapper and no furniture.
    ``elements`` are in page order, so parents come before their children."""
    for element, text in blocks:
        element.size += len(text)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
    longest = max((e for e in elements if e.tag in ARTICLE and e.size), key=lambda e: e.size, default=None)
    wrappers = set()
    at = longest
    while at:
        wrappers.add(at)
        at = at.parent
    for element in elements[1:]:
        wraps = element in wrappers or not longest and element.size * 2 > elements[0].size
        element.read = element.parent.read and (wraps or not element.furniture)
    return [(element, text) for element, text in blocks if element.read]


def path_scores(blocks: list[tuple[Element, str]]) -> dict[int, float]:
    """Fused ratio of each tag path: characters per node times punctuation per
    node, each smoothed over the path before and after it, with a bonus in an article."""
    length: dict[int, list[int]] = {}
    for element, text in blocks:
        sums = length.setdefault(element.path, [0, 0, 0, ARTICLE_BONUS if element.in_article else 1])
        sums[0] += 1
        sums[1] += len(text)
        sums[2] += len(MARKS.findall(text))
    nodes = list(length.values())

    def smooth(ratios: list[float]) -> list[float]:
        around = [ratios[0], *ratios, ratios[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(around, around[1:], around[2:], strict=False)]

    text = smooth([s[1] / s[0] for s in nodes])
    marks = smooth([s[2] / s[0] for s in nodes])
    return {path: t * (1 + m) * sums[3] for (path, sums), t, m in zip(length.items(), text, marks, strict=True)}


def article_of(blocks: list[tuple[Element, str]]) -> Element:
    """The smallest element that holds all blocks on paths over the threshold
    (the deviation of the scores, at most their mean)."""
    scores = path_scores(blocks)
    least = min(mean(scores.values()), pstdev(scores.values()))
    content = [element for element, _ in blocks if scores[element.path] >= least]
    # What holds the first and the last of them in page order holds all.
    common, last = min(content, key=lambda e: e.order), max(content, key=lambda e: e.order)
    while common is not last:
        if common.depth >= last.depth:
            common = common.parent
        else:
            last = last.parent
    while common.tag in PARTS:
        common = common.parent
    return common


def held_by(root: Element, elements: list[Element]) -> set[Element]:
    """``root`` and all elements in it."""
    held = {root}
    for element in elements[root.order + 1:]:
        if element.parent in held:
            held.add(element)
    return held


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = outside_furniture(parser.elements, parser.blocks)
    if not blocks:
        return ""
    held = held_by(article_of(blocks), parser.elements)
    return "\n".join(text for element, text in blocks if element in held)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page.

    A null or empty page, and one without text outside its furniture, gives an
    empty text. Markup may be cut off or left open; very long and deeply
    nested pages take time in step with their length. Repeated rows give a row
    each. Other columns are not read.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html) for html in batch["html"]])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every web page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
