"""Extract the main text of web pages by scoring their element trees.

Elements that never hold an article (menus, forms, notices, adverts and the like) go
first, however long: by tag, or by a class name or id that says nothing else, unless
they stand around an article or its title. Every paragraph left gives points for its length and
its commas to the elements around it, fewer with each level, up to 30. An element's score
is discounted by the share of its text that is links. The best one is the
article's container; siblings that read like text are kept with it. Where a page
has one article element, or one surrounds the container, all of that is the
article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("blockquote dd li p pre td".split())
DROPPED = frozenset("""aside button canvas dialog embed footer form head iframe input map menu nav noscript object script select
    style svg template textarea title video audio""".split())
ARTICLES = frozenset(("article", "main"))
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
        "option": {"option"}}  # open elements that a start tag closes
CLOSED = frozenset("p li dt dd td th tr option".split())
HOLDERS = frozenset("ul ol dl table".split())  # no element is closed from inside these
PARAGRAPH_ENDS = frozenset("td th button object".split())  # and no paragraph from inside these
# Class names and ids made of these words alone mark what surrounds an article.
SURROUNDINGS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination
    popup promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget widgets""".split())
# Words of such names that only say where or how an element stands.
LAYOUT = frozenset("""area bar block bottom box container group header holder inner item items left list main outer page panel
    primary right secondary section site top wrap wrapper""".split())
COMMENTS = frozenset("comment comments disqus replies reply respond".split())  # never around an article
LEVELS = 30
SENTENCE = 80  # characters of text that make a block read like prose without a full stop
LINKED = 0.25  # share of link text from which an element does not read like an article
ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())


class Element:
    """``article`` is the outermost article around an element; ``open`` holds the outermost elements that a new tag inside may close."""

    __slots__ = ("tag", "parent", "parts", "dropped", "named", "score", "size", "linked", "commas", "depth", "article", "open")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, named: bool = False):
        self.tag, self.parent, self.parts, self.dropped, self.named = tag, parent, [], dropped, named
        self.score, self.size, self.linked, self.commas = 0.0, 0, 0, 0
        self.depth = parent.depth + 1 if parent else 0
        self.article = parent.article or (parent if parent.tag in ARTICLES else None) if parent else None
        self.open: dict[str, Element] = parent.open if parent else {}
        if tag in HOLDERS:
            self.open = {}
        elif tag in CLOSED and tag not in self.open:
            self.open = {**self.open, tag: self}
        if tag in PARAGRAPH_ENDS and "p" in self.open:
            self.open = {name: one for name, one in self.open.items() if name != "p"}


def _surrounds(tag: str, attributes: list[tuple[str, str | None]], inside: bool) -> tuple[bool, bool]:
    """Whether an element surely belongs to a page and not to its article, and whether its names say so."""
    if tag in DROPPED or tag == "header" and not inside:
        return True, False
    if tag in ("html", "body") or tag in ARTICLES and not inside:
        return False, False
    named = False
    for name, value in attributes:
        if name in ("class", "id") and value and tag not in HEADINGS:
            for one in value.split():
                words = set(re.findall(r"[^\W\d_]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", one).lower())) - LAYOUT
                if words and words <= COMMENTS:
                    return True, False
                named = named or bool(words) and words <= SURROUNDINGS
        elif name == "role" and value and value.lower() in ROLES or name == "hidden":
            return True, False
    return False, named


class Tree(HTMLParser):
    """Element tree of a page; text inside dropped elements is left out."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.within = Counter(["html"])  # tags of the open elements
        self.feed(page)
        self.close()

    def _leave(self, one: Element) -> None:
        """Close ``one`` and all that is open inside it; the root stays."""
        while one.parent is not None and self.at is not one.parent:
            self.within[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag, attributes):
        ends = ENDS.get(tag) or ({"p"} if tag in BLOCKS and tag != "br" else ())
        left = [self.at.open[name] for name in ends if name in self.at.open]
        if left:
            self._leave(min(left, key=lambda one: one.depth))
        dropped, named = _surrounds(tag, attributes, self.at.article is not None or self.at.tag in ARTICLES)
        element = Element(tag, self.at, self.at.dropped or dropped, named)
        self.at.parts.append(element)
        if tag not in VOID:
            self.at = element
            self.within[tag] += 1

    def handle_endtag(self, tag):
        if self.within[tag]:
            one = self.at
            while one.tag != tag:
                one = one.parent
            self._leave(one)

    def handle_data(self, data):
        if not self.at.dropped:
            self.at.parts.append(data)


def _walk(root: Element) -> list[Element]:
    """All elements that are kept, parents first."""
    order, waiting = [], [root]
    while waiting:
        one = waiting.pop()
        order.append(one)
        waiting += [part for part in one.parts if not isinstance(part, str) and not part.dropped]
    return order


def _text(root: Element) -> str:
    """Text in page order, with one space for any white space and between blocks."""
    out, waiting = [], [root]
    while waiting:
        one = waiting.pop()
        if isinstance(one, str):
            out.append(one)
        elif not one.dropped:
            edge = [" "] if one.tag in BLOCKS else []
            waiting += [*edge, *reversed(one.parts), *edge]
    return " ".join("".join(out).split())


def _density(one: Element) -> float:
    return one.linked / one.size if one.size else 0.0


def _reads(one: Element) -> bool:
    """Whether an element beside the article's container reads like a part of the article, however long that is."""
    if one.tag in HEADINGS:
        return True
    if one.tag not in BLOCKS or _density(one) >= LINKED:
        return False
    return one.tag in PARAGRAPHS | HOLDERS or one.size >= SENTENCE or not one.linked and bool(re.search(r"[.!?…。！？]", _text(one)))


def main_text(page: str | None) -> str:
    """Text of the article of a page; empty without any."""
    root = Tree(page or "").root
    order = _walk(root)
    titled = set()  # elements around an article or its title
    for one in reversed(order):
        if one.tag in ARTICLES or one.tag == "h1" or one in titled:
            titled.add(one.parent)
        for part in one.parts:
            if isinstance(part, str):
                text = part.strip()
                one.size += len(text)
                one.commas += text.count(",")
            elif not part.dropped:
                one.size += part.size
                one.commas += part.commas
                one.linked += part.linked
        if one.tag == "a":
            one.linked = one.size
        one.dropped = one.named and (one not in titled or _density(one) >= LINKED)
    order = _walk(root)
    for one in order:
        own = one.tag in PARAGRAPHS or one.tag not in HEADINGS and any(isinstance(x, str) and x.strip() for x in one.parts)
        if own and one.tag in BLOCKS and one.size:
            points = (1 + one.commas + min(one.size / 100, 3)) * (1 - _density(one))
            above, level = one.parent or one, 1
            while above is not None and level <= LEVELS:
                above.score += points / (1 if level == 1 else 2 if level == 2 else 3 * level)
                above, level = above.parent, level + 1
    best = max(order, key=lambda one: one.score * (1 - _density(one)))
    articles = [one for one in order if one.tag in ARTICLES and one.size]
    around = articles[0] if articles and all(one is articles[0] or one.article is articles[0] for one in articles) else best
    while around is not None and around.tag not in ARTICLES:
        around = around.parent
    if around is not None or best.parent is None or best.tag == "body":
        return _text(around or best)
    least = 0.2 * best.score
    kept = []
    for one in best.parent.parts:
        if isinstance(one, str) or one.dropped:
            continue
        if one is best or _reads(one) or one.score * (1 - _density(one)) >= least > 0:
            kept.append(_text(one))
    return " ".join(filter(None, kept))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: its id, address, ``text`` of the article and ``n_chars``.

    Null and blank pages, and pages of nothing but menus and the like, give an empty text. Markup need not be well
    formed. Repeated rows are read one by one, other columns ignored.
    """
    source = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(_extracted, f"id {kind}, url string, text string")
            .select(F.col("id").alias(page_id), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the ``pages`` table of ``folder``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
