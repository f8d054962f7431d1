"""The main text of web pages, without the page around it.

Every run of text between block tags is a paragraph. It earns points for its
length and its commas and passes them to its ancestors, less with each step up;
an element's points shrink with the share of its text that is links. The best
element is the container, and what stands beside it is kept if it reads like
text, too. On pages that mark their ``article`` (or else ``main``), only marked elements
compete, the best one counts as a whole, and nothing beside it does.

Menus, page headers and footers, side bars, notices, adverts, forms, scripts, styles
and reader comments are left out wherever they stand, by their tags, roles and class
names.

Defined results: a null or empty page, or one without a main text, gives an empty
text; broken markup is closed as browsers do; rows are independent, so repeated
rows and very long pages need no shuffle; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never hold main text, by tag, by role and by the words of a class name or id.
LEFT_OUT_TAGS = frozenset("""aside button canvas datalist dialog footer form head header iframe input math menu nav noembed
    noframes noscript object option script select style svg template textarea title""".split())
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
LEFT_OUT_WORDS = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
# A class such as "with-sidebar" describes the page, not the element.
DESCRIBES = frozenset("has is no with without".split())
PAGE_TAGS = frozenset("body html main".split())

BLOCKS = frozenset("""html address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split())
PARAGRAPHS = frozenset("dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element ends an open one of these kinds, up to the nearest list or table.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "tbody": ("tbody", "thead", "tr", "td", "th"), "tfoot": ("tbody", "thead", "tr", "td", "th"), "option": ("option",)}
NESTS = frozenset("dl menu ol table ul".split())
CELLS = frozenset("table td th caption template object".split())

COMMAS = re.compile("[,،、，]")
CHARS_PER_POINT, MOST_LENGTH_POINTS = 100, 3
LINK_SHARE = 0.5  # a sibling with a larger share of links is a list of links
SIBLING_SHARE = 0.2  # a sibling article needs so much of the best one's points


class Element:
    __slots__ = ("tag", "parent", "left_out", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None = None, left_out: bool = False) -> None:
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def upwards(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent

    def link_share(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def score(self) -> float:
        return self.points * (1 - self.link_share())


def is_left_out(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in LEFT_OUT_TAGS:
        return True
    values = {name: value.lower() for name, value in attributes if value}
    if tag in PAGE_TAGS:
        return False
    if values.get("role") in LEFT_OUT_ROLES:
        return True
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = re.findall("[a-z]+", name)
        if words and words[0] not in DESCRIBES and not LEFT_OUT_WORDS.isdisjoint((words[0], words[-1])):
            return True
    return False


class Page(HTMLParser):
    """The elements and paragraphs of one page."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("html")]
        self.links = 0
        self.run: list[str] = []  # text since the last block tag
        self.run_links = 0
        self.paragraphs: list[tuple[Element, str]] = []
        self.feed(html)
        self.close()
        self.end_paragraph()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.run.append(" ")
        if tag == "a":
            self.links += 1
        if tag in BLOCKS:
            self.end_paragraph()
            self.close_nearest(("p",), CELLS)
            self.close_nearest(ENDS.get(tag, ()), NESTS)
        left_out = is_left_out(tag, attributes)
        if (tag in BLOCKS or left_out) and tag not in VOID:
            self.open.append(Element(tag, self.open[-1], left_out or self.open[-1].left_out))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.end_paragraph()
        self.close_nearest((tag,), frozenset() if tag in CELLS else CELLS)

    def close_nearest(self, tags: tuple[str, ...], fence: frozenset[str]) -> None:
        """Close the nearest open element of ``tags`` and all inside it, unless one of ``fence`` is nearer."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                del self.open[place:]
                return
            if self.open[place].tag in fence:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self.run.append(data)
            self.run_links += len(data) if self.links else 0

    def end_paragraph(self) -> None:
        """Close the text since the last block tag and credit it to the elements around it."""
        text = " ".join("".join(self.run).split())
        if text:
            owner = next(element for element in reversed(self.open) if element.tag in BLOCKS)
            self.paragraphs.append((owner, text))
            points = 1 + len(COMMAS.findall(text)) + min(len(text) / CHARS_PER_POINT, MOST_LENGTH_POINTS)
            steps = 0 if owner.tag not in PARAGRAPHS else -1
            for step, element in enumerate(owner.upwards(), steps):
                element.chars += len(text)
                element.link_chars += min(self.run_links, len(text))
                element.points += points / (1 if step <= 0 else 2 if step == 1 else 3 * step) if step >= 0 else 0
        self.run, self.run_links = [], 0


def main_text(html: str | None) -> str:
    """The paragraphs of the main text, one per line."""
    paragraphs = Page(html or "").paragraphs
    elements = list({element: None for owner, _ in paragraphs for element in owner.upwards()})
    marked = [e for e in elements if e.tag == "article"] or [e for e in elements if e.tag == "main"]
    best = max(marked or elements, key=Element.score, default=None)
    if marked:
        kept = {[e for e in best.upwards() if e.tag == best.tag][-1]}
    elif best is None or best.link_share() > LINK_SHARE:
        return ""
    else:
        beside = [e for e in elements if e.parent is best.parent and e.link_share() <= LINK_SHARE]
        kept = {best, *(e for e in beside if e.tag in PARAGRAPHS or e.score() >= SIBLING_SHARE * best.score())}
    return "\n".join(text for owner, text in paragraphs if not kept.isdisjoint(owner.upwards()))


def extract(html: Column | str) -> Column:
    """The main text of a page; never null."""
    @F.arrow_udf(T.StringType())
    def of_pages(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return of_pages(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
