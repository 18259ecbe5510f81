"""Main text of web pages, from one pass over the parser's events.

The events give blocks of text (lines) with their share of tags.  Smoothing the
text-to-tag ratio along the page and marking long blocks where it is high finds
the prose; the least part of the page that holds all of it is the content, whole,
so that a short paragraph between long ones stays.  Articles count as one piece, and
if they hold most of the prose, text outside them is left out.  Menus, forms, notices and the like are
left out by their elements and class names wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text never belongs to an article.
LEFT_OUT = frozenset(
    "head title nav footer aside form script style noscript template button select textarea input iframe object svg canvas"
    " audio video menu dialog datalist".split()
)
#: Words in class, id and role that mark such parts; inside articles only as whole names.
NAMES = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|overlay|sidebar|side|widget"
    r"|comments?|replies|disqus|nav\w*|menu\w*|breadcrumbs?|footer|masthead|header|share|sharing|social|related|recommended"
    r"|newsletter|subscribe|signup|login|search|pagination|pager|skip|complementary|contentinfo|navigation)"
)
LEFT_OUT_NAME = re.compile(NAMES, re.IGNORECASE)
LEFT_OUT_PART = re.compile(rf"(?:^|[\s_-]){NAMES}(?=$|[\s_-])", re.IGNORECASE)
#: Names of the small parts that stand inside articles too.
LEFT_OUT_INSIDE = re.compile(
    r"(?:comments?|cookies?|ads?|advert|newsletter|share|social)[_-](?:list|area|section|thread|form|notice|banner|slot|unit|box|buttons|links)",
    re.IGNORECASE,
)
#: Names that say what a wrapper of the whole page has, not what it is.
LAYOUT_NAME = re.compile(r"(?:has|with|no|without|fixed|sticky)[_-]\S+", re.IGNORECASE)
#: Elements whose ids are made from titles.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
SECTIONS = frozenset("body main article section div td".split())
CONTENT = frozenset("main article".split())
#: Elements whose content does not end a paragraph around them.
HOLDERS = frozenset("ul ol menu dl table li dt dd th button object".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements whose end tag may be left out: what opens next ends them, up to the element that holds them.
ENDED_BY = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    **dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd"}), frozenset({"dl"}))),
    **dict.fromkeys(("td", "th"), (frozenset({"td", "th"}), frozenset({"table"}))),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " main menu nav ol p pre search section table ul li dt dd td th tr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _named_out(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether class, id or role mark an element as no part of the article."""
    given = {k: v for k, v in attrs if v}
    names = " ".join(n for n in f"{given.get('class', '')} {given.get('role', '')}".split() if not LAYOUT_NAME.fullmatch(n))
    own_id = given.get("id", "")
    if in_article and tag != "article":
        whole = names.split() + ([] if tag in TITLED else [own_id])
        return any(LEFT_OUT_INSIDE.fullmatch(name) or LEFT_OUT_NAME.fullmatch(name) and name.lower() != "header" for name in whole)
    if tag in TITLED:  # an id like "side-effects" is a title, one like "comments" a part of the page
        return bool(LEFT_OUT_PART.search(names)) or tag == "section" and bool(LEFT_OUT_NAME.fullmatch(own_id))
    return bool(LEFT_OUT_PART.search(f"{names} {own_id}"))


class PageBlocks(HTMLParser):
    """Collects blocks of text, each with its tags and the sections around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # element, left out, number of its section
        self.depth: Counter[str] = Counter()  # open elements by name
        self.sections: list[tuple[int, int]] = [(0, 0)]  # parent, outermost article around it or 0
        self.parts: list[str] = []
        self.tags = 1
        self.blocks: list[tuple[str, int, int]] = []  # text, tags, section

    def _section(self) -> int:
        return self.open[-1][2] if self.open else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, self._section()))
            self.tags = 1
        self.parts = []

    def _end_implied(self, tag: str) -> None:
        """End the paragraph, item, row or cell that an opening ``tag`` ends without an end tag."""
        if tag in ENDS_PARAGRAPH:
            self._end_last(frozenset({"p"}), SECTIONS | HOLDERS)
        if tag in ENDED_BY:
            self._end_last(*ENDED_BY[tag])

    def _end_last(self, ended: frozenset[str], holders: frozenset[str]) -> None:
        if not any(self.depth[tag] for tag in ended):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ended:
                for tag, _, _ in self.open[at:]:
                    self.depth[tag] -= 1
                del self.open[at:]
                return
            if self.open[at][0] in holders:
                return

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
            self._end_implied(tag)
        if tag in VOID:
            return
        section, out = self._section(), bool(self.open) and self.open[-1][1]
        article = self.sections[section][1]
        in_article = article > 0
        out = out or tag in LEFT_OUT or tag == "header" and not in_article
        if tag not in ("html", "body", "main") and (tag != "article" or in_article):
            out = out or _named_out(tag, attrs, in_article)
        if tag in SECTIONS:
            own = len(self.sections)
            self.sections.append((section, article or (own if tag in CONTENT else 0)))
            section = own
        self.open.append((tag, out, section))
        self.depth[tag] += 1

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self._end_block()
        while self.depth[tag]:  # elements left open inside end with this one
            ended = self.open.pop()[0]
            self.depth[ended] -= 1
            if ended == tag:
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)

    def close(self):
        super().close()
        self._end_block()

    def path(self, section: int) -> list[int]:
        """The sections around ``section`` from the page down to itself."""
        out = [section]
        while out[-1]:
            out.append(self.sections[out[-1]][0])
        return out[::-1]


def _smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, "edge"), weights / weights.sum(), "valid")


def main_text(html: str | None, sigma: float = 1.5) -> str:
    """The article's blocks in page order, one blank between them; empty if a page has none."""
    if not html:
        return ""
    page = PageBlocks()
    page.feed(html)
    page.close()
    if not page.blocks:
        return ""
    own = np.array([len(text) / tags for text, tags, _ in page.blocks])
    ratio = _smoothed(own, sigma)
    long = own >= own.mean() - 1e-9
    prose = long & (ratio >= ratio.mean() / 2)  # neither short blocks beside prose nor long ones far from it
    dense = [(len(text), section) for (text, _, section), d in zip(page.blocks, prose if prose.any() else long) if d]
    articles = {page.sections[section][1] for _, section in dense} - {0}
    in_articles = 2 * sum(n for n, section in dense if page.sections[section][1]) >= sum(n for n, _ in dense)
    if in_articles:
        held = articles
    else:  # a section of a single block is a paragraph, which belongs to the section around it
        blocks = Counter(section for _, _, section in page.blocks)
        held = articles | {page.sections[s][0] if blocks[s] == 1 else s for _, s in dense if not page.sections[s][1]}
    around = [page.path(section) for section in held]
    depth = sum(len(set(level)) == 1 for level in zip(*around))
    common = around[0][depth - 1]
    inside = {0} if common == 0 else set()
    for section in range(len(page.sections)):
        if section == common or page.sections[section][0] in inside:
            inside.add(section)
    return " ".join(text for text, _, section in page.blocks if section in inside and (page.sections[section][1] or not in_articles))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``text`` of every page, with its id and all other input columns but the markup.

    Null or empty markup gives an empty text.  An input column named ``text`` is replaced.
    """
    kept = pages.drop("text") if html_col != "text" else pages

    @F.pandas_udf("string")
    def extract(markup):
        return markup.map(main_text)

    return kept.withColumn("text", extract(F.coalesce(F.col(html_col), F.lit("")))).drop(*{html_col} - {"text"})
