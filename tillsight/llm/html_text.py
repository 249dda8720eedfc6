"""Main text of web pages, found by the ratio of text to tags."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillsight.llm.common import add_columns, read_table

#: Elements that never hold an article's text.
SKIPPED = frozenset("""
    aside button canvas datalist dialog footer head header iframe menu noscript object script select style svg template
    textarea video audio""".split())
#: Words in a class, id or role that mark such parts in other elements.
MARKS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies discussion disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notices popup promo promoted promotion recommended related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say nothing about what an element holds. A name of marks and these alone leaves no doubt.
PLAIN_WORDS = frozenset("""
    a area articles bar block body bottom box btn button buttons by card container content footer form group holder icons
    id in inline inner item items js left link links list main module outer panel post posts right row section site slot
    stories the thread title top unit user wrap wrapper""".split())
#: Elements that start a new line of text.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr
    ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end another element's end tag may not skip over, and that may be a content region.
REGIONS = frozenset("article body center div html main section table td".split())
#: Width in lines of the smoothing of text-to-tag ratios.
SIGMA = 1.0
#: Characters for each tag, at least, in a part outside any article that is to be read all the same.
LEAST_RATIO = 20
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: In place of the number of a part: text that is never read.
NEVER = -1


class _Place(NamedTuple):
    """Where text stands: the innermost region and part, and whether in an article, a title or a link."""

    region: int = 0
    part: int = 0
    article: bool = False
    title: bool = False
    link: bool = False


@dataclass
class _Part:
    """A marked element, or an article in one, with the size of the text that lies in no part further in."""

    around: int
    article: bool
    preferred: bool  # lies in an article or main element that no mark is around
    doubtful: bool  # its name may as well describe what the article is about
    menu: bool
    chars: int = 0
    link_chars: int = 0
    tags: int = 1


class _Lines(HTMLParser):
    """Turns parser events into ``lines``: (pieces of text with their part, tags passed since the last line, place).

    Nothing is dropped yet but elements that never hold text. ``regions`` and
    ``parts`` lead from each element to the one around it, so nesting of any
    depth takes memory in proportion to the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[tuple[int, str]], int, _Place]] = []
        self.open: list[tuple[str, _Place]] = []
        self.counts: Counter[str] = Counter()  # open elements by name
        self.regions = [0]  # the region around each region
        self.parts: dict[int, _Part] = {}
        self.text: list[tuple[int, str]] = []
        self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        """Skip the parser's count of lines and columns, which nothing here asks for."""
        return j

    def place(self) -> _Place:
        return self.open[-1][1] if self.open else _Place()

    def flush(self) -> None:
        if self.text:
            self.lines.append((self.text, self.tags, self.place()))
            self.tags = 0
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
            if tag != "body":
                self.leave("p")
            if tag in ("li", "tr"):
                self.leave(tag)
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in VOID:
            if self.place().part > 0:
                self.parts[self.place().part].tags += 1
            return
        region, part, article, title, link = self.place()
        if part != NEVER:
            top = tag in ("html", "body")
            holds = tag in ("article", "main")
            if tag in SKIPPED or attrs and not holds and not top and self.hidden(attrs):
                part = NEVER
            elif holds and not part:
                article = True
            elif not top:
                sure, doubtful = (True, False) if tag in ("form", "nav") else self.marked(attrs) if attrs else (False, False)
                if sure or doubtful or holds:
                    number = len(self.parts) + 1
                    self.parts[number] = _Part(part, holds and not sure, article, doubtful and not holds, tag == "nav")
                    part = number
                elif part:
                    self.parts[part].tags += 1
        if tag in REGIONS:
            self.regions.append(region)
            region = len(self.regions) - 1
        self.open.append((tag, _Place(region, part, article, title or tag == "h1", link or tag == "a")))
        self.counts[tag] += 1

    @staticmethod
    def marked(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether a class, id or role marks the element for certain, and whether one might."""
        doubtful = False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for label in value.split():
                    words = {word.lower() for word in _WORD.findall(label)}
                    if not MARKS.isdisjoint(words):
                        if words <= MARKS | PLAIN_WORDS:
                            return True, False
                        doubtful = True
        return False, doubtful

    @staticmethod
    def hidden(attrs: list[tuple[str, str | None]]) -> bool:
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True
        return False

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag``, unless that lies outside the current region."""
        if not self.counts[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name == tag:
                self.counts.subtract(name for name, _ in self.open[k:])
                del self.open[k:]
                return
            if name in REGIONS and tag not in REGIONS and tag not in SKIPPED:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        place = self.place()
        if place.part != NEVER:
            self.text.append((place.part, data))
            if place.part:
                part = self.parts[place.part]
                size = len(data.strip())
                part.chars += size
                part.link_chars += size * place.link

    def read(self, kept: dict[int, bool]) -> list[tuple[str, int, int, bool, bool]]:
        """Lines as (text, tags, region, in an article, in a title), without parts that are not ``kept``."""
        out = []
        tags = 0
        for pieces, passed, place in self.lines:
            tags += passed
            line = " ".join("".join(text for part, text in pieces if part in kept).split())
            if line:
                inside = place.article or any(kept.get(part, False) for part, _ in pieces)
                out.append((line, tags, place.region, inside, place.title))
                tags = 0
        return out

    def kept_parts(self) -> dict[int, bool]:
        """Parts that are read, and whether each lies in an article; 0 stands for text in no part.

        Besides the parts around the content these are articles in them, and within an
        article what is marked by a doubtful name and is not mostly links.
        """
        kept = {0: False}
        around = self.around_content(self.read({0: False}))
        for number, part in self.parts.items():  # outer ones come first
            if part.around in kept and (number in around or part.article or part.doubtful and 2 * part.link_chars <= part.chars and (
                    part.preferred or kept[part.around])):
                kept[number] = part.article or part.preferred or kept[part.around]
        return kept

    def around_content(self, lines: list[tuple[str, int, int, bool, bool]]) -> set[int]:
        """Marked elements that hold the article itself, such as a form around the whole page.

        They do if an article in them outweighs all text outside, or if no line
        outside comes near their ratio of text to tags. Where an article or main
        element outside has text, only marked elements within it can, and only
        if they hold nearly all of its text.
        """
        found = sum(len(text) for text, *_, inside, _ in lines if inside)
        for articles in (True, False):
            parts = {n: p for n, p in self.parts.items() if p.chars and p.preferred >= (found > 0) and (p.article if articles else (
                not p.menu and p.chars >= max(LEAST_RATIO * p.tags, 5 * found)))}
            if not parts:
                continue
            best = max(parts, key=lambda n: parts[n].chars)
            ratio = 0.5 * parts[best].chars / parts[best].tags
            if articles and sum(len(text) for text, *_ in lines) >= parts[best].chars:
                continue
            if any(len(text) >= ratio * max(1, tags) for text, tags, _, inside, _ in lines if not articles or inside):
                continue
            chain = [best]
            while self.parts[chain[-1]].around:
                chain.append(self.parts[chain[-1]].around)
            chain.reverse()
            if not articles:  # parts further in than the first with content stay out
                chain = chain[:1 + next(k for k, n in enumerate(chain) if 2 * self.parts[n].chars >= ratio * self.parts[n].tags)]
            return set(chain)
        return set()

    def region_around(self, places: list[int]) -> int:
        """The innermost region that holds all the given ones: regions are numbered in page order, so the outer two decide."""
        low, high = min(places), max(places)
        while high > low:
            high = self.regions[high]
        while low != high:
            if low > high:
                low = self.regions[low]
            else:
                high = self.regions[high]
        return low


def smooth(values: list[float], sigma: float = SIGMA) -> list[float]:
    """Gaussian average of each value and its neighbours within three ``sigma``."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-0.5 * (k / sigma) ** 2) for k in range(reach + 1)]
    out = []
    for i in range(len(values)):
        total = weight = 0.0
        for k in range(max(0, i - reach), min(len(values), i + reach + 1)):
            w = weights[abs(i - k)]
            total += w * values[k]
            weight += w
        out.append(total / weight)
    return out


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none.

    Each line has a ratio of characters to tags. Smoothed over neighbouring
    lines, those of at least half the mean form the content cluster. If most of
    it lies in article or main elements, these are the article, otherwise the
    innermost region that holds all of it and the page's title. Every line of
    the article is kept, short ones too.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    lines = parser.read(parser.kept_parts())
    if not lines:
        return ""
    ratios = smooth([len(text) / max(1, tags) for text, tags, *_ in lines])
    threshold = 0.5 * sum(ratios) / len(ratios)
    content = [line for line, ratio in zip(lines, ratios) if ratio >= threshold]
    if 2 * sum(len(text) for text, _, _, inside, _ in content if inside) >= sum(len(text) for text, *_ in content):
        return "\n".join(text for text, _, _, inside, _ in lines if inside)
    common = parser.region_around([region for _, _, region, *_ in content] + [
        region for _, _, region, _, title in lines if title])
    within = [False] * len(parser.regions)
    for region, around in enumerate(parser.regions):  # outer ones come first
        within[region] = region == common or region > common and within[around]
    return "\n".join(text for text, _, region, *_ in lines if within[region])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of the whole ``html`` in ``text``; a missing page has an empty one."""

    def make():
        return lambda batch: [pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())]

    return add_columns(pages, [StructField("text", StringType())], make)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every row of ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
