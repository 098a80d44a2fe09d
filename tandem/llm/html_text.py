"""Main text of web pages, by the ratio of text to tags."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text stands on lines of its own.
BLOCKS = set("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr
ul""".split())
# Elements that may hold an article or something else as a whole.
REGIONS = set("article aside body div main section table td".split())
# Elements that never hold main text. A header does inside an article.
SKIPPED = set("""aside audio button canvas dialog embed footer form head iframe input menu nav noscript object script select
style svg template textarea title video""".split())
# Words in a class, id or role that name what surrounds an article.
SKIPPED_NAMES = set("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments cookie
cookies consent disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related
share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# A header named with one of these is the article's own.
ARTICLE_NAMES = set("article entry post story".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_NAMES = re.compile(r"[a-z]+")
# Characters a tag from which a line is text on any page, and beyond which more of them say nothing more.
TEXT_RATIO, FULL_RATIO = 20, 100


def surrounds(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Does a class, id or role name something that surrounds an article?

    Inside an article, only whole names count: `comments` does, `related-work` is a part of the article.
    Headings are not judged by their id there.
    """
    used = ("class", "role") if in_article and tag in HEADINGS else ("class", "id", "role")
    names = " ".join(v for k, v in attrs if v and k in used).lower()
    if in_article:
        return not SKIPPED_NAMES.isdisjoint(names.split())
    words = set(_NAMES.findall(names))
    return not (SKIPPED_NAMES - {"header"} if words & ARTICLE_NAMES else SKIPPED_NAMES).isdisjoint(words)


class _Lines(HTMLParser):
    """Collects a page's lines with the tags each took and the region it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, skipped, region, in an article
        self.often: Counter[str] = Counter()  # open elements by tag
        self.parents = [0]  # of each region; region 0 is the page
        self.sections: dict[int, int] = {}  # the region that all sections of a region share
        self.articles: set[int] = set()
        self.titles: set[int] = set()
        self.lines: list[tuple[str, int, int]] = []  # text, tags, region
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag == "p" or tag == "li":  # their end tags may be left out
            self.leave(tag, until=REGIONS | {"ul", "ol"})
        _, skipped, region, in_article = self.open[-1] if self.open else ("", False, 0, False)
        skipped = skipped or tag in SKIPPED or tag == "header" and not in_article
        if not skipped and tag not in ("html", "body", "article", "main", "h1"):
            skipped = surrounds(tag, attrs, in_article)
        if not in_article and (tag in REGIONS or tag == "h1"):
            region = self.region_of(tag, region)
        self.open.append((tag, skipped, region, in_article or tag in ("article", "main")))
        self.often[tag] += 1

    def region_of(self, tag: str, parent: int) -> int:
        """The region of an element outside articles: a new one, but sections side by side are parts of one."""
        if tag == "section" and parent in self.sections:
            return self.sections[parent]
        region = len(self.parents)
        self.parents.append(parent)
        if tag == "section":
            self.sections[parent] = region
        elif tag in ("article", "main"):
            self.articles.add(region)
        elif tag == "h1":
            self.titles.add(region)
        return region

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self.leave(tag)

    def leave(self, tag: str, until: set[str] = frozenset()) -> None:
        if not self.often[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.often.subtract(t for t, *_ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def content_threshold(ratios: np.ndarray) -> float:
    """Split values into a low and a high cluster; the middle between their means."""
    low, high = ratios.min(), ratios.max()
    for _ in range(50):
        middle = (low + high) / 2
        above = ratios >= middle
        if above.all() or not above.any():
            break
        new = ratios[~above].mean(), ratios[above].mean()
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian average of each value and its neighbours; the edges repeat."""
    reach = int(3 * sigma) or 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def common_region(regions: set[int], parents: list[int]) -> int:
    """The smallest region that holds all the given ones; a region's number is above its parent's."""
    held = set(regions)
    for region in range(len(parents) - 1, 0, -1):
        if len(held) == 1:
            break
        if region in held:
            held.remove(region)
            held.add(parents[region])
    return held.pop()


def main_text(html: str) -> str:
    """The article of a page: its lines in page order, blanks reduced, joined by line feeds.

    Text in an article or main element and the page's title are always kept. For the
    rest, lines get the ratio of their characters to the tags since the line before.
    The logarithms of the ratios, smoothed, fall into a low and a high cluster. On a
    page without an article element, the smallest region that holds all lines of the
    high cluster is the article. Otherwise each region with such a line is kept
    besides the article. What is kept is kept whole, with all regions inside: short
    paragraphs, headings, lists and tables too. Menus, notices, forms, comments and
    the like are left out by their elements and names whatever their ratio.
    """
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, _ in page.lines])
    ratios = smoothed(np.log(np.minimum(ratios, FULL_RATIO))).round(9)  # equal lines stay equal
    high = content_threshold(ratios)
    marked = any(region in page.articles for _, _, region in page.lines)
    if not marked:
        high = min(high, np.log(TEXT_RATIO))
    content = {region for (_, _, region), ratio in zip(page.lines, ratios) if ratio >= high} - page.titles
    if content and not marked:
        content = {common_region(content, page.parents)}
    content |= page.articles | page.titles
    for region, parent in enumerate(page.parents):
        if parent in content:
            content.add(region)
    return "\n".join(text for text, _, region in page.lines if region in content)


def extract(html: str | Column) -> Column:
    """Main text of an HTML column; null counts as empty and gives an empty text."""

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return run(F.coalesce(F.col(html) if isinstance(html, str) else html, F.lit("")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
