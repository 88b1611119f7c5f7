"""The article of a web page, found by text-to-tag ratios.

A streaming parser cuts a page into lines, one per block of text, and notes how
many tags came with each. Characters per tag are high in an article and low in
menus and lists of links. A Gaussian smooths these ratios along the page, and
lines above the threshold form clusters. The element that holds most of the
clustered text is the article; all its blocks are kept, short ones too, except
those inside menus, adverts, forms, comments and the like.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnkit.spec import read_table

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "aside audio button canvas dialog footer form head header iframe menu nav noscript object script search select style svg template textarea"
    " title video".split()
)
#: Words in an element's class or id, and roles, that mark other parts of a page.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright dialog disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter"
    " notice notification overlay pager pagination popup promo promotion recommended related replies respond search share sharing sidebar"
    " signup skip social sponsor sponsored subscribe subscription toolbar topbar widget".split()
)
#: Names such as "has-sidebar" describe the page, not the element.
NOT_OWN_NAME = frozenset(["has", "no", "with", "without", "is", "not"])

SIGMA, REACH = 1.0, 3
THRESHOLD = 0.5  # in standard deviations of the smoothed ratios


class Line(NamedTuple):
    text: str
    tags: int
    element: int
    heading: bool


def _named_left_out(tag: str, attrs: dict[str, str | None]) -> bool:
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''} {attrs.get('role') or ''}".split()
    if tag in ("article", "main"):
        return any(name.lower() in LEFT_OUT_NAMES for name in names)
    for name in names:
        words = re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()
        words = re.split(r"[^a-z]+", words)
        if words[0] not in NOT_OWN_NAME and not LEFT_OUT_NAMES.isdisjoint(words):
            return True
    return False


class PageLines(HTMLParser):
    """The lines of a page and its tree of elements, gathered while it streams through.

    Elements are numbered in page order, so the elements inside element ``k``
    are those from ``k`` to ``last[k]``.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.tags, self.parent, self.last, self.left_out = ["html"], [0], [0], [False]
        self._open, self._counts = [0], Counter()
        self._text: list[str] = []
        self._tags = 0
        self.feed(html)
        self.close()
        self._end_line()
        while self._open:
            self._pop()

    # Like browsers, take an unfinished tag or comment to reach to the end of the page. The inherited
    # methods would look for its end again at every later sign.
    def parse_starttag(self, i: int) -> int:
        return super().parse_starttag(i) if self.rawdata.find(">", i) >= 0 else len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        return super().parse_endtag(i) if self.rawdata.find(">", i) >= 0 else len(self.rawdata)

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def parse_pi(self, i: int) -> int:
        return self.parse_html_declaration(i)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            at = self._open[-1]
            heading = any(self._counts[h] for h in HEADINGS)
            self.lines.append(Line(text, self._tags, at, heading))
            self._tags = 0
        self._text.clear()

    def _pop(self) -> None:
        element = self._open.pop()
        self._counts[self.tags[element]] -= 1
        self.last[element] = len(self.tags) - 1

    def _close(self, tag: str) -> None:
        while self._counts[tag] and self.tags[self._open[-1]] != tag:
            self._pop()
        if self._counts[tag]:
            self._pop()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in BLOCKS:
            self._end_line()
            self._close("p")  # a paragraph ends where the next block starts
        if tag in ("td", "th"):
            self._text.append(" ")
        if tag in VOID:
            return
        attrs, inside = dict(attributes), self._open[-1]
        if tag in ("html", "body"):
            left_out = False
        elif tag == "header" and self._counts["article"]:
            left_out = self.left_out[inside]  # the article's own header holds its title
        elif tag == "main" or tag == "article" and not self._counts["aside"]:
            # Some pages put everything into one form or never close their menu.
            left_out = _named_left_out(tag, attrs) or self._counts["article"] > 0 and self.left_out[inside]
        else:
            hidden = "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style") or "") is not None
            named = _named_left_out(tag, attrs)
            if named and self._counts["article"] and "header" in f"{attrs.get('class')} {attrs.get('id')}".lower():
                named = False
            left_out = self.left_out[inside] or tag in LEFT_OUT or hidden or named
        self._open.append(len(self.tags))
        self._counts[tag] += 1
        self.tags.append(tag)
        self.parent.append(inside)
        self.last.append(0)
        self.left_out.append(left_out)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self._end_line()
        if tag not in ("html", "body"):  # text may follow them
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.left_out[self._open[-1]]:
            self._text.append(data)


def smoothed(ratios: list[float]) -> list[float]:
    """The ratios under a Gaussian whose weights add up to 1 at the ends too."""
    kernel = [math.exp(-(d * d) / (2 * SIGMA * SIGMA)) for d in range(REACH + 1)]
    out = []
    for k in range(len(ratios)):
        around = range(max(0, k - REACH), min(len(ratios), k + REACH + 1))
        out.append(sum(kernel[abs(j - k)] * ratios[j] for j in around) / sum(kernel[abs(j - k)] for j in around))
    return out


def clustered(lines: list[Line]) -> list[bool]:
    """Whether each line belongs to a cluster of high text-to-tag ratios."""
    ratios = smoothed([len(line.text) / max(1, line.tags) for line in lines])
    mean = sum(ratios) / len(ratios)
    threshold = THRESHOLD * math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios))
    return [r >= threshold for r in ratios]


def article_element(page: PageLines, content: list[bool]) -> int:
    """The element that holds the article.

    That is the outermost ``article`` (else ``main``) with most clustered text.
    A page without either gets the innermost element with over half of that
    text, grown outwards while this adds only headings and clustered lines.
    """
    weight, strange = [0] * len(page.tags), [0] * len(page.tags)
    for line, is_content in zip(page.lines, content):
        weight[line.element] += len(line.text) if is_content else 0
        strange[line.element] += not is_content and not line.heading
    for k in range(len(page.tags) - 1, 0, -1):
        weight[page.parent[k]] += weight[k]
        strange[page.parent[k]] += strange[k]
    for tag in ("article", "main"):
        found = [k for k, t in enumerate(page.tags) if t == tag and weight[k]]
        if found:
            return max(found, key=lambda k: (weight[k], -k))
    k = max(k for k, w in enumerate(weight) if 2 * w > weight[0] or k == 0)
    while k and strange[page.parent[k]] == strange[k]:
        k = page.parent[k]
    return k


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line. A null page has none."""
    page = PageLines(html or "")
    if not page.lines:
        return ""
    region = article_element(page, clustered(page.lines))
    return "\n\n".join(line.text for line in page.lines if region <= line.element <= page.last[region])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch["html"]]
        yield pa.record_batch({
            "page_id": batch["page_id"].cast(pa.int64()), "url": batch["url"].cast(pa.string()), "text": pa.array(texts, pa.string()),
            "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        })


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per row of ``pages``, repeated rows included.

    White space inside a block becomes one space. Pages without an article, null
    and empty ones get an empty text. Columns other than ``page_id``, ``url``
    and ``html`` are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page in the pages table."""
    return extract_articles(read_table(spark, root, "pages"))
