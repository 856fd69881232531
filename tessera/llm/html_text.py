"""Main text of web pages by line-block distribution.

The page's markup is stripped into lines, one per block of text.  The lengths of the
lines are summed over a sliding window; the text lies between the places where that sum
surges and dives.  Lines of menus, adverts, forms, comments and the like have no length.
Where a page marks articles, the windows choose among them and a chosen one stays whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shipping import share_code

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody tfoot thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A start tag ends an open element of the first names, unless one of the last was opened after it.
_P_ENDS = ("p", "table td th button object")
ENDS = {tag: (frozenset(ended.split()), frozenset(barriers.split())) for tag, (ended, barriers) in {
    **dict.fromkeys(BLOCKS - {"body", "head", "html", "caption", "legend"}, _P_ENDS),
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "tr": ("tr", "table"), "tbody": ("thead tbody", "table"), "tfoot": ("thead tbody", "table")}.items()}
#: Elements that never hold main text, and those that don't outside an article.
NEVER = frozenset("""aside button datalist dialog footer head iframe menu nav noscript object script select style svg
    template textarea""".split())
OUTSIDE = frozenset(["header"])
#: Words that mark such parts when a class, id or role has no others but those after them.
NEVER_WORDS = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disclaimer discussion disqus footer menu nav navbar navigation newsletter notice notices pagination
    popup promo promoted related replies reply respond share sharing sidebar social sponsor sponsored subscribe
    toolbar""".split())
OUTSIDE_WORDS = frozenset("header masthead".split())
PART_WORDS = frozenset("""area articles bar block body bottom box button buttons card container content form global icons inner item
    items left links list main outer page policy post posts primary right secondary section signup site slot stories sub text thread
    top unit widget wrap wrapper""".split())


class _Element(NamedTuple):
    """An open element and what it and those around it say of the text inside."""

    tag: str
    never: bool = False  #: no main text
    named: bool = False  #: none by a class, id or role, which say nothing of an article further in
    outside: bool = False  #: main text only if in an article
    form: bool = False  #: a form, opened inside the article if there is one
    link: bool = False
    heading: bool = False
    article: int = 0  #: number of the outermost article


class _Line(NamedTuple):
    text: str  #: empty if it is no main text
    linked: int  #: characters in links
    article: int
    heading: bool


def _marks(names: str, words: frozenset[str]) -> bool:
    for name in names.lower().split():
        parts = [part for part in name.replace("_", "-").split("-") if part and not part[0].isdigit()]
        if any(part in words for part in parts) and all(part in words or part in PART_WORDS for part in parts):
            return True
    return False


class _Lines(HTMLParser):
    """Lines of a page with what its markup says of them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._open = [_Element("")]
        self._tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = self._articles = 0
        self._left_out = False
        self.doubtful: set[int] = set()  # articles in a part that is named as no main text

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Element:
        around = self._open[-1]
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        named = tag not in ("body", "html") and _marks(names, NEVER_WORDS)
        never = around.never or tag in NEVER or any(name == "hidden" for name, _ in attrs)
        article, form = around.article, around.form or tag == "form"
        if tag in ("article", "main") and not article:
            self._articles += 1
            article, form = self._articles, False
            if around.named:
                self.doubtful.add(article)
        else:
            named = named or around.named
        return _Element(tag, never, named, around.outside or tag in OUTSIDE or _marks(names, OUTSIDE_WORDS), form,
                        around.link or tag == "a", around.heading or tag in HEADINGS, article)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text or self._left_out:
            place = self._open[-1]
            self.lines.append(_Line(text, self._linked, place.article, place.heading))
        self._text, self._linked, self._left_out = [], 0, False

    def _close(self, at: int) -> None:
        """End the open elements from position `at` on."""
        gone = self._open[at:]
        if any(element.tag in BLOCKS for element in gone):
            self._end_line()
        self._tags.subtract(element.tag for element in gone)
        del self._open[at:]

    def _last(self, tags: Collection[str], barriers: Collection[str]) -> int:
        """Position of the last open element of these names that no barrier hides, or 0."""
        if any(self._tags[tag] for tag in tags):
            for at in range(len(self._open) - 1, 0, -1):
                if self._open[at].tag in tags:
                    return at
                if self._open[at].tag in barriers:
                    break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._end_line()
            self._open, self._tags = self._open[:1], Counter()
        if tag in ENDS:
            at = self._last(*ENDS[tag])
            if at:
                self._close(at)
        element = self._element(tag, attrs)
        if tag in BLOCKS:
            self._end_line()
        elif tag in ("br", "td", "th"):
            self._text.append(" ")
        if tag not in VOID:
            self._open.append(element)
            self._tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = self._last((tag,), ())
        if at:
            self._close(at)

    def handle_data(self, data: str) -> None:
        place = self._open[-1]
        if place.never or place.named or place.form or place.outside and not place.article:
            self._left_out = self._left_out or bool(data.strip())
            return
        self._text.append(data)
        if place.link:
            self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()


def between_surge_and_dive(lengths: np.ndarray, window: int, floor: int) -> np.ndarray:
    """Which lines lie in a window whose lengths sum to more than `floor`.

    The first line of such a stretch is a surge point, the line after it a dive point.
    """
    total = np.concatenate([[0], np.cumsum(lengths)])
    n = len(lengths)
    begin = np.arange(-window + 1, n)
    dense = total[np.minimum(begin + window, n)] - total[np.maximum(begin, 0)] > floor
    change = np.diff(np.concatenate([[0], dense.astype(int), [0]]))
    inside = np.zeros(n, bool)
    for surge, dive in zip(np.flatnonzero(change > 0), np.flatnonzero(change < 0)):
        inside[max(0, begin[surge]):begin[dive - 1] + window] = True
    # A stretch begins and ends with a line that has text of its own.
    return inside & (lengths > 0)


def main_text(html: str | None, window: int = 3, floor: int = 120) -> str:
    """Main text of one page, a line per block; empty if there is none."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    articles = {line.article for line in page.lines if line.text} - {0}
    # Articles in a sidebar or among comments count only where the page has no others.
    articles = articles - page.doubtful or articles
    lines = [line if not articles or line.article in articles else line._replace(text="") for line in page.lines]
    lengths = np.array([max(0, len(line.text) - line.linked) if line.text else 0 for line in lines], np.int64)
    if articles and not lengths.any():
        lengths = np.array([len(line.text) for line in lines])
    if not lengths.any():
        return ""
    # Empty lines keep windows from reaching from one article into the next.
    of = np.array([line.article for line in lines])
    place = np.arange(len(lines)) + window * np.cumsum(np.append(0, of[1:] != of[:-1]))
    apart = np.zeros(place[-1] + 1, np.int64)
    apart[place] = lengths
    dense = np.flatnonzero(between_surge_and_dive(apart, window, min(floor, int(lengths.max()) - 1))[place])
    if articles:
        chosen = {lines[k].article for k in dense}
        return "\n".join(line.text for line in lines if line.text and line.article in chosen)
    return "\n".join(line.text for line in lines[_heading_before(lines, lengths, dense[0]):dense[-1] + 1] if line.text)


def _heading_before(lines: list[_Line], lengths: np.ndarray, surge: int) -> int:
    """Where the text begins: headings, bylines and dates before the first surge are too short to be one."""
    first = surge
    for k in range(surge, -1, -1):
        if lines[k].heading and lengths[k]:
            first = k
        elif not lengths[k] or first < surge:
            break
    return first


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text",
                      window: int = 3, floor: int = 120) -> DataFrame:
    """Add (or replace) `out_col`, the main text of each page.

    White space inside a block becomes one space and blocks are joined by a line
    feed.  Null or empty pages and pages without text give an empty string.  Text is
    dense where `window` neighbouring lines hold more than `floor` characters outside
    links.  A page that marks articles gives those with dense text, each in full; any
    other gives all lines from the heading of the first dense text to the end of the last.
    """
    share_code(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page, window, floor))

    return pages.withColumn(out_col, extract(F.col(html_col).cast("string")))
