"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes a line of text, and
menus, forms, adverts and the like become blank lines. Over a window of a few
lines, the sum of text lengths then surges where the article begins and dives
where it ends; the text between those points is kept."""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gatehouse.sources.warehouse import read_table

# Lines per window, and the text a window needs to count as a surge on pages
# that don't mark their article.
WINDOW_LINES = 3
SURGE_CHARS = 80

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr img".split()
)
RAW = frozenset("script style title textarea noscript iframe xmp noembed noframes".split())
BOILERPLATE = frozenset(
    "head nav footer aside form menu dialog template svg canvas object button select audio video".split()
)
# An element whose class, id or role has one of these words holds no article text.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav"
    " navbar navigation breadcrumb breadcrumbs sidebar aside complementary footer contentinfo comment comments"
    " disqus respond reply replies cookie cookies consent gdpr notice notices notification alert popup modal"
    " overlay newsletter subscribe subscription signup login social share sharing related recommended"
    " recommendations widget widgets pagination pager toolbar search copyright masthead".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies".split())
# Outside the article these hold the page's head, inside it the article's own.
HEADER = frozenset(["header"])
# Elements that end an open element of the same kind within the same list or table.
ITEMS = {
    "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)
}

NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
TAG_END = re.compile(r""">|=\s*(["'])""")
LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/>])|display\s*:\s*none""", re.I)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


def _tag_end(page: str, at: int) -> int:
    """The position after a tag; a '>' inside a quoted value doesn't end it."""
    while found := TAG_END.search(page, at):
        if found[1] is None:
            return found.end()
        closed = page.find(found[1], found.end())
        if closed < 0:  # the quote is never closed, so it isn't one
            return page.find(">", found.end()) + 1 or len(page)
        at = closed + 1
    return len(page)


def _is_boilerplate(name: str, tag: str, in_article: bool) -> bool:
    if name in BOILERPLATE or (name in HEADER and not in_article):
        return True
    if "=" not in tag and "hidden" not in tag:
        return False
    if name in ("html", "body", "main"):
        return False
    for label in LABELS.finditer(tag):
        for part in (label[2] or label[3] or label[4] or "").split():
            words = {word.lower() for word in WORD.findall(part)}
            if name == "article":
                hit = words & COMMENT_WORDS
            else:
                hit = words & BOILERPLATE_WORDS or (words & HEADER and not in_article)
            if hit and not words & {"has", "no", "with", "without"}:
                return True
    return bool(HIDDEN.search(tag))


class _Lines:
    """The lines of a page while its tags are read: text, article depth, characters in links."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool]] = []
        self.count: dict[str, int] = {}
        self.skipped = 0
        self.parts: list[str] = []
        self.linked = 0
        self.lines: list[tuple[str, int, int]] = []

    def marked(self) -> int:
        """2 inside an article, 1 inside the page's main part, 0 elsewhere."""
        return 2 if self.count.get("article") else int(bool(self.count.get("main")))

    def text(self, text: str) -> None:
        if not self.skipped and text:
            self.parts.append(text)
            if self.count.get("a"):
                self.linked += len(text)

    def end_line(self) -> None:
        line = " ".join(html.unescape("".join(self.parts)).split())
        self.lines.append((line, self.marked(), self.linked))
        self.parts, self.linked = [], 0

    def pop(self) -> str:
        name, boilerplate = self.open.pop()
        self.count[name] -= 1
        self.skipped -= boilerplate
        return name

    def start(self, name: str, tag: str) -> None:
        if name not in INLINE:
            self.end_line()
            if self.count.get("p"):
                self.close("p")
            if name in ITEMS and self.count.get(name):
                for above, _ in reversed(self.open):
                    if above == name:
                        self.close(name)
                    if above == name or above in ITEMS[name]:
                        break
        if name in VOID or tag.endswith("/>") and name in ("svg", "path"):
            return
        boilerplate = _is_boilerplate(name, tag, self.marked() == 2)
        self.open.append((name, boilerplate))
        self.count[name] = self.count.get(name, 0) + 1
        self.skipped += boilerplate

    def close(self, name: str) -> None:
        if name not in INLINE:
            self.end_line()
        if not self.count.get(name):
            return
        if name in INLINE:
            for above, _ in reversed(self.open):
                if above == name:
                    break
                if above not in INLINE:
                    return  # it would close a block that is still open
        while self.pop() != name:
            pass


def page_lines(page: str) -> list[tuple[str, int, int]]:
    """One line per block of the page, in page order; boilerplate leaves blank lines."""
    out, at = _Lines(), 0
    while (tag := page.find("<", at)) >= 0:
        out.text(page[at:tag])
        if page.startswith("<!--", tag):
            at = page.find("-->", tag + 4) + 3
            if at < 3:
                return out.lines
        elif name := NAME.match(page, tag):
            at, kind = _tag_end(page, name.end()), name[1].lower()
            if page[tag + 1] == "/":
                out.close(kind)
            elif kind in RAW:
                ended = re.compile(rf"</{re.escape(kind)}", re.I).search(page, at)
                at = _tag_end(page, ended.end()) if ended else len(page)
            else:
                out.start(kind, page[tag:at])
        elif page[tag + 1 : tag + 2] in ("!", "?", "/"):
            at = page.find(">", tag) + 1 or len(page)
        else:
            out.text("<")
            at = tag + 1
    out.text(page[at:])
    out.end_line()
    return out.lines


def main_text(page: str) -> str:
    """The text between the surge and dive points of the page's lines.

    Where the page marks its article, only lines inside it have a length, and
    any text is a surge. Elsewhere, lines that are mostly links have none, and
    of several stretches those with at least a quarter of the longest stay."""
    lines = page_lines(page)
    marked = max((mark for text, mark, _ in lines if text), default=0)
    lengths = np.array(
        [len(text) if mark == marked and (marked or 2 * linked <= len(text)) else 0 for text, mark, linked in lines],
        dtype=np.int64,
    )
    if not lengths.any():
        return ""
    # A window begins at each line; the distribution of their sums is never
    # zero inside a stretch of text.
    sums = np.convolve(lengths, np.ones(WINDOW_LINES, dtype=np.int64))[WINDOW_LINES - 1 :]
    surge = 1 if marked else min(SURGE_CHARS, int(sums.max()))
    stretches, begun = [], None
    for number in range(len(lengths) + 1):
        here = int(sums[number]) if number < len(lengths) else 0
        if begun is None and here >= surge:
            begun = number
        elif begun is not None and here == 0:
            stretches.append((begun, number))
            begun = None
    sizes = [int(lengths[a:b].sum()) for a, b in stretches]
    least = 0 if marked else max(sizes) / 4
    kept = [n for (a, b), size in zip(stretches, sizes, strict=True) if size >= least for n in range(a, b)]
    return " ".join(lines[n][0] for n in kept if lengths[n])


@F.pandas_udf(StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page, from its whole html.

    Null or empty html gives the empty text, as does a page without article
    text. Repeated pages give repeated rows; other columns are left out."""
    text = main_text_of(F.coalesce("html", F.lit("")))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages of the folder."""
    return extract_text(read_table(spark, data_dir, "pages"))
