"""The main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each in an element with its own path from the
root. Text length and punctuation are summed per path, where blocks of one kind under
one parent share theirs: articles put much text and many stops under few paths, menus
and footers little text under many. The ratios are smoothed over blocks that follow
each other and fused, and the paths above the threshold are content. The element that
holds them is the article, with its short blocks too, except for parts that a page
marks as something else. If that element holds the whole page, the article runs from
the heading above the first content block to the last one.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Elements whose content is no text.
RAW = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "textarea", "title"}
#: Elements that never belong to an article's text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Elements without an end tag, and the head, whose end tag may be left out: what it holds is no text in itself.
VOID = {"head", "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; they neither start a block nor lengthen its path.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: An open element of these kinds ends where a block element starts.
CLOSED_BY_BLOCK = {"p"}
#: An open element ends where another of its group starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Headings, which belong to the text below them.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in a class, id or role that mark a part as no article text.
NOT_CONTENT = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|promo|sponsored|sponsor|comments?|comment-list|replies|disqus|respond|cookies?|consent|gdpr|"
                         r"notice|popup|modal|newsletter|subscribe|sidebar|side-bar|widget|related|share|social|breadcrumbs?|nav|navbar|navigation|menu|footer|header|"
                         r"masthead|complementary|contentinfo|search|login|signup|pagination|pager|skip)(?:$|[\s_-])", re.I)
#: Parts of compound words that tell what an element has beside its text, not what it is: has-sidebar, comments-open.
STATE = re.compile(r"(?:^|[_-])(?:has|with|without|no|show|hide|open|opened|closed|enabled|disabled|layout)(?:$|[_-])", re.I)
#: Elements that hold the article, whatever their marks say. An article within another is a comment or a teaser and keeps its marks.
HOLDERS = {"html", "body", "main", "article"}

_TAG = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))*+)(?:>|$)", re.S)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_STOPS = re.compile(r"[.,;:!?…。、，！？]")
_SPACE = re.compile(r"\s+")

#: Share of the best path's ratio from which a path counts as content.
THRESHOLD = 0.3
#: Weight of text without any punctuation, where one stop a block weighs 1.
BARE = 0.2


class Element:
    """An element of a page, linked to the one around it.

    Elements are numbered as they open; ``last`` is the number of the last one inside.
    """

    __slots__ = ("name", "parent", "number", "last")

    def __init__(self, name: str, parent: Element | None, number: int):
        self.name, self.parent, self.number, self.last = name, parent, number, sys.maxsize

    def holds(self, other: Element) -> bool:
        """Whether the other element is this one or inside it."""
        return self.number <= other.number <= self.last


def blocks(page: str) -> list[tuple[Element, str, bool]]:
    """The text blocks of a page in order: element, text, and whether it is marked as no content."""
    root, count = Element("", None, 0), 0
    out: list[tuple[Element, str, bool]] = []
    # Open block elements and marked inline ones: the element, whether it or one around it is marked, and the text that an inline one interrupts.
    path: list[tuple[Element, bool, list[str]]] = []
    times_open: Counter[str] = Counter()
    held: list[str] = []

    def close() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            out.append((path[-1][0] if path else root, text, bool(path) and path[-1][1]))

    def enter(name: str, marked: bool, interrupted: list[str]) -> None:
        nonlocal count
        count += 1
        path.append((Element(name, path[-1][0] if path else root, count), marked, interrupted))
        times_open[name] += 1

    def leave(place: int) -> None:
        close()
        element, _, interrupted = path.pop(place)
        times_open[element.name] -= 1
        element.last = count
        held.extend(interrupted)

    def innermost(name: str) -> int:
        return next((i for i in reversed(range(len(path))) if path[i][0].name == name), -1) if times_open[name] else -1

    at = 0
    while at < len(page):
        found = _TAG.search(page, at)
        held.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            opened = innermost(name)
            if opened >= 0 and (found[1] or name == "a"):  # a link also ends where another starts
                leave(opened)
                opened = -1
            # Within a marked element, others of its name are followed too, so that their end tags do not end it.
            if not found[1] and not found[3].endswith("/") and (opened >= 0 or _marked(found[3])):
                enter(name, True, held.copy())
                held.clear()
            continue
        if found[1]:
            opened = innermost(name)
            while 0 <= opened < len(path):
                leave(-1)
            close()
            continue
        if name not in RAW and name not in VOID:
            block = next((i for i in reversed(range(len(path))) if path[i][0].name not in INLINE), -1)
            if block >= 0 and path[block][0].name in SIBLINGS.get(name, CLOSED_BY_BLOCK):
                while len(path) > block:
                    leave(-1)
        close()
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*(?:>|$)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not found[3].endswith("/"):
            holder = name in HOLDERS and not (name == "article" and innermost(name) >= 0)
            own = name in ASIDE or not holder and _marked(found[3])
            enter(name, own or name != "main" and bool(path) and path[-1][1], [])
    while path:
        leave(-1)
    close()
    return out


def _marked(attributes: str) -> bool:
    words = (word for values in _MARK.findall(attributes) for word in "".join(values).split())
    return any(NOT_CONTENT.search(word) and not STATE.search(word) for word in words)


def _content(found: list[tuple[Element, str]]) -> list[int]:
    """The numbers of the blocks whose paths have a high ratio of text and punctuation."""
    paths = [(element.parent, element.name) for element, _ in found]
    length, stops, times = Counter(), Counter(), Counter(paths)
    for path, (_, text) in zip(paths, found):
        length[path] += len(text)
        stops[path] += len(_STOPS.findall(text))
    ratio = [length[path] / times[path] * (BARE + stops[path] / times[path]) for path in paths]
    smooth = [sum(near := ratio[max(0, i - 1):i + 2]) / len(near) for i in range(len(ratio))]
    fused: dict[tuple[Element | None, str], float] = {}
    for path, own, near in zip(paths, ratio, smooth):
        fused[path] = max(fused.get(path, 0.0), (own * near) ** 0.5)
    least = THRESHOLD * max(fused.values())
    return [i for i, path in enumerate(paths) if fused[path] >= least]


def _holder(elements: list[Element]) -> Element:
    """The innermost element around all the given ones, or the outermost article, else main, around that."""
    first, last = min(elements, key=lambda e: e.number), max(elements, key=lambda e: e.number)
    around = first.parent or first
    while not around.holds(last) or around is last and last.parent:
        around = around.parent
    named, up = {}, around
    while up is not None:
        named[up.name] = up
        up = up.parent
    return named.get("article") or named.get("main") or around


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by one blank; empty for a null page or one without text."""
    every = blocks(page or "")
    found = [(element, text) for element, text, marked in every if not marked]
    if not found:
        return ""
    content = _content(found)
    holder = _holder([found[i][0] for i in content])
    first, last = 0, len(found) - 1
    if holder.name not in ("article", "main") and all(holder.holds(element) for element, _, _ in every):
        first, last = content[0], content[-1]
        above = first - 1
        while above >= 0 and found[above][0].name not in HEADINGS | {"li"}:
            above -= 1
        while above >= 0 and found[above][0].name in HEADINGS:
            first, above = above, above - 1
    return " ".join(text for element, text in found[first:last + 1] if holder.holds(element))


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """The pages with a column ``main_text`` in place of their html.

    Null and empty pages have an empty text; an existing column of that name is
    replaced. All other columns and repeated rows stay.
    """
    @F.pandas_udf("string")
    def texts(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in column:
            yield part.map(main_text)

    return pages.withColumn("main_text", texts(F.coalesce(page, F.lit("")))).drop(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract(spark.read.parquet(f"{root}/pages.parquet"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
