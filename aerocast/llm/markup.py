"""A forgiving reader of HTML: elements with their place in the page, and pieces of text with the block they stand in."""

from __future__ import annotations

import re
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|math|object|select)\b[^>]*>(?P<inside>.*?)(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead tr ul".split())
#: An element that an opening tag of the same kind ends, and where the search for it stops.
_SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
             "th": ("tr", "table"), "option": ("select",)}


class Element(NamedTuple):
    tag: str
    attributes: str
    parent: int
    start: int


class Page(NamedTuple):
    elements: list[Element]   # in page order; the first is the page itself
    ends: list[int]           # where each element ends in the source
    texts: list[tuple[int, int, str]]  # innermost element, number of the block, source of the text
    title: str


def read(html: str) -> Page:
    elements, ends, texts, title = [Element("", "", -1, 0)], [len(html)], [], ""
    open_now, block, at = [0], 0, 0

    def close(depth: int, end: int) -> None:
        for i in open_now[depth:]:
            ends[i] = end
        del open_now[depth:]

    def inner_first(tags: tuple[str, ...], stop: tuple[str, ...]) -> int:
        for depth in range(len(open_now) - 1, 0, -1):
            tag = elements[open_now[depth]].tag
            if tag in tags:
                return depth
            if tag in stop:
                break
        return 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            texts.append((open_now[-1], block, html[at:m.start()]))
        at = m.end()
        if m["raw"]:
            title = title or (m["inside"] if m["raw"].lower() == "title" else "")
            continue
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        block += tag in BLOCKS
        if m["close"]:
            depth = inner_first((tag,), ())
            if depth:
                close(depth, at)
        elif tag in _VOID:
            if tag == "br":
                texts.append((open_now[-1], block, " "))
        else:
            depth = inner_first((tag,), _SIBLINGS[tag]) if tag in _SIBLINGS else inner_first(("p",), ("table", "button")) \
                if tag in BLOCKS else 0
            if depth:
                close(depth, m.start())
            if tag in ("td", "th"):
                texts.append((open_now[-1], block, " "))
            open_now.append(len(elements))
            elements.append(Element(tag, m["attributes"], open_now[-2], m.start()))
            ends.append(len(html))
    if at < len(html):
        texts.append((open_now[-1], block, html[at:]))
    return Page(elements, ends, texts, title)
