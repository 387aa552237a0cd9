"""The main text of web pages, without what the site repeats on page after page.

A site's template shows in the same piece of markup standing on many of its pages. Every container element of a page is
hashed with all it holds; Spark counts on how many different pages of a host each hash stands, and what recurs on
several of them is cut out of every page of that host, however many pages the host has. Within the main part it must stand on
a tenth of them, since a few articles may share a list or a table. Menus, notices and the like that differ from page to page are known by
their element or by the words in their class, id or role. If a page marks its article or main part, the text is taken
from there. Paragraphs and headings are never cut for recurring alone: an article may repeat a sentence.

A null or empty page has an empty text. A page with a null url, or one without a host, is read without counts of its site.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.components import _through
from aerocast.llm.markup import Page, read
from aerocast.sources.tables import read_table

LEAST_PAGES = 5        # different pages that a piece of template stands on, at least
LEAST_SHARE = 0.1      # and the share of its site's pages, where it stands within the main part

_CONTAINERS = frozenset("div section ul ol dl table aside nav header footer form figure details menu fieldset center".split())
_MAIN = frozenset(("main", "article"))
_ALWAYS = frozenset("nav aside footer form button dialog menu fieldset label input".split())
#: Words in a class, id or role that name a part of the page other than its text.
_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification "
    "overlay pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
#: Words that go with those: a class of the main part's own elements names another part only if it has no other words.
_LAYOUT = frozenset("area bar block body box btn button buttons container content section form group icon icons inner item items link "
                    "links list module outer panel post posts row section top bottom left right widget wrap wrapper".split())
_OF_READERS = frozenset("comment comments replies reply respond disqus".split())
#: Names of parts that may hold articles other than the page's own.
_OF_OTHERS = _OF_READERS | {"related", "recommended"}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORD = re.compile(r"[a-z0-9]+")


def host(url: str = "url") -> Column:
    found = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def _names(attributes: str) -> set[str]:
    return {w for groups in _NAMED.findall(attributes) for w in _WORD.findall(" ".join(groups).lower())}


def _named_other(attributes: str) -> bool:
    """Whether one of an element's names says that it is another part, and nothing else: ``share-box``, but not ``share-price``."""
    for groups in _NAMED.findall(attributes):
        for name in " ".join(groups).lower().split():
            words = set(_WORD.findall(name))
            if words & _NAMES and words <= _NAMES | _LAYOUT:
                return True
    return False


def _is_other_part(tag: str, attributes: str, in_main: bool, wraps: bool) -> bool:
    """Whether an element is known as something else than text; one that ``wraps`` the main part is not by name, nor as a form."""
    if tag in _ALWAYS and not (wraps and tag == "form") or tag == "header" and not in_main:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    if wraps:
        return False
    names = _names(attributes)
    if tag == "article":
        return bool(names & _OF_READERS)
    return _named_other(attributes) if in_main else bool(names & _NAMES) or "header" in names


def _key(html: str, page: Page, i: int) -> int:
    return xxhash.xxh64_intdigest(html[page.elements[i].start:page.ends[i]].encode("utf-8", "replace")) - (1 << 63)


def _wrappers(page: Page) -> set[int]:
    """Elements around the page's main part or heading.

    Articles and headings after the first may be comments or links to other pages: what is named so is no wrapper of theirs.
    """
    parts = [i for i, e in enumerate(page.elements) if e.tag in ("main", "h1")
             or e.tag == "article" and not _names(e.attributes) & _OF_READERS]
    first = min(parts, key=lambda i: (page.elements[i].tag != "main", i), default=0)
    found = set()
    for part in parts:
        around, i = [], page.elements[part].parent
        while i > 0:
            around.append(i)
            i = page.elements[i].parent
        if part == first or not any(_names(page.elements[i].attributes) & _OF_OTHERS for i in around):
            found.update(around)
    return found


def _in_main(page: Page) -> list[bool]:
    inside = [False]
    for e in page.elements[1:]:
        inside.append(inside[e.parent] or e.tag in _MAIN)
    return inside


def _candidates(page: Page) -> list[int]:
    """Containers that hold neither the page's main part nor its heading."""
    spared = set()
    for i, e in enumerate(page.elements):
        if e.tag in _MAIN or e.tag == "h1":
            while i > 0:
                spared.add(i)
                i = page.elements[i].parent
    return [i for i, e in enumerate(page.elements) if e.tag in _CONTAINERS and i not in spared]


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The text of a page; ``template`` has the hashes of what its site repeats."""
    if not html:
        return ""
    page = read(html)
    repeated = {i for i in _candidates(page) if _key(html, page, i) in template} if template else ()
    wrappers = _wrappers(page)
    dropped, in_main = [False], [False]
    for i, e in enumerate(page.elements[1:], 1):
        dropped.append(dropped[e.parent] or i in repeated or _is_other_part(
            e.tag, e.attributes, in_main[e.parent], i in wrappers))
        in_main.append(in_main[e.parent] or e.tag in _MAIN)
    marked = any(m and not d for m, d in zip(in_main, dropped))
    blocks: list[str] = []
    last = None
    for element, block, source in page.texts:
        if dropped[element] or marked and not in_main[element]:
            continue
        if block != last:
            blocks.append("")
            last = block
        blocks[-1] += source
    return "\n".join(t for t in (" ".join(unescape(b).split()) for b in blocks) if t)


def site_templates(pages: DataFrame) -> DataFrame:
    """The hashes of what each page shares with others of its host: (host, source, template array<long>).

    ``pages`` has host, html and source, a hash of html. Pages with the same title count once, so copies of a page are no
    template. Pages without any template have no row.
    """
    @F.pandas_udf("page long, parts array<long>, inner array<long>")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for htmls in batches:
            rows = []
            for html in htmls:
                page = read(html)
                inside, keys = _in_main(page), {False: set(), True: set()}
                for i in _candidates(page):
                    keys[inside[i]].add(_key(html, page, i))
                rows.append((xxhash.xxh64_intdigest((page.title or html).encode("utf-8", "replace")) - (1 << 63),
                             list(keys[False]), list(keys[True] - keys[False])))
            yield pd.DataFrame(rows, columns=["page", "parts", "inner"])

    known = _through(pages.where("host is not null and html is not null").select("host", "source", parts("html").alias("p")).select(
        "host", "source", "p.*"), "page-parts")
    seen = known.select("host", "source", "page", F.explode("parts").alias("part"), F.lit(False).alias("inner")).union(
        known.select("host", "source", "page", F.explode("inner"), F.lit(True)))
    pages_of = known.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    times = seen.groupBy("host", "part", "page").agg(F.min("inner").alias("inner")).groupBy("host", "part").agg(
        F.count("*").alias("times"), F.min("inner").alias("inner")).where(F.col("times") >= LEAST_PAGES)
    shared = _through(times.join(pages_of, "host").where(~F.col("inner") | (F.col("times") >= LEAST_SHARE * F.col("pages"))).select(
        "host", "part"), "shared-parts")
    return seen.join(shared, ["host", "part"]).groupBy("host", "source").agg(F.collect_set("part").alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to ``pages`` (page_id, url, html), and take html away."""
    with_host = pages.select("page_id", "url", "html", host().alias("host"), F.xxhash64("html").alias("source"))
    # Read back, the table has a known size: Spark sends it to all tasks if it is small and else joins by page.
    templates = _through(site_templates(with_host), "site-templates")

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, of_page in batches:
            yield pd.Series([main_text(h, frozenset(() if t is None else t)) for h, t in zip(htmls, of_page)], dtype=object)

    return with_host.join(templates, ["host", "source"], "left").select("page_id", "url", texts("html", "template").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(read_table(spark, data_dir, "pages", ["page_id", "url", "html"])).withColumn(
        "n_chars", F.length("text").cast("long"))
