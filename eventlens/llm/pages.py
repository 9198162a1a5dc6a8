"""Main text of web pages by removing what a site repeats on its pages.

Every page is cut into its elements.  The subtrees outside running text are hashed and
counted per host; one that recurs on many pages of its host is part of the site's
template and is deleted.  Pages with the same main text count as one, so a copied page
does not turn its own lists and sections into template.  Elements that name themselves as menus, notices, forms and
the like go too, so hosts with few pages are also served; a name alone never removes an
article, what is around one, or most of a page.  Of a page with an article, the article
is the main text.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Callable, Container, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A subtree is template from this many pages of its host with different main texts, however large the host is.
MIN_PAGES = 10
#: Up to this many template subtrees (8 bytes each) are sent to every task; more are joined.
BROADCAST_SUBTREES = 2_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Running text: a passage that many articles quote is still part of each.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dl figure table".split())
#: Elements that never hold main text, and the names that sites give to such elements.
ASIDE = frozenset("nav aside footer form button select dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login "
    "masthead menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: An element of the first kind ends an open one of the second.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}

MARKUP = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Element:
    __slots__ = ("name", "parent", "start", "end", "aside", "named", "article", "prose", "size")

    def __init__(self, name: str, parent: Element | None, start: int, attributes: str = ""):
        self.name, self.parent, self.start, self.end, self.size = name, parent, start, start, 0
        above = parent or self
        inside = parent is not None and parent.article
        self.article = inside or name in ("article", "main")
        self.prose = parent is not None and (above.prose or name in PROSE)
        self.named = name not in ("html", "body", "main") and any(
            word in ASIDE_NAMES for value in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", value.lower())
        )
        self.aside = parent is not None and (above.aside or name in ASIDE or (name == "header" and not inside))


def read_page(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements, and its blocks of text in order with the element that each lies in."""
    root = at = Element("", None, 0)
    elements, blocks, text = [], [], []
    block_in, done, skip_to = root, 0, None

    def flush() -> None:
        if text:
            words = " ".join(entities.unescape("".join(text)).split())
            if words:
                blocks.append((block_in, words))
            text.clear()

    def close(upto: Element, end: int) -> Element:
        nonlocal at
        while at is not upto:
            at.end = end
            at = at.parent
        return at

    # No tag can end after the last ">"; looking for the end of each one there would take the square of their number.
    last = html.rfind(">") + 1
    for tag in MARKUP.finditer(html, 0, last):
        if skip_to and not (tag[1] and tag[2].lower() == skip_to):
            continue
        if not skip_to and tag.start() > done:
            if not text:
                block_in = at
            text.append(html[done : tag.start()])
        done = tag.end()
        if not tag[2]:
            if done == last and tag[0].startswith("<!--") and not tag[0].endswith("-->", 4):
                done = len(html)  # A comment without an end.
            continue
        name = tag[2].lower()
        if skip_to:
            skip_to = None
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            text.append(" ")
        if tag[1]:
            found = at
            while found is not root and found.name != name:
                found = found.parent
            if found is not root:
                close(found.parent, tag.end())
            continue
        if name in RAW:
            if html.find(f"</{tag[2]}", tag.end()) >= 0 or name in ("script", "style"):
                skip_to = name
            continue
        if name in VOID or name in INLINE:
            continue
        ends = ENDS.get(name)
        if ends is None and at.name in PROSE and (name in PROSE or at.name == "p") and at.name not in ("blockquote", "figure", "table"):
            close(at.parent, tag.start())
        elif ends and at.name in ends:
            while at.name in ends:
                close(at.parent, tag.start())
        at = Element(name, at, tag.start(), tag[3])
        elements.append(at)
    if not skip_to and done < len(html):
        if not text:
            block_in = at
        text.append(html[done:].partition("<!--")[0])
    flush()
    close(root, len(html))
    for element, words in blocks:
        while element is not None:
            element.size += len(words)
            element = element.parent
    root.end = len(html)
    mark_named(elements, root.size)
    return elements, blocks


def mark_named(elements: list[Element], total: int) -> None:
    """Marks as aside what names itself so, unless it is or holds an article, or holds most of the page's text.

    An article with such a name, as comments have, does not save what is around it, unless it is the page's longest.
    """
    if not any(e.named for e in elements):
        return
    held = main_article(elements)
    for e in elements:
        if e.name in ("article", "main") and not e.named and not e.aside:
            while e is not None and id(e) not in held:
                held.add(id(e))
                e = e.parent
    for e in elements:  # Parents come before their children.
        e.aside = e.aside or e.parent.aside or (e.named and e.name != "article" and id(e) not in held and 2 * e.size <= total)


def main_article(elements: list[Element]) -> set[int]:
    """The ids of the page's longest article, or else of its main element, and of all elements around it."""
    found = max((e for e in elements if e.name in ("article", "main")), key=lambda e: (e.name == "article", e.size), default=None)
    around = set()
    while found is not None:
        around.add(id(found))
        found = found.parent
    return around


def subtree_keys(host: str, html: str, elements: list[Element]) -> list[int | None]:
    """A hash of host and markup for each element that may be template; None for the others.

    Running text, the page's article, and a subtree that holds most of the page's text and is not named as an aside, is content
    however often it recurs.
    """
    total = max((element.size for element in elements if element.parent.parent is None), default=0)
    seed = xxhash.xxh3_64_intdigest(host.encode())
    article = main_article(elements)
    return [
        None if e.prose or (2 * e.size > total and not e.named) or not e.size or id(e) in article else xxhash.xxh3_64_intdigest(html[e.start : e.end].encode(), seed) >> 1
        for e in elements
    ]


def main_text(host: str, html: str, is_template: Callable[[int], bool]) -> str:
    """The page's main text, its blocks apart by an empty line."""
    elements, blocks = read_page(html)
    deleted = {id(e) for e, key in zip(elements, subtree_keys(host, html, elements)) if key is not None and is_template(key)}
    return joined_text(blocks, deleted)


def joined_text(blocks: list[tuple[Element, str]], deleted: Container[int] = ()) -> str:
    """The text of the blocks outside asides and ``deleted`` elements; of those in articles alone, if there are any."""

    def stays(element: Element | None) -> bool:
        if element.aside:
            return False
        while element is not None and id(element) not in deleted:
            element = element.parent
        return element is None

    kept = [(element, words) for element, words in blocks if stays(element)]
    articles = [words for element, words in kept if element.article]
    return "\n\n".join(articles or [words for _, words in kept])


def host_of(url: Column) -> Column:
    """The host part of an address, in lower case; empty for null and for addresses without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _subtrees(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
    """Each subtree's key with hashes of the main texts that it stands beside: all, or the ``enough`` that make it template."""
    for batch in batches:
        found = defaultdict(set)
        for host, html in zip(*(column.to_pylist() for column in batch.columns)):
            elements, blocks = read_page(html or "")
            content = xxhash.xxh3_64_intdigest(joined_text(blocks).encode()) >> 1
            for key in {*subtree_keys(host, html or "", elements)} - {None}:
                if len(found[key]) < enough:
                    found[key].add(content)
        keys = [key for key, contents in found.items() for _ in contents]
        contents = [content for contents in found.values() for content in contents]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(contents, pa.int64())], ["key", "content"])


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, broadcast_limit: int = BROADCAST_SUBTREES) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page (page_id, url, html).

    Character references are decoded, and white space within a block becomes one space.
    A null or empty html, or a page of template alone, gives an empty text.  Pages with a
    null url count as one host.  Repeated rows are each returned, and count as one page.
    """
    spark = pages.sparkSession
    given = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    # A key is a hash of its host too.
    subtrees = given.select("host", "html").mapInArrow(lambda batches: _subtrees(batches, min_pages), "key long, content long")
    template = subtrees.groupBy("key").agg(F.count_distinct("content").alias("pages")).filter(F.col("pages") >= min_pages).select("key")
    few = template.limit(broadcast_limit + 1).toPandas()["key"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(frozenset(few.tolist())) if len(few) <= broadcast_limit else None
    if shared is None:
        keys_of = F.arrow_udf(page_keys, "array<long>")
        hits = (
            given.select("page_id", "url", F.explode(keys_of("host", "html")).alias("key"))
            .join(template, "key")
            .groupBy("page_id", "url")
            .agg(F.collect_set("key").alias("template"))
            .withColumnsRenamed({"page_id": "_page", "url": "_url"})
        )
        given = given.join(hits, F.col("page_id").eqNullSafe(F.col("_page")) & F.col("url").eqNullSafe(F.col("_url")), "left").drop("_page", "_url")
    else:
        given = given.withColumn("template", F.lit(None).cast("array<long>"))

    @F.arrow_udf("string")
    def texts(host: pa.Array, html: pa.Array, template: pa.Array) -> pa.Array:
        rows = zip(host.to_pylist(), html.to_pylist(), template.to_pylist())
        return pa.array([main_text(h, page or "", (shared.value if shared else frozenset(own or ())).__contains__) for h, page, own in rows], pa.string())

    return given.select("page_id", "url", texts("host", "html", "template").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_keys(host: pa.Array, html: pa.Array) -> pa.Array:
    """The distinct subtree keys of each page."""
    rows = zip(host.to_pylist(), html.to_pylist())
    return pa.array([sorted({*subtree_keys(h, page or "", read_page(page or "")[0])} - {None}) for h, page in rows], pa.list_(pa.int64()))
