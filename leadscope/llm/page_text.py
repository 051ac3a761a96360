"""Main text of web pages, without what the site repeats around it.

The subtrees of every page are hashed and counted per host, once for each distinct
text, and those that recur on ``min_pages`` pages and a share of the host's pages are
site templates: their blocks are removed. The text of a page with an article or main
element is what stands in there, of other pages all that is left. An article guards
its text: there a subtree must recur on half of the host's pages, as articles may quote
each other, and if most of the article recurs, the pages are versions of one article
and it stays whole.

Menus, footers, forms, comments, adverts and the like are removed wherever their element
or a class name, id or role names them, unless they hold the page's article.

Null and empty pages have no text; broken markup is read as far as it goes. The time for
a page grows in proportion to its length, however deeply its elements are nested.
"""

import html as entities
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.frames import add_fields
from leadscope.llm.url_filter import url_parts
from leadscope.session import cut_lineage

# A quote begins a quoted value only after an equals sign; elsewhere it is a character like others.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?"
                    r"(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*+)"
                    r"((?:=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s<>]*+)|[^<>=])*+)>", re.S | re.I)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
_DROPPED = set("nav footer aside form button select dialog menu head object canvas audio video".split())
#: Elements that never hold the page's own article.
_ASIDE = _DROPPED - {"form", "object"}
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NOISE = set("nav navigation navbar menu sidebar footer header banner cookie cookies consent notice popup modal ad ads "
             "advert advertisement sponsored promo share social comment comments related breadcrumb breadcrumbs "
             "newsletter subscribe pagination widget contentinfo complementary".split())
#: First parts of class names such as ``comment-list`` or ``cookie_banner`` that name the same things.
_NOISE_PARTS = _NOISE - {"header", "notice", "related", "share", "social", "widget"}
_BODY = ("html", "body")

#: Shares of a host's distinct pages from which a subtree is a template, outside and inside articles.
SHARE, ARTICLE_SHARE = 0.1, 0.5
#: Template hashes up to which they are broadcast.
MAX_BROADCAST = 1_000_000


class Element:
    """An open element: what it is, and the hashes of the blocks and elements in it."""

    __slots__ = ("tag", "noise", "main", "aside", "place", "node", "inner")

    def __init__(self, tag: str, noise: bool, main: bool, aside: bool, place: int, node: int):
        self.tag, self.noise, self.main, self.aside, self.place, self.node = tag, noise, main, aside, place, node
        self.inner: list[str] = []


class Page(NamedTuple):
    """Blocks as (text, whether it stands in an article or main element, place in ``trees``).

    ``trees`` has the surrounding element's place and the hash of each element, outer ones first. The last
    bit of a hash tells whether the element stands in an article; elements without text have none.
    """

    blocks: list[tuple[str, bool, int]]
    trees: list[tuple[int, int | None]]


def _is_noise(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in _DROPPED or tag == "header" and not in_main:
        return True
    return tag not in _BODY and any(
        name in _NOISE or re.split("[-_]", name, maxsplit=1)[0] in _NOISE_PARTS
        for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split())


def parse_page(page: str, holders: frozenset[int] = frozenset()) -> Page:
    """The page's blocks and elements.

    ``holders`` are places of elements that are not noise whatever their names, because they hold the article.
    """
    root = Element("", False, False, False, -1, 0)
    stack, is_open = [root], Counter()
    blocks: list[tuple[str, bool, int]] = []
    trees: list[tuple[int, int | None]] = [(0, None)]
    current: list[str] = []
    seen: set[str] = set()
    found: set[int] = set()

    def end_block():
        text = " ".join(entities.unescape("".join(current)).split()) if current else ""
        current.clear()
        if text:
            blocks.append((text, stack[-1].main, stack[-1].node))
            stack[-1].inner.append(xxhash.xxh64_hexdigest(text))

    def close():
        end_block()
        done = stack.pop()
        is_open[done.tag] -= 1
        if done.inner:
            tree = xxhash.xxh64_intdigest(f"{done.tag} {' '.join(done.inner)}") - (1 << 63)
            stack[-1].inner.append(f"{tree:x}")
            if done.tag not in _BODY:
                trees[done.node] = (trees[done.node][0], tree & ~1 | done.main)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at and not stack[-1].noise:
            current.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in _INLINE:
            if tag in ("br", "img"):
                current.append(" ")
            continue
        if token[2]:
            while is_open[tag]:
                last = stack[-1].tag
                close()
                if last == tag:
                    break
            continue
        if stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            close()  # a block ends the paragraph before it
        end_block()
        if tag not in _EMPTY:
            around = stack[-1]
            first = tag in ("article", "main") and tag not in seen and not around.aside
            if first:
                seen.add(tag)
                if around.noise:
                    found.update(e.place for e in stack)
            noise = around.noise or (
                not first and token.start() not in holders and _is_noise(tag, token[4], around.main))
            main = not noise and (around.main or tag in ("article", "main"))
            stack.append(Element(tag, noise, main, around.aside or tag in _ASIDE, token.start(), len(trees)))
            trees.append((around.node, None))
            is_open[tag] += 1
    if found - holders:
        return parse_page(page, holders | found)
    if at < len(page) and not stack[-1].noise:
        current.append(page[at:])
    while len(stack) > 1:
        close()
    end_block()
    return Page(blocks, trees)


def _main_blocks(page: Page) -> list[tuple[str, bool, int]]:
    """The blocks in article or main elements, or all blocks of a page without such text."""
    return [b for b in page.blocks if b[1]] or page.blocks


def _count(pages: pa.Array) -> pa.Array:
    """A hash of each page's text, and its distinct subtrees."""
    keys, trees = [], []
    for html in pages:
        page = parse_page(html.as_py() or "")
        text = [b[0] for b in _main_blocks(page)]
        keys.append(xxhash.xxh64_intdigest("\0".join(text)) - (1 << 63) if text else None)
        trees.append(sorted({tree for _, tree in page.trees if tree is not None}))
    return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(trees, pa.list_(pa.int64()))], ["key", "trees"])


def main_text(html: str, templates: set[int] = frozenset()) -> str:
    """The page's main text without the host's templates."""
    page = parse_page(html)
    dropped: list[bool] = []
    for around, tree in page.trees:
        dropped.append(tree in templates or bool(dropped) and dropped[around])
    blocks = _main_blocks(page)
    left = [b for b in blocks if not dropped[b[2]]]
    if blocks and blocks[0][1] and 2 * sum(len(b[0]) for b in left) < sum(len(b[0]) for b in blocks):
        left = blocks
    return "\n\n".join(b[0] for b in left)


def _texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py() or "", set(t.as_py() or ())) for p, t in zip(pages, templates)], pa.string())


def site_templates(pages: DataFrame, min_pages: int) -> DataFrame:
    """Each host with at least ``min_pages`` distinct texts, and its template subtrees, from (host, html)."""
    read = pages.where("host is not null").select(
        "host", F.arrow_udf(_count, "struct<key:long,trees:array<long>>")("html").alias("page")).select("host", "page.*")
    # Hashes are few beside the pages, so they are stored rather than the pages parsed for each use.
    distinct = cut_lineage(read.where("key is not null").groupBy("host", "key").agg(F.min("trees").alias("trees")))
    hosts = distinct.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    share = F.when(F.col("tree").bitwiseAND(F.lit(1)) == 1, ARTICLE_SHARE).otherwise(SHARE)
    trees = (distinct.select("host", F.explode("trees").alias("tree")).groupBy("host", "tree")
             .agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
             .join(hosts, "host").where(F.col("n") >= share * F.col("pages")))
    # A page has few subtrees and each template is on many pages, so a host has few templates.
    by_host = trees.groupBy("host").agg(F.collect_list("tree").alias("trees"))
    return hosts.join(by_host, "host", "left").select(
        "host", F.coalesce("trees", F.array().cast("array<long>")).alias("templates"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = 5) -> DataFrame:
    """``pages`` plus ``text``: the blocks of the main text, joined by an empty line."""
    host = url_parts(F.col(url))[0]
    templates = cut_lineage(site_templates(pages.select(host.alias("host"), F.col(html).alias("html")), min_pages))
    size = templates.agg(F.sum(F.size("templates") + 1)).first()[0] or 0
    templates = templates.select(F.col("host").alias("__host"), F.col("templates").alias("__templates"))
    read = pages.withColumn("__host", host).join(
        F.broadcast(templates) if size <= MAX_BROADCAST else templates, "__host", "left")
    text = F.arrow_udf(_texts, "string")(F.col(html), F.col("__templates"))
    return add_fields(read, F.struct(text.alias("text")), ["text"]).drop("__host", "__templates")
