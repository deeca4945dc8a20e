"""Main text of web pages, without what a site repeats around it.

Where a page marks its article, everything outside is left out. The element subtrees that are left
are hashed and counted for each host, and those that recur on many different pages of that host are
its template and go. Menus, forms, adverts, comments and the like go by their elements and names.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.urls import url_parts
from tidemark.session import materialize

# Different pages of a host on which a subtree must recur to count as the site's template.
LEAST_PAGES = 5

_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "object", "canvas", "math"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "label", "fieldset", "head"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
              "sub sup time tt u var wbr img picture source video audio input".split())
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "base", "embed", "area", "track", "param"}
_CELLS = {"td", "th"}
_LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr td th caption figcaption".split())
# Words in class, id or role that mark what isn't the article.
_NAMES = set("ad ads adbox adslot advert adverts advertisement advertising banner sponsor sponsored promo promotion "
             "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice "
             "notices popup modal newsletter subscribe subscription signup login comment comments commentlist disqus "
             "reply replies respond share sharing social related recommended widget toolbar pagination pager skip".split())
_HEADERS = {"header", "masthead", "topbar"}
# Words that only say where or what kind of box an element is; a name may combine them with the above.
_BOXES = set("area bar block body bottom box btn button col column container content form group head header inner item "
             "items left link links list main outer primary right row secondary section site title top unit wrap "
             "wrapper".split())

# Quotes only open after an equals sign; elsewhere in a tag they are plain characters.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_WORD = re.compile(r"[a-z]+")


def _named(attributes: str, names: set[str]) -> bool:
    """Whether a whole class, id or role is one of ``names``, alone or with words for boxes.

    So ``sidebar-left`` is a sidebar, but ``no-sidebar`` and ``comment-open`` only describe a page.
    """
    for value in _NAMED.findall(attributes):
        for token in value.lower().strip("\"'").split():
            words = set(_WORD.findall(token))
            if words & names and words <= names | _BOXES:
                return True
    return False


def _apart(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article, by its kind or because it is hidden."""
    return tag in _ASIDE or tag == "header" and not in_article or \
        bool(attributes) and tag not in ("html", "body", "main") and bool(_HIDDEN.search(attributes))


def _apart_by_name(tag: str, attributes: str, in_article: bool) -> bool:
    return bool(attributes) and tag not in ("html", "body", "main") and \
        _named(attributes, _NAMES if in_article else _NAMES | _HEADERS)


def page_blocks(html: str) -> tuple[list[str], list[list[int]]]:
    """The text blocks of a page in order and, for each, the hashes of the subtrees it lies in.

    Only containers have hashes, so paragraphs that several articles share aren't taken for a
    template. In pages with an ``article`` or ``main`` element, only containers inside it have.

    Where a name would leave out an ``article`` or ``main``, the longest one of the page is its
    article, and neither that nor what holds it goes by name.
    """
    blocks, around, doubtful, _ = _read(html, frozenset())
    if doubtful:
        blocks, around, _, _ = _read(html, _read(html, None)[3])
    return blocks, around


def _read(html: str, spared: frozenset[int] | None) -> tuple[list[str], list[list[int]], bool, frozenset[int]]:
    """Blocks and hashes, whether a name left out an article, and where the longest one and its holders begin.

    Elements that begin at a place in ``spared`` don't go by name; if it is None, none does.
    """
    doubtful, longest, holders = False, (False, 0), frozenset()
    blocks: list[tuple[str, bool]] = []
    around: list[list[tuple[int, bool]]] = []  # hashes, and whether the subtree is inside the article
    text: list[str] = []
    stack: list[tuple[str, bool, bool, int, int]] = []  # tag, left out, in the article, blocks before it, its place
    out, inside, at = False, False, 0

    def close_block() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            blocks.append((joined, inside))
            around.append([])

    def pop() -> None:
        nonlocal out, inside, longest, holders
        tag, _, _, first, place = stack.pop()
        if spared is None and tag in ("article", "main"):
            size = tag == "article", sum(len(b) for b, _ in blocks[first:])
            if size[1] and size > longest:
                longest, holders = size, frozenset([place, *(s[4] for s in stack)])
        if tag not in _LEAVES and tag not in ("html", "body", "article", "main") and len(blocks) > first:
            content = "\n".join([tag, *(b for b, _ in blocks[first:])]).encode(errors="surrogatepass")
            number = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "big", signed=True)
            for k in range(first, len(blocks)):
                around[k].append((number, bool(stack) and stack[-1][2]))
        out, inside = (stack[-1][1], stack[-1][2]) if stack else (False, False)

    while True:
        found = _TOKEN.search(html, at)
        piece = html[at:found.start() if found else len(html)]
        if piece and not out:
            text.append(unescape(piece))
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in _RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "br" or tag in _CELLS and not out:
            text.append(" ")
        if tag in _VOID and tag != "hr":
            continue
        if tag in _INLINE:
            # An inline element matters only if it is left out itself.
            if closing:
                if stack and stack[-1][0] == tag:
                    pop()
            elif not out and (_apart(tag, attributes, inside) or
                              spared is not None and _apart_by_name(tag, attributes, inside)):
                stack.append((tag, True, inside, len(blocks), at))
                out = True
            continue
        if tag not in _CELLS:
            close_block()
        if tag == "hr":
            continue
        if closing:
            if any(s[0] == tag for s in stack):
                while stack[-1][0] != tag:
                    pop()
                pop()
            continue
        while stack and (stack[-1][0] == "p" or stack[-1][0] in _INLINE or stack[-1][0] == tag and tag in _LEAVES):
            pop()  # a paragraph, or an equal item, ends where the next block begins
        leaves = out or _apart(tag, attributes, inside) or \
            spared is not None and at not in spared and _apart_by_name(tag, attributes, inside)
        doubtful |= leaves and tag in ("article", "main")
        within = inside or tag in ("article", "main") and not leaves
        stack.append((tag, leaves, within, len(blocks), at))
        out, inside = leaves, within
    close_block()
    while stack:
        pop()
    marked = any(m for _, m in blocks)
    kept = [k for k, (_, m) in enumerate(blocks) if m or not marked]
    return ([blocks[k][0] for k in kept], [[n for n, within in around[k] if within or not marked] for k in kept],
            doubtful, holders)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [page_blocks(h or "") for h in batch.column("_html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["_html"]).columns, pa.array([p[0] for p in parsed], pa.list_(pa.string())),
             pa.array([p[1] for p in parsed], pa.list_(pa.list_(pa.int64())))],
            [*batch.schema.names[:-1], "blocks", "around"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return id, url, ``text`` (blocks joined by an empty line) and ``n_chars`` of every page.

    A null or empty page has an empty text. Rows that share an id count as one page where subtrees
    are looked up. Pages whose whole text is equal count once, so copies of a page don't make its
    text a template.
    """
    kind = dict(pages.dtypes)
    parsed = materialize(pages.select(
        F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html")).mapInArrow(
        _parse, f"_id {kind[id_col]}, _url {kind[url_col]}, blocks array<string>, around array<array<bigint>>"), "pages")
    whole = parsed.where(F.size(F.flatten("around")) == 0)
    open_pages = parsed.where(F.size(F.flatten("around")) > 0)
    held = open_pages.select("_id", url_parts(F.col("_url"))[0].alias("host"), F.xxhash64("blocks").alias("page"),
                             F.explode(F.array_distinct(F.flatten("around"))).alias("part"))
    template = held.select("host", "part", "page").distinct().groupBy("host", "part").count().where(
        F.col("count") >= LEAST_PAGES).select("host", "part")
    gone = held.join(template, ["host", "part"]).groupBy("_id").agg(F.collect_set("part").alias("gone"))
    left = open_pages.join(gone, "_id", "left").withColumn("blocks", F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda b, k: ~F.arrays_overlap(F.get("around", k), F.col("gone")))))
    every = whole.select("_id", "_url", "blocks").unionByName(left.select("_id", "_url", "blocks"))
    return every.select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), F.array_join("blocks", "\n\n").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{base}/pages.parquet"))
