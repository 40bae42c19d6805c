"""Main text of web pages by wrapper induction over the pages of a host.

Pages of a host are trees with much the same shape.  Simple tree matching aligns
them into one template: nodes whose text is the same on every page belong to the
site, and slots whose text varies hold what a page is about.  The region with the
most varying text is the host's content region; a page's blocks within it are its
main text.  Templates are merged within each task first and then by host, so a host
of any size costs each task one small tree.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflux.llm.common import stored, table

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of the text.
SILENT = frozenset("script style noscript template title iframe object svg canvas head".split())
#: Elements, and roles named by a class or id, that stand around an article.
AROUND = frozenset("nav header footer aside form button select textarea dialog menu".split())
#: Whole class names: "has-comments" or "article-header" is no such role.
ROLES = frozenset(
    "ad ads advert advertisement adsense sponsor sponsored banner promo menu nav navbar navigation main-nav site-nav breadcrumb"
    " breadcrumbs sidebar footer site-footer page-footer header site-header page-header masthead cookie cookies cookie-banner"
    " cookie-notice consent notice popup modal newsletter newsletter-signup subscribe share sharing share-buttons social"
    " social-links related related-posts related-articles comment comments comment-list commentlist comments-area comment-section comments-section comment-form"
    " disqus disqus_thread fb-comments replies respond".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that often mark a page's article.
ARTICLE = ("article", "main")
#: The share of a node's varying text that its largest child needs to be the region instead, and that a marked one needs.
MOST, MOST_MARKED = 0.7, 0.5

#: Levels of a page's tree; what is nested deeper stays as blocks of the last level.
LEVELS = 150

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
#: The rest of a tag; a ">" within quotes doesn't end it.  Nothing is read twice, even if a quote is never closed.
_REST = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Node:
    """An element: its signature, its blocks of text and its child elements, in page order."""

    __slots__ = ("content", "sign", "tag")

    def __init__(self, tag: str, sign: str):
        self.tag, self.sign = tag, sign
        self.content: list[Node | str] = []

    def children(self) -> list[Node]:
        return [c for c in self.content if isinstance(c, Node)]


def _tokens(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Text, or a tag's slash, name and attributes, one after the other; each character is read a few times at most."""
    at, last, quoted = 0, page.rfind(">"), True
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            yield page[at:], "", "", ""
            return
        if start > at:
            yield page[at:start], "", "", ""
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
        elif start > last:  # no tag ends from here on
            yield "<", "", "", ""
            at = start + 1
        elif page[start + 1] in "!?":
            at = page.find(">", start) + 1
        elif tag := _TAG.match(page, start):
            rest = _REST.match(page, tag.end()) if quoted else None
            quoted = rest is not None  # after a quote that never ends, quotes no longer count
            at = rest.end() if rest else page.find(">", tag.end()) + 1
            name = tag[2].lower()
            yield "", tag[1], name, page[tag.end() : at - 1]
            if name in SILENT and name != "head" and not tag[1]:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        else:
            yield "<", "", "", ""
            at = start + 1


def _names(tag: str, marks: str) -> str:
    """Names that tell what an element is for: its classes and role; of ids, which a page may have for itself, only known roles."""
    names = []
    # Page-wide classes differ from page to page and say nothing of the element's role.
    for kind, *values in _MARKS.findall(marks) if marks and tag not in ("html", "body") else ():
        some = "".join(values).split()
        names += [n for n in some if n.lower() in ROLES] if kind.lower() == "id" else some
    return " ".join(dict.fromkeys(re.sub(r"[0-9]+", "#", n) for n in names))


def parse(page: str | None) -> Node:
    """The tree of block elements; inline elements melt into the text around them."""
    root = Node("", "")
    stack, words, opened = [root], [], Counter()

    def flush() -> None:
        if text := " ".join(html.unescape("".join(words)).split()):
            stack[-1].content.append(text)
        words.clear()

    def close(depth: int) -> None:
        opened.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    for text, closing, tag, marks in _tokens(page or ""):
        if text:
            words.append(text)
        if not tag or tag in SILENT and tag != "head":
            continue
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        flush()
        if closing:
            if opened[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
            continue
        # A new block ends an open paragraph, and an item the item before it.
        while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
            close(len(stack) - 1)
        if len(stack) < LEVELS:
            node = Node(tag, f"{tag} {_names(tag, marks)}".strip())
            stack[-1].content.append(node)
            if tag not in VOID:
                stack.append(node)
                opened[tag] += 1
    flush()
    return root


@lru_cache(100_000)
def common(a: str, b: str) -> str:
    """The signature of both elements: their tag and the names that both have; empty if they are of different kinds."""
    if a == b:
        return a
    (tag, *names), (other, *others) = a.split(" "), b.split(" ")
    shared = [n for n in names if n in others]
    return " ".join([tag, *shared]) if tag == other and shared else ""


def _is_around(sign: str) -> bool:
    tag, _, names = sign.partition(" ")
    return tag in AROUND or not ROLES.isdisjoint(names.lower().split())


# A template node is [signature, blocks that all its pages share (length by digest), length of all its text, children, pages].
Template = list


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def template_of(node: Node) -> Template:
    """A page's own template: neighbours of one signature are one repeated node."""
    texts = [c for c in node.content if isinstance(c, str)]
    children: list[Template] = []
    for child in node.children():
        new = template_of(child)
        if children and common(children[-1][0], new[0]):
            children[-1] = merged(children[-1], new, repeated=True)
        else:
            children.append(new)
    return [node.sign, {_digest(t): len(t) for t in texts}, sum(map(len, texts)), children, 1]


def aligned(a: list[Template], b: list[Template]) -> list[tuple[Template | None, Template | None]]:
    """Children of two matched nodes paired in order, as many nodes as possible matching below them."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return list(zip(a, b, strict=True))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + matches(x, y))
    pairs, i, j = [], len(a), len(b)
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i -= 1
            pairs.append((a[i], None))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            pairs.append((None, b[j]))
        else:
            i, j = i - 1, j - 1
            pairs.append((a[i], b[j]))
    return pairs[::-1]


def matches(a: Template, b: Template) -> int:
    """Simple tree matching: the nodes that two trees have in common, roots first."""
    if a[0] != b[0] and not common(a[0], b[0]):
        return 0
    return 1 + sum(matches(x, y) for x, y in aligned(a[3], b[3]) if x and y)


def merged(a: Template, b: Template, repeated: bool = False) -> Template:
    """One template for both: unmatched nodes are kept, and of two pages' texts the blocks that both have.

    ``repeated`` nodes are of one page, so their blocks are taken together.
    """
    children = [merged(x, y, repeated) if x and y else x or y for x, y in aligned(a[3], b[3])]
    if repeated:
        return [common(a[0], b[0]), a[1] | b[1], a[2] + b[2], children, max(a[4], b[4])]
    return [common(a[0], b[0]), {k: n for k, n in a[1].items() if k in b[1]}, a[2] + b[2], children, a[4] + b[4]]


def content_region(template: Template) -> tuple[list[str], set[str]]:
    """Signatures from the root to the region with the host's articles, and digests of the constant blocks in it.

    The region is the deepest node that holds most of the varying text outside menus,
    forms and other surroundings; a node marked as article needs less of it.
    """

    def varying(node: Template, least: float) -> float:
        own = node[2] - (node[4] * sum(node[1].values()) if node[4] >= least else 0)
        return max(0, own) + sum(varying(c, least) for c in node[3])

    def marked(node: Template) -> bool:
        return node[0].partition(" ")[0] in ARTICLE or any(map(marked, node[3]))

    # A block is constant when at least three pages and half of the host's have its node, always with this block.
    least = max(3, template[4] / 2)
    whole = varying(template, least)
    if not whole:  # copies of one page don't tell what varies
        least = float("inf")
        whole = varying(template, least)
    any_marked = marked(template)

    def weight(node: Template) -> float:
        # What holds most of the text is no surroundings, whatever its name, unless the article is marked elsewhere.
        if _is_around(node[0]) and (varying(node, least) <= whole / 2 or any_marked and not marked(node)):
            return 0
        return varying([*node[:3], [], node[4]], least) + sum(map(weight, node[3]))

    def constant(node: Template) -> set[str]:
        return (set(node[1]) if node[4] >= least else set()).union(*map(constant, node[3]))

    path, node, size = [], template, weight(template)
    while node[3] and size:
        inner = max(node[3], key=weight)
        tag, inner_size = inner[0].partition(" ")[0], weight(inner)
        if inner_size < (MOST_MARKED if tag in ARTICLE else MOST) * size or not inner[3] and tag not in ARTICLE:
            break
        path.append(inner[0])
        node, size = inner, inner_size
        if tag == "article":
            break
    return path, constant(node)


def _length(node: Node) -> int:
    return sum(len(c) if isinstance(c, str) else _length(c) for c in node.content)


def main_text(page: Node, region: tuple[list[str], set[str]]) -> str:
    """A page's blocks within its host's content region, without surroundings and constant blocks."""

    def find(path: list[str]) -> list[Node]:
        roots = [page]
        for sign in path:
            roots = [c for r in roots for c in r.children() if c.sign == sign or common(c.sign, sign)]
        return roots

    path, fixed = region
    # A page of another shape than its host's others is judged by itself.
    roots = find(path) or find(content_region(template_of(page))[0])
    whole = sum(map(_length, roots))
    if len(roots) > 1 and roots[0].tag == "article":
        # Other stories may be marked like the page's own.
        longest = max(roots, key=_length)
        roots = [longest] if _length(longest) > whole / 2 else roots
    blocks: list[str] = []

    def read(node: Node) -> None:
        for part in node.content:
            if isinstance(part, str):
                if not fixed or _digest(part) not in fixed:
                    blocks.append(part)
            elif not _is_around(part.sign) or part.tag == "header" and node.tag == "article" or _length(part) > whole / 2:
                read(part)

    for root in roots:
        read(root)
    return "\n\n".join(blocks)


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


def induce(pages: DataFrame) -> DataFrame:
    """``host`` and ``template`` (JSON) for the hosts of ``pages`` (``host``, ``html``)."""

    def partial(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found: dict[str, Template] = {}
            for host, page in zip(part["host"], part["html"], strict=True):
                new = template_of(parse(page))
                found[host] = merged(found[host], new) if host in found else new
            yield pd.DataFrame([(h, json.dumps(t)) for h, t in found.items()], columns=["host", "template"])

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        trees = [json.loads(t) for t in group["template"]]
        whole = trees[0]
        for tree in trees[1:]:
            whole = merged(whole, tree)
        return pd.DataFrame({"host": group["host"].iloc[:1], "template": [json.dumps(whole)]})

    kind = "host string, template string"
    return pages.select("host", "html").mapInPandas(partial, kind).groupBy("host").applyInPandas(combine, kind)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with ``text``, the main text of each page.

    Null and empty pages have an empty text, pages without a usable URL are one
    host, and repeated rows each get their text.  An old ``text`` column is replaced.
    """
    pages = pages.drop("text")
    # Written down, so that Spark knows their size: small templates are broadcast and pages never move,
    # larger ones are joined by host, where adaptive execution splits hot hosts.
    templates = stored(induce(pages.select(_host().alias("host"), "html")), "templates")
    joined = pages.select(F.struct("*").alias("row"), _host().alias("host")).join(templates, "host").select("row", "template")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region = lru_cache(1_000)(lambda template: content_region(json.loads(template)))
        for part in parts:
            rows = zip(pc.struct_field(part.column("row"), "html").to_pylist(), part.column("template").to_pylist(), strict=True)
            texts = [main_text(parse(page), region(template)) for page, template in rows]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return joined.mapInArrow(batches, T.StructType().add("row", pages.schema).add("text", "string")).select("row.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every web page."""
    texts = extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
