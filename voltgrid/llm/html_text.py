"""Main text of web pages by removal of each site's template.

Every container element is hashed with all that it holds, and Spark counts with how
many different contents of a host each hash occurs. What recurs around a fair share
of them is the site's template and is deleted from all pages. Copies of a page count
once, and nothing inside an article is template. Elements that name themselves menus,
adverts, comments and the like go too, since their content may differ by page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.llm.common import read_table, stored

MIN_PAGES = 5
MIN_SHARE = 0.1

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+))(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template textarea title iframe xmp".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
_CONTAINERS = frozenset("div section ul ol dl nav header footer aside form table figure details menu center".split())
_PAGE_PARTS = frozenset("head nav footer aside menu button select svg canvas object audio video".split()) | _RAW
# Page parts too, unless the page stands inside them.
_WRAPPERS = frozenset(["form", "dialog"])
_PART_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo related
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
_COMMENT_NAMES = frozenset("comment comments disqus".split())
_CONSENT_NAMES = frozenset("consent cookie cookies gdpr".split())
# Words that may stand beside a part's name without changing what it means, as in "site-footer" or "comment-list".
_COMPANIONS = frozenset("""area article bar block bottom box button buttons center container entry fixed form global google header icons inner item items left links list
    main message mobile overlay page panel post posts primary reader right secondary section site sticky sub top user wrap wrapper""".split())
# A new element of the key ends open elements of the value.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    tag: str
    names: str = ""
    children: list = field(default_factory=list)
    size: int = 0
    own: int = 0
    digest: int = 0
    weight: int = 0
    article: int = 0
    holds_main: bool = False
    named_part: bool = False


def parse(html: str) -> Element:
    """A tree of elements and texts; never fails on broken or cut-off markup."""
    root = Element("html")
    stack, at, open_tags = [root], 0, Counter()

    def close(depth: int) -> None:
        open_tags.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    while at < len(html):
        found = _MARKUP.search(html, at)
        if found is None:
            stack[-1].children.append(unescape(html[at:]))
            break
        if found.start() > at:
            stack[-1].children.append(unescape(html[at:found.start()]))
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            if open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        ended = _ENDS.get(tag, ()) if tag in _ENDS else ({"p"} if tag not in _INLINE else ())
        for i in range(len(stack) - 1, 0, -1) if any(open_tags[t] for t in ended) else ():
            if stack[i].tag in ended:
                close(i)
                break
            if stack[i].tag not in _INLINE and stack[i].tag != "p":
                break
        element = Element(tag, " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(found[3])).lower())
        stack[-1].children.append(element)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _VOID and not found[3].endswith("/"):
            stack.append(element)
            open_tags[tag] += 1
    return root


def walk(root: Element) -> list[Element]:
    """All elements, parents first."""
    out = [root]
    for element in out:
        out.extend(c for c in element.children if isinstance(c, Element))
    return out


def digest(root: Element) -> list[Element]:
    """Sets every element's hash over its subtree and its number of characters; returns the elements, parents first."""
    elements = walk(root)
    for element in reversed(elements):
        parts = [element.tag, element.names]
        for child in element.children:
            text = str(child.digest) if isinstance(child, Element) else " ".join(child.split())
            if isinstance(child, Element):
                element.size += child.size
            else:
                element.own += len(text)
            parts.append(text)
        element.size += element.own
        element.digest = xxhash.xxh3_64_intdigest("\x00".join(parts)) - (1 << 63)
    return elements


@lru_cache(1 << 14)
def _part_names(names: str) -> frozenset[str]:
    """The part names among an element's names; a compound counts if all its words are part names or their companions."""
    found: set[str] = set()
    for name in names.split():
        words = {w for w in re.split("[-_]+", name) if w and not w[0].isdigit()}
        if words <= _PART_NAMES | _COMPANIONS:
            found |= words & _PART_NAMES
    return frozenset(found)


def _weigh(elements: list[Element]) -> None:
    """Sets every element's characters outside page parts, comments and consent notices, and those of its longest article."""
    for element in reversed(elements):
        inner = [c for c in element.children if isinstance(c, Element)]
        element.holds_main = element.tag == "main" or any(c.holds_main for c in inner)
        names = _part_names(element.names)
        if element.tag in _PAGE_PARTS or element.tag == "header" or names & _COMMENT_NAMES:
            continue
        element.article = max((c.article for c in inner), default=0)
        element.weight = element.article if names & _CONSENT_NAMES else element.own + sum(c.weight for c in inner)
        if element.tag == "article":
            element.article = element.weight


def _is_named_part(element: Element, whole: int, in_article: bool) -> bool:
    """True for forms, dialogs and elements named as a page part, unless they hold the main element, the article or most of the page's text.

    An article of less than a quarter of the text is a teaser, and one inside another a comment.
    """
    if element.tag in ("body", "html", "article", "main") or element.holds_main or not (element.tag in _WRAPPERS or _part_names(element.names)):
        return False
    return element.weight * 2 <= whole and (in_article or element.article * 4 <= whole)


def _is_page_part(element: Element, in_content: bool) -> bool:
    return element.tag in _PAGE_PARTS or (element.tag == "header" and not in_content) or element.named_part


def _blocks(root: Element, in_content: bool) -> list[str]:
    """Text blocks in page order; only inline elements share a block with the text around them."""
    blocks, current = [], []

    def end() -> None:
        if text := " ".join("".join(current).split()):
            blocks.append(text)
        current.clear()

    todo: list = [root]
    while todo:
        node = todo.pop()
        if node is None:
            end()
        elif isinstance(node, str):
            current.append(node)
        elif node is root or not _is_page_part(node, in_content or node.tag in ("article", "main")):
            if node.tag == "br":
                current.append(" ")
            inline = node.tag in _INLINE
            if not inline:
                end()
                todo.append(None)
            todo.extend(reversed(node.children))
    end()
    return blocks


def _main_blocks(root: Element, elements: list[Element], template: set[int]) -> list[str]:
    whole = root.size

    def recurs(element: Element) -> bool:
        return element.digest in template and element.tag in _CONTAINERS and element.size * 2 < whole

    left: list[tuple[Element, bool]] = [(root, False)] if template else []
    for element, in_content in left:
        in_content = in_content or element.tag in ("article", "main")
        if not in_content:
            element.children = [c for c in element.children if not (isinstance(c, Element) and recurs(c))]
        left.extend((c, in_content) for c in element.children if isinstance(c, Element))
    _weigh([e for e, _ in left] or elements)
    kept: list[tuple[Element, bool, bool]] = [(root, False, False)]
    for element, part, in_article in kept:
        in_article = in_article or element.tag == "article"
        for child in element.children:
            if isinstance(child, Element):
                child.named_part = _is_named_part(child, root.weight, in_article)
                kept.append((child, part or _is_page_part(child, True) or recurs(child), in_article))
    for wanted in (lambda e, inner: e.tag == "article" and not inner, lambda e, _: e.tag == "main" or "main" in e.names.split()):
        found = [_blocks(e, True) for e, part, inner in kept if not part and wanted(e, inner)]
        if best := max(found, key=lambda b: sum(map(len, b)), default=[]):
            return best
    return _blocks(root, False)


def main_text(html: str, template: set[int] = frozenset()) -> str:
    """Blocks of the article joined by line feeds.

    The article is the ``article`` element with the most text, else ``main``, else the
    page. Elements whose hash is in ``template`` are left out where they stand outside
    ``article`` and ``main`` elements.
    """
    root = parse(html)
    return "\n".join(_main_blocks(root, digest(root), template))


def template_candidates(html: str) -> tuple[int, list[int]]:
    """Hash of the page's main text, and hashes of the containers that may belong to the template: those with less than half of the page's text."""
    root = parse(html)
    elements = digest(root)
    parts = sorted({e.digest for e in elements if e.tag in _CONTAINERS and 0 < e.size * 2 < root.size})
    return xxhash.xxh3_64_intdigest("\n".join(_main_blocks(root, elements, set()))) - (1 << 63), parts


@F.arrow_udf(T.StructType([T.StructField("content", T.LongType()), T.StructField("parts", T.ArrayType(T.LongType()))]))
def _candidates(pages: pa.Array) -> pa.Array:
    found = [template_candidates(p.as_py() or "") for p in pages]
    return pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([p for _, p in found], pa.list_(pa.int64()))], ["content", "parts"])


@F.arrow_udf(T.StringType())
def _extracted(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py() or "", set(t.as_py() or ())) for p, t in zip(pages, templates)], pa.string())


def host(url: Column) -> Column:
    """Lower-case host name without ``www.``; empty if there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), r"^www\.", "")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Main text of every page: the id, the url and ``text``, empty if there is none.

    A container goes from all pages of a host if it recurs around ``min_pages``
    different main texts and around ``min_share`` of all that the host has, unless
    it holds half of a page's text or stands inside an article. Null and empty pages
    give an empty text. Pages without a host count as one site. Repeated rows and
    ids each keep their row. Other columns are ignored.
    """
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    seen = stored(named.select(F.xxhash64("id", "url").alias("page"), host(F.col("url")).alias("host"), _candidates("html").alias("found"))
                  .select("page", "host", "found.content", "found.parts"), "page-parts")
    parts = seen.select("page", "host", "content", F.explode("parts").alias("part"))
    sizes = seen.groupBy("host").agg(F.count_distinct("content").alias("contents"))
    template = (parts.groupBy("host", "part").agg(F.count_distinct("content").alias("n")).filter(F.col("n") >= min_pages)
                .join(sizes, "host").filter(F.col("n") >= F.col("contents") * min_share).select("host", "part"))
    hits = parts.join(template, ["host", "part"]).groupBy("page").agg(F.collect_set("part").alias("template"))
    joined = named.withColumn("page", F.xxhash64("id", "url")).join(hits, "page", "left")
    return joined.select(F.col("id").alias(id_col), F.col("url").alias(url_col), _extracted("html", "template").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
