"""Main text of web pages by tag-path ratios.

Content and page furniture hang on different tag paths: paragraphs of an
article share one, menu entries another.  For each root-to-leaf path the
extractor sums text length and punctuation, divides both by the number of text
blocks on the path, fuses the two ratios and smooths them over neighbouring
blocks.  Blocks above the page's threshold are content; the element that holds
them all is the article, and its headings and short paragraphs belong to it too.
Elements that the page itself declares to be furniture take no part, unless they
wrap the article or most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markup in one pass: comments, elements whose content is no text, tags with quoted attributes, anything else in <>.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|iframe|textarea|select|svg|object)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")

#: Elements that stay within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds, as their end tags may be left out.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}}
FURNITURE = frozenset("head nav footer aside menu dialog button".split())
#: Words in class, id or role that declare an element to be furniture.
DECLARED = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright disclaimer disqus footer header login
    masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo
    promotion reactions recommended related replies reply respond responses search share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget""".split())
#: Of these, the ones that count on an article element, whose classes often describe the layout around it.
ON_ARTICLE = frozenset("ad ads advert advertisement comment comments promo related reply respond sponsored".split())
#: Reader comments are often longer than the article.
READERS = frozenset("comment comments disqus replies reply respond responses".split())
#: Text of an article, whatever its class says; ids within an article are anchors that name its topics.
ARTICLE_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p figure figcaption blockquote pre".split())
NAMED_IN_ARTICLE = re.compile(NAMED.pattern.replace("class|id|role", "class|role"), re.I)
#: How many times the text outside it an element must hold to be a wrapper instead of furniture: one whose name or kind
#: (a form) may just as well stand for the page's layout, and any other.
MOST, NEARLY_ALL = 1, 9


class Block(NamedTuple):
    """A run of text without a line break: its words, path, ancestors (numbers of elements) and share of link text."""

    text: str
    path: str
    inside: tuple[int, ...]
    linked: int


def _declared(tag: str, attributes: str, in_article: bool) -> int:
    """MOST or NEARLY_ALL for an element that is declared to be furniture, else 0."""
    if tag in FURNITURE or (tag == "header" and not in_article) or HIDDEN.search(attributes):
        return NEARLY_ALL
    words, names = set(), NAMED_IN_ARTICLE if in_article else NAMED
    if attributes and tag not in ("html", "body", "main") and not (in_article and tag in ARTICLE_TEXT):
        words = {w.lower() for m in names.finditer(attributes) for w in WORD.findall(m[1] or m[2] or m[3] or "")}
    words &= ON_ARTICLE if tag == "article" else DECLARED
    if in_article and tag != "article":
        words -= {"header"}
    if tag != "article" and not words.isdisjoint(READERS):
        return NEARLY_ALL
    return MOST if words or tag == "form" else 0


def _furniture(found: list[Block], declared: dict[int, int], articles: dict[int, str]) -> set[int]:
    """The declared elements that hold neither an article of the page nor most of its text.

    An article much shorter than the longest is a teaser, which may stand in a
    sidebar.  Link text does not count, nor does furniture within an element.
    """
    out = set(declared)
    prose = [max(len(b.text) - b.linked, 0) for b in found]
    nearest = [next((k for k in reversed(b.inside) if k in declared or k in articles), 0) for b in found]
    size, held = Counter(), Counter()
    for b, k, n in zip(found, nearest, prose):
        if k in articles and k not in declared:
            size[k] += n
        held.update({x: n for x in b.inside if x in declared})
    longest = max(size.values(), default=0)
    for b, k in zip(found, nearest):
        if k in size and 2 * size[k] >= longest:
            out.difference_update(b.inside[:b.inside.index(k)])
    # Inner elements first: what a wrapper holds counts for the wrappers around it.
    for k in sorted((k for k in out if held[k] > sum(prose) / 2), reverse=True):
        own = sum(n for b, n in zip(found, prose) if k in b.inside and out.isdisjoint(b.inside[b.inside.index(k) + 1:]))
        if own > declared[k] * (sum(prose) - held[k]):
            out.remove(k)
    return out


def blocks(page: str) -> tuple[list[Block], dict[int, str]]:
    """The text blocks outside furniture in page order, and article and main elements by number."""
    found: list[Block] = []
    articles: dict[int, str] = {}
    declared: dict[int, int] = {}
    # Open block elements: tag, path, number, whether in an article.
    stack: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
    pieces: list[str] = []
    number = links = linked = at = 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                found.append(Block(text, stack[-1][1], tuple(s[2] for s in stack), linked))
            pieces.clear()
        linked = 0

    def close_element(kinds: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in kinds:
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        close_block()
        if m[2]:
            close_element({tag})
        elif tag not in VOID:
            links = 0
            close_element({"p"}, frozenset({"table", "td", "th", "button"}))
            if tag in IMPLIED_END:
                close_element(IMPLIED_END[tag], frozenset({"ul", "ol", "dl", "table"}))
            _, path, _, in_article = stack[-1]
            number += 1
            if tag in ("article", "main"):
                articles[number] = tag
            if needed := _declared(tag, m[4], in_article):
                declared[number] = needed
            names = "".join(f".{x}" for k in NAMED.finditer(m[4]) for x in (k[1] or k[2] or k[3] or "").split()[:1])
            stack.append((tag, f"{path}/{tag}{names}", number, in_article or tag in ("article", "main")))
    if at < len(page):
        pieces.append(page[at:])
    close_block()
    out = _furniture(found, declared, articles)
    return [b for b in found if out.isdisjoint(b.inside)], articles


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by line breaks; empty if there is none."""
    found, articles = blocks(page or "")
    if not found:
        return ""
    length, points, count, linked = (defaultdict(int) for _ in range(4))
    for b in found:
        length[b.path] += len(b.text)
        points[b.path] += len(PUNCTUATION.findall(b.text))
        count[b.path] += 1
        linked[b.path] += b.linked
    # Text and punctuation for each block of the path, fused; link lists count for nothing.
    ratio = {p: length[p] / count[p] * (1 + points[p] / count[p]) * (2 * linked[p] <= length[p]) for p in length}
    raw = np.array([ratio[b.path] for b in found])
    smooth = np.convolve(np.pad(raw, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    content = (raw > 0) & (np.minimum(raw, smooth) >= min(smooth.mean(), smooth.std() or np.inf) / 2)
    if not content.any():
        return ""
    chosen = [b for b, keep in zip(found, content) if keep]
    declared = [b for b in chosen if not articles.keys().isdisjoint(b.inside)]
    # The innermost element that holds all content; an article element that the page declares goes first.
    inside = [b.inside for b in declared or chosen]
    shared = 0
    while all(len(x) > shared and x[shared] == inside[0][shared] for x in inside):
        shared += 1
    root = inside[0][:shared]
    if declared and (outer := [k for k, x in enumerate(root) if x in articles]):
        root = root[:outer[0] + 1]
    else:
        # A single paragraph is not the article: its heading and lists stand beside it.
        root = root[:max(1, min(map(len, inside)) - 1)]
    # Link lists around the article are menus; those within it are references.
    places = [k for k, (b, keep) in enumerate(zip(found, content)) if keep and b.inside[:len(root)] == root]
    return "\n".join(b.text for k, b in enumerate(found) if b.inside[:len(root)] == root and (
        places[0] <= k <= places[-1] or 2 * linked[b.path] <= length[b.path]
        or any(articles.get(x) == "article" for x in b.inside)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; ``n_chars`` counts the text's characters.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles, markup and reader comments.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined in page order by line breaks.  A null, empty or textless
    page has an empty text.  Repeated rows give repeated results.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(extracted, "page_id long, url string, text string, n_chars long"))
