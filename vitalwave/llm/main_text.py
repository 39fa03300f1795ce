"""The main text of web pages by the maximum-scoring subsequence.

A page is a sequence of words and tags. A word scores by the elements it stands
in, a tag costs a little, and one scan finds the contiguous region with the
highest sum. The weights come from pages whose markup names the main region: an
element weighs the log of how much more often its words lie inside such regions
than outside. Names such as "sidebar" set an element aside, but not if it wraps the
main region, as in a body of class "has-sidebar".
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.storage import map_batches

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z0-9]+")
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand inside a line of text.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are text themselves; a part of their class says what they are about, as in "social-history".
_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements and parts of class names that mark what is never main text.
_ASIDE = frozenset("head nav footer aside form dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav navbar navigation"
    " newsletter notice popup promo promoted related respond share sharing sidebar social sponsored subscribe widget".split()
)
#: Of these, what can stand around a whole page.
_CAN_WRAP = frozenset(("head", "form"))
#: A wrapper leaves less than this part of its words outside.
_LEFT_OUT = 0.1
_TAG_COST = 0.1
#: Of a word that is set aside by name. It is left out anyway, so the region may reach over it.
_ASIDE_COST = 0.1
_LIMIT = 6.0


@dataclass
class Piece:
    """Text between two tags, the names of the elements around it, and the tags just before it."""

    text: str
    around: frozenset[str]
    tags: int
    new_block: bool


@dataclass
class Element:
    """An element's own names, the element around it, and the blocks and words in it; free words aren't set aside further in."""

    tag: str
    names: frozenset[str]
    parent: int
    blocks: int = 0
    words: int = 0
    free: int = 0
    around: frozenset[str] = frozenset()


@dataclass
class PageWeights:
    of_name: dict[str, float] = field(default_factory=dict)

    def word(self, around: frozenset[str]) -> float:
        if _set_aside(around):
            return -_ASIDE_COST
        return max(-_LIMIT, min(_LIMIT, 0.5 + sum(self.of_name.get(name, 0.0) for name in around)))


def _set_aside(around: frozenset[str]) -> bool:
    if "header" in around and not _named_main(around):  # the site's, not the article's
        return True
    return not _ASIDE.isdisjoint(around) or any(name[0] == "." and name[1:] in _ASIDE_NAMES for name in around)


def _named_main(around: frozenset[str]) -> bool:
    return not around.isdisjoint(("article", "main", ".articlebody"))


def _chain(elements: list[Element], k: int) -> Iterator[int]:
    """An element and those around it, without the page itself."""
    while k:
        yield k
        k = elements[k].parent


def _wrappers(elements: list[Element]) -> set[int]:
    """Elements that would be set aside by name but hold the page's main region."""
    aside = {k for k, e in enumerate(elements) if _set_aside(e.names)}
    if not aside:
        return aside
    for k in range(len(elements) - 1, 0, -1):
        e, parent = elements[k], elements[elements[k].parent]
        parent.words += e.words
        parent.free += 0 if k in aside else e.free
        parent.blocks += e.blocks + (e.tag not in _INLINE)
    body = next((k for tag in ("body", "html") for k, e in enumerate(elements) if e.tag == tag), 0)
    found = aside.intersection(_chain(elements, body))

    def shut() -> list[bool]:
        """Whether each element is set aside, itself or by one around it."""
        closed = [False] * len(elements)
        for k, e in enumerate(elements):
            closed[k] = closed[e.parent] or (k in aside and k not in found)
        return closed

    closed = shut()
    left = elements[0].free + sum(elements[k].free for k in found if not closed[k])
    # Outer elements come first. At most one at each depth holds most of the page.
    for k in sorted(aside - found):
        e = elements[k]
        if 2 * e.words > elements[0].words and e.blocks > 1 and left < _LEFT_OUT * e.words and (e.tag not in _ASIDE or e.tag in _CAN_WRAP):
            found.add(k)
            left += e.free
    named = [k for k, e in enumerate(elements) if _named_main(e.names)]
    if named:
        main = max(named, key=lambda k: elements[k].free)
        closed = shut()
        # Short articles in a sidebar, or comments marked as articles, don't make it the main region.
        others = max((elements[k].free for k in named if not closed[k]), default=0)
        if others <= _LEFT_OUT * elements[main].free and left < elements[main].free:
            found |= aside.intersection(_chain(elements, main))
    return found


def _given_names(tag: str, attributes: str) -> Iterator[str]:
    """Roles, ids as a whole, and classes, which name containers by their parts."""
    for attribute, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        if attribute.lower() == "class":
            yield from value.split() if tag in _TEXT else _PARTS.findall(value)
        elif tag not in _TEXT or attribute.lower() != "id":
            yield value


def pieces(page: str) -> list[Piece]:
    """The page's text in order, without comments, scripts, styles and the like."""
    elements = [Element("", frozenset(), 0)]
    open_tags: list[int] = [0]
    texts: list[tuple[str, int, int, bool]] = []
    at, tags, new_block = 0, 0, True

    def add(text: str, tags: int) -> None:
        texts.append((text, open_tags[-1], tags, new_block))
        words = len(text.split())
        elements[open_tags[-1]].words += words
        elements[open_tags[-1]].free += words

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()], tags)
            tags, new_block = 0, False
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        tags += 1
        if name == "br":
            add(" ", 0)
            new_block = False
        elif name not in _INLINE:
            new_block = True
        if found[2]:
            for depth in range(len(open_tags) - 1, 0, -1):
                if elements[open_tags[depth]].tag == name:
                    del open_tags[depth:]
                    break
        elif name not in _VOID and not found[4].endswith("/"):
            if name in ("p", "li"):  # a new one ends the last
                for depth in range(len(open_tags) - 1, 0, -1):
                    tag = elements[open_tags[depth]].tag
                    if tag == name:
                        del open_tags[depth:]
                    if tag not in _INLINE:
                        break
            names = {name}
            if found[4]:
                names.update("." + given for given in _given_names(name, found[4]))
            elements.append(Element(name, frozenset(names), open_tags[-1]))
            open_tags.append(len(elements) - 1)
    if at < len(page):
        add(page[at:], tags)
    wrappers = _wrappers(elements)
    for k, element in enumerate(elements):
        names = frozenset(n for n in element.names if not _set_aside(frozenset((n,)))) if k in wrappers else element.names
        element.around = elements[element.parent].around | names
    return [Piece(text, elements[k].around, tags, fresh) for text, k, tags, fresh in texts]


def main_text(page: str, weights: PageWeights) -> str:
    """The blocks of the best region, one a line."""
    found = pieces(page)
    known: dict[frozenset[str], float] = {}
    best = total = 0.0
    start = 0
    region = (0, 0)
    for k, piece in enumerate(found):
        weight = known.get(piece.around)
        if weight is None:
            weight = known[piece.around] = weights.word(piece.around)
        total -= _TAG_COST * piece.tags
        if total <= 0:
            total, start = 0.0, k
        total += weight * len(piece.text.split())
        if total > best:
            best, region = total, (start, k + 1)
    blocks: list[list[str]] = []
    fresh = True
    for piece in found[slice(*region)]:
        fresh = fresh or piece.new_block
        if not _set_aside(piece.around):
            if fresh:
                blocks.append([])
                fresh = False
            blocks[-1].append(html.unescape(piece.text))
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words inside and outside the named main region, by the names around them."""
    for batch in batches:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for page in batch.column(0).to_pylist():
            found = pieces(page or "")
            if any(_named_main(p.around) for p in found):
                for piece in found:
                    words = len(piece.text.split())
                    aside = _set_aside(piece.around)
                    inside = _named_main(piece.around) and not aside
                    # The list in a menu says nothing against lists.
                    telling = [n for n in piece.around if _set_aside(frozenset((n,)))] if aside else piece.around
                    for name in ("", *telling):
                        counts[name][inside] += words
        rows = [(name, *n) for name, n in counts.items()] or [("", 0, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["name", "outside", "inside"])


def fit_page_weights(pages: DataFrame, sample_rows: int = 2000, names: int = 2000, page_id: str = "page_id", html: str = "html") -> PageWeights:
    """Learn from at most sample_rows pages; keeps the most frequent names.

    Pages without a named main region teach nothing. If none has one, every
    word counts the same unless its element is set aside by name.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(html).alias("html"))
    # At most sample_rows ids.
    picked = F.broadcast(rows.select("page_id").orderBy(F.xxhash64("page_id")).limit(sample_rows))
    counts = map_batches(rows.join(picked, "page_id", "left_semi").select("html"), _count, "name string, outside long, inside long")
    counts = counts.groupBy("name").agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
    found = {r["name"]: (r["outside"], r["inside"]) for r in counts.orderBy(F.desc(F.col("outside") + F.col("inside")), "name").limit(names + 1).collect()}
    outside, inside = found.pop("", (0, 0))
    if not outside or not inside:
        return PageWeights()
    return PageWeights({name: math.log((a + 0.5) / (inside + 1)) - math.log((b + 0.5) / (outside + 1)) for name, (b, a) in found.items()})


def extract_main_text(pages: DataFrame, weights: PageWeights, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url and text, one row for each row of pages.

    White space within a block becomes one space and blocks are joined by a line
    feed. Null or empty html, and a page without main text, give an empty text.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).alias("html"))
    return map_batches(rows, run, "page_id long, url string, text string")
