"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides the clear cases from where a block stands,
how much of it is links, how long it is and how many of its words are stop words. The second gives each ambiguous
block, mostly short ones, the label of its nearest decided neighbours in the same part of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.llm.frames import unused

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a about after all also an and any are as at be been but by can could do for from had has have he her his how i if in
into is it its more my no not of on one or other our out over she so some than that the their them then there these
they this to up was we were what when which who will with would you your
aber als am an auch auf aus bei bin bis da das dass dem den der des die doch durch ein eine einem einen einer er es
für haben hat ich ihr im ist ja kann man mehr mit nach nicht noch nur oder sein sich sie sind so über um und uns von
vor war was wie wir wird zu zum zur
au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou où par
pas plus pour qu que qui sa se ses son sont sur un une vous
al como con del desde donde el ella en entre era es esta este ha hay las lo los más me muy no nos o para pero por
porque se ser si sin sobre su sus también tiene un una y ya
alla che chi con cui dal della di e è gli ho il io non per più sono sul tra
ao às com da das do dos e em mais mas na não nas nos os ou pela pelo que são sem seu sua um uma
aan bij dat een en geen het hij ik maar met naar niet ook op te tot van voor wordt ze zijn
""".split())
BLOCK_TAGS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead
title tr ul
""".split())
#: Tags that enclose other blocks, so what they say about their content holds until they end.
ENCLOSING_TAGS = BLOCK_TAGS - frozenset("dd dt h1 h2 h3 h4 h5 h6 hr html li option p td th tr".split())
MAIN_TAGS = frozenset({"article", "main"})
SIDE_TAGS = frozenset("aside dialog fieldset footer form head menu nav select title".split())
#: Words in a class or id that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
SIDE_NAMES = frozenset("""
ad ads adsense advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
form header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar
social sponsor sponsored subscribe toolbar widget
""".split())

# Attributes end at the next "<" outside quotes, so a tag that never ends is given up there and costs no more.
ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?!svg(?=[\s/]){ATTRIBUTES}(?<=/)>)"
    rf"(script|style|template|noscript|svg|iframe|textarea|button)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>|<[!?/][^<>]*+>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
SPLIT_NAME = re.compile(r"[^a-z]+")

SHORT_BLOCK = 70
MOST_LINKS = 0.5
FEWEST_STOP_WORDS = 0.2
#: Share of a page's text outside links that an element must hold to count as the page itself.
NEARLY_ALL = 0.9


@dataclass
class Block:
    """Text between two block-level tags. ``part`` numbers the article or page it stands in.

    ``side`` numbers the innermost enclosing tag that marks a side part, -1 without one.
    """

    part: int
    in_main: bool
    aside: bool
    text: str = ""
    link_chars: int = 0
    keep: bool | None = None
    side: int = -1


@dataclass
class _Place:
    """An open enclosing tag."""

    tag: str
    part: int
    in_main: bool
    side: int = -1


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)

    def close(self, place: _Place, aside: bool) -> None:
        """End the current block; entities are decoded and white space runs become one space."""
        text = " ".join(html.unescape("".join(self.pieces)).split())
        if text and place.tag != "title":
            links = " ".join(html.unescape(" ".join(self.links)).split())
            self.blocks.append(Block(place.part, place.in_main, aside, text, len(links), side=place.side))
        self.pieces, self.links = [], []


def _named_aside(attributes: str, whole_names: bool) -> bool:
    """Whether a class, id or role marks a side part; on demand only as a whole name, not as a part of one."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
    return not SIDE_NAMES.isdisjoint(names.split() if whole_names else SPLIT_NAME.split(names))


def _around_main_part(blocks: list[Block], mains: list[_Place], above: list[int]) -> list[bool]:
    """For each side mark whether it says nothing, as it and all marks around it enclose the page's main part.

    That part is nearly all the text, the first ``main`` and the first article. An article in a side part does not count
    if the text outside of side parts is longer, as with comments or teasers that are articles. ``above`` gives the
    next mark around each mark, -1 without one; outer marks come first.
    """

    def size(some: list[Block]) -> int:
        return sum(len(b.text) - b.link_chars for b in some)

    def clear() -> list[bool]:
        found: list[bool] = []
        for mark, outer in enumerate(above):
            found.append(free[mark] and (outer < 0 or found[outer]))
        return found

    def set_free(mark: int) -> None:
        while mark >= 0:
            free[mark] = True
            mark = above[mark]

    articles = [m for m in mains if m.tag == "article"]
    held, inside = [0] * len(above), [0] * len(above)
    for block in blocks:
        if block.side >= 0:
            held[block.side] += size([block])
    for article in articles:
        if article.side >= 0:
            inside[article.side] += 1
    for mark in reversed(range(len(above))):
        if above[mark] >= 0:
            held[above[mark]] += held[mark]
            inside[above[mark]] += inside[mark]
    least = NEARLY_ALL * size(blocks)
    free = [n == len(articles) and h >= least > 0 for n, h in zip(inside, held, strict=True)]
    set_free(next((m.side for m in mains if m.tag == "main"), -1))
    found = clear()
    if articles and articles[0].side >= 0 and not found[articles[0].side]:
        own = size([b for b in blocks if b.part == articles[0].part])
        if own >= size([b for b in blocks if not b.aside and (b.side < 0 or found[b.side])]):
            set_free(articles[0].side)
            found = clear()
    return found


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page in page order. Tags that never close or never opened do no harm."""
    found, parts = _Page(), 0
    places = [_Place("", 0, False)]
    mains: list[_Place] = []
    above: list[int] = []
    opened: Counter[str] = Counter()
    in_link = own_aside = False
    at = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            piece = page[at : mark.start()]
            found.pieces.append(piece)
            if in_link:
                found.links.append(piece)
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "a":
            in_link = not mark[2]
        elif tag == "br":
            found.pieces.append(" ")
        elif tag in BLOCK_TAGS:
            found.close(places[-1], own_aside)
            own_aside = False
            if mark[2]:
                while opened[tag]:
                    last = places.pop().tag
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            if tag == "body":
                places = places[:1]
                opened.clear()
            outer = places[-1]
            single = tag not in ENCLOSING_TAGS
            aside = tag != "body" and "=" in mark[4] and _named_aside(mark[4], single and outer.in_main)
            if single:
                own_aside = aside
            else:
                main = tag in MAIN_TAGS
                parts += main
                aside = aside or tag in SIDE_TAGS or (tag == "header" and not outer.in_main)
                side = outer.side
                if aside and tag != "title":
                    above.append(side)
                    side = len(above) - 1
                places.append(_Place(tag, parts if main else outer.part, outer.in_main or main, side))
                opened[tag] += 1
                if main:
                    mains.append(places[-1])
    found.pieces.append(page[at:])
    found.close(places[-1], own_aside)
    clear = _around_main_part(found.blocks, mains, above)
    for block in found.blocks:
        block.aside = block.aside or (block.side >= 0 and not clear[block.side])
    return found.blocks


def decide(blocks: list[Block]) -> None:
    """Set ``keep`` of every block.

    Lists of links only go outside the main part: an article's own links are part of its text. Blocks in side parts of
    the page don't vote on their neighbours. Where a part has no decided block at all, its
    blocks stay if it is an article or if the page has no article.
    """
    for block in blocks:
        words = block.text.lower().split()
        stop_words = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
        if block.aside or (not block.in_main and block.link_chars > MOST_LINKS * len(block.text)):
            block.keep = False
        elif len(block.text) >= SHORT_BLOCK and stop_words >= FEWEST_STOP_WORDS:
            block.keep = True
    has_main = any(b.in_main for b in blocks)
    parts: dict[int, list[Block]] = {}
    for block in blocks:
        if not block.aside:
            parts.setdefault(block.part, []).append(block)
    for own in parts.values():
        before: list[tuple[int, bool] | None] = []
        after: list[tuple[int, bool] | None] = []
        for side, ordered in ((before, list(enumerate(own))), (after, list(enumerate(own))[::-1])):
            last = None
            for i, block in ordered:
                last = (i, block.keep) if block.keep is not None else last
                side.append(last)
        after.reverse()
        for i, block in enumerate(own):
            if block.keep is None:
                near = [(abs(i - x[0]), not x[1]) for x in (before[i], after[i]) if x]
                block.keep = not min(near)[1] if near else block.in_main or not has_main


def main_text(page: str | None) -> str:
    """The kept blocks of a page, one per line; empty for null and for pages without any."""
    blocks = blocks_of(page or "")
    decide(blocks)
    return "\n".join(b.text for b in blocks if b.keep)


def extract_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole page in ``text``; the page itself is left out."""

    @F.arrow_udf("string")
    def extracted(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in batch], pa.string())

    found = unused(pages, "main")
    return pages.withColumn(found, extracted(F.col(page))).drop(page, text).withColumnRenamed(found, text)
