"""Main text of web pages by two passes of rules over blocks.

A page is cut into blocks at its block-level tags. The first pass decides what
it can from a block's length, its share of stop words and its share of linked
text. Where the stop words fit less than half of a page's long blocks, its
language has others, and all long blocks with few links are text. The second
pass gives the undecided blocks, mostly short ones, the label
of the nearest decided neighbours. The edges of an article count as decided
text, and so does the edge of a menu, header, footer, sidebar or form as
decided boilerplate, so nothing is inherited across them. An element can also be
marked as boilerplate by its class or id alone; an article inside it is text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame

from cardwatch.llm.texts import map_texts

TEXT, BOILERPLATE, UNDECIDED = 1, 0, None
# Boilerplate by class or id only. The second kind has articles of its own.
NAMED, NAMED_OTHERS = 2, 3

# Blocks of fewer characters are never decided by their words.
SHORT = 70
MIN_STOP_WORDS = 0.25
MAX_LINKED = 0.5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
au avec dans de des du elle en est et il la le les ou par pas pour que qui un une
al con de del el en es la las lo los no para por que se su un una y
""".split())

# Elements whose content is no text of the page.
RAW = "script|style|noscript|template|textarea|select|svg|iframe|object|title"
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button header head".split())
ARTICLE_TAGS = frozenset("article main".split())
# Elements that stay inside a block.
INLINE_TAGS = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the first kind ends an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Words that mark boilerplate when a class or id has no others but PLACES and
# numbers: "site-header" and "widget-3" do, "no-sidebar" and "entry-header" do not.
BOILERPLATE_NAMES = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|cookies?|consent|disclaimer|footer|header|login|masthead|menu|modal|nav\w*"
    r"|newsletter|notices?|pagination|popup|promo\w*|share|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget"
    r"|comments?|related|respond")
OTHERS_NAMES = frozenset("comment comments related respond".split())
PLACES = frozenset("area bar bottom box left links list page primary right secondary section site top".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# A quote starts a value only after an equals sign; any other is part of a name. No
# step is taken back, so a page takes time in proportion to its length.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>|<[!?/][^>]*+>""", re.S | re.I)


class Block:
    """Text between two block-level tags. ``region`` numbers the article or
    boilerplate element around it, ``inside`` is that element's label."""

    __slots__ = ("parts", "linked", "region", "inside")

    def __init__(self, region: int, inside: int | None) -> None:
        self.parts: list[str] = []
        self.linked, self.region, self.inside = 0, region, inside

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def name_label(names: str, around: int | None) -> int | None:
    """What the classes and ids of an element say about its content."""
    label = None
    for name in names.lower().split():
        words = [w for w in re.split("[-_]+", name) if w and w not in PLACES and not w.isdigit()]
        if not words or not all(map(BOILERPLATE_NAMES.fullmatch, words)) or (around == TEXT and words == ["header"]):
            continue
        if not OTHERS_NAMES.isdisjoint(words):
            return NAMED_OTHERS
        label = NAMED
    return label


def element_label(tag: str, attributes: str, around: int | None) -> int | None:
    """What an element says about its content; None if nothing new. Nothing
    inside a boilerplate tag is text again, and an article's own header is text.
    Comments and related pages are often articles too, so only the main element
    is text inside those."""
    if around == BOILERPLATE or tag in ("body", "html"):
        return None
    if tag in BOILERPLATE_TAGS and not (tag == "header" and around == TEXT):
        return BOILERPLATE
    if tag in ARTICLE_TAGS and (tag == "main" or around != NAMED_OTHERS):
        return TEXT
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if attributes and around != NAMED_OTHERS else ""
    return name_label(names, around) if names else None


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page with some text, in page order."""
    open_tags: list[tuple[str, int, int | None]] = []
    n_open: Counter[str] = Counter()
    region, inside, regions, in_link = 0, None, 0, False
    blocks = [Block(region, inside)]
    place = 0

    def add(piece: str) -> None:
        if piece:
            blocks[-1].parts.append(piece)
            if in_link:
                blocks[-1].linked += len(piece.strip())

    # What follows the last ">" holds no whole tag.
    for markup in MARKUP.finditer(html, 0, html.rfind(">") + 1):
        add(html[place:markup.start()])
        place = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        closing = bool(markup[2])
        if tag == "a":
            in_link = not closing
        if tag == "br":
            add(" ")
        label = None if closing or tag in VOID_TAGS else element_label(tag, markup[4], inside)
        if tag in INLINE_TAGS and label is None and not (closing and n_open[tag]):
            continue
        if closing:
            while n_open[tag]:
                last, region, inside = open_tags.pop()
                n_open[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID_TAGS:
            if tag in SELF_CLOSING and open_tags and open_tags[-1][0] == tag:
                _, region, inside = open_tags.pop()
                n_open[tag] -= 1
                label = element_label(tag, markup[4], inside)
            open_tags.append((tag, region, inside))
            n_open[tag] += 1
            if label is not None:
                regions += 1
                region, inside = regions, label
        if tag not in INLINE_TAGS:
            in_link = False
        blocks.append(Block(region, inside))
    add(html[place:])
    return [b for b in blocks if any(not p.isspace() for p in b.parts)]


def decide(block: Block, text: str) -> int | None:
    """A block on its own."""
    if block.inside in (BOILERPLATE, NAMED, NAMED_OTHERS):
        return BOILERPLATE
    if block.inside != TEXT and block.linked > MAX_LINKED * len(text):
        return BOILERPLATE
    words = text.lower().split()
    stop_words = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
    return TEXT if len(text) >= SHORT and stop_words >= MIN_STOP_WORDS * len(words) else UNDECIDED


def length(text: str) -> int:
    """Characters of a text; one of a script without spaces, such as Chinese,
    says as much as three letters."""
    return len(text) if text.isascii() else len(text) + 2 * sum(c >= "\u2e80" or "\u0e00" <= c < "\u1000" for c in text)


def decide_all(blocks: list[Block], texts: list[str]) -> list[int | None]:
    """First pass over a page, in any language."""
    labels = [decide(b, t) for b, t in zip(blocks, texts, strict=True)]
    sizes = {i: n for i, label in enumerate(labels) if label != BOILERPLATE and (n := length(texts[i])) >= SHORT}
    if 2 * sum(n for i, n in sizes.items() if labels[i] == TEXT) < sum(sizes.values()):
        for i in sizes:
            labels[i] = TEXT
    return labels


def inherit(blocks: list[Block], labels: list[int | None]) -> list[int]:
    """Second pass: an undecided block becomes text if the nearest decided
    block on one side of it is text, and no boilerplate is nearer on the other.
    The search ends at the edge of the region, which has the region's label."""
    n = len(blocks)

    def nearest(step: int) -> list[tuple[int, int]]:
        """(distance, label) of the nearest decided place on one side."""
        out = [(0, 0)] * n
        known = (0, 0)
        last_region = None
        for i in range(n) if step > 0 else range(n - 1, -1, -1):
            if blocks[i].region != last_region:
                edge = TEXT if blocks[i].inside == TEXT else BOILERPLATE
                known, last_region = (i - step, edge), blocks[i].region
            out[i] = (abs(i - known[0]), known[1])
            if labels[i] is not None:
                known = (i, labels[i])
        return out

    before, after = nearest(1), nearest(-1)
    out = []
    for i, label in enumerate(labels):
        if label is None:
            (d1, l1), (d2, l2) = before[i], after[i]
            label = l1 if d1 < d2 else l2 if d2 < d1 else max(l1, l2)
        out.append(label)
    return out


def main_text(html: str | None) -> str:
    """The text blocks of a page, one to a line. Empty for null, for an empty
    page and for one without text."""
    blocks = blocks_of(html) if html else []
    texts = [b.text() for b in blocks]
    labels = inherit(blocks, decide_all(blocks, texts))
    return "\n".join(t for t, label in zip(texts, labels, strict=True) if label == TEXT and t)


def extract_pages(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The columns ``keep`` of every page, then its main ``text``."""
    return map_texts(pages, keep, html, "text string", lambda: lambda texts: [[main_text(t) for t in texts]],
                     binary=False)
