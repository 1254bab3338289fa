"""The main text of web pages, without what surrounds it.

A page is cut into blocks: runs of text between tags that start a new line.
A first pass judges each block by its share of linked text, its length and its
share of stop words.  Menus and the like are full of links; prose is long and
full of stop words.  Short blocks and those between the limits stay open.  A second
pass gives these the label of the nearest decided block; between text and links
alike they are left out, and a heading goes with what follows.  Elements that are
made for navigation, forms, notices or comments are left out from the start,
and an element made for the article keeps open blocks that have it around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of some languages.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it not of on or she that the they this to was we were will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour qu que qui sa se son sont sur un une vous
aber als am auch auf aus bei bin das dem den der des die ein eine einen er es für hat ich ihr im ist mit nach nicht sich sie sind so und von war wie wir zu zum
al como con del el ella en era es esta están fue ha hay la las lo los más me mi muy no nos o para pero por se sin su sus también una y ya
""".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^'"<>]|"[^"<]*"|'[^'<]*')*+|[^>]{0,4000})>|<[!?][^>]{0,4000}>""", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""^(?:[^"']|"[^"]*"|'[^']*')*?(?<![\w-])(?:hidden(?![\w-])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""",
                     re.IGNORECASE)

#: Elements whose content is no text of the page, and which hold no other elements.
RAW = frozenset("script style noscript template textarea title iframe xmp noembed noframes".split())
#: Elements that are never part of an article, and those made to hold one.
AROUND = frozenset("nav footer aside form menu dialog select button svg math object canvas audio video datalist fieldset".split())
ARTICLE = frozenset("article main".split())
#: Elements that stay on their line; all others start a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr output progress q ruby rb rp rt
s samp small span strike strong sub sup time tt u var wbr link meta source track""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LOOSE = frozenset("p li h1 h2 h3 h4 h5 h6 td th tr dt dd option".split())  # often not closed
#: Words in an element's class, id or role that tell what it is for.
_AROUND_NAMES = re.compile(r"""(?<![a-z])(?:ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumbs?|comments?|commentlist|complementary|
contentinfo|cookies?|consent|copyright|disqus|footer|gdpr|header|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter|notices?|notification|
pager|pagination|popup|promos?|promoted|recommendations?|related|replies|respond|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|
subscription|toolbar|topbar|widget)(?![a-z])""".replace("\n", ""))
_ARTICLE_NAMES = re.compile(r"(?<![a-z])(?:articlebody|article|main|main-?content|entry-?content|post-?(?:content|body)|story-?body)(?![a-z])")


@dataclass(frozen=True)
class Limits:
    """What the first pass decides by; lengths are in words."""

    links: float = 0.5  # share of linked words from which a block is no content
    short: int = 12  # shorter blocks stay open
    stop_words: float = 0.25  # share from which a block is content
    no_prose: float = 0.08  # share below which it is none


@dataclass
class Block:
    text: str
    linked: int  # words in links
    heading: bool
    inside: bool | None  # within an element for the article (True), or for neither (None)


def _purpose(name: str, attributes: str, article: bool) -> bool | None:
    """Whether an element holds the article (True), something around it (False), or either (None)."""
    if name in AROUND or (name == "header" and not article) or (attributes and _HIDDEN.search(attributes)):
        return False
    words = " ".join(filter(None, sum(_NAMED.findall(attributes), ()))).lower().replace("_", "-").split() if attributes else []
    around = False
    for word in words if name not in ("html", "body") else []:
        if re.match("(?:has|with|no|without)-", word):  # says what else is on the page
            continue
        found = _AROUND_NAMES.search(word)
        if not found and _ARTICLE_NAMES.search(word):
            return True
        around |= bool(found) and not (article and found[0] == "header")  # an article's header has its title
    return False if around else name in ARTICLE or None


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page in order; elements that are never part of an article are left out."""
    around: list[tuple[str, bool | None]] = []  # open elements and their purpose, own or inherited
    single: bool | None = None  # purpose of a paragraph, which need not be closed
    names: Counter[str] = Counter()  # of the open elements
    words: list[str] = []
    linked = links = at = 0
    heading = False

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(words)).split())
        purpose = False if single is False else around[-1][1] if around else None
        if text and purpose is not False:
            yield Block(text, linked, heading, purpose)

    size = len(page)
    while at < size:
        tag = _TAG.search(page, at)
        piece = page[at:tag.start() if tag else size]
        if piece:
            words.append(piece)
            if links:
                linked += len(piece.split())
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name in INLINE:
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                words.append(" ")
            continue
        if not name:
            continue
        yield from block()
        words, linked, links, single = [], 0, 0, None
        heading = not tag[1] and len(name) == 2 and name[0] == "h" and name[1].isdigit()
        if tag[1]:
            closed = ""
            while names[name] and closed != name:
                closed, _ = around.pop()
                names[closed] -= 1
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else size
        elif name not in VOID:
            outer = around[-1][1] if around else None
            own = _purpose(name, tag[3], outer is True)
            if name in LOOSE:
                single = own
            else:  # nothing within a menu or a comment is the article
                around.append((name, outer if own is None or outer is False else own))
                names[name] += 1
    yield from block()


def first_pass(block: Block, limits: Limits, stop_words: frozenset[str]) -> bool | None:
    """Content (True), no content (False) or open (None)."""
    words = block.text.split()
    if block.linked >= limits.links * len(words) and block.linked:
        return False
    if len(words) < limits.short:
        return None
    share = sum(w.strip(".,;:!?\"'()").lower() in stop_words for w in words) / len(words)
    return True if share >= limits.stop_words else False if share < limits.no_prose and not block.inside else None


def main_text(page: str, limits: Limits = Limits(), stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The content blocks of a page, one on each line."""
    found = list(blocks(page))
    labels = [first_pass(b, limits, stop_words) for b in found]
    before, after = list(labels), list(labels)
    behind = [0] * len(labels)  # blocks to the nearest decided one on each side
    ahead = [0] * len(labels)
    for i in range(1, len(labels)):
        if labels[i] is None:
            before[i], behind[i] = before[i - 1], behind[i - 1] + 1
    for i in range(len(labels) - 2, -1, -1):
        if labels[i] is None:
            after[i], ahead[i] = after[i + 1], ahead[i + 1] + 1
    kept = []
    for i, block in enumerate(found):
        label = labels[i]
        if label is None and block.inside:
            label = True
        elif label is None:
            near = [x for x in ((behind[i], before[i]), (ahead[i], after[i])) if x[1] is not None]
            if block.heading and after[i] is not None:  # a heading belongs to what it is above
                label = after[i]
            else:
                label = min(near, key=lambda x: (x[0], x[1]))[1] if near else True
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(page: str | Column, limits: Limits = Limits(), stop_words: frozenset[str] = STOP_WORDS) -> Column:
    """The main text of each whole page; empty for null, empty and textless pages.

    Character references are decoded, white space within a block becomes one
    space, and blocks stand on lines of their own in the order of the page.
    Nothing else is changed, and no block is left out for its length.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p or "", limits, stop_words) for p in pages], dtype=object)

    return extract(page)
