"""Blocks of text in a web page, with the part of the page each one stands in."""

from __future__ import annotations

import html
import re
from collections import Counter

OTHER, ARTICLE, FRAME = range(3)  # outside any article; in one; in a menu, footer, form and the like

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|button|iframe|object|svg|title)\b[^>]*+(?:>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
CONTENT = frozenset(("article", "main"))
WHOLE = frozenset(("html", "body"))  # their classes tell what the page holds somewhere
# Elements whose text belongs to the site, not to the article.
FRAMES = frozenset("aside dialog footer form head header menu nav".split())
# Words in a class, id or role that tell the same of any block.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer"
    " masthead menu modal nav navbar navigation newsletter notice popup promo promotion related respond share sharing sidebar social"
    " sponsor sponsored subscribe toolbar".split()
)
SINGLE = frozenset(("hr",))  # blocks without content
REPEATED = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "p"}}  # open ones that a new one ends
SPACES = frozenset(("br", "td", "th"))


def _place(tag: str, attributes: str, outer: int, in_article: bool) -> int:
    if outer == FRAME or tag in FRAMES or tag == "article" and in_article:  # an article in an article is a reader's comment
        return FRAME
    if tag in CONTENT:
        return ARTICLE
    names = " ".join(_NAMES.findall(attributes)).lower() if attributes else ""
    return outer if tag in WHOLE or FRAME_NAMES.isdisjoint(re.split(r"[^a-z]+", names)) else FRAME


def page_blocks(page: str) -> list[tuple[int, str]]:
    """Place and text of every block that holds text, in page order.

    Character references are decoded, and each run of white space is one space.
    Scripts, styles and comments hold no text. Elements that are never closed end
    with the element around them, or with a page that breaks off.
    """
    found: list[tuple[int, str]] = []
    pieces: list[str] = []
    stack: list[tuple[str, int]] = []
    still_open: Counter[str] = Counter()
    place = OTHER

    def end_block():
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            found.append((place, text))

    def add(text: str):
        pieces.append(html.unescape(text) if "&" in text else text)

    at = 0
    for piece in _PIECE.finditer(page):
        if piece.start() > at:
            add(page[at : piece.start()])
        at = piece.end()
        if not piece["tag"]:
            continue
        tag = piece["tag"].lower()
        if tag not in BLOCKS:
            if tag in SPACES:
                pieces.append(" ")
            continue
        end_block()
        if tag in SINGLE:
            continue
        if piece["close"]:
            if still_open[tag]:
                while stack:
                    last, _ = stack.pop()
                    still_open[last] -= 1
                    if last == tag:
                        break
        else:
            if tag == "body":  # also ends a head that was never closed
                stack.clear()
                still_open.clear()
            while stack and stack[-1][0] in REPEATED.get(tag, {"p"}):
                still_open[stack.pop()[0]] -= 1
            place = stack[-1][1] if stack else OTHER
            stack.append((tag, _place(tag, piece["attributes"], place, still_open["article"] > 0)))
            still_open[tag] += 1
        place = stack[-1][1] if stack else OTHER
    add(page[at:])
    end_block()
    return found
