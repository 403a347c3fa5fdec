"""Text blocks and element paths of an HTML page, read leniently in one pass.

Unclosed and stray tags are common, so an element ends with its parent, a paragraph ends where
the next block begins, and an end tag without a start is ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import xxhash

ARTICLE, MAIN, CONTENT, PLAIN = 3, 2, 1, 0
"""How strongly an element is marked as main text."""

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|math)(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SIDE_TAGS = frozenset("nav footer aside form button select dialog menu".split())
_SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices popup"
    " modal sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus footer share sharing social related"
    " recommended newsletter subscribe login signup pagination complementary contentinfo search form".split()
)
_CONTENT_NAMES = frozenset("article articlebody content post entry story".split())
_NOT_ABOUT_ITSELF = frozenset("has with no without off".split())


@dataclass(frozen=True)
class Element:
    """What an open element says about the text in it."""

    tag: str
    path: int
    side: bool
    rank: int


@dataclass(frozen=True)
class Block:
    """A run of text between block borders, with white space as single spaces."""

    text: str
    token: int
    rank: int


_TOP = Element("", 0, False, PLAIN)


@lru_cache(maxsize=1 << 16)
def _element(parent: Element, tag: str, names: tuple[tuple[str, str], ...]) -> Element:
    path = xxhash.xxh64_intdigest(f"{parent.path} {tag} {names}") - (1 << 63)
    rank, side = PLAIN, tag in _SIDE_TAGS or (tag == "header" and parent.rank == PLAIN)
    if tag == "article":
        rank = ARTICLE
    elif tag == "main" or ("role", "main") in names:
        rank = MAIN
    elif tag not in ("html", "body"):
        for _, value in names:
            for name in value.split():
                words = re.findall("[a-z]+", name)
                ends = {*words[:1], *words[-1:]}
                if _NOT_ABOUT_ITSELF.isdisjoint(words):
                    side = side or not ends.isdisjoint(_SIDE_NAMES) or ("header" in ends and parent.rank == PLAIN)
                    rank = CONTENT if not ends.isdisjoint(_CONTENT_NAMES) else rank
    if tag == "article":
        side = any({"comment", "comments"} & set(re.findall("[a-z]+", value)) for _, value in names)
    return Element(tag, path, parent.side or side, max(rank, parent.rank))


def _named(more: str) -> tuple[tuple[str, str], ...]:
    if "=" not in more:
        return ()
    return tuple((m[0].lower(), (m[1] or m[2] or m[3]).lower()) for m in _NAMES.findall(more))


def read_page(html: str | None) -> tuple[list[Element], list[Block]]:
    """Elements in order, and the text blocks outside menus, adverts and the like."""
    html = html or ""
    open_, elements, blocks, parts = [_TOP], [], [], []

    def finish_block() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(Block(text, xxhash.xxh64_intdigest(text) - (1 << 63), open_[-1].rank))
            parts.clear()

    at = 0
    for found in _TAG.finditer(html):
        if found.start() > at and not open_[-1].side:
            parts.append(unescape(html[at : found.start()]))
        at = found.end()
        tag = found["name"]
        if not tag:
            continue
        tag = tag.lower()
        inline = tag in _INLINE
        if not inline:
            finish_block()
        if found["end"]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag == tag:
                    del open_[k:]
                    break
                if inline and open_[k].tag not in _INLINE:
                    break
            continue
        if tag == "br":
            parts.append(" ")
        if tag in _VOID:
            continue
        names = _named(found["more"])
        if inline:
            inside = _element(open_[-1], tag, names) if names else None
            if inside and inside.side:
                open_.append(inside)
            continue
        if tag == "body":
            del open_[2:]
        while len(open_) > 1 and (open_[-1].tag == "p" or open_[-1].tag in _INLINE or open_[-1].tag in _ENDS_ITSELF.get(tag, ())):
            open_.pop()
        open_.append(_element(open_[-1], tag, names))
        elements.append(open_[-1])
    if at < len(html) and not open_[-1].side:
        parts.append(unescape(html[at:]))
    finish_block()
    return elements, blocks
