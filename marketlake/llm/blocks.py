"""Web pages as sequences of text blocks, each with the path of elements around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Elements that don't start a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't markup; that of the first ones is never text to read.
CODE = frozenset(["script", "style", "iframe", "noembed", "noframes", "xmp"])
RAW = CODE | {"title", "textarea"}
# A new element of these kinds ends an open one of the kinds given.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
# Parts of names such as "post-body", "sideBar" and "ad_2".
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A run of text without a block element's border in it, white space made single blanks."""

    text: str
    path: tuple[str, ...]  # tag names and, after a point, the parts of class, id and role names
    linked: float  # share of the text that is inside links


@lru_cache(10_000)
def names(tag: str, attributes: str) -> tuple[str, ...]:
    """What an element tells about its purpose."""
    given = " ".join("".join(found) for found in NAMED.findall(attributes)) if "=" in attributes else ""
    return tag, *[f".{part.lower()}" for part in NAME_PART.findall(given)]


def page_blocks(html: str | None) -> list[Block]:
    """All text blocks of a page in their order. Null counts as empty; broken markup is read as far as it goes."""
    html = html or ""
    out: list[Block] = []
    elements: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked, in_link, place = 0, False, 0

    def finish() -> None:
        nonlocal linked
        if text:
            whole = " ".join("".join(text).split())
            if whole:
                out.append(Block(whole, tuple(n for _, own in elements for n in own), min(1.0, linked / len(whole))))
            text.clear()
        linked = 0

    def read(upto: int) -> None:
        nonlocal linked
        if upto > place:
            piece = unescape(html[place:upto])
            text.append(piece)
            linked += len(piece) if in_link else 0

    start = -1
    while (start := html.find("<", max(place, start + 1))) >= 0:
        if not (found := MARKUP.match(html, start)):
            continue
        read(start)
        place = found.end()
        if not (tag := (found["name"] or "").lower()):
            continue
        ending = bool(found["end"])
        if tag in INLINE:
            if tag == "a":
                in_link = not ending
            elif tag == "br":
                text.append(" ")
            continue
        finish()
        if ending:
            if any(name == tag for name, _ in elements):
                while elements.pop()[0] != tag:
                    pass
            continue
        if elements and (elements[-1][0] == "p" or elements[-1][0] in ENDS.get(tag, ())):
            elements.pop()
        if tag in VOID:
            continue
        elements.append((tag, names(tag, found["rest"])))
        if tag in RAW:
            close = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, place)
            end = close.start() if close else len(html)
            if tag not in CODE:
                read(end)
            place = end
    read(len(html))
    finish()
    return out
