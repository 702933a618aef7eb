"""Text blocks of an HTML page, each with the elements around it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>
                      |<(/?)([A-Za-z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)>""", re.DOTALL | re.VERBOSE)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")

#: Elements that do not end the block of text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("head noscript object script style svg template title".split())
#: Those of them whose content is no markup; without an end tag they take the rest of the page.
UNPARSED = frozenset("script style".split())


class TextBlock(NamedTuple):
    """White-space-normalised text, names of the elements around it, and the share of it inside links."""

    text: str
    path: tuple[str, ...]
    linked: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """The element's name and the words of its class, id and role."""
    if not attributes:
        return (tag,)
    return tag, *(part for value in _NAMED.findall(attributes) for part in _NAME_PART.findall(value.lower()))


def text_blocks_of(html: str) -> list[TextBlock]:
    """Blocks of a page in page order, without empty ones.

    Tags need not be balanced: an end tag closes everything opened since its
    start tag, stray end tags are ignored, and a new paragraph ends an open one.
    A head without an end tag hides only what its own elements hide.
    """
    blocks: list[TextBlock] = []
    pieces: list[str] = []
    linked = 0
    open_tags: list[str] = []
    names: list[tuple[str, ...]] = []

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                path = tuple(n for own in names for n in own)
                blocks.append(TextBlock(text, path, min(linked / len(text), 1.0)))
            pieces.clear()
            linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            pieces.append(text)
            if "a" in open_tags:
                linked += len(text)

    past, size = 0, html.rfind(">") + 1
    while match := _TAG.search(html, past, size):
        add(html[past:match.start()])
        past = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag in HIDDEN:
            finish()
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, past)
                if end or tag in UNPARSED:
                    past = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            finish()
        if closing:
            if tag in open_tags:
                at = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del open_tags[at:], names[at:]
        elif tag not in VOID:
            if tag in ("p", "li") and tag in open_tags:
                at = len(open_tags) - 1 - open_tags[::-1].index(tag)
                if all(t in INLINE for t in open_tags[at + 1:]):
                    del open_tags[at:], names[at:]
            open_tags.append(tag)
            names.append(() if tag in INLINE else _names(tag, attributes))
    add(html[past:])
    finish()
    return blocks
