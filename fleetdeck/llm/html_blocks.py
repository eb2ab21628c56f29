"""Web pages as sequences of text blocks, each with the tags it lies in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Read forward only, as browsers do: a quote opens a value only after an equals sign, and what is never
# closed goes on to the end of the page.
_VALUE = r"""\s*+=\s*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s>"'][^\s>]*+))?+"""
_ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)(?:{_VALUE})?+")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
    rf"((?:[\s/]++|[^\s/>][^\s/>=]*+(?:{re.sub(r'[(](?![?])', '(?:', _VALUE)})?+)*+)(?:>|\Z)", re.DOTALL
)
_NAMING = {"class", "id", "role"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements that flow inside a line; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose contents are never text of the page.
HIDDEN = frozenset("script style template noscript iframe svg math object head title select textarea button canvas".split())
# Hidden elements whose contents are not markup either.
RAW = frozenset("script style title textarea iframe noscript template".split())
# What may stand in a head; anything else ends it, with or without an end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
# An open element of the same group ends where the next begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements nested deeper than this are read as part of those around them, as browsers do.
MOST_OPEN = 512


@dataclass
class Block:
    """A stretch of text between block-level tags."""

    path: list[str]  # names of the elements around it, outermost first, each with its class, id and role words
    text: str
    linked: int = 0  # characters inside links


def _names(tag: str, attributes: str) -> str:
    words = [tag]
    for name, *value in _ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        if name.lower() in _NAMING:
            words += [word.lower() for word in _NAME_WORD.findall("".join(value))]
    return " ".join(words)


def blocks(page: str) -> list[Block]:
    """All text blocks of a page in order, character references decoded and white
    space reduced to single spaces.  Broken markup is read as far as it goes."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    current: list[str] = []
    linked = hidden = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(current)).split())
        if text:
            out.append(Block([names for tag, names in stack if tag not in INLINE], text, linked))
        current.clear()
        linked = 0

    def close(k: int) -> None:
        nonlocal hidden
        hidden -= sum(tag in HIDDEN for tag, _ in stack[k:])
        del stack[k:]

    at, end = 0, len(page)
    while at < end:
        mark = _MARKUP.search(page, at)
        text = page[at : mark.start() if mark else end]
        if stack and stack[-1][0] == "head" and text.strip():
            close(len(stack) - 1)
        if text and not hidden:
            current.append(text)
            linked += len(text) if any(tag == "a" for tag, _ in stack) else 0
        if not mark:
            break
        at = mark.end()
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if stack and stack[-1][0] == "head" and not mark[1] and tag not in IN_HEAD:
            close(len(stack) - 1)
        if tag not in INLINE and not hidden:
            flush()
        elif tag == "br":
            current.append(" ")
        if mark[1]:
            open_at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if open_at is not None and (tag not in INLINE or all(x in INLINE for x, _ in stack[open_at:])):
                close(open_at)
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, and items end their like
            ends = {"p"} | SIBLINGS.get(tag, set())
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in ends:
                    close(k)
                    break
                if stack[k][0] not in INLINE and stack[k][0] not in ends:
                    break
        if tag in VOID or mark[3].endswith("/"):
            continue
        if tag in RAW:
            stop = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else end
            continue
        if len(stack) < MOST_OPEN or tag in HIDDEN:
            stack.append((tag, _names(tag, mark[3])))
            hidden += tag in HIDDEN
    if not hidden:
        flush()
    return out
