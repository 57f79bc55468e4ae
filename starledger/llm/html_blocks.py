"""Text blocks of an html page with what surrounds them, without a full parser.

A block is the text between two tags that start a new line; tags for wording inside a line, like
``b`` or ``a``, do not end it. Elements that are never closed are closed by their parents.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
IN_LINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_WITH_SIBLING = frozenset("p li dt dd tr td th option thead tbody".split())
MARK = ".yes"  # of data-main=yes, which labels main text in pages to learn from
LANDMARKS = frozenset("article aside footer form header main nav section".split())
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    around: frozenset[str]  # names of the elements it lies in, with words of class, id and role
    nearest: frozenset[str]  # those of the innermost element that is a landmark or has such words
    tag: str  # the innermost element that is not in-line
    in_links: int  # characters inside links


def _words_of(attributes: str) -> list[str]:
    found = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    parted = re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower()
    return ["." + word for word in re.findall(r"[a-z]+", parted)]


class Element(NamedTuple):
    """An open element, with what a block inside needs to know of it and those around it."""

    tag: str
    names: tuple[str, ...]  # the tag and its words
    nearest: frozenset[str]
    outer: str  # the innermost tag that is not in-line
    in_link: bool


ROOT = Element("", (), frozenset(), "", False)


class OpenElements:
    """The elements around the current place, and how often each name is open."""

    def __init__(self) -> None:
        self.stack = [ROOT]
        self.names: Counter[str] = Counter()
        self.tags: Counter[str] = Counter()

    def open(self, tag: str, words: list[str]) -> None:
        parent, names = self.stack[-1], (tag, *words)
        nearest = frozenset(names) if tag in LANDMARKS or words not in ([], [MARK]) else parent.nearest
        outer = parent.outer if tag in IN_LINE else tag
        self.stack.append(Element(tag, names, nearest, outer, tag == "a" or parent.in_link))
        self.names.update(names)
        self.tags[tag] += 1

    def close(self) -> str:
        last = self.stack.pop()
        self.tags[last.tag] -= 1
        for name in last.names:
            self.names[name] -= 1
            if not self.names[name]:
                del self.names[name]
        return last.tag

    def close_through(self, tag: str) -> None:
        """Close the innermost ``tag`` and all that is open inside it; nothing if there is none."""
        while self.tags[tag] and self.close() != tag:
            pass


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, with decoded references and single spaces."""
    found: list[Block] = []
    around = OpenElements()
    parts: list[tuple[str, bool]] = []

    def flush() -> None:
        if parts:
            text = SPACE.sub(" ", html.unescape("".join(part for part, _ in parts))).strip()
            if text:
                inner = around.stack[-1]
                linked = sum(len(part.strip()) for part, in_link in parts if in_link)
                found.append(Block(text, frozenset(around.names), inner.nearest, inner.outer, linked))
            parts.clear()

    page, at = page or "", 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append((page[at : token.start()], around.stack[-1].in_link))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in IN_LINE:
            flush()
        if token[2]:
            around.close_through(tag)
        elif tag not in EMPTY and not token[4].endswith("/"):
            if tag not in IN_LINE:  # wording that was left open ends with its line
                while around.stack[-1].tag in IN_LINE:
                    around.close()
                if tag in ENDS_WITH_SIBLING and around.stack[-1].tag == tag:
                    around.close()
            around.open(tag, _words_of(token[4]) if "=" in token[4] else [])
    if at < len(page):
        parts.append((page[at:], False))
    flush()
    return found
