"""Text blocks of a web page with the path of tags that leads to each."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
PARTS = re.compile(r"[a-z]+")

#: Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
SILENT = frozenset("script style head title template noscript svg textarea select object iframe canvas".split())
#: Elements that an opening tag of the same kind closes.
SIBLINGS = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    """White space is one space each; ``path`` has tags and name parts, innermost last."""
    text: str
    path: tuple[str, ...]
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The blocks with text, in page order.  Unclosed tags and a cut page are accepted."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    texts: list[str] = []
    links, linked, path = 0, 0, ()
    page, end = page or "", 0

    def close():
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            found.append(Block(text, path, min(1.0, linked / len(text))))
        texts.clear()
        linked = 0

    while end < len(page):
        tag = TAG.search(page, end)
        text = page[end:tag.start() if tag else len(page)]
        if text:
            if not texts:
                path = tuple(x for name, own in stack if name not in INLINE for x in own)
            texts.append(text)
            linked += len(text) * (links > 0)
        if not tag:
            break
        end, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if tag[1]:
            if any(name == x for x, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in SILENT:
            stop = re.compile(rf"</{name}\s*>", re.I).search(page, end)
            if stop:
                end = stop.end()
            elif name in ("script", "style", "template", "textarea"):
                break
        elif name not in EMPTY:
            if name in SIBLINGS and stack and stack[-1][0] == name:
                stack.pop()
            parts = PARTS.findall(" ".join(m.strip("\"'") for m in NAMES.findall(tag[3])).lower())
            stack.append((name, (name, *("." + p for p in parts))))
        links = sum(x == "a" for x, _ in stack)
    close()
    return found
