"""Cut a web page into its blocks of text, each with the tags it stands in."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Elements whose content is not text of the page.
_RAW = "script|style|template"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|</?[a-zA-Z][^>]*>|<[!?][^>]*>",
    re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())


@dataclass
class Block:
    """Text with its white space as single spaces, names of enclosing tags, characters in links."""

    text: str
    path: tuple[str, ...]
    linked: int


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; those without text are left out.

    A name on the path is a tag, or ``.word`` for each word in its class, id or role.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = at = 0
    html = html or ""

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, tuple(name for _, names in stack for name in names), linked))
        pieces.clear()
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        if raw:
            pieces.append(unescape(raw) if "&" in raw else raw)
            if any(tag == "a" for tag, _ in stack):
                linked += len(pieces[-1])

    for token in _TOKEN.finditer(html):
        say(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag not in INLINE:
            close()
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID and not token[4].endswith("/"):
            if tag not in INLINE and stack and stack[-1][0] in ("p", "b", "i", "em", "strong", "a"):
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p"):
                    stack.pop()
            if tag in ("li", "td", "th", "tr", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                stack.pop()
            words = [w for m in _NAMED.finditer(token[4]) for w in _NAME_PART.findall((m[1] or m[2] or m[3] or "").lower())]
            stack.append((tag, (tag, *("." + w for w in words))))
    say(html[at:])
    close()
    return blocks
