"""Reads a web page into text blocks, each with the branch of the page's tree that holds it."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import xxhash

#: Elements that start and end a block of text; all others are part of a line.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody tfoot
    thead tr ul""".split())
#: A start tag of the first kind ends open elements of the second kind, but not across one of the third.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"})}
#: Parts of a line that stand apart from their neighbours.
SPACED = frozenset({"br", "td", "th", "img"})

_ATTRIBUTES = r"""((?:[^>=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)"""
#: Comments and declarations; elements whose content isn't text of the page; other tags (4: name, 3: slash of an end tag).
_TAG = re.compile(
    r"<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*(?:>|\Z)"
    r"|(script|style|template|noscript|svg|math|textarea|select|iframe|object|title)\b" + _ATTRIBUTES
    + r"(?:>|\Z).*?(?:</\1\b[^>]*(?:>|\Z)|\Z)"
    r"|(/?)([a-z][^\s/>]*)" + _ATTRIBUTES + r"(?:>|\Z))", re.I | re.S)
_NAMED = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s"'>]+)""", re.I)


@lru_cache(maxsize=4096)
def element_label(name: str, attributes: str) -> str:
    """Tag name, then the words of role, id and class; digits are left out, since they often number the pages."""
    found = sorted(value.strip("\"'").lower() for value in _NAMED.findall(attributes)) if "=" in attributes else []
    return " ".join([name, *re.sub(r"\d+", "", " ".join(found)).split()])


class Page:
    """The tree of a page, in which siblings with the same label are one node.

    ``nodes`` maps each node to its parent and label, parents first; a node is named by
    the hash of its path, so that it is the same on all pages. ``shapes`` holds a hash of
    each node's sequence of children, and ``blocks`` the texts (node, text) in page order.
    Scripts, styles, form fields, comments and whatever else isn't shown as text is left
    out; character references are decoded, and white space in a block becomes one space.
    Unclosed and cut-off tags are read as browsers do.
    """

    def __init__(self, html: str):
        self.nodes: dict[int, tuple[int, str]] = {0: (0, "")}
        self.shapes: dict[int, int] = {0: 0}
        self.blocks: list[tuple[int, str]] = []
        names, path, line, at = [""], [0], [], 0
        for tag in _TAG.finditer(html):
            if tag.start() > at:
                line.append(html[at:tag.start()])
            at = tag.end()
            name = (tag[4] or "").lower()
            if name not in BLOCKS:
                if name in SPACED:
                    line.append(" ")
                continue
            self._add(path[-1], line)
            if tag[3]:
                if name in names:
                    keep = len(names) - 1 - names[::-1].index(name)
                    del names[keep:], path[keep:]
                continue
            if names[-1] == "p":
                names.pop(), path.pop()
            ended, walls = ENDS.get(name, ((), ()))
            for keep in range(len(names) - 1, 0, -1) if ended else ():
                if names[keep] in ended:
                    del names[keep:], path[keep:]
                    break
                if names[keep] in walls:
                    break
            if name != "hr":
                parent, label = path[-1], element_label(name, tag[5] or "")
                node = xxhash.xxh3_64_intdigest(label, parent) >> 1
                self.shapes[parent] = xxhash.xxh3_64_intdigest(label, self.shapes[parent]) >> 1
                if node not in self.nodes:
                    self.nodes[node], self.shapes[node] = (parent, label), 0
                names.append(name)
                path.append(node)
        line.append(html[at:])
        self._add(path[-1], line)

    def _add(self, node: int, line: list[str]) -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            self.blocks.append((node, text))
