"""The blocks of web pages as arrays: a tree of elements whose leaves are runs of text."""

from __future__ import annotations

import re
from html import unescape

import numpy as np

MARKUP = re.compile(r"""<(?:!--(?:.*?--!?>|.*)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>?|[!?/][^>]*>?)""", re.S)
#: Elements within a line of text; all others begin and end a block.
INLINE = set("a abbr acronym area audio b bdi bdo big br canvas cite code data datalist del dfn em embed font i img input ins kbd label link map mark meta "
             "meter output picture progress q rp rt ruby s samp small source span strike strong sub sup time track tt u var video wbr".split())
VOID = {"base", "col", "hr", "param"}
#: Elements whose content isn't text of the page. An open one of the first kind reaches to the end of the page.
CODE = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes"}
HIDDEN = CODE | {"noscript", "template", "svg", "math", "select", "button", "object"}
#: Elements that end an open one of these kinds, up to an element that holds them.
ITEMS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in HIDDEN}
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TEXT = "#text"


class Blocks:
    """Elements and text runs of one page or more. A parent comes before its children; roots have themselves as parent."""

    def __init__(self):
        self.parent: list[int] = []
        self.depth: list[int] = []
        #: Element name and the words in its class, id and role; the name is TEXT for a run of text.
        self.names: list[tuple[str, ...]] = []
        self.texts: list[str] = []
        self.linked: list[int] = []
        self.pages: list[int] = []

    def _add(self, parent: int, names: tuple[str, ...], text: str = "", linked: int = 0) -> int:
        at = len(self.parent)
        self.parent.append(at if parent < 0 else parent)
        self.depth.append(0 if parent < 0 else self.depth[parent] + 1)
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        return at

    def add_page(self, html: str) -> None:
        """Read a page. White space in a run of text becomes one space; runs without other characters are left out."""
        stack, tags = [self._add(-1, ("#page",))], ["#page"]
        self.pages.append(stack[0])
        is_open: dict[str, int] = {}
        run: list[str] = []
        links, linked, at, endless = 0, 0, 0, set()

        def close_run():
            nonlocal linked
            if run:
                text = " ".join(unescape("".join(run)).split())
                if text:
                    self._add(stack[-1], (TEXT,), text, min(linked, len(text)))
                run.clear()
                linked = 0

        def close_to(size: int):
            while len(stack) > size:
                stack.pop()
                is_open[tags.pop()] -= 1

        while True:
            found = MARKUP.search(html, at)
            text = html[at : found.start() if found else len(html)]
            if text:
                run.append(text)
                linked += len(text) if links else 0
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag in INLINE:
                if tag == "a":
                    links = int(not found[1])
                elif tag == "br":
                    run.append(" ")
                continue
            if tag in HIDDEN:
                end = None if found[1] or tag in endless else ENDS[tag].search(html, at)
                if end:
                    at = end.end()
                elif not found[1]:
                    endless.add(tag)
                    if tag in CODE:
                        break
                continue
            close_run()
            links = 0
            if found[1]:
                if is_open.get(tag):
                    close_to(len(tags) - 1 - tags[::-1].index(tag))
                continue
            if tags[-1] == "p":
                close_to(len(tags) - 1)
            if tag in ITEMS:
                ended, held = ITEMS[tag]
                if any(is_open.get(x) for x in ended):
                    i = len(tags) - 1
                    while tags[i] not in ended and tags[i] not in held and i:
                        i -= 1
                    if tags[i] in ended:
                        close_to(i)
            if tag in VOID:
                continue
            words = NAME_PART.findall(" ".join(NAMED.findall(found[3]))) if found[3] else ()
            stack.append(self._add(stack[-1], (tag, *(w.lower() for w in words))))
            tags.append(tag)
            is_open[tag] = is_open.get(tag, 0) + 1
        close_run()

    def levels(self) -> list[np.ndarray]:
        """The nodes of each depth, from the roots down."""
        depth = np.array(self.depth, np.int64)
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1) if len(order) else []
