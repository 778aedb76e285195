"""Web pages as trees of blocks."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements that never hold text to read.
SILENT = frozenset("script style head title template noscript svg textarea select button iframe object".split())
#: Elements that flow within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head; any other ends it, as text does.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: What a start tag closes, if it is open in the same container.
CLOSES = {
    **dict.fromkeys(("li",), ("li",)),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("tr", "td", "th"),
    "option": ("option",),
}
#: Elements up to which a start tag looks for one that it closes.
CONTAINERS = frozenset("ul ol dl table tbody thead tfoot body html div section article main aside".split())
NAME_PART = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """A page's block elements in order, and the stretches of text in them.

    ``parents``, ``tags``, ``names`` (words of class, id and role) and
    ``marks`` (the ``data-main`` attribute of labelled pages) have an entry
    for each block; ``texts`` holds ``[block, text, characters in links]``.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marks = [-1], [""], [()], [None]
        self.texts: list[list] = []
        #: Open elements, each with the block it belongs to.
        self.open: list[tuple[str, int]] = [("", 0)]
        self.silent = self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def _pop(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.fresh |= tag not in INLINE
        del self.open[place:]

    def _end_head(self) -> None:
        """Closes a head whose end tag is left out."""
        if self.open[-1][0] == "head":
            self._pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            self.fresh |= tag in ("br", "hr")
            return
        if tag not in INLINE:
            closed = CLOSES.get(tag, ())
            for place in range(len(self.open) - 1, 0, -1):
                name = self.open[place][0]
                if name in closed or name == "p":
                    self._pop(place)
                    break
                if name in CONTAINERS:
                    break
            values = dict(attrs)
            words = " ".join(values.get(key) or "" for key in ("class", "id", "role")).lower()
            self.parents.append(self.open[-1][1])
            self.tags.append(tag)
            self.names.append(tuple(dict.fromkeys(NAME_PART.findall(words))))
            self.marks.append(values.get("data-main"))
            self.open.append((tag, len(self.tags) - 1))
            self.fresh = True
        else:
            self.open.append((tag, self.open[-1][1]))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self._pop(place)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.silent:
            return
        if self.fresh:
            if not data.strip():
                return
            self.texts.append([self.open[-1][1], [], 0])
            self.fresh = False
        self.texts[-1][1].append(data)
        if self.links:
            self.texts[-1][2] += len(data)

    def blocks(self) -> list[tuple[int, str, int]]:
        """``(block, text, characters in links)`` with single spaces."""
        joined = [(block, " ".join("".join(parts).split()), linked) for block, parts, linked in self.texts]
        return [found for found in joined if found[1]]
