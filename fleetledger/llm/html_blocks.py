"""Parse an HTML page into text blocks, each with its position in the element tree.

Malformed markup is handled much as in a browser: omitted end tags are implied, unmatched end tags
are ignored, and an unclosed script or comment extends to the end of the page.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADINGS | _tag_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title"
)
_NON_PROSE_TAGS = _tag_set(
    "audio button canvas datalist object option select svg template video"
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _BLOCK_TAGS),
    "li": (_tag_set("li"), _tag_set("menu ol ul")),
    "tr": (_tag_set("tr"), _tag_set("table")),
    **dict.fromkeys(["dd", "dt"], (_tag_set("dd dt"), _tag_set("dl"))),
    **dict.fromkeys(["td", "th"], (_tag_set("td th"), _tag_set("table tr"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, _BLOCK_TAGS)),
}
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 256

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    in_link: bool = False

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent

    def common_ancestor(self, other: "Element") -> "Element":
        node = self
        while node is not other:
            node, other = (
                (node.parent, other)
                if node.depth > other.depth
                else (node, other.parent)
            )
        return node


@dataclass(slots=True, eq=False)
class Block:
    """Text between two block boundaries. ``element`` is the innermost element containing it all."""

    text: str
    element: Element
    link_share: float

    @property
    def box(self) -> Element:
        """The innermost block-level element enclosing the text."""
        return next(e for e in self.element.lineage() if e.tag in _BLOCK_TAGS)


class Page:
    """A parsed page: its ``title``, visible ``blocks`` and all ``elements``, in document order."""

    def __init__(self, html: str):
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("html", {})]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._start_block()
        self._read(html.removeprefix("\ufeff"))

    def _read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos, (closing, name, attributes) = match.end(), match.groups()
            tag = (name or "html").lower()
            if tag in ("html", "head", "body"):
                continue
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                is_self_closing = attributes.endswith("/")
                end = (
                    pos
                    if is_self_closing
                    else _RAW_TEXT_END[tag].search(html, pos).start()
                )
                if tag == "title" and not self.title:
                    self.title = " ".join(_decode(html[pos:end]).split())
                pos = end
            else:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._finish_block()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _BLOCK_TAGS)
            self._finish_block()
        if tag == "br":
            self._break_line()
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and (tag == "svg" or self._open["svg"])
        ):
            return
        if self._current.depth == _MAX_DEPTH:
            self._close({self._current.tag})
        pairs = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
        parent = self._current
        hidden = parent.hidden or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        self._current = Element(
            tag, attributes, parent, parent.depth + 1, hidden, in_link
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close(HEADINGS if tag in HEADINGS else {tag})
            self._finish_block()
        else:
            self._close(
                {tag}, () if tag in _NON_PROSE_TAGS or tag == "a" else _BLOCK_TAGS
            )

    def _close(self, tags, boundary_tags=()) -> None:
        """Close the innermost of ``tags`` and its descendants, unless a boundary tag intervenes."""
        if not any(map(self._open.get, tags)):
            return
        tags_to_close = []
        for element in self._current.lineage():
            tags_to_close.append(element.tag)
            if element.tag in tags:
                self._current = element.parent
                for tag in tags_to_close:
                    self._open[tag] -= 1
            if element.tag in tags or element.tag in boundary_tags:
                return

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._finish_block()
        self._parts.append(" ")
        self._after_break = True

    def _add_text(self, markup: str) -> None:
        if self._current.hidden:
            return
        text = _decode(markup)
        self._parts.append(text)
        if num_chars := len(text.strip()):
            self._holder = self._current.common_ancestor(self._holder or self._current)
            self._chars += num_chars
            self._link_chars += num_chars * self._current.in_link
            self._after_break = False

    def _start_block(self) -> None:
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._chars = self._link_chars = 0
        self._after_break = False

    def _finish_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._holder, self._link_chars / self._chars)
            )
            self._start_block()


def _decode(markup: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", markup)) if "&" in markup else markup
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )
