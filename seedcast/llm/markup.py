"""Parse HTML into block-level elements and text blocks. Malformed markup is parsed on a best-effort basis."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import zip_longest

from xxhash import xxh3_64_intdigest

# HTML tags grouped by layout behavior.
CONTAINER_TAGS = frozenset(
    "article aside center div fieldset footer form header main nav section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dl dt figcaption figure hgroup li menu ol p pre summary table"
        " template th tr ul".split()
    )
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*_HEADING_TAGS, "p"), _HEADING_TAGS),
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<opaque>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=opaque)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?=$|[=/]|\s+[\w-]+=)|aria-hidden\s*=\s*["']?true|display\s*:\s*none|visibility\s*:\s*hidden""",
    re.IGNORECASE,
)
# Used to truncate numeric character references, since int() rejects strings with thousands of digits.
# Eight digits are already outside the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_DIGITS = str.maketrans("", "", "0123456789")


def _hash_token(value: str, parent_token: int) -> int:
    return xxh3_64_intdigest(value.encode(), parent_token) >> 1


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element containing the nodes in [`position`, `end`). `token` hashes its path from the root."""

    tag: str
    names: list[str]
    is_hidden: bool
    parent: "Element | None"
    position: int
    end: float = float("inf")
    token: int = 0

    def holds(self, node: "Element | Block") -> bool:
        return self.position <= node.position < self.end


@dataclass(slots=True, eq=False)
class Block:
    """A text block. `token` hashes its text together with its parent element's path."""

    text: str
    n_unlinked: int
    parent: Element
    position: int
    token: int = 0


@dataclass
class Page:
    """A page's elements and text blocks in document order. The first element is a synthetic root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("div", [], False, None, 0)]
    )
    blocks: list[Block] = field(default_factory=list)

    @property
    def n_nodes(self) -> int:
        return len(self.elements) + len(self.blocks)


class _PageParser:
    def __init__(self):
        self.page = Page()
        self._current = self.page.elements[0]
        self._n_open = Counter()
        self._parts = []
        self._n_linked = 0
        self._in_link = False
        self._muting = []

    def text(self, raw: str) -> None:
        if raw and not self._muting:
            self._parts.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._n_linked += len(self._parts[-1]) if self._in_link else 0

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            n_unlinked = max(len(text) - self._n_linked, 0)
            self.page.blocks.append(
                Block(text, n_unlinked, self._current, self.page.n_nodes)
            )
        self._parts, self._n_linked = [], 0

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.end, self._in_link, self._muting = self.page.n_nodes, False, []
        self._n_open[closed.tag] -= 1
        return closed.tag

    def _open(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        names = [
            name
            for _, *value in sorted(_NAME_ATTRIBUTE.findall(attributes))
            for name in "".join(value).split()
        ]
        self._current = Element(
            tag,
            names,
            bool(_HIDDEN.search(attributes)),
            self._current,
            self.page.n_nodes,
        )
        self.page.elements.append(self._current)
        self._n_open[tag] += 1

    def tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if not is_end_tag:
                self._open(tag, attributes)
            elif self._n_open[tag]:
                while self._close() != tag:
                    pass
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif self._muting:
            if tag == self._muting[0] and is_end_tag:
                self._muting.pop()
            elif tag == self._muting[0]:
                self._muting.append(tag)
        elif (
            not is_end_tag
            and tag not in _VOID_TAGS
            and (tag in _CONTROL_TAGS or _HIDDEN.search(attributes))
        ):
            self._muting = [] if attributes.endswith("/") else [tag]
        elif tag == "a":
            self._in_link = not is_end_tag


def _assign_tokens(page: Page) -> None:
    """Assign a path hash to each element and text block.

    Only the first class, id or role name is used, with digits stripped, because the rest tends to vary across pages.
    Unnamed `div` and `td` elements are distinguished by the tag of their leading child element.
    """
    for element, successor in zip_longest(page.elements[1:], page.elements[2:]):
        selector = "".join(element.names[:1]).translate(_DIGITS)
        if (
            not selector
            and element.tag in ("div", "td")
            and successor
            and successor.position == element.position + 1
        ):
            selector = f">{successor.tag}"
        element.token = _hash_token(f"<{element.tag} {selector}", element.parent.token)
    for block in page.blocks:
        block.token = _hash_token(f"#{block.text}", block.parent.token)


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`, decoding character references and collapsing whitespace within each block."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.text(html[offset : match.start()])
        offset = match.end()
        if match["tag"]:
            parser.tag(match["tag"].lower(), bool(match["end"]), match["attributes"])
    parser.text(html[offset:])
    parser.end_block()
    _assign_tokens(parser.page)
    return parser.page
