"""Site template inference from token equivalence classes (Arasu and Garcia-Molina, 2003).

A token is an element or text block, identified by its path. Tokens with the same occurrence count on every page of a
host come from the same part of its template and form an equivalence class. Frequent classes that are properly nested
and consistently ordered make up the template, and the content between their tokens fills its slots. The article is the
slot with the most variable prose plus its sibling slots in the same wrapper, excluding the template's static text.

Ads and comments vary between pages just as articles do, so slots are also classified by the names in their markup.
"""

import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

from seedcast.llm.markup import CONTAINER_TAGS, Block, Element, Page

# Tags, and keywords in class names, ids and roles, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav template".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog disqus footer form header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe"
    " toolbar widget".split()
)
# Prefixes of names that describe a state or topic (e.g. has-sidebar) rather than the element itself.
_MODIFIERS = frozenset("category has is no tag with".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Prose is down-weighted in repeated records, such as teasers or replies, and up-weighted in the headline's slot.
RECORD_WEIGHT, HEADLINE_WEIGHT = 0.2, 3.0
MIN_VARYING_FRACTION = 0.05


def _name_words(element: Element) -> set[str]:
    names = (
        [word.lower() for word in _NAME_WORD.findall(name)]
        for name in (element.tag, *element.names)
    )
    return {word for words in names for word in words if words[0] not in _MODIFIERS}


def _boilerplate_words(element: Element, in_article: bool) -> set[str]:
    """Return the boilerplate keywords in an element's names. An article's own header is not boilerplate."""
    words = _name_words(element)
    if "header" in words and (
        in_article or _ARTICLE_WORDS & (words | _name_words(element.parent))
    ):
        words.remove("header")
    return words & _BOILERPLATE_WORDS


class _SlotAssignment(NamedTuple):
    """The slot an element's prose is assigned to, its weight, and whether it is marked up as article content."""

    slot: Element
    weight: float
    in_article: bool


class Layout:
    """A page's slots (containers that occur exactly once) and each slot's share of the page's prose."""

    def __init__(self, page: Page):
        self.page = page
        self.counts = Counter(node.token for node in (*page.elements, *page.blocks))
        self._headlines = [element for element in page.elements if element.tag == "h1"]
        self._main = next(
            (element for element in page.elements if element.tag == "main"), None
        )
        self._positions = [block.position for block in page.blocks]
        # A block that is mostly links does not count as prose, regardless of the text between the links.
        prose_sizes = (
            block.n_unlinked * (2 * block.n_unlinked > len(block.text))
            for block in page.blocks
        )
        self._prose_before = list(accumulate(prose_sizes, initial=0))

        self.places = {page.elements[0]: _SlotAssignment(page.elements[0], 1.0, False)}
        for element in page.elements[1:]:
            if (
                inherited := self.places.get(element.parent)
            ) and not self._is_furniture(element, inherited.in_article):
                self.places[element] = self._place(element, inherited)
        self.blocks = [block for block in page.blocks if block.parent in self.places]

        headline_slots = {
            self.places[headline].slot
            for headline in self._headlines
            if headline in self.places
        }
        block_scores = {}
        for block in self.blocks:
            slot, weight, _ = self.places[block.parent]
            block_scores[block] = (
                block.n_unlinked
                * weight
                * (HEADLINE_WEIGHT if slot in headline_slots else 1)
            )
        total = sum(block_scores.values()) or 1
        self.shares = defaultdict(float)
        for block, score in block_scores.items():
            self.shares[block.token] += score / total
            self.shares[self.places[block.parent].slot.token] += score / total

    def _place(self, element: Element, inherited: _SlotAssignment) -> _SlotAssignment:
        if element.tag not in CONTAINER_TAGS:
            return inherited
        if self.counts[element.token] > 1:
            return inherited._replace(weight=RECORD_WEIGHT)
        return _SlotAssignment(
            element, 1.0, inherited.in_article or element.tag in ("article", "main")
        )

    def _is_furniture(self, element: Element, in_article: bool) -> bool:
        """Return whether an element is marked up as boilerplate or is a link-only container.

        Boilerplate keywords are ignored if the element wraps the whole page, or the headline and most of the prose.
        """
        if self._main and element.holds(self._main):
            return False
        if element.is_hidden or element.tag in _BOILERPLATE_TAGS:
            return True
        if not element.names and element.tag not in CONTAINER_TAGS:
            return False
        start, end = (
            bisect_left(self._positions, position)
            for position in (element.position, element.end)
        )
        prose_size = self._prose_before[end] - self._prose_before[start]
        if not _boilerplate_words(element, in_article):
            return (
                element.tag == "div"
                and end - start > 1
                and not prose_size
                and self.page.blocks[start].parent.tag != "h1"
            )
        if 2 * prose_size <= self._prose_before[-1]:
            return True
        wraps_page = (
            element.tag == "form"
            and element.position == 1
            and element.end >= self.page.n_nodes
        )
        return not (wraps_page or any(map(element.holds, self._headlines)))

    def best_slot(self, shares: dict[int, float]) -> Element:
        """Return the slot with the largest share, preferring slots marked up as article content that have a share."""

        def rank_slot(slot: Element) -> tuple[bool, float]:
            share = shares.get(slot.token, 0)
            return self.places[slot].in_article and share > 1e-5, share

        return max(
            (
                element
                for element, assignment in self.places.items()
                if assignment.slot is element
            ),
            key=rank_slot,
        )

    def wrapper(self, slot: Element) -> Element | None:
        """Return the non-root container, if any, grouping a slot with its headline or a section with its siblings."""
        headlines = [
            headline for headline in self._headlines if headline in self.places
        ]
        preceding = [
            headline for headline in headlines if headline.position < slot.position
        ]
        if preceding and not any(map(slot.holds, headlines)):
            container = self.places[preceding[-1]].slot
            container = (
                container.parent
                if container.tag in ("header", "section")
                else container
            )
            if container.parent and container.holds(slot):
                return container
        return slot.parent if slot.tag == "section" and slot.parent.parent else None

    def parts(self, wrapper: Element, records: set[int]) -> set[Element]:
        """Return a wrapper's elements, excluding containers that repeat on this page or are in the host's `records`."""
        included = {wrapper}
        for element in self.places:
            is_container = element.tag in CONTAINER_TAGS and element.tag != "section"
            is_repeated = self.counts[element.token] > 1 or element.token in records
            if element.parent in included and not (is_container and is_repeated):
                included.add(element)
        return included

    def tokens(self) -> Iterator[tuple[int, int, int, int, bool, int, float, float]]:
        """Yield (token, count, first position, parent, is_text, slot, share, slot share) for each distinct token.

        Both shares are fractions of the page's prose.
        """
        first_nodes = {
            node.token: node
            for node in (*reversed(self.page.elements), *reversed(self.page.blocks))
        }
        for token, node in first_nodes.items():
            parent = node.parent or node
            assignment = self.places.get(node.parent)
            is_text = isinstance(node, Block)
            slot = assignment.slot.token if assignment else 0
            shares = self.shares.get(token, 0.0), self.shares.get(slot, 0.0)
            yield token, self.counts[
                token
            ], node.position, parent.token, is_text, slot, *shares


@dataclass(frozen=True)
class TokenClass:
    """An equivalence class: its tokens in page order and the index of its parent class, if any."""

    tokens: list[int]
    outer: list[int]


@dataclass(frozen=True)
class Template:
    """A host's token classes (parents first), mean variable prose share per slot, static text and repeated elements."""

    classes: list[TokenClass] = field(default_factory=list)
    varying: dict[int, float] = field(default_factory=dict)
    own_texts: list[int] = field(default_factory=list)
    records: list[int] = field(default_factory=list)

    @classmethod
    def deduce(cls, tokens: list[dict]) -> "Template":
        """Infer a template from the occurrence `vector`, mean `position` and total `share` of a host's frequent tokens."""
        by_vector = defaultdict(list)
        for token in sorted(
            tokens, key=lambda token: (token["position"], token["token"])
        ):
            by_vector[token["vector"]].append(token)
        # Text that recurs without any markup of its own is quoted or duplicated content, not part of the template.
        pending = [
            members
            for members in by_vector.values()
            if not all(token["is_text"] for token in members)
        ]

        classes = []
        class_by_token = {}
        class_members = []
        while ready := [
            members
            for members in pending
            if _find_external_parents(members) <= class_by_token.keys()
        ]:
            for members in ready:
                pending.remove(members)
                parent_classes = [
                    class_by_token[parent] for parent in _find_external_parents(members)
                ]
                class_by_token.update(
                    {token["token"]: len(classes) for token in members}
                )
                classes.append(
                    TokenClass([token["token"] for token in members], parent_classes)
                )
                class_members.append(members)

        slots = {
            token["token"]: token
            for members in class_members
            for token in members
            if not token["is_text"]
        }
        texts_by_class = [
            [token for token in members if token["is_text"]]
            for members in class_members
        ]
        _, _, main_slot = _score_slots(slots, list(chain(*texts_by_class)))
        static_texts, ancestor_texts = [], []
        for token_class, class_texts in zip(classes, texts_by_class):
            ancestor_texts.append(
                [
                    token
                    for parent in token_class.outer
                    for token in (*texts_by_class[parent], *ancestor_texts[parent])
                ]
            )
            if not (
                token_class.outer
                and _is_duplicated_content(class_texts, ancestor_texts[-1], main_slot)
            ):
                static_texts += class_texts
        static_shares, varying_shares, main_slot = _score_slots(slots, static_texts)
        # Pages that share most of their main slot, or barely vary at all, are near-duplicates and yield no template.
        if main_slot is None or varying_shares[main_slot] < max(
            static_shares[main_slot] / slots[main_slot]["n_pages"], MIN_VARYING_FRACTION
        ):
            return cls()
        records = [
            token["token"]
            for token in tokens
            if token["repeats"] and not token["is_text"]
        ]
        return cls(
            classes,
            varying_shares,
            [token["token"] for token in static_texts],
            sorted(records),
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "Template":
        fields = json.loads(json_str)
        varying_shares = {int(slot): share for slot, share in fields["varying"].items()}
        classes = [TokenClass(**class_fields) for class_fields in fields["classes"]]
        return cls(
            classes, varying_shares, fields["own_texts"], fields.get("records", [])
        )

    def _valid_tokens(self, layout: Layout) -> set[int]:
        """Return the tokens of classes that are complete and in order on this page and have valid parent classes."""
        positions = {token: position for token, _, position, *_ in layout.tokens()}
        is_valid, tokens = [], set()
        for token_class in self.classes:
            class_positions = [positions.get(token, -1) for token in token_class.tokens]
            is_ordered = min(class_positions) >= 0 and all(
                prev < curr for prev, curr in pairwise(class_positions)
            )
            is_valid.append(
                is_ordered and all(is_valid[parent] for parent in token_class.outer)
            )
            tokens.update(token_class.tokens if is_valid[-1] else ())
        return tokens

    def extract(self, page: Page) -> str:
        """Extract the page's article text, one block per line, including a headline just before the article's slot.

        Falls back to the page's own layout if most of the prose is in a slot unknown to the template, or if the
        template would skip content that the page marks up as its article.
        """
        layout = Layout(page)
        valid_tokens, static_texts = (
            self._valid_tokens(layout) if self.classes else set()
        ), set()
        slot = layout.best_slot(layout.shares)
        if slot.token in valid_tokens:
            template_slot = layout.best_slot(
                {
                    token: share
                    for token, share in self.varying.items()
                    if token in valid_tokens
                }
            )
            if (
                layout.places[template_slot].in_article
                or not layout.places[slot].in_article
            ):
                slot, static_texts = template_slot, valid_tokens.intersection(
                    self.own_texts
                )
        article = _find_enclosing_element(slot, "article") or _find_enclosing_element(
            slot, "main"
        )
        wrapper = None if article else layout.wrapper(slot)
        slot, wrapper_elements = article or slot, (
            layout.parts(wrapper, set(self.records)) if wrapper else set()
        )
        varying_blocks = [
            block for block in layout.blocks if block.token not in static_texts
        ]
        blocks = [
            block
            for block in varying_blocks
            if slot.holds(block) or block.parent in wrapper_elements
        ]
        if blocks and not any(block.parent.tag == "h1" for block in blocks):
            headlines = [
                block
                for block in varying_blocks
                if block.position < slot.position and block.parent.tag == "h1"
            ]
            blocks = headlines[-1:] + blocks
        return "\n".join(block.text for block in blocks)


def _score_slots(
    slots: dict[int, dict], static_texts: list[dict]
) -> tuple[Counter, dict[int, float], int | None]:
    """Return each slot's total static share, its mean variable share, and the slot with the most variable prose."""
    static_shares = Counter()
    for token in static_texts:
        static_shares[token["slot"]] += token["share"]
    varying_shares = {
        slot: (token["share"] - static_shares[slot]) / token["n_pages"]
        for slot, token in slots.items()
    }
    return (
        static_shares,
        varying_shares,
        max(varying_shares, key=varying_shares.get, default=None),
    )


def _is_duplicated_content(
    texts: list[dict], ancestor_texts: list[dict], main_slot: int
) -> bool:
    """Return whether a class's `texts` make up most of `main_slot` on their pages, or leave almost no variable prose.

    The `ancestor_texts` of its enclosing classes also appear on those pages, so they do not count as variable.
    """

    def mean_share(tokens: list[dict]) -> float:
        return sum(token["share"] / token["n_pages"] for token in tokens)

    if (
        1 - mean_share(texts + ancestor_texts)
        < MIN_VARYING_FRACTION
        < mean_share(texts)
    ):
        return True
    main_texts, main_ancestor_texts = (
        [token for token in tokens if token["slot"] == main_slot]
        for tokens in (texts, ancestor_texts)
    )
    return bool(main_texts) and 2 * mean_share(main_texts) > main_texts[0][
        "slot_share"
    ] / main_texts[0]["n_pages"] - mean_share(main_ancestor_texts)


def _find_external_parents(members: list[dict]) -> set[int]:
    """Return the parent token of a class's first element as a set, which is empty for the root class."""
    first_element = next(token for token in members if not token["is_text"])
    return {first_element["parent"]} - {first_element["token"]}


def _find_enclosing_element(element: Element | None, tag: str) -> Element | None:
    while element and element.tag != tag:
        element = element.parent
    return element
