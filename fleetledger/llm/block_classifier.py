"""Compute the log odds that a page block is content from its text, markup and position."""

import re
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import takewhile
from math import log2
from operator import mul
from typing import NamedTuple

from fleetledger.llm.html_blocks import HEADINGS, Block, Element, Page


class BlockFeatures(NamedTuple):
    """A block's feature vector, or the corresponding weights of a linear model."""

    constant: float
    length: float
    sentence_end: float
    link_share: float
    stock_phrase: float
    in_boilerplate: float
    in_post_list: float
    in_landmark: float
    in_main_container: float
    beside_main_container: float
    headline: float


# Default weights that suit most sites, also used to initialize training.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-1.0,
    length=1.0,
    sentence_end=1.0,
    link_share=-7.0,
    stock_phrase=-3.0,
    in_boilerplate=-20.0,
    in_post_list=-10.0,
    in_landmark=1.5,
    in_main_container=3.0,
    beside_main_container=-4.0,
    headline=8.0,
)

# Tags, roles and class name keywords that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs byline comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion foot footer gdpr header legal login
    masthead menu menubar meta modal nav navbar navigation newsletter notice pager pagination popup
    promo rail recommended related replies reply respond responses search share sharing side
    sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar trending
    widget""".split()
)
_CONTENT_TAGS = frozenset(["article", "main"])
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Class names such as "has-sidebar" describe a layout or a topic, not the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_PHRASE = re.compile(
    "©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|newsletter"
    "|^(?:advertisement|sponsored|share this|read more|related|leave a (?:comment|reply))"
)
_SHORT_CHARS = 200
_SIGNATURE_CHARS = 50
_SENTENCE_ENDS = '.!?…。"”'
_BOILERPLATE, _NEUTRAL, _CONTENT = -1, 0, 1


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> int:
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    words = {
        word
        for tokens in tokenized
        if _QUALIFIERS.isdisjoint(tokens)
        for word in tokens
    }
    if words & _BOILERPLATE_WORDS:
        return _BOILERPLATE
    return _CONTENT if words & _CONTENT_WORDS else _NEUTRAL


def _classify_element(element: Element) -> int:
    if element.tag in _BOILERPLATE_TAGS:
        return _BOILERPLATE
    label = _NEUTRAL
    if element.attributes and element.tag != "main":
        # A heading's id repeats its text and does not indicate its purpose.
        keys = (
            ("class", "role")
            if element.tag in HEADINGS
            else ("class", "role", "id", "itemprop")
        )
        label = _classify_names(
            " ".join(element.attributes.get(key, "") for key in keys)
        )
    return label or (_CONTENT if element.tag in _CONTENT_TAGS else _NEUTRAL)


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


class Layout:
    """DOM tree analysis that locates a page's main content."""

    def __init__(self, page: Page):
        self._page = page
        self._root = page.elements[0]
        labels = {element: _classify_element(element) for element in page.elements}
        self._landmarks = self._within(
            {e for e in page.elements if labels[e] == _CONTENT}
        )
        boilerplate = {
            e for e in page.elements if labels[e] == _BOILERPLATE
        } - self._wrappers()
        self._boilerplate = self._within(boilerplate)
        self._headline = self._find_headline(boilerplate)
        self._posts = self._within(self._find_posts())
        excluded = self._boilerplate | self._posts
        self._prose = [
            b for b in page.blocks if b.element not in excluded or b is self._headline
        ]
        container = self._find_container()
        self._has_container = container is not self._root
        self._main = (
            self._within(self._parts_like(container)) if self._has_container else set()
        )

    def evidence(self, block: Block) -> BlockFeatures:
        text = block.text
        is_headline = block is self._headline
        return BlockFeatures(
            constant=1,
            length=min(log2(1 + _count_non_link_chars(block) / 40), 3),
            sentence_end=text[-1] in _SENTENCE_ENDS,
            link_share=block.link_share**2,
            stock_phrase=len(text) < _SHORT_CHARS
            and bool(_BOILERPLATE_PHRASE.search(text.lower())),
            in_boilerplate=block.element in self._boilerplate and not is_headline,
            in_post_list=block.element in self._posts,
            in_landmark=block.element in self._landmarks
            and block.element in self._main,
            in_main_container=block.element in self._main,
            beside_main_container=self._has_container
            and block.element not in self._main,
            headline=is_headline,
        )

    def _within(self, roots: set[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._page.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _prose_in(self, blocks: list[Block]) -> Counter:
        """Count the non-link characters of ``blocks`` in each element's subtree."""
        char_counts: Counter = Counter()
        for block in blocks:
            char_counts[block.element] += _count_non_link_chars(block)
        for element in reversed(self._page.elements):
            if element in char_counts:
                char_counts[element.parent] += char_counts[element]
        return char_counts

    def _wrappers(self) -> set[Element]:
        """Find elements, such as forms, that wrap the whole article despite misleading markup."""
        lengths = self._prose_in(self._page.blocks)
        large_elements = {
            e for e in self._page.elements if lengths[e] > 0.6 * lengths[self._root]
        }
        wrappers = {
            e
            for e in large_elements
            if e.tag == "form" and lengths[e] > 2 * _SHORT_CHARS
        }
        for element in self._page.elements:
            if element.tag == "main":
                wrappers.update(element.lineage())
            elif element.tag == "h1":
                ancestors = large_elements.intersection(element.lineage())
                is_article = element in self._landmarks
                wrappers.update(
                    e for e in ancestors if is_article or lengths[e] > _SHORT_CHARS
                )
        return wrappers

    def _find_posts(self) -> set[Element]:
        """Find comment-like posts: similar siblings with a name or date followed by body text."""
        leading: dict[Element, list[Block]] = defaultdict(list)
        for block in self._page.blocks:
            for element in takewhile(
                lambda e: len(leading[e]) < 2, block.element.lineage()
            ):
                leading[element].append(block)

        def has_byline(first: Block, *others: Block) -> bool:
            is_label = (
                len(first.text) <= _SIGNATURE_CHARS
                and first.text[-1] not in _SENTENCE_ENDS
            )
            return is_label and bool(others) and first.box.tag not in ("h1", "h2", "h3")

        headline_path = (
            set(self._headline.element.lineage()) if self._headline else set()
        )
        groups = defaultdict(list)
        for element in leading:
            if element.tag in ("article", "div", "li"):
                groups[
                    element.parent, element.tag, element.attributes.get("class")
                ].append(element)
        candidates = (
            g for g in groups.values() if len(g) > 1 and headline_path.isdisjoint(g)
        )
        return {
            e for g in candidates if all(has_byline(*leading[e]) for e in g) for e in g
        }

    def _find_headline(self, boilerplate: set[Element]) -> Block | None:
        """Find the heading that best matches the title. It may be in the article's own header."""

        def is_article_header(element: Element) -> bool:
            tag_and_class = element.tag + element.attributes.get("class", "")
            return "header" in tag_and_class and element.parent in self._landmarks

        def score_heading(block: Block) -> tuple:
            in_title = block.text in self._page.title
            return (
                in_title * len(block.text),
                block.box.tag == "h1",
                block.box in self._landmarks,
            )

        headings = [
            block
            for block in self._page.blocks
            if block.box.tag in HEADINGS
            and any(score_heading(block)[:2])
            and all(
                is_article_header(e)
                for e in block.element.lineage()
                if e in boilerplate
            )
        ]
        return max(headings, key=score_heading, default=None)

    def _find_container(self) -> Element:
        """Find the element with the most depth-weighted text, favouring the headline's subtree."""
        scores = Counter({self._root: 0.0})
        for block in self._prose:
            box = block.box
            is_container = box.tag in (
                "article",
                "div",
                "main",
                "section",
                "td",
                "html",
            )
            depth_weights = (0.9 * is_container, 1.0 - 0.2 * is_container, 0.5, 0.25)
            for element, weight in zip(box.lineage(), depth_weights):
                scores[element] += weight * _count_non_link_chars(block)
        for element in scores.keys() & self._landmarks:
            scores[element] *= 3
        headline_container = self._home_of_headline()
        subtree = self._within({headline_container}) if headline_container else set()
        best = max(
            scores,
            key=lambda element: scores[element] * (4 if element in subtree else 1),
        )
        best = headline_container if best in subtree else best
        return next(
            (element for element in best.lineage() if element.tag == "article"), best
        )

    def _home_of_headline(self) -> Element | None:
        """Find the common ancestor of the headline and the first paragraph shortly after it."""
        if not self._headline:
            return None
        index = self._prose.index(self._headline)
        for block in self._prose[index + 1 : index + 4]:
            if (
                _count_non_link_chars(block) > _SIGNATURE_CHARS
                or block.text[-1] in _SENTENCE_ENDS
            ):
                common = self._headline.box.common_ancestor(block.box)
                return (
                    common
                    if common is not self._root or block.box.parent is common
                    else None
                )
        return None

    def _parts_like(self, container: Element) -> set[Element]:
        """Return the container and, for split articles, others of the same tag, depth and class."""
        css_class = container.attributes.get("class")
        if container.tag == "article" or not (css_class or container.tag == "section"):
            return {container}
        match_key = (container.tag, container.depth, css_class)
        elements = self._page.elements
        return {
            e
            for e in elements
            if (e.tag, e.depth, e.attributes.get("class")) == match_key
        }


def extract_features(page: Page) -> list[BlockFeatures]:
    """Return the feature vector of each block on the page."""
    return list(map(Layout(page).evidence, page.blocks))


def log_odds(features: BlockFeatures, weights: BlockFeatures) -> float:
    """Return a block's log odds, which are positive if it is more likely content than not."""
    return sum(map(mul, weights, features))


def strip_semantic_markup(page: Page) -> None:
    """Remove all attributes and replace semantic tags with ``div``, in place."""
    for element in page.elements:
        element.attributes = {}
        if element.tag in _BOILERPLATE_TAGS or element.tag in _CONTENT_TAGS:
            element.tag = "div"
