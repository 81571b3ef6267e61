"""CRF features for HTML blocks, based on ancestor tags and names, page position and text."""

import re
from collections import Counter
from dataclasses import dataclass

from playweave.llm.html_blocks import Block, Element, Page

# Tags and class, id and role keywords that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"advert|adsense|banner|breadcrumb|byline|comment(?!ary)|complementary|consent|contentinfo|"
    r"cookie|copyright|disclaimer|discussion|disqus|footer|header|masthead|menu|navbar|navigation|"
    r"newsletter|pagination|popup|promo|recommend|related|sidebar|social|sponsor|subscri|widget|"
    r"(?<![a-z])(ads?|adv|alert|aside|bottom|dialog|foot|gdpr|legal|login|meta|modal|nav|notice|"
    r"pager|popular|rail|replies|reply|respond|responses?|search|shar(e|ing)|side|signup|skip|"
    r"tags|teaser|toolbar|topbar|trending)(?![a-z])"
)
_CONTENT_TAGS = frozenset(["article", "main"])
_CONTENT_NAME_PATTERN = re.compile(
    r"article|content|entry|story|(?<![a-z])(body|main|post|text)(?![a-z])"
)
# A name such as has-sidebar describes a layout, not the element.
_STATE_NAME_PATTERN = re.compile(r"\b(has|no|with)[-_]\S+")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

# Ancestor tags used as features. A fixed list keeps the cost per block bounded.
_FEATURE_TAGS = (
    _BOILERPLATE_TAGS | _CONTENT_TAGS | {"blockquote", "figure", "ol", "table", "ul"}
)
_HEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div main section td".split())


@dataclass(frozen=True)
class AncestorContext:
    """Context accumulated from an element and all of its ancestors."""

    tags: frozenset[str] = frozenset()
    in_furniture: bool = False
    in_named_content: bool = False
    article: Element | None = None


def build_ancestor_contexts(page: Page) -> dict[Element | None, AncestorContext]:
    """Map each element to its ancestor context.

    A wrapper containing the headline and most of the text is not treated as boilerplate,
    regardless of its name.
    """
    non_link_chars = Counter()
    headline_ancestors = set()
    for block in page.blocks:
        non_link_chars[block.element] += _count_non_link_chars(block)
    for element in reversed(page.elements):
        non_link_chars[element.parent] += non_link_chars[element]
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)

    contexts = {None: AncestorContext()}
    for element in page.elements:
        contexts[element] = inherited = contexts[element.parent]
        if element.names or element.is_hidden or element.tag in _FEATURE_TAGS:
            names = _STATE_NAME_PATTERN.sub(
                "", _CAMEL_CASE_BOUNDARY.sub("-", element.names).lower()
            )
            is_marked = (
                element.tag in _BOILERPLATE_TAGS
                or _BOILERPLATE_NAME_PATTERN.search(names)
            )
            is_wrapper = (
                element in headline_ancestors
                and 2 * non_link_chars[element] > non_link_chars[None]
            )
            contexts[element] = AncestorContext(
                inherited.tags | _FEATURE_TAGS & {element.tag},
                inherited.in_furniture
                or element.is_hidden
                or bool(is_marked and not is_wrapper),
                inherited.in_named_content or bool(_CONTENT_NAME_PATTERN.search(names)),
                element if element.tag == "article" else inherited.article,
            )
    return contexts


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the active feature names for each block.

    Most features are crossed with the block's zone, because a signal such as a short line has a
    different meaning inside the article than outside it.
    """
    outline = _PageOutline(page)
    features = []
    side = "before"
    previous = page.elements[0]
    for index, block in enumerate(page.blocks):
        zone, context = outline.zone(index), outline.ancestry[block.element]
        side = "after" if zone == "core" else side
        text_features = _extract_text_features(block)
        features_to_cross = [
            "",
            f"side:{side}",
            *text_features,
            *outline.place_features(index),
        ]
        features.append(
            [
                *(f"{zone}/{name}" for name in features_to_cross),
                *(f"in:{tag}" for tag in sorted(context.tags)),
                *text_features,
                f"title:{page.title.startswith(block.text)}",
                f"is-headline:{index == outline.headline},{context.article is not None}",
                f"sibling:{block.element.parent is previous.parent}",
            ]
        )
        previous = block.element
    return features


class _PageOutline:
    """Estimated location of a page's headline and main content container (the core)."""

    def __init__(self, page: Page) -> None:
        self._blocks = page.blocks
        self._holders = _holders(page)
        self.ancestry = build_ancestor_contexts(page)
        self.headline = _find_headline_index(page, self.ancestry)
        self._core = _core(page, self.ancestry, self._holders, self.headline)
        self._zones, self._n_held = _zones(page, self._core), Counter(self._holders)
        article_start = (
            self._core if self.headline is None else page.blocks[self.headline].element
        )
        self._story = _common_ancestor_subtree(page, self._core, article_start)
        self._article = (
            self.ancestry[article_start].article or self.ancestry[self._core].article
        )
        # If all link-heavy blocks are marked as boilerplate, unmarked text is more likely content.
        link_contexts = [
            self.ancestry[block.element]
            for block in page.blocks
            if block.link_share > 0.5
        ]
        self._is_well_marked = bool(link_contexts) and all(
            context.in_furniture for context in link_contexts
        )

    def zone(self, index: int) -> str:
        element = self._blocks[index].element
        context = self.ancestry[element]
        zone = self._zones[element]
        # An article next to or nested in the main article is treated as a comment or teaser.
        is_other_article = self._article and context.article not in (
            None,
            self._article,
        )
        if context.in_furniture or is_other_article:
            return "furniture"
        return (
            "boxed-in-row"
            if zone == "boxed" and self._holders[index] is self._core
            else zone
        )

    def place_features(self, index: int) -> list[str]:
        element = self._blocks[index].element
        headline = self.headline
        context = self.ancestry[element]
        return [
            "tag:heading" if element.tag in _HEADING_TAGS else f"tag:{element.tag}",
            f"headline:{'none' if headline is None else (index > headline) - (index < headline)}",
            f"article:{context.article is self._article if self._article else 'none'}",
            f"paragraphs:{min(self._n_held[self._holders[index]], 3)}",
            f"story:{element in self._story},marked:{self._is_well_marked}",
            f"named-content:{context.in_named_content}",
        ]


def _extract_text_features(block: Block) -> list[str]:
    return [
        f"length:{min(len(block.text).bit_length() // 2, 5)}",
        f"links:{round(3 * block.link_share)}",
        f"sentence:{block.text[-1] in '.!?…。'}",
        f"copyright:{'©' in block.text}",
    ]


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_headline_index(
    page: Page, ancestry: dict[Element | None, AncestorContext]
) -> int | None:
    """Return the index of the most likely headline block, or None if there is no candidate."""

    def score_candidate(index: int) -> tuple[bool, ...]:
        block = page.blocks[index]
        context = ancestry[block.element]
        in_content = bool(context.tags & _CONTENT_TAGS)
        return in_content, page.title.startswith(block.text), not context.in_furniture

    candidates = [
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag == "h1"
        or (block.element.tag == "h2" and block.text in page.title)
    ]
    return max(candidates, key=score_candidate, default=None)


def _holders(page: Page) -> list[Element]:
    """Return, for each block, the container element in which it counts as a paragraph.

    Consecutive matching siblings with one block each, such as divs or table rows, are treated as
    paragraphs of their parent.
    """
    n_blocks = Counter(block.element for block in page.blocks)
    for element in reversed(page.elements[1:]):
        n_blocks[element.parent] += n_blocks[element]
    repeated_keys, last_child_key = set(), {}
    for element in page.elements:
        group_key = _sibling_group_key(element) if n_blocks[element] == 1 else None
        if group_key and group_key == last_child_key.get(element.parent):
            repeated_keys.add(group_key)
        last_child_key[element.parent] = group_key
    group_parents = {None: None}
    for element in page.elements:
        is_repeated = (
            n_blocks[element] == 1 and _sibling_group_key(element) in repeated_keys
        )
        group_parents[element] = (
            element.parent if is_repeated else group_parents[element.parent]
        )
    return [
        group_parents[element]
        or (element if element.tag in _CONTAINER_TAGS else element.parent)
        for element in (block.element for block in page.blocks)
    ]


def _core(
    page: Page,
    ancestry: dict[Element | None, AncestorContext],
    containers: list[Element],
    headline_index: int | None,
) -> Element:
    """Return the container whose own paragraphs score highest as article content.

    Non-link text is weighted up inside content markup and just after the headline, and has almost
    no weight in boilerplate.
    """
    weights, lead_container = Counter({page.elements[0]: 0}), None
    for index, (block, container) in enumerate(zip(page.blocks, containers)):
        context = ancestry[block.element]
        weight = _count_non_link_chars(block) * (1e-6 if context.in_furniture else 1)
        weight *= 3 ** (len(context.tags & _CONTENT_TAGS) + context.in_named_content)
        weights[container] += weight
        if (
            headline_index is not None
            and index > headline_index
            and not lead_container
            and weight > 40
        ):
            lead_container = container
    return max(
        weights,
        key=lambda container: weights[container]
        * (8 if container is lead_container else 1),
    )


def _common_ancestor_subtree(
    page: Page, first: Element, second: Element
) -> set[Element]:
    """Return the lowest common ancestor of two elements and all of its descendants."""
    ancestors = set()
    while first:
        ancestors.add(first)
        first = first.parent
    while second not in ancestors:
        second = second.parent
    subtree = {second}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _sibling_group_key(element: Element) -> tuple:
    return element.parent, element.tag, element.names


def _zones(page: Page, core: Element) -> dict[Element | None, str]:
    """Map each element to its zone relative to the main content container, `core`.

    The zones are the container itself ("core"), a named or unnamed div inside it ("boxed" or
    "core-division"), a matching sibling ("twin"), the rest of its parent ("beside") and "outside".
    """
    zones = {None: "outside"}
    for element in page.elements:
        zone = zones[element.parent]
        if element is core:
            zone = "core"
        elif element is core.parent and element.parent:
            zone = "beside"
        elif _sibling_group_key(element) == _sibling_group_key(core):
            zone = "twin" if element.names or element.tag == "section" else zone
        elif zone == "core" and element.tag == "div":
            zone = "boxed" if element.names else "core-division"
        zones[element] = zone
    return zones
