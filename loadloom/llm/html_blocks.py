"""Parse HTML into text blocks with the features used to distinguish main content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# Block location: in an element marked as boilerplate, outside the main container (the element with the most prose),
# on a page with no main container, or inside the main container.
SET_ASIDE, BESIDE, UNPLACED, WITHIN = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MODIFIER_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)-\S+|\b(?:article|entry|post|story)[-_]*header\b"
)

# Tags grouped by role: elements with no readable content, single-paragraph elements, paragraph containers, and
# elements that implicitly close an open sibling.
_SKIPPED_TAGS = {
    *"script style title template noscript iframe object svg canvas video audio select textarea button".split()
}
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PARAGRAPH_TAGS = {
    *_HEADING_TAGS,
    *"p pre blockquote ul ol li dl dt dd figure figcaption caption address summary".split(),
}
_LANDMARK_TAGS = {"nav", "header", "footer", "aside"}
_BOILERPLATE_TAGS = {*_LANDMARK_TAGS, "form", "dialog", "menu"}
_BLOCK_TAGS = {
    *_PARAGRAPH_TAGS,
    *_BOILERPLATE_TAGS,
    *"main article section div center details fieldset legend hgroup table thead tbody tfoot tr td th br hr".split(),
}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}}

# Tokens in a class, id or role that indicate boilerplate. The longer ones also match as substrings.
_BOILERPLATE_NAME_PATTERN = re.compile(
    """
    ad|ads|alert|aside|header|login|modal|reply|replies|search|share|side|signup|social|topbar
    |.*nav|nav(bar|igation)|ad(box|slot|unit)
    |.*(advert|banner|breadcrumb|byline|comment|complementary|consent|contentinfo|cookie|copyright|dialog|discussion
       |footer|masthead|menu|newsletter|notice|pagination|popup|promo|recommend|related|responses|sidebar|sponsor
       |subscribe|widget).*
    """,
    re.VERBOSE,
)

# A form or a misleadingly named element is an article wrapper if it has a headline and this many characters of prose.
_WRAPPER_PROSE_THRESHOLD = 150

# Score multiplier for prose that follows the headline. Applied again if the prose is inside an <article>.
_HEADLINE_BOOST = 4


class Block(NamedTuple):
    """``link_density`` is the fraction of characters in links. ``heading`` is 2 for the headline, 1 for other headings."""

    text: str
    words: int
    link_density: float
    heading: int
    place: int


@dataclass(eq=False)
class _Element:
    tag: str
    names: str
    parent: _Element | None
    aside: bool = False
    article: _Element | None = None
    in_section: bool = False
    is_leaf: bool = True
    prose: float = 0
    has_headline: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed. Accepts any string."""
    elements, raw_blocks = _flatten_html(html)
    for element, text, density in raw_blocks:
        element.prose += len(text) * (1 - density)
    for element in reversed(elements[1:]):
        if (
            element.has_headline
            and element.prose >= _WRAPPER_PROSE_THRESHOLD
            and element.tag not in _LANDMARK_TAGS
        ):
            element.aside = False
        if not element.aside:
            element.parent.prose += element.prose
            element.parent.has_headline |= element.has_headline or element.tag in (
                "h1",
                "main",
            )
    for element in elements[1:]:
        element.aside |= element.parent.aside

    body = _find_main_container(raw_blocks) or elements[0]
    body_elements = {body}
    for element in elements[1:]:
        if element.parent in body_elements or (
            _are_matching_siblings(element, body)
            and (body.names or body.tag == "section")
        ):
            body_elements.add(element)

    blocks = []
    body_place = WITHIN if body.parent else UNPLACED
    for element, text, density in raw_blocks:
        place = (
            SET_ASIDE
            if element.aside
            else body_place if element in body_elements else BESIDE
        )
        blocks.append(
            Block(
                text,
                text.count(" ") + 1,
                density,
                int(element.tag in _HEADING_TAGS),
                place,
            )
        )
    if (
        index := _find_headline(
            blocks, [element for element, _, _ in raw_blocks], body_elements
        )
    ) is not None:
        blocks[index] = blocks[index]._replace(heading=2, place=body_place)
    return blocks


def _are_matching_siblings(left: _Element, right: _Element) -> bool:
    return left is not right and (left.parent, left.tag, left.names) == (
        right.parent,
        right.tag,
        right.names,
    )


def _find_headline(
    blocks: list[Block], elements: list[_Element], body_elements: set[_Element]
) -> int | None:
    """Return the index of the last h1 before the body's longest block, unless a menu separates it from the body."""
    longest = max(
        range(len(blocks)),
        key=lambda index: (blocks[index].place, blocks[index].words),
        default=-1,
    )
    for index in range(longest, -1, -1):
        if elements[index].tag == "h1" and not elements[index].aside:
            return index
        if elements[index] not in body_elements and blocks[index].link_density == 1:
            break
    return None


def _find_main_container(
    raw_blocks: list[tuple[_Element, str, float]],
) -> _Element | None:
    # Some pages mark up paragraphs as consecutive matching divs.
    neighbours = pairwise(element for element, _, _ in raw_blocks)
    div_pairs = (
        pair
        for pair in neighbours
        if _are_matching_siblings(*pair)
        and pair[0].tag == "div"
        and pair[0].parent.parent
    )
    paragraph_divs = {
        element
        for pair in div_pairs
        if pair[0].is_leaf and pair[1].is_leaf
        for element in pair
    }

    scores = Counter()
    headline_containers = set()
    containers = {}
    after_headline = False
    for element, text, density in raw_blocks:
        if not element.aside:
            container = element
            while container.tag in _PARAGRAPH_TAGS or container in paragraph_divs:
                container = containers.get(container, container.parent)
            containers[element] = container
            container = container.article or container
            scores[container] += (
                len(text)
                * (1 - density)
                * (_HEADLINE_BOOST if container.article else 1)
            )
            if after_headline:
                headline_containers.add(container)
            after_headline = element.tag == "h1"
    return max(
        scores,
        key=lambda c: scores[c] * (_HEADLINE_BOOST if c in headline_containers else 1),
        default=None,
    )


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag's preceding text, closing flag, name and attributes. Skips hidden and non-text content."""
    pos, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        is_closing = bool(match[1])
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        should_skip = tag in _SKIPPED_TAGS or (
            tag not in _BLOCK_TAGS and attributes and _HIDDEN_PATTERN.search(attributes)
        )
        if (
            should_skip
            and not is_closing
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_tag := re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(
                html, pos
            ):
                pos = end_tag.end()
            elif tag in ("script", "style"):
                pos = len(html)
            else:
                unclosed_tags.add(tag)
        yield text, is_closing, tag, attributes
    yield html[pos:], False, "br", ""


def _flatten_html(
    html: str,
) -> tuple[list[_Element], list[tuple[_Element, str, float]]]:
    """Return the block-level elements (parents first) and an ``(element, text, link_density)`` tuple per block."""
    current = _Element("", "", None)
    elements = [current]
    raw_blocks = []
    parts = []
    link_parts = []
    link_parent = None
    open_tags = Counter()
    for text, is_closing, tag, attributes in _tokens(html):
        parts.append(unescape(text))
        if link_parent:
            link_parts.append(parts[-1])
        if tag == "a":
            link_parent = (
                current if not is_closing and "href" in attributes.lower() else None
            )
        if tag not in _BLOCK_TAGS:
            continue
        if block := " ".join("".join(parts).split()):
            raw_blocks.append(
                (
                    current,
                    block,
                    len("".join("".join(link_parts).split()))
                    / (len(block) - block.count(" ")),
                )
            )
        parts, link_parts = [], []

        target_depth = open_tags[tag] - 1
        while (
            0 <= target_depth < open_tags[tag]
            if is_closing
            else _is_implicitly_closed(current.tag, tag)
        ):
            open_tags[current.tag] -= 1
            link_parent = None if link_parent is current else link_parent
            current = current.parent
        if not is_closing and tag not in ("br", "hr"):
            current = _create_element(tag, attributes, current)
            elements.append(current)
            open_tags[tag] += 1
    return elements, raw_blocks


def _is_implicitly_closed(open_tag: str, new_tag: str) -> bool:
    return (
        open_tag == "p" and new_tag != "br"
    ) or open_tag in _IMPLICITLY_CLOSED_BY.get(new_tag, ())


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    names = " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    name_tokens = map(
        str.lower, _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    )
    markers = set(filter(_BOILERPLATE_NAME_PATTERN.fullmatch, name_tokens)) | (
        {tag} & _BOILERPLATE_TAGS
    )
    if parent.in_section:
        markers.discard("header")
    # Per the HTML standard, a nested <article> is related content, such as a comment on the outer article.
    is_boilerplate = (
        markers
        or (tag == "article" and parent.article)
        or (attributes and _HIDDEN_PATTERN.search(attributes))
    )
    element = _Element(tag, names, parent, bool(is_boilerplate))
    element.article = parent.article or (element if tag == "article" else None)
    element.in_section = parent.in_section or tag in ("article", "main", "section")
    parent.is_leaf = False
    return element
