"""Extract candidate main-content text blocks from a web page based on its markup.

A single linear-time pass over the tags handles unclosed, unmatched and truncated tags.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_FORM_OR_LANDMARK = re.compile(r"</?form[\s>]|<(article|main|nav)[\s>]", re.IGNORECASE)
# Used to strip leading zeros and digits beyond the Unicode range, since int() has a digit limit.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Tags that start a new block, have no content, or are implicitly closed by a same-name sibling.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option "
    "p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
# A class name with one of these tokens describes a state or a topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category closed enabled has no open tag with without".split())
# Content priorities, from the weakest main-content signal to the strongest.
_UNMARKED, _MAIN, _ARTICLE = range(3)
_CONTENT_PRIORITIES = {"main": _MAIN, "article": _ARTICLE, "articleBody": _ARTICLE}


class TextBlock(NamedTuple):
    """A block of text. Blocks with equal ``kin`` have the same parent element and tag name."""

    text: str
    kin: tuple[int, str]
    standing: int
    is_links: bool


class _Element(NamedTuple):
    name: str = ""
    start: int = -1
    kin: tuple[int, str] = (-1, "")
    standing: int = _UNMARKED
    is_furniture: bool = False
    is_link: bool = False


def extract_candidate_blocks(
    page: str, use_markup: bool = True
) -> tuple[list[TextBlock], bool]:
    """Return the candidate main-text blocks and whether they are marked up as an article.

    If ``use_markup`` is false, return all blocks outside scripts, styles and comments.
    """
    blocks = _parse_blocks(page, use_markup)
    max_priority = max((block.standing for block in blocks), default=_UNMARKED)
    if max_priority == _ARTICLE or not use_markup:
        return [
            block for block in blocks if block.standing == max_priority
        ], max_priority == _ARTICLE
    candidates = [block for block in blocks if block.standing == max_priority]
    prose_groups = {block.kin for block in candidates if not block.is_links}
    return [
        b
        for b in candidates
        if not b.is_links or (b.kin in prose_groups and b.kin[1] == "p")
    ], False


def _parse_blocks(page: str, use_markup: bool) -> list[TextBlock]:
    """Parse all non-boilerplate blocks, decoding HTML entities and collapsing whitespace."""
    blocks, fragments, cursor = [], [], 0
    stack, open_tag_counts = [_Element()], Counter()
    for tag in _MARKUP.finditer(page):
        if tag.start() > cursor and not stack[-1].is_furniture:
            fragments.append((page[cursor : tag.start()], stack[-1]))
        cursor = tag.end()
        _, closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if fragments and name in _BLOCK_TAGS:
            blocks += _join_text_fragments(fragments)
            fragments = []
        is_sibling = name in _IMPLICITLY_CLOSED_TAGS and name in (
            stack[-1].name,
            stack[-1].kin[1],
        )
        if open_tag_counts[name] and (closing or is_sibling):
            while (closed_name := stack.pop().name) != name:
                open_tag_counts[closed_name] -= 1
            open_tag_counts[name] -= 1
        if not closing and name not in _VOID_TAGS and not _is_self_closing(attributes):
            stack.append(_create_element(stack[-1], name, tag, use_markup))
            open_tag_counts[name] += 1
    if not stack[-1].is_furniture:
        fragments.append((page[cursor:], stack[-1]))
    return blocks + _join_text_fragments(fragments)


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and attributes[-2:-1] in " \"'"


def _is_page_wrapper(form_tag: re.Match) -> bool:
    """Check whether a form wraps the page, i.e. contains an article, main or nav element."""
    next_match = _FORM_OR_LANDMARK.search(form_tag.string, form_tag.end())
    return next_match is not None and next_match[1] is not None


def _create_element(
    parent: _Element, name: str, tag: re.Match, use_markup: bool
) -> _Element:
    start, attributes = tag.end(), tag["attributes"]
    sibling_group = parent.kin
    priority = parent.standing
    is_boilerplate = parent.is_furniture
    if name in _BLOCK_TAGS:
        sibling_group = (parent.start, name)
    if use_markup and name not in ("html", "body"):
        hints, tag_priority = (
            _parse_attribute_hints(attributes) if attributes else (set(), _UNMARKED)
        )
        tag_priority = max(tag_priority, _CONTENT_PRIORITIES.get(name, _UNMARKED))
        is_wrapper = name == "form" and priority != _ARTICLE and _is_page_wrapper(tag)
        if name in _BOILERPLATE_TAGS and not is_wrapper:
            hints.add(name)
        # Keep a header inside an article, since it contains the headline.
        if priority == _ARTICLE:
            hints.discard("header")
        # Some sites wrap the whole page, including the main content, in a "sidebar-layout".
        is_boilerplate = tag_priority != _MAIN and (is_boilerplate or bool(hints))
        priority = max(priority, tag_priority)
    return _Element(
        name,
        start,
        sibling_group,
        priority,
        is_boilerplate,
        parent.is_link or name == "a",
    )


def _parse_attribute_hints(attributes: str) -> tuple[set[str], int]:
    """Return the boilerplate hints and content priority implied by an element's attributes."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = values.get("role", "").lower()
    hints = {role} & _BOILERPLATE_ROLES
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        tokens = [token.lower() for token in _NAME_PARTS.findall(name)]
        if _QUALIFIERS.isdisjoint(tokens):
            hints |= _BOILERPLATE_NAMES.intersection(tokens)
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if is_hidden or _INVISIBLE_STYLE.search(values.get("style", "")):
        hints.add("hidden")
    return hints, _CONTENT_PRIORITIES.get(role or values.get("itemprop"), _UNMARKED)


def _join_text_fragments(fragments: list[tuple[str, _Element]]) -> list[TextBlock]:
    """Join text fragments into a single block, or return an empty list if they are blank."""
    text = " ".join(
        "".join(_unescape_html(fragment) for fragment, _ in fragments).split()
    )
    if not text:
        return []
    link_chars = sum(
        len(fragment.strip()) for fragment, element in fragments if element.is_link
    )
    priority = max(element.standing for _, element in fragments)
    return [TextBlock(text, fragments[0][1].kin, priority, 2 * link_chars > len(text))]


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        if "&" in text
        else text
    )
