"""Linear-time parsing of possibly malformed HTML into a sequence of tags and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from enum import IntEnum, auto
from html import unescape
from string import digits
from typing import NamedTuple
from zlib import crc32


class Token(IntEnum):
    """Token types that are assigned a weight: word types first, then tag types."""

    WORD = auto()
    TITLE_WORD = auto()
    LINK_WORD = auto()
    STRAY_WORD = auto()
    OUTSIDE_WORD = auto()
    INLINE_TAG = auto()
    LINK_TAG = auto()
    TEXT_TAG = auto()
    LIST_TAG = auto()
    LAYOUT_TAG = auto()
    FURNITURE_TAG = auto()
    OUTSIDE_TAG = auto()


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML element names, grouped by their effect on text flow.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_TEXT_TAGS = _HEADING_TAGS | _name_set("blockquote br figcaption figure hr p pre")
_LIST_TAGS = _name_set("caption dd dl dt li ol table tbody td tfoot th thead tr ul")
_SIBLING_CLOSED_TAGS = _name_set("a dd dt li option p td th tr")
_HEAD_CONTENT_TAGS = _RAW_TEXT_TAGS | _name_set("base link meta template")
_BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer form head header menu nav select svg template"
)
# Keywords in a class, id or role that indicate boilerplate around an article.
_BOILERPLATE_HINTS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo recommended related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget"
)
# Classes such as "has-sidebar" or "tag-social" describe an element's content or neighbours, so
# they do not mark the element itself as boilerplate.
_MODIFIER_HINTS = _name_set("category has layout no tag with without")
# A title inside one of these is the site name and does not help locate the article.
_SITE_HEADER_HINTS = _name_set("banner header masthead")

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<closing>/)?(?P<name>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HINT_SEPARATOR = re.compile(r"[\W_]+|(?<=[a-z])(?=[A-Z])")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Block:
    """Text between two block-level tags, with its token counts and tags since the previous block."""

    gap: Counter[Token] = field(default_factory=Counter)
    tokens: Counter[Token] = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    # 2 inside an ``article``, 1 inside ``main``, else 0.
    mark: int = 0
    # Enclosing layout element, as (hash of its tag and class path, element index).
    container: tuple[int, int] = (0, 0)

    @property
    def text(self) -> str:
        """The block's text with whitespace normalized to single spaces."""
        return " ".join("".join(self.pieces).split())


class _Element(NamedTuple):
    name: str
    furniture: str | None
    mark: int
    word: Token
    container: tuple[int, int]


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order.

    A boilerplate element, such as a menu, advert or comment, counts as one tag with no words. If
    no title or marked-up article remains, the whole page may be wrapped in a form or in a class
    such as ``sidebar-right``. It is then reparsed with those wrappers treated as plain layout.
    """
    elements = _OpenElements()
    blocks = _blocks(html, elements)
    if any(block.mark or Token.TITLE_WORD in block.tokens for block in blocks):
        return blocks
    wrappers = elements.find_wrappers()
    return _blocks(html, _OpenElements(wrappers)) if wrappers else blocks


def _blocks(html: str, elements: _OpenElements) -> list[Block]:
    blocks, block, has_words = [], Block(), False
    for text, name, attributes in _tokenize_html(html):
        current = elements.innermost
        elements.words_read += len(text.split())
        if text and not current.furniture:
            text = (
                unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            block.pieces.append(text)
            if word_count := len(text.split()):
                block.tokens[current.word] += word_count
                block.mark, block.container, has_words = (
                    current.mark,
                    current.container,
                    True,
                )
        if name is None:
            continue
        element = (
            elements.close(name)
            if attributes is None
            else elements.open(name, attributes)
        )
        if current.furniture and element.furniture:
            continue
        if name in _INLINE_TAGS:
            block.tokens[Token.LINK_TAG if name == "a" else Token.INLINE_TAG] += 1
            continue
        if has_words:
            blocks.append(block)
            block, has_words = Block(), False
        if not current.furniture:
            block.gap[
                Token.FURNITURE_TAG if element.furniture else _classify_block_tag(name)
            ] += 1
    return [*blocks, block] if has_words else blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, str | None, str | None]]:
    """Yield (preceding text, tag name, attributes) tuples. Attributes are None for closing tags.

    Comments, declarations and raw text elements such as scripts are skipped, with None as the name.
    """
    pos = 0
    while tag := _MARKUP.search(html, pos):
        text, pos = html[pos : tag.start()], tag.end()
        name = tag["name"] and tag["name"].lower()
        if name in _RAW_TEXT_TAGS:
            if not tag["closing"] and not _is_self_closing(tag["attributes"]):
                pos = _RAW_TEXT_ENDS[name].search(html, pos).start()
            name = None
        yield text, name, None if tag["closing"] else tag["attributes"]
    yield html[pos:], None, None


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash, ignoring one in an unquoted value such as ``action=/send/``."""
    return attributes[-2:].lstrip().lstrip("\"'") == "/"


class _OpenElements:
    """Stack of open elements that tolerates missing or unmatched end tags."""

    def __init__(self, wrappers: Container[int] = ()) -> None:
        self.words_read = 0
        self._wrappers = wrappers
        self._stack = [_Element("", None, 0, Token.WORD, (0, 0))]
        # (element index, preceding word count) for each open element.
        self._starts: list[tuple[int, int]] = []
        self._opened = self._last_title = 0
        self._counts: Counter[str] = Counter()
        self._titled_furniture_words: dict[int, int] = {}

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def open(self, name: str, attributes: str) -> _Element:
        """Handle a start tag and return the new element."""
        if name not in _HEAD_CONTENT_TAGS:
            self.close("head")
        if name not in _INLINE_TAGS and name not in _VOID_TAGS:
            self.close("p")
        if name in _SIBLING_CLOSED_TAGS and self.innermost.name == name:
            self.close(name)
        self._opened += 1
        if name == "h1":
            self._last_title = self._opened
        # In a code block, a class such as "comment" is only for syntax highlighting.
        is_code = (
            name in _INLINE_TAGS and self._counts["pre"] + self._counts["code"] > 0
        )
        ignore_hints = is_code or self._opened in self._wrappers
        element = _make_child_element(
            self.innermost, name, attributes, self._opened, ignore_hints
        )
        if name not in _VOID_TAGS and not _is_self_closing(attributes):
            self._stack.append(element)
            self._starts.append((self._opened, self.words_read))
            self._counts[name] += 1
        return element

    def close(self, name: str) -> _Element:
        """Close an element and its open descendants, and return the enclosing element."""
        target_count = self._counts[name] - 1
        while self._counts[name] > target_count >= 0:
            self._leave()
        return self.innermost

    def find_wrappers(self) -> set[int]:
        """Return the indices of boilerplate elements containing a title and most of the page's words.

        Call this only after the whole page has been parsed.
        """
        while self._starts:
            self._leave()
        word_counts = self._titled_furniture_words
        return {
            index for index, count in word_counts.items() if 2 * count > self.words_read
        }

    def _leave(self) -> None:
        element, (index, words_before) = self._stack.pop(), self._starts.pop()
        self._counts[element.name] -= 1
        if self._last_title > index and element.furniture not in (
            None,
            *_SITE_HEADER_HINTS,
        ):
            self._titled_furniture_words[index] = self.words_read - words_before


def _make_child_element(
    parent: _Element, name: str, attributes: str, index: int, ignore_hints: bool
) -> _Element:
    attr_map = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    is_main = name == "main" or attr_map.get("role") == "main"
    is_article = name == "article" or attr_map.get("itemprop") == "articleBody"
    # Some pages are wrapped in one large form, and an article's title can be in its own header.
    overrides_boilerplate = (
        is_main
        or (parent.furniture == "form" and is_article)
        or (parent.furniture == "header" and parent.mark and name == "h1")
    )
    # Ignore article heading ids such as "related-work", which are generated from the heading text.
    if (
        name in _HEADING_TAGS
        and parent.mark
        and attr_map.get("id") not in _BOILERPLATE_HINTS
    ):
        attr_map.pop("id", None)
    boilerplate = (
        None
        if overrides_boilerplate
        else parent.furniture or _classify_boilerplate(name, attr_map, ignore_hints)
    )
    word_type = Token.TITLE_WORD if name == "h1" else parent.word
    is_heading_anchor = parent.name in _HEADING_TAGS and attr_map.get(
        "href", ""
    ).startswith("#")
    if (
        name == "a"
        and "href" in attr_map
        and word_type != Token.TITLE_WORD
        and not is_heading_anchor
    ):
        word_type = Token.LINK_WORD
    container = parent.container
    if name == "td" or (
        name not in _INLINE_TAGS and _classify_block_tag(name) == Token.LAYOUT_TAG
    ):
        container = (
            crc32(f"{name} {attr_map.get('class')}".encode(), container[0]),
            index,
        )
    return _Element(
        name,
        boilerplate,
        max(parent.mark, is_main, 2 * is_article),
        word_type,
        container,
    )


def _classify_boilerplate(
    name: str, attributes: dict[str, str], ignore_hints: bool
) -> str | None:
    """Return the element's boilerplate type, or None if it is not boilerplate.

    With ``ignore_hints``, neither ``form`` tags nor class, id or role hints count as boilerplate.
    """
    if name in _BOILERPLATE_TAGS and not (ignore_hints and name == "form"):
        return name
    if not attributes or name in ("html", "body", "h1"):
        return None
    if "hidden" in attributes or _HIDDEN.search(attributes.get("style", "")):
        return "hidden"
    if ignore_hints:
        return None
    for label in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower().rstrip(digits) for word in _HINT_SEPARATOR.split(label)]
        if (
            hints := _BOILERPLATE_HINTS.intersection(words)
        ) and _MODIFIER_HINTS.isdisjoint(words):
            return min(hints)
    return None


def _classify_block_tag(name: str) -> Token:
    if name in _TEXT_TAGS:
        return Token.TEXT_TAG
    return Token.LIST_TAG if name in _LIST_TAGS else Token.LAYOUT_TAG
