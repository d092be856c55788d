"""HTML parsing for template inference: splits a page into block elements and text blocks, identified by path."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

from reelyard.operators.markup import split_markup, parse_tag

# HTML elements that don't split a text block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr"
    " picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for article content, as opposed to page layout.
CONTENT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
# Elements that are never part of an article: inline controls and block-level boilerplate.
CONTROL_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav title".split())
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

# Maps elements with optional end tags to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as 'tag-social' or 'has-sidebar' describe an element's topic or state, not its role in the page.
_INCIDENTAL_NAME = re.compile(r"(?<!\S)(?:author|category|has|is|no|tag|with)[-_]\S*")


class Tag(NamedTuple):
    """A parsed HTML tag.

    `role` is start, end or break. `label` distinguishes an element from its siblings: the tag name plus the words
    in its class, id and role attributes, without digits. `is_furniture` flags boilerplate.
    """

    name: str
    role: str
    label: bytes = b""
    is_furniture: bool = False


@dataclass(slots=True)
class Element:
    """A block element. `token` is the hash of its path; `parent` and `end` are indices into the page's element list."""

    name: str
    token: int
    parent: int
    is_furniture: bool = False
    is_labelled: bool = False
    end: int = 0


class Block(NamedTuple):
    """A text block. `token` is the hash of its text and path; `weight` is the number of characters outside links."""

    element: int
    token: int
    text: str
    weight: int


def read_tag(source: str | None) -> Tag | None:
    """Parse a tag's source text into a `Tag`, or return None if it doesn't affect the outline."""
    if not source or not source.endswith(">"):
        return None
    name, attributes, is_empty = parse_tag(source)
    if name in ("html", "head", "body"):
        return None
    if source.startswith("/"):
        return Tag(name, "end")
    if is_empty:
        return None if name in INLINE_TAGS else Tag(name, "break")
    attribute_text = _INCIDENTAL_NAME.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    words = [word.lower() for word in _NAME_WORD.findall(attribute_text)]
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    has_boilerplate_word = (
        name not in HEADING_TAGS and not BOILERPLATE_WORDS.isdisjoint(words)
    )
    is_boilerplate = (
        is_hidden
        or has_boilerplate_word
        or name in BOILERPLATE_TAGS
        or name in CONTROL_TAGS
    )
    return Tag(name, "start", " ".join([name, *words]).encode(), is_boilerplate)


class Outline:
    """A page's elements and text blocks in document order. Element 0 is the root, and its token is the host's hash."""

    def __init__(
        self,
        host: str,
        html: str,
        tag_reader: Callable[[str | None], Tag | None] = read_tag,
    ):
        self.elements = [Element("", _path_hash(host.encode(), 0), 0)]
        self.blocks: list[Block] = []
        self._current = 0
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0

        # Skip inline boilerplate until its end tag, or the end tag of an enclosing block element.
        segments = split_markup(html)
        in_link = False
        skipped_tag = None
        open_in_skipped = Counter()
        for tag, text in zip([None, *map(tag_reader, segments[1::2])], segments[::2]):
            if tag is None:
                pass
            elif skipped_tag and (
                tag.role != "end"
                or open_in_skipped[tag.name] > 0
                or not self._open[tag.name]
            ):
                open_in_skipped[tag.name] += (tag.role == "start") - (tag.role == "end")
                skipped_tag = skipped_tag if open_in_skipped[skipped_tag] else None
            elif tag.name in INLINE_TAGS or tag.name in CONTROL_TAGS:
                if tag.is_furniture:
                    skipped_tag = tag.name
                    open_in_skipped = Counter([tag.name])
                elif tag.name == "a":
                    in_link = tag.role == "start"
            else:
                skipped_tag = None
                in_link = in_link and tag.role != "end"
                self._apply(tag)
            if text and not skipped_tag:
                self._pieces.append(unescape(text))
                self._link_chars += in_link * len(text)
        self._end_block()
        while self._current:
            self._close()
        self.elements[0].end = len(self.elements)

    def _apply(self, tag: Tag) -> None:
        if self._pieces:
            self._end_block()
        if tag.role == "start":
            while (
                name := self.elements[self._current].name
            ) == "p" or tag.name in _IMPLICITLY_CLOSED_BY.get(name, ()):
                self._close()
            token = _path_hash(tag.label, self.elements[self._current].token)
            self.elements.append(
                Element(
                    tag.name, token, self._current, tag.is_furniture, b" " in tag.label
                )
            )
            self._current = len(self.elements) - 1
            self._open[tag.name] += 1
        elif tag.role == "end" and self._open[tag.name]:
            while self._close() != tag.name:
                pass

    def _close(self) -> str:
        element = self.elements[self._current]
        self._current, element.end = element.parent, len(self.elements)
        self._open[element.name] -= 1
        return element.name

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            token = _path_hash(b" " + text.encode(), self.elements[self._current].token)
            self.blocks.append(
                Block(self._current, token, text, max(len(text) - self._link_chars, 0))
            )
        self._pieces, self._link_chars = [], 0


def _path_hash(label: bytes, parent_hash: int) -> int:
    return xxhash.xxh3_64_intdigest(label, parent_hash) >> 1
