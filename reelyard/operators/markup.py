"""Extract text from an HTML column using CSS selectors.

Spark's xpath functions require well-formed XML and reparse a page for every field. This operator parses each
page once, in Arrow batches, and returns arrays of strings; all further processing uses Spark expressions.

Parsing is lenient: entities are decoded, names are case-insensitive, scripts and comments are skipped, void
tags are empty, unclosed tags end with their parent, and no implicit elements are inserted.
"""

import re
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from reelyard.operators.frames import prepare_for_python_tasks
from reelyard.schemas import TEXT_ARRAY, struct

# The HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Short tags recur on every page, so they are cached. Caching long ones, such as inline images, would bloat task memory.
CACHED_TAGS, MAX_CACHED_TAG_CHARS = 4_096, 256

# Splits a page at its markup. Only ordinary tags are captured; not comments, scripts, styles and declarations.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script(?=[\s/>]).*?(?:</script\s*>|\Z)
           | style(?=[\s/>]).*?(?:</style\s*>|\Z)
           | (?:[!?]|/(?![a-z]))[^>]*>?
           | (/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>?) )""",
    re.IGNORECASE | re.DOTALL | re.ASCII | re.VERBOSE,
)
# Inside a tag, matches a name with its double-quoted, single-quoted or unquoted value, or the closing '/>'.
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?|(/>\Z)"""
)
# Numeric entities this long are not valid code points, and Python can raise an error when converting them to int.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{600,};?")

# A selector step captures its combinator, tag and conditions. A condition captures an id, or a name, operator and value.
_SELECTOR_STEP = re.compile(
    r"\s*(>?)\s*(?=[\w*#\[])([\w-]*|\*)((?:#[\w-]+|\[[\w-]+(?:[*^$]?=[^\]]*)?\])*)(?=[\s>]|\Z)"
)
_CONDITION = re.compile(r"""#([\w-]+)|\[([\w-]+)(?:([*^$]?=)["']?(.*?)["']?)?\]""")
_COMPARISONS = {
    "=": str.__eq__,
    "*=": str.__contains__,
    "^=": str.startswith,
    "$=": str.endswith,
    "": str.startswith,
}


class _SelectorStep:
    """One compound selector, such as 'a[href*=x]', and whether it must match a direct child of the previous step."""

    def __init__(self, combinator: str, tag: str, conditions: str):
        self.text = tag + conditions
        self.is_child = combinator == ">"
        self.tag = tag.lower().strip("*")
        self.conditions = [
            (
                ("id", str.__eq__, element_id)
                if element_id
                else (name.lower(), _COMPARISONS[comparison], value)
            )
            for element_id, name, comparison, value in _CONDITION.findall(conditions)
        ]

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        for name, predicate, value in self.conditions:
            if name not in attributes or not predicate(attributes[name], value):
                return False
        return True


class Selector:
    """A CSS selector and the value to extract from its matches.

    `css` supports tags, #id, [a], [a=v], [a*=v], [a^=v], [a$=v], and the child and descendant combinators.
    `take` is one of:
      text       the text nodes directly inside the matches
      content    all text inside each match, as one string
      sole       a match's text node if that is its only content, at any nesting depth; otherwise null
      following  the text nodes, at any depth, of the siblings after the matches
      @name      the value of the named attribute, where present
    `labelled` keeps only matches whose first direct text node contains that string. `within_id` limits the search
    to the first element with that id, as in a browser.
    """

    def __init__(
        self,
        css: str,
        take: str = "text",
        labelled: str | None = None,
        within_id: str | None = None,
    ):
        if not css.strip() or _SELECTOR_STEP.sub("", css).strip():
            raise ValueError(f"Unsupported selector: {css!r}")
        if take not in ("text", "content", "sole", "following") and not take.startswith(
            "@"
        ):
            raise ValueError(f"Cannot take {take!r}")
        self.take, self.labelled = take, labelled
        self.path = [_SelectorStep(*parts) for parts in _SELECTOR_STEP.findall(css)]
        self.scope = _SelectorStep("", "", f"#{within_id}") if within_id else None


def select_from_html(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Replace the `html` column with one string array per selector, in document order. Null HTML yields nulls."""
    passthrough_schema = pages.drop("html").schema
    passthrough_cols, selectors = passthrough_schema.names, dict(selectors)

    def extract_batch(
        read_tag: Callable[[str | None], _Tag], batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Process one batch in a separate scope, so that its Python strings are freed before the next is read."""
        html = batch["html"].dictionary_encode()
        distinct_pages = (_Page(source.as_py(), read_tag) for source in html.dictionary)
        results = [
            [page.select(selector) for selector in selectors.values()]
            for page in distinct_pages
        ]
        arrays = [
            pa.array([result[i] for result in results], pa.list_(pa.string()))
            for i in range(len(selectors))
        ]
        columns = [batch[name] for name in passthrough_cols] + [
            values.take(html.indices) for values in arrays
        ]
        return pa.RecordBatch.from_arrays(columns, [*passthrough_cols, *selectors])

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        steps = {
            step.text: step
            for selector in selectors.values()
            for step in [selector.scope, *selector.path]
            if step
        }
        return map(
            partial(extract_batch, _make_cached_tag_reader(list(steps.values()))),
            batches,
        )

    return prepare_for_python_tasks(pages).mapInArrow(
        extract_partition,
        struct(passthrough_schema, **dict.fromkeys(selectors, TEXT_ARRAY)),
    )


def split_markup(html: str) -> list[str | None]:
    """Split HTML into alternating undecoded text and tags (without '<'). Comments, scripts and styles become None."""
    return _MARKUP.split(_OVERLONG_ENTITY.sub("\ufffd", html))


def parse_tag(source: str) -> tuple[str, dict[str, str], bool]:
    """Return a tag's name, its attributes, and whether it is void or self-closing."""
    (name, *_), *parts = _ATTRIBUTE.findall(source)
    attributes = {
        part[0].lower(): unescape("".join(part[1:4])) for part in reversed(parts)
    }
    return (
        name.lower(),
        attributes,
        name.lower() in VOID_TAGS or bool(parts and parts[-1][4]),
    )


class _Tag(NamedTuple):
    role: str
    name: str = ""
    attributes: Mapping[str, str] = {}
    passed: Sequence[str] = ()


def _read_tag(steps: list[_SelectorStep], source: str | None) -> _Tag:
    """Classify a tag as start, end, empty or skipped, and record which selector steps it matches."""
    if not source or not source.endswith(">"):
        return _Tag("skipped")
    name, attributes, is_empty = parse_tag(source)
    if source.startswith("/"):
        return _Tag("end", name)
    matched_steps = [
        step.text
        for step in steps
        if step.tag in ("", name) and step.accepts(attributes)
    ]
    return _Tag("empty" if is_empty else "start", name, attributes, matched_steps)


def _make_cached_tag_reader(steps: list[_SelectorStep]) -> Callable[[str | None], _Tag]:
    """Wrap `_read_tag` in a memory-bounded LRU cache, the only state that a task retains between batches."""
    cached = lru_cache(maxsize=CACHED_TAGS)(partial(_read_tag, steps))
    return lambda source: (
        _read_tag(steps, source)
        if source and len(source) > MAX_CACHED_TAG_CHARS
        else cached(source)
    )


class _Page:
    """A page parsed into a sequence of tags, each followed by its text. Elements are identified by start tag position.

    `owners[i]` is the element containing text i, so the parent of element e is `owners[e - 1]`. The text inside
    e is `texts[e:ends[e]]`. Position 0 is the document root. `passing` maps each selector step to its matches.
    """

    def __init__(self, html: str, read_tag: Callable[[str | None], _Tag]):
        tokens = split_markup(html)
        self.tags = [_Tag("start"), *map(read_tag, tokens[1::2])]
        texts = tokens[::2]
        owners = []
        ends = {}
        matches_by_step = {}
        self.texts = texts
        self.owners = owners
        self.ends = ends
        self.passing = matches_by_step

        open_counts = {}
        text_ends = {}
        current = 0
        last_boundary = 0
        for position, (role, name, _, matched_steps) in enumerate(self.tags):
            if role == "start":
                open_counts[name], ends[position] = open_counts.get(name, 0) + 1, len(
                    texts
                )
                current = last_boundary = position
            elif role == "end" and open_counts.get(name):
                closed_tag, last_boundary = None, position
                while closed_tag != name:
                    ends[current], closed_tag, current = (
                        position,
                        self.tags[current].name,
                        owners[current - 1],
                    )
                    open_counts[closed_tag] -= 1
            elif role == "empty":
                ends[position] = last_boundary = position
            else:
                text_ends[last_boundary] = position + 1
            owners.append(current)
            for step in matched_steps:
                matches_by_step.setdefault(step, []).append(position)
        for start, end in text_ends.items():
            texts[start:end] = ["".join(texts[start:end])] + [""] * (end - start - 1)

    def select(self, selector: Selector) -> list[str | None]:
        matches = self._find(selector)
        if not matches:
            return []
        match selector.take:
            case "text":
                return self._own_texts(matches)
            case "following":
                first_match_ends = {
                    self.owners[element - 1]: self.ends[element]
                    for element in reversed(matches)
                }
                following = {
                    i
                    for parent, end in first_match_ends.items()
                    for i in range(end, self.ends[parent])
                }
                return self._read(sorted(following))
            case "content":
                return [
                    "".join(self._read(range(element, self.ends[element])))
                    for element in matches
                ]
            case "sole":
                return [self._sole_text(element) for element in matches]
            case attribute:
                values = [
                    self.tags[element].attributes.get(attribute[1:].lower())
                    for element in matches
                ]
                return [value for value in values if value is not None]

    def _find(self, selector: Selector) -> list[int]:
        matches = (
            self.passing.get(selector.scope.text, [])[:1] if selector.scope else [0]
        )
        for step in selector.path:
            if not matches:
                return []
            candidates = self.passing.get(step.text, [])
            if step.is_child:
                parents = set(matches)
                matches = [
                    element
                    for element in candidates
                    if self.owners[element - 1] in parents
                ]
            else:
                max_ends = [
                    0,
                    *accumulate((self.ends[ancestor] for ancestor in matches), max),
                ]
                matches = [
                    element
                    for element in candidates
                    if element < max_ends[bisect_left(matches, element)]
                ]
        if selector.labelled:
            return [
                element
                for element in matches
                if selector.labelled in self._first_text(element)
            ]
        return matches

    def _read(self, positions: Iterable[int]) -> list[str]:
        return [unescape(self.texts[i]) for i in positions if self.texts[i]]

    def _own_texts(self, elements: list[int]) -> list[str]:
        element_set = set(elements)
        end = max(map(self.ends.get, elements))
        return self._read(
            [i for i in range(elements[0], end) if self.owners[i] in element_set]
        )

    def _first_text(self, element: int) -> str:
        for i in range(element, self.ends[element]):
            if self.texts[i] and self.owners[i] == element:
                return unescape(self.texts[i])
        return ""

    def _sole_text(self, element: int) -> str | None:
        span = range(element, self.ends[element])
        non_empty = [i for i in span if self.texts[i]]
        is_sole_text = len(non_empty) == 1 and all(
            i <= non_empty[0] < self.ends[i] for i in span if i in self.ends
        )
        return self._read(non_empty)[0] if is_sole_text else None


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
