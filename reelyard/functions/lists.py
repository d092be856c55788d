"""Helpers for building, indexing and joining array columns. All are safe on null and empty arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    from_json,
    get,
    least,
    lit,
    size,
    sort_array,
    split,
    transform,
    try_element_at,
    when,
)

from reelyard.functions.text import null_to_blank, strip

TAG_SEPARATOR = "|"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, which may be empty or nested, without making one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def first(items: Column | str) -> Column:
    return get(items, 0)


def last(items: Column | str) -> Column:
    return try_element_at(items, lit(-1))


def first_non_blank(texts: Column | str) -> Column:
    """Return the first non-blank string, trimmed, or '' if there is none."""
    return null_to_blank(
        first(F.filter(transform(texts, strip), lambda text: text != ""))
    )


def zip_shortest(left: Column, right: Column, field_names: tuple[str, str]) -> Column:
    """Zip two arrays into structs with the given field names, truncating to the shorter array."""
    length = least(size(left), size(right))
    return F.slice(
        arrays_zip(left.alias(field_names[0]), right.alias(field_names[1])), 1, length
    )


def join_tags(tags: Column | str) -> Column:
    """Sort the non-null tags by raw value, then trim and join them. Return null if there are none."""
    non_null = array_compact(tags)
    return when(
        size(non_null) > 0,
        array_join(transform(sort_array(non_null), strip), TAG_SEPARATOR),
    )


def split_tags(text: Column | str, stripped: bool = False) -> Column:
    """Split a delimited string into distinct non-empty tags. Return an empty array for null."""
    tags = split(null_to_blank(text), f"[{TAG_SEPARATOR}]")
    return array_remove(
        array_distinct(transform(tags, strip) if stripped else tags), ""
    )
