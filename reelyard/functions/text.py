"""String trimming and numeric parsing. Invalid numbers return null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substring_index,
    translate,
    when,
)

# Unicode whitespace and the separators U+001C-U+001F. Spark's default trim removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*+"

DIGITS = r"[0-9]++"
DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SIGN = r"[+-]?"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_to_blank(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def first_word(text: Column | str) -> Column:
    """Return the text before the first ASCII space."""
    return substring_index(text, " ", 1)


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the pattern matches the entire string."""
    return regexp_like(text, lit(rf"\A{pattern}\z"))


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first match. Return null rather than '' if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def _number_text(text: Column | str, pattern: str, signed: bool) -> Column:
    return regexp_extract_or_null(
        text, rf"\A{_PADDING}({SIGN if signed else ''}{pattern}){_PADDING}\z"
    )


def to_integer(
    text: Column | str, kind: str = "bigint", signed: bool = False
) -> Column:
    """Parse ASCII digits as type `kind`, ignoring surrounding whitespace. Unlike a cast, return null for '98.0'."""
    return _number_text(text, DIGITS, signed).try_cast(kind)


def to_double(text: Column | str, signed: bool = False) -> Column:
    """Parse a decimal, ignoring surrounding whitespace. Unlike a cast, return null for '1e3', 'NaN' and overflow."""
    number = _number_text(text, DECIMAL, signed).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def grouped_count(text: Column | str) -> Column:
    """Parse a count with thousands separators, such as ' 2,238', as an int."""
    return to_integer(
        translate(_number_text(text, "[0-9,]++", signed=False), ",", ""), "int"
    )


def digit_shape(text: Column | str) -> Column:
    """Mask each run of digits with a single 9, so values such as '12.5K' and '8.1K' share a format pattern."""
    return regexp_replace(text, DIGITS, "9")
