"""Column expressions for converting text to ASCII."""

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)

NON_ASCII = r"[^\x00-\x7F]"

# ASCII equivalents of letters and punctuation that Unicode decomposition leaves unchanged.
TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "đ": "d",
    "Đ": "D",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "–": "-",
    "—": "-",
}


def has_non_ascii(text: Column | str) -> Column:
    return octet_length(text) > length(text)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def drop_non_ascii(text: Column | str) -> Column:
    return regexp_replace(text, NON_ASCII, "")


def simplify_latin(text: Column) -> Column:
    """Remove accents and transliterate special Latin letters. Other scripts are not transliterated.

    Spark has no Unicode normalisation, so that step runs in an Arrow UDF. ASCII-only values skip it.
    """

    @arrow_udf("string")
    def strip_accents(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), r"\p{Mn}", ""
        )

    simplified = strip_accents(when(has_non_ascii(text), text))
    char_map = {
        char: replacement
        for char, replacement in TRANSLITERATIONS.items()
        if len(replacement) == 1
    }
    simplified = translate(simplified, "".join(char_map), "".join(char_map.values()))
    for char, replacement in TRANSLITERATIONS.items():
        if char not in char_map:
            simplified = replace(simplified, lit(char), lit(replacement))
    return coalesce(simplified, text)


def fold_to_ascii(text: Column) -> Column:
    """Transliterate to ASCII, replacing characters that have no ASCII equivalent with '?'."""
    return regexp_replace(simplify_latin(text), NON_ASCII, "?")
