"""Clean flat metadata: trim whitespace, cast numeric columns, fill missing values and deduplicate by title."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType

from reelyard.functions.text import (
    blank_to_null,
    null_to_blank,
    strip,
    to_double,
    to_integer,
)
from reelyard.operators.keyed import latest_per_key
from reelyard.schemas import DOUBLE, METADATA, TEXT

Defaults = Mapping[str, int | float | str]

# Defaults for missing values. In other columns, missing text becomes '' and missing numbers stay null.
COMMON_DEFAULTS = {
    "content_rating": "Not Rated",
    "duration": 98,
    "title_year": 2001,
    "director_facebook_likes": 0,
    "actor_1_facebook_likes": 0,
    "actor_2_facebook_likes": 0,
    "actor_3_facebook_likes": 0,
    "aspect_ratio": 2.35,
}
METADATA_DEFAULTS = {
    **COMMON_DEFAULTS,
    "num_user_for_reviews": 0,
    "num_critic_for_reviews": 0,
    "gross": 0,
}

# A released film without a budget is excluded from training, but an upcoming one must still be scored.
UPCOMING_DEFAULTS = {**COMMON_DEFAULTS, "budget": 4_500_000}


def convert(rows: DataFrame, defaults: Defaults | None = None) -> DataFrame:
    """Cast the metadata columns present in `rows`, whether string or numeric, to their schema types.

    Text is trimmed and null text becomes ''. Invalid numbers become null. `defaults` then fill the missing values.
    """
    converted = {}
    for name, source_type in rows.dtypes:
        if name in METADATA.names:
            converted[name] = _parse_cell(
                name, source_type, METADATA[name].dataType, (defaults or {}).get(name)
            )
    return rows.withColumns(converted)


def _parse_cell(
    name: str, source_type: str, target_type: DataType, default: float | str | None
) -> Column:
    if target_type == TEXT:
        return (
            coalesce(blank_to_null(strip(name)), lit(default))
            if default
            else null_to_blank(strip(name))
        )
    if source_type != "string":
        number = col(name).try_cast(target_type)
    elif target_type == DOUBLE:
        number = to_double(name, signed=True)
    else:
        number = to_integer(name, target_type.simpleString(), signed=True)
    return number if default is None else coalesce(number, lit(default))


def clean(rows: DataFrame, defaults: Defaults = METADATA_DEFAULTS) -> DataFrame:
    """Drop rows without a title, then cast the columns and fill missing values."""
    return convert(rows.filter(has_title()), defaults)


def has_title() -> Column:
    return null_to_blank(strip("movie_title")) != ""


def get_latest_line_per_title(
    raw_df: DataFrame, defaults: Defaults = METADATA_DEFAULTS
) -> DataFrame:
    """Clean the rows of a flat file and deduplicate by exact title, keeping the entire last row."""
    return latest_per_key(clean(raw_df, defaults), ["movie_title"], ["line_no"])
