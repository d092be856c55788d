"""Parse like counts, monetary amounts, runtimes and aspect ratios from their display formats on film pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    split_part,
    substring,
    substring_index,
    translate,
    when,
)

from reelyard.functions.text import (
    regexp_extract_or_null,
    matches,
    strip,
    to_double,
    to_integer,
)

LIKE_DIGITS = "[0-9]{1,12}"


def is_like_count(text: Column) -> Column:
    return matches(text, f"{LIKE_DIGITS}K?")


def like_count(text: Column) -> Column:
    """Parse a like count: '812' -> 812, '43K' -> 43000. Null and other formats ('8.5K', '1,234', '1M') return 0."""
    count = regexp_extract_or_null(text, rf"\A({LIKE_DIGITS})K?\z").cast("bigint")
    return coalesce(count * when(text.endswith("K"), 1000).otherwise(1), lit(0))


def _compact_money(text: Column) -> Column:
    return translate(strip(text), " ,", "")


def money_prefix(text: Column) -> Column:
    """Extract the three-character prefix that holds the currency code, if any: 'GBP 1,000' -> 'GBP'."""
    return substring(_compact_money(text), 1, 3)


def money_amount(text: Column) -> Column:
    """Parse all digits in the text as one integer. Return 0 for blank text and null for other text without digits."""
    return when(_compact_money(text) == "", 0).otherwise(
        to_integer(regexp_replace(text, "[^0-9]+", ""))
    )


def convert_to_usd(amount: Column, rate: Column) -> Column:
    """Convert to USD, truncating to whole dollars. Assume USD if the rate is null, and return null on overflow."""
    usd_amount = amount * rate
    return when(rate.isNull(), amount).when(
        usd_amount < 2.0**63, usd_amount.try_cast("bigint")
    )


def duration_minutes(text: Column) -> Column:
    """Parse a trimmed runtime into minutes: '2h 49min' and '169 min' -> 169, '' -> 0, '90' -> null."""

    def parse_number_before(unit: str, part: Column) -> Column:
        return to_integer(substring_index(part, unit, 1), "int").cast("bigint")

    minutes_part = split_part(text, lit("h"), lit(2))
    extra_minutes = when(
        minutes_part.contains("min"), parse_number_before("min", minutes_part)
    ).otherwise(0)
    total_minutes = (
        when(text == "", 0)
        .when(text.contains("h"), 60 * parse_number_before("h", text) + extra_minutes)
        .when(
            text.contains("min"), parse_number_before("min", translate(text, ",", ""))
        )
    )
    return total_minutes.try_cast("int")


def aspect_ratio(text: Column) -> Column:
    """Parse the width of an aspect ratio: '2.35 : 1' -> 2.35. It is not divided by the height, so '16:9' -> 16."""
    width = when(text.contains(":"), substring_index(text, ":", 1)).otherwise(
        regexp_extract_or_null(text, "([0-9,.]+)")
    )
    return to_double(width)
