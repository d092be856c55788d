"""Build film site URLs and extract title IDs ('tt...') and person IDs ('nm...') from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    replace,
    substr,
    when,
)

from reelyard.functions.text import regexp_extract_or_null, to_integer

SITE_ROOT = "http://films.example"
TITLE_QUERY = "?ref_=fn_tt_tt_1"
# The placeholder takes the percent-encoded URL of a title or person page.
WIDGET_ADDRESS = "https://likes.example/widget?href={}"
ID_DIGITS = 7


def _first_id(link: Column | str, prefix: str) -> Column:
    return regexp_extract_or_null(link, f"({prefix}[0-9]{{{ID_DIGITS},}})")


def title_id(link: Column | str) -> Column:
    """Extract the first title ID (e.g. 'tt0000042') from the link, or null if there is none."""
    return _first_id(link, "tt")


def person_id(link: Column | str) -> Column:
    """Extract the first person ID (e.g. 'nm0000007') from the link, or null if there is none."""
    return _first_id(link, "nm")


def entity_id(link: Column | str) -> Column:
    """Extract the first title or person ID from the link, or null if there is none."""
    return _first_id(link, "(?:tt|nm)")


def id_number(entity: Column | str) -> Column:
    """Extract the numeric part of an ID: 'tt0000042' -> 42."""
    return substr(entity, lit(3)).try_cast("bigint")


def catalog_imdbid(raw_id: Column | str) -> Column:
    """Parse a site ID from the links file as an integer, or null if it is invalid."""
    return to_integer(raw_id)


def metadata_imdbid(link: Column | str) -> Column:
    """Extract a metadata row's catalogue join key, e.g. 42 from a link ending in '/tt0000042/?x'."""
    return regexp_extract_or_null(link, r"/tt([0-9]++)/[^/]++\z").try_cast("bigint")


def padded_title_id(imdbid: Column) -> Column:
    """Format a number as a zero-padded title ID: 42 -> 'tt0000042'. Longer numbers are not truncated."""
    digits = imdbid.cast("string")
    return concat(
        lit("tt"), lpad(digits, greatest(length(digits), lit(ID_DIGITS)), "0")
    )


def title_url(imdbid: Column, site_root: str = SITE_ROOT) -> Column:
    """Build the URL of a title page."""
    return concat(
        lit(f"{site_root}/title/"), padded_title_id(imdbid), lit(f"/{TITLE_QUERY}")
    )


def absolute_link(href: Column, site_root: str = SITE_ROOT) -> Column:
    return concat(lit(site_root), href)


def widget_url(
    entity: Column, site_root: str = SITE_ROOT, widget_address: str = WIDGET_ADDRESS
) -> Column:
    """Build the like widget URL for a title or person ID. Return null for any other ID."""
    section = when(entity.startswith("tt"), "/title/").when(
        entity.startswith("nm"), "/name/"
    )
    page_url = concat(lit(site_root), section, entity, lit("/"))
    encoded_url = replace(replace(page_url, lit(":"), lit("%3A")), lit("/"), lit("%2F"))
    return replace(lit(widget_address), lit("{}"), encoded_url)
