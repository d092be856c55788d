"""Extract crawl record fields from stored film pages. Makes no network requests; malformed pages never fail the job."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    every,
    explode,
    lit,
    posexplode,
    some,
    struct,
    transform,
    when,
)

from reelyard.functions.links import SITE_ROOT, absolute_link, person_id
from reelyard.functions.lists import first, first_non_blank, zip_shortest
from reelyard.functions.text import first_word, grouped_count, strip
from reelyard.operators.frames import materialize
from reelyard.operators.markup import Selector, select_from_html
from reelyard.schemas import CRAWL_RECORD, TEXT_ARRAY

# Overrides for PAGE_SELECTORS, keyed by name. A plain CSS string changes only which elements match. The keys
# odd_cast and even_cast take the CSS for those rows' links and set both their name and href selectors.
Selectors = Mapping[str, Selector | str]

_CAST_LINK = "table[class=cast_list] > tr[class={}] > td[class=itemprop] > a"
_CAST_NAME = " > span[class=itemprop]"

# Default selector for each value on a film page.
PAGE_SELECTORS = {
    "movie_title": Selector("div[class=title_wrapper] > h1"),
    "title_year": Selector("#titleYear > a"),
    "genres": Selector("div[itemprop=genre] a"),
    "country": Selector("div#titleDetails > div > a[href*=country]"),
    "language": Selector("div#titleDetails > div > a[href*=language]"),
    "plot_keywords": Selector("a > span[itemprop=keywords]"),
    "color": Selector('a[href*="colors="]'),
    "budget": Selector("h4", "following", labelled="Budget:"),
    "gross": Selector("h4", "following", labelled="Gross:"),
    "imdb_score": Selector("span[itemprop=ratingValue]"),
    "num_voted_users": Selector("span[itemprop=ratingCount]"),
    "duration": Selector("time[itemprop=duration]"),
    "aspect_ratio": Selector("h4", "following", labelled="Aspect Ratio:"),
    "content_rating": Selector("meta[itemprop=contentRating]", "following"),
    "num_user_for_reviews": Selector("span > a[href*=reviews]"),
    "num_critic_for_reviews": Selector("span > a[href*=externalreviews]"),
    "odd_names": Selector(_CAST_LINK.format("odd") + _CAST_NAME),
    "odd_links": Selector(_CAST_LINK.format("odd"), "@href"),
    "even_names": Selector(_CAST_LINK.format("even") + _CAST_NAME),
    "even_links": Selector(_CAST_LINK.format("even"), "@href"),
    "director_names": Selector("span[itemprop=director] > a > span"),
    "director_links": Selector("span[itemprop=director] > a", "@href"),
}

# Fixes for known issues in the default selectors: they miss titles whose wrapper has a second class, match the
# critic review count when there are no user reviews, and list odd cast rows before even rows.
REPAIR_SELECTORS = {
    "movie_title": "h1[itemprop=name]",
    "user_reviews": "span > a[href^=reviews]",
    "billed_cast": "table[class=cast_list] td[class=itemprop] > a",
}

# The same fixes for full records. Cast order is unchanged, but rows inside a tbody or with extra classes also match.
RECORD_REPAIRS = {
    "movie_title": "h1[itemprop=name]",
    "num_user_for_reviews": "span > a[href^=reviews]",
    "odd_cast": "table[class=cast_list] tr[class^=odd] > td[class=itemprop] > a",
    "even_cast": "table[class=cast_list] tr[class^=even] > td[class=itemprop] > a",
}
NO_REPAIRS: Selectors = {}

PAGE_FIELDS = [name for name in CRAWL_RECORD.names if name != "movie_imdb_link"]
LIST_FIELDS = [field.name for field in CRAWL_RECORD if field.dataType == TEXT_ARRAY]
SCALAR_FIELDS = [
    "movie_title",
    "title_year",
    "num_voted_users",
    "num_user_for_reviews",
    "num_critic_for_reviews",
    "aspect_ratio",
]

_SELECTORS_BY_FIELD = {
    "cast_info": ["odd_names", "odd_links", "even_names", "even_links"],
    "director_info": ["director_names", "director_links"],
    "num_facebook_like": [],
}
_REPAIRED_PREFIX = "repaired_"


def filter_fetched_pages(pages: DataFrame) -> DataFrame:
    """Keep fetches with non-null HTML, including empty and access-denied pages."""
    return pages.filter(col("html").isNotNull())


def extract_fields(
    pages: DataFrame,
    fields: Sequence[str] = PAGE_FIELDS,
    selectors: Selectors = NO_REPAIRS,
    site_root: str = SITE_ROOT,
    repairs: Selectors = NO_REPAIRS,
) -> DataFrame:
    """Replace `html` with the given record fields, running only the selectors they need.

    Like counts are not on the page and stay null. Links to people are resolved against `site_root`.
    Fields whose selectors are overridden by `repairs` are also extracted into `repaired_<field>` in the same parse.
    """
    base_selectors = _merge_selectors(selectors, PAGE_SELECTORS)
    repaired_selectors = _merge_selectors(repairs, base_selectors)
    selector_names = {
        field: _SELECTORS_BY_FIELD.get(field, [field]) for field in fields
    }
    repaired_fields = [
        field
        for field in fields
        if any(
            repaired_selectors[name] is not base_selectors[name]
            for name in selector_names[field]
        )
    ]
    required_selectors = {
        name: base_selectors[name] for field in fields for name in selector_names[field]
    }
    required_selectors |= {
        _REPAIRED_PREFIX + name: repaired_selectors[name]
        for field in repaired_fields
        for name in selector_names[field]
    }
    return select_from_html(pages, required_selectors).select(
        *(name for name in pages.columns if name != "html"),
        *(_field_column(name, site_root).alias(name) for name in fields),
        *(
            _field_column(name, site_root, _REPAIRED_PREFIX).alias(
                _REPAIRED_PREFIX + name
            )
            for name in repaired_fields
        ),
    )


def extract_records(
    pages: DataFrame,
    selectors: Selectors = NO_REPAIRS,
    site_root: str = SITE_ROOT,
    repairs: Selectors = NO_REPAIRS,
) -> DataFrame:
    """Extract one crawl record per fetched page, with `fetched_at` and the page id as `record_id`.

    The result is materialized because parsing is expensive and the records are much smaller than the pages.
    """
    records = extract_fields(
        filter_fetched_pages(pages), PAGE_FIELDS, selectors, site_root, repairs
    )
    return materialize(
        records.withColumnsRenamed({"page_id": "record_id", "url": "movie_imdb_link"})
    )


def record_versions(records: DataFrame) -> DataFrame:
    """Explode records extracted with `repairs` into one row per `version`: 'usual' and 'repaired', or 'both' if equal."""
    repaired_columns = {
        name: col(_REPAIRED_PREFIX + name)
        for name in PAGE_FIELDS
        if _REPAIRED_PREFIX + name in records.columns
    }
    is_unchanged = reduce(
        operator.and_,
        (value.eqNullSafe(col(name)) for name, value in repaired_columns.items()),
        lit(True),
    )
    # Likes are aggregated by id and version, so records that share an id must have the same versions.
    conflicting_ids = (
        records.groupBy("record_id")
        .agg((some(is_unchanged) & ~every(is_unchanged)).alias("mixed"))
        .filter("mixed")
    )
    versions = when(
        is_unchanged & lit(conflicting_ids.isEmpty()), lit(["both"])
    ).otherwise(lit(["usual", "repaired"]))
    is_repaired = col("version") == "repaired"
    updates = {
        name: when(is_repaired, value).otherwise(col(name))
        for name, value in repaired_columns.items()
    }
    return (
        records.withColumn("version", explode(versions))
        .withColumns(updates)
        .drop(*repaired_columns.values())
    )


def _merge_selectors(
    selectors: Selectors, defaults: Mapping[str, Selector]
) -> dict[str, Selector]:
    merged = dict(defaults)
    overrides = dict(selectors)
    for parity in ("odd", "even"):
        if link_css := overrides.pop(f"{parity}_cast", None):
            overrides = {
                f"{parity}_names": link_css + _CAST_NAME,
                f"{parity}_links": link_css,
            } | overrides
    for name, override in overrides.items():
        if name not in merged:
            raise ValueError(
                f"There is no selector {name!r}, only odd_cast, even_cast and {', '.join(merged)}"
            )
        merged[name] = (
            Selector(override, merged[name].take, merged[name].labelled)
            if isinstance(override, str)
            else override
        )
    return merged


def _field_column(name: str, site_root: str, prefix: str = "") -> Column:
    """Build a record field from its arrays of selector matches, whose column names start with `prefix`."""
    source_column = prefix + name
    match name:
        case "movie_title" | "title_year":
            return first(source_column)
        case "num_voted_users":
            return grouped_count(first(source_column))
        case "num_user_for_reviews" | "num_critic_for_reviews":
            return grouped_count(first_word(first(source_column)))
        case "aspect_ratio":
            return first_non_blank(source_column)
        case "cast_info":
            return concat(
                _cast_rows(f"{prefix}odd", site_root),
                _cast_rows(f"{prefix}even", site_root),
            )
        case "director_info":
            director = first(f"{prefix}director_names")
            href = first(f"{prefix}director_links")
            return when(
                director.isNotNull() & href.isNotNull(),
                _credit_struct("director", director, href, site_root),
            )
        case "num_facebook_like":
            return lit(None).cast("string")
        case _:
            return col(source_column)


def _cast_rows(parity: str, site_root: str) -> Column:
    """Zip cast names and links by position. A link without a name misaligns all subsequent pairs."""
    pairs = zip_shortest(
        col(f"{parity}_names"), col(f"{parity}_links"), ("name", "href")
    )
    return transform(
        pairs,
        lambda pair: _credit_struct("actor", pair["name"], pair["href"], site_root),
    )


def _credit_struct(role: str, name: Column, href: Column, site_root: str) -> Column:
    likes = lit(None).cast("string").alias(f"{role}_facebook_likes")
    return struct(
        name.alias(f"{role}_name"),
        absolute_link(href, site_root).alias(f"{role}_link"),
        likes,
    )


def list_values(pages: DataFrame) -> DataFrame:
    """Return (page_id, field, position, value) for every text node of the ten list fields."""
    return _explode_list_fields(
        extract_fields(filter_fetched_pages(pages), LIST_FIELDS), LIST_FIELDS
    )


def extract_with_selectors(pages: DataFrame, selectors: Mapping[str, str]) -> DataFrame:
    """Return (page_id, field, position, value) with the stripped text of each element matching a field's CSS selector."""
    aliased_selectors = {
        f"field_{i}": Selector(css, "content")
        for i, css in enumerate(selectors.values())
    }
    extracted = select_from_html(
        filter_fetched_pages(pages).select("page_id", "html"), aliased_selectors
    )
    values = _explode_list_fields(extracted, list(aliased_selectors)).withColumn(
        "value", strip("value")
    )
    return values.replace(dict(zip(aliased_selectors, selectors)), subset=["field"])


def _explode_list_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot("page_id", list(fields), "field", "values")
    exploded = unpivoted.select(
        "page_id", "field", posexplode("values").alias("position", "value")
    )
    return exploded.withColumn("position", col("position") + 1)


def cast_members(pages: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """Return (page_id, fetched_at, position, actor_name, actor_link, person_id) for every cast entry."""
    casts = extract_fields(
        filter_fetched_pages(pages), ["cast_info"], site_root=site_root
    )
    return casts.select(
        "page_id", "fetched_at", posexplode("cast_info").alias("index", "actor")
    ).select(
        "page_id",
        "fetched_at",
        (col("index") + 1).alias("position"),
        "actor.actor_name",
        "actor.actor_link",
        person_id("actor.actor_link").alias("person_id"),
    )


def first_directors(pages: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """Return (page_id, director_name, director_link, person_id) for each page's first director.

    All three director columns are null if either the name or the link is missing.
    """
    extracted = extract_fields(
        filter_fetched_pages(pages), ["director_info"], site_root=site_root
    )
    directors = extracted.select("page_id", "director_info.*")
    return directors.select(
        "page_id",
        "director_name",
        "director_link",
        person_id("director_link").alias("person_id"),
    )
