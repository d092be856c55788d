"""Parse like counts from stored widget responses and join them to the films and people in crawl records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    zip_with,
)

from reelyard.crawl.cast import actor_at_rank, ranked_cast, total_likes, cast_or_empty
from reelyard.crawl.pages import LIST_FIELDS, cast_members, filter_fetched_pages
from reelyard.functions.links import entity_id, person_id, title_id, widget_url
from reelyard.functions.lists import TAG_SEPARATOR, first
from reelyard.functions.measures import like_count
from reelyard.functions.text import first_word
from reelyard.operators.frames import materialize, alias_columns, all_not_null
from reelyard.operators.keyed import latest_per_key
from reelyard.operators.markup import Selector, select_from_html
from reelyard.operators.ordered import last_before
from reelyard.operators.skew import salted_join

LIKE_TEXT_SELECTOR = Selector("span", "sole", within_id="u_0_2")

# Widgets are fetched after their page; this is the maximum delay between the two.
WIDGET_LAG = timedelta(hours=1)

RECORD_KEY = ("record_id",)


def parse_widgets(widgets: DataFrame) -> DataFrame:
    """Parse batch or streaming widget responses into (widget_id, entity_id, fetched_at, likes_text, likes).

    `likes_text` is the first word of the counter text. If it is missing, both it and `likes` are null.
    """
    extracted = select_from_html(widgets, {"sentences": LIKE_TEXT_SELECTOR})
    likes_text = first_word(first("sentences"))
    return extracted.select(
        "widget_id",
        entity_id("url").alias("entity_id"),
        "fetched_at",
        *alias_columns(
            likes_text=likes_text,
            likes=when(likes_text.isNotNull(), like_count(likes_text)),
        ),
    )


def valid_like_readings(widgets: DataFrame) -> DataFrame:
    """Return deduplicated widget readings that have both an entity id and a like count."""
    readings = parse_widgets(widgets).filter(all_not_null("entity_id", "likes_text"))
    # Rows sharing a widget_id are exact duplicates. Streaming deduplicates by id to keep only ids in state;
    # batch uses distinct(), which hash-aggregates without a sort.
    return (
        readings.dropDuplicates(["widget_id"])
        if readings.isStreaming
        else readings.distinct()
    )


def like_history(widgets: DataFrame) -> DataFrame:
    """Return each entity's latest reading, number of readings, and first and peak like counts."""
    reading = struct("fetched_at", "widget_id", "likes_text", "likes")
    aggregations = alias_columns(
        latest=F.max(reading),
        readings=count("*"),
        first_likes=F.min(reading)["likes"],
        peak_likes=F.max("likes"),
    )
    return (
        valid_like_readings(widgets)
        .groupBy("entity_id")
        .agg(*aggregations)
        .select("*", "latest.*")
        .drop("latest")
    )


def current_likes(widgets: DataFrame) -> DataFrame:
    """Return the latest `likes_text` for each entity.

    Duplicates cannot affect the result, so this skips deduplication and saves a shuffle over `like_history`.
    """
    readings = (
        parse_widgets(widgets)
        .filter(all_not_null("entity_id", "likes_text"))
        .drop("likes")
    )
    return latest_per_key(readings, ["entity_id"], ["fetched_at", "widget_id"]).select(
        "entity_id", "likes_text"
    )


def _entity_ids() -> Column:
    """Return an array of a record's entity ids: film, director, then cast members in order."""
    cast_ids = transform(cast_or_empty(), lambda actor: person_id(actor["actor_link"]))
    return concat(
        array(title_id("movie_imdb_link"), person_id("director_info.director_link")),
        cast_ids,
    )


def _with_current_likes(
    records: DataFrame, likes: DataFrame, key_columns: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Add `film_likes`, `director_likes` and `cast_likes`. The lookup join shuffles only ids, not full records."""
    entity_refs = records.select(
        *key_columns, posexplode(_entity_ids()).alias("place", "entity_id")
    )
    refs_with_likes = salted_join(entity_refs, likes, ["entity_id"], "left")
    ordered_texts = sort_array(collect_list(struct("place", "likes_text")))[
        "likes_text"
    ]
    like_columns = alias_columns(
        film_likes=get("texts", 0),
        director_likes=get("texts", 1),
        cast_likes=F.slice("texts", 3, size("texts")),
    )
    likes_per_record = refs_with_likes.groupBy(*key_columns).agg(
        ordered_texts.alias("texts")
    )
    return records.join(
        likes_per_record.select(*key_columns, *like_columns), list(key_columns)
    )


def _cast_with_current_likes() -> Column:
    def update_likes(actor: Column, likes_text: Column) -> Column:
        return actor.withField(
            "actor_facebook_likes", coalesce(likes_text, actor["actor_facebook_likes"])
        )

    return zip_with("cast_info", "cast_likes", update_likes)


def attach_likes(
    records: DataFrame, likes: DataFrame, key_columns: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Populate each record's raw film, director and cast like counts from the output of `current_likes`.

    `key_columns` are the columns that uniquely identify a record.
    """
    updates = {
        "num_facebook_like": col("film_likes"),
        "director_info": col("director_info").withField(
            "director_facebook_likes", col("director_likes")
        ),
        "cast_info": _cast_with_current_likes(),
    }
    return (
        _with_current_likes(records, likes, key_columns)
        .withColumns(updates)
        .select(*records.columns)
    )


def records_as_text(records: DataFrame) -> DataFrame:
    """Flatten page records into scalar columns for manual inspection. Arrays are joined with '|'."""

    def join_array(column: str) -> Column:
        return array_join(column, TAG_SEPARATOR, null_replacement="")

    cast_fields = {
        "actor_names": "actor_name",
        "actor_links": "actor_link",
        "actor_likes": "actor_facebook_likes",
    }
    return records.select(
        col("record_id").alias("page_id"),
        "movie_imdb_link",
        "movie_title",
        "title_year",
        "aspect_ratio",
        "num_voted_users",
        "num_user_for_reviews",
        "num_critic_for_reviews",
        *(join_array(field).alias(field) for field in LIST_FIELDS),
        *(
            join_array(f"cast_info.{field}").alias(name)
            for name, field in cast_fields.items()
        ),
        "director_info.*",
        "num_facebook_like",
    )


def refresh_casts(records: DataFrame, likes: DataFrame) -> DataFrame:
    """Update cast likes to their latest values, adding `old_cast` and a `refreshed` count of updated entries."""
    updates = {
        "old_cast": col("cast_info"),
        "cast_info": _cast_with_current_likes(),
        "refreshed": size(array_compact("cast_likes")),
    }
    return (
        _with_current_likes(records, likes)
        .withColumns(updates)
        .select(*records.columns, "old_cast", "refreshed")
    )


def summarize_refresh_changes(refreshed_records: DataFrame) -> DataFrame:
    """Compare each record's total likes and lead actor before and after `refresh_casts`."""
    ranked = refreshed_records.withColumns(
        {"old": ranked_cast("old_cast"), "new": ranked_cast()}
    )
    old_cast, new_cast = col("old"), col("new")
    return ranked.select(
        "record_id",
        size(new_cast).alias("cast_size"),
        "refreshed",
        *alias_columns(
            old_total=total_likes(old_cast), new_total=total_likes(new_cast)
        ),
        *alias_columns(
            old_lead=actor_at_rank(old_cast, 1)["name"],
            new_lead=actor_at_rank(new_cast, 1)["name"],
        ),
    )


def cast_likes_at_fetch(
    pages: DataFrame, widgets: DataFrame, lag: timedelta = WIDGET_LAG
) -> DataFrame:
    """As-of join each cast entry to the person's latest reading at or before the page's fetch time plus `lag`.

    Entries and readings are unioned into one timeline per person to avoid a many-to-many join.
    """
    cast_entries = cast_members(pages).select(
        "person_id",
        "page_id",
        "position",
        *alias_columns(
            time=unix_micros("fetched_at") + lag // timedelta(microseconds=1)
        ),
    )
    readings = valid_like_readings(widgets).select(
        *alias_columns(
            person_id=col("entity_id"),
            time=unix_micros("fetched_at"),
            reading=struct("widget_id", "likes"),
        )
    )
    timeline = materialize(cast_entries.unionByName(readings, allowMissingColumns=True))
    # Readings have a null page_id, so they sort before cast entries with the same timestamp.
    as_of_likes = last_before(
        timeline,
        ["person_id"],
        ["time", "page_id", "position", "reading"],
        known=col("reading"),
    )
    return as_of_likes.filter(all_not_null("page_id")).select(
        "page_id", "position", "person_id", "known.*"
    )


def count_appearances(records: DataFrame) -> DataFrame:
    """Return (entity_id, appearances) for every film and person referenced by the records."""
    entity_refs = records.select(explode(_entity_ids()).alias("entity_id")).dropna()
    return entity_refs.groupBy("entity_id").agg(count("*").alias("appearances"))


def widget_request_list(
    records: DataFrame, widgets: DataFrame, site_root: str, widget_address: str
) -> DataFrame:
    """Build one widget URL per film and person in the records. `stored` flags URLs that already have a response."""
    url = widget_url(col("entity_id"), site_root, widget_address)
    entity_type = when(col("entity_id").startswith("tt"), "movie_title_id").otherwise(
        "person_name_id"
    )
    requests = count_appearances(records).withColumns(
        {"entity_type": entity_type, "url": url}
    )
    fetched_urls = (
        filter_fetched_pages(widgets)
        .select("url")
        .distinct()
        .withColumn("stored", lit(True))
    )
    requests_with_status = requests.join(fetched_urls, "url", "left").fillna(
        {"stored": False}
    )
    return requests_with_status.select(
        "entity_id", "entity_type", "appearances", "url", "stored"
    )
