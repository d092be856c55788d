"""Entity resolution for the names in flat metadata, which has no person ids.

Names are normalized to ignore case, accents, punctuation and spacing. People with the same name are disambiguated
by like count, which drifts only slightly between a person's films. Credits that match a crawl record inherit its
person id. There are no pairwise comparisons of credits: all evidence is aggregated by name and level (a log-scale
bucket of the like count), and a name has at most a few hundred levels.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    inline,
    lag,
    lit,
    log,
    lower,
    md5,
    min_by,
    regexp_replace,
    struct,
    substring,
    when,
)

from reelyard.crawl.cast import cast_or_empty
from reelyard.functions.ascii import simplify_latin
from reelyard.functions.links import id_number, person_id, title_id
from reelyard.functions.measures import like_count
from reelyard.functions.text import strip, to_integer
from reelyard.operators.frames import (
    materialize,
    alias_columns,
    all_not_null,
    union_all,
)
from reelyard.operators.skew import HotKeys

ROLES = ["director", "actor_1", "actor_2", "actor_3"]
PLACEHOLDER_NAMES = ["", "none"]

# Like counts are bucketed into levels 10% apart. Same-name credits within two levels are treated as one person.
LEVEL_RATIO = 1.1
MAX_DRIFT = 2
NO_LEVEL = -1


def resolve_credits(sources: Mapping[str, DataFrame], records: DataFrame) -> DataFrame:
    """Return (source, line_no, role, name) and the resolved person for each named director or actor in each flat line.

    `person_id` is the site's id if the person matches the crawl, and otherwise a stable id that starts with
    'local-'. `person_name` is the most frequent spelling. `evidence` identifies the matching rule:
      film   the crawl has the same film with exactly one person of this name
      likes  matched on like count
      name   the credit has no like count, so it is assigned to the most credited person with this name
    """
    source_dfs = [
        extract_flat_credits(lines).withColumn("source", lit(name))
        for name, lines in sources.items()
    ]
    credits = normalize_credits(
        union_all(*source_dfs, extract_crawled_credits(records))
    )
    crawled = credits.filter("source is null")
    unresolved = credits.filter("source is not null").drop("site_id")

    by_film = (
        crawled.filter(all_not_null("film"))
        .groupBy("name_key", "film")
        .agg(
            when(F.min("site_id") == F.max("site_id"), F.min("site_id")).alias(
                "film_person"
            )
        )
    )
    by_level = HotKeys(unresolved, ["name_key", "level"]).join(
        unresolved, _resolve_people_by_level(credits)
    )
    resolved = HotKeys(unresolved, ["name_key", "film"]).join(by_level, by_film, "left")
    evidence = (
        when(col("film_person").isNotNull(), "film")
        .when(col("level") != NO_LEVEL, "likes")
        .otherwise("name")
    )
    person = coalesce("film_person", "person").alias("person_id")
    return resolved.select(
        "source",
        "line_no",
        "role",
        "name",
        person,
        "person_name",
        evidence.alias("evidence"),
    )


def extract_flat_credits(lines: DataFrame) -> DataFrame:
    """Unpivot the four name columns of each line into (line_no, movie_imdb_link, role, name, likes) rows."""

    def build_credit(role: str) -> Column:
        likes = to_integer(f"{role}_facebook_likes")
        return struct(
            *alias_columns(role=lit(role), name=col(f"{role}_name"), likes=likes)
        )

    return lines.select(
        "line_no", "movie_imdb_link", inline(array(*map(build_credit, ROLES)))
    )


def extract_crawled_credits(records: DataFrame) -> DataFrame:
    """Return (movie_imdb_link, name, likes, site_id) for each linked actor and director."""
    people_schema = "array<struct<name: string, link: string, likes: string>>"
    people = concat(
        cast_or_empty().cast(people_schema), array("director_info").cast(people_schema)
    )
    credits = records.select("movie_imdb_link", inline(people))
    parsed = credits.withColumns(
        {"site_id": person_id("link"), "likes": like_count(col("likes"))}
    )
    return parsed.filter(all_not_null("site_id")).drop("link")


def normalize_credits(credits: DataFrame) -> DataFrame:
    """Add `name_key`, `film` and the like-count `level`, materialize, and drop null or placeholder names."""
    level = when(col("likes") > 0, floor(log(LEVEL_RATIO, "likes"))).otherwise(NO_LEVEL)
    normalized = credits.withColumn("name", strip("name")).withColumns(
        {
            "name_key": regexp_replace(
                lower(simplify_latin(col("name"))), r"[^\p{L}\p{M}\p{N}]+", ""
            ),
            "film": id_number(title_id("movie_imdb_link")),
            "level": level,
        }
    )
    return materialize(normalized.drop("movie_imdb_link", "likes")).filter(
        ~col("name_key").isin(PLACEHOLDER_NAMES)
    )


def _resolve_people_by_level(credits: DataFrame) -> DataFrame:
    """Return (name_key, level, person, person_name) for every level at which a name occurs.

    Nearby levels are clustered into a band, treated as one person unless crawled ids disagree. A level uses its own
    site id, falling back to one from its band and then, if the name has only one band, to any seen with the name.
    """
    credit_counts = credits.groupBy("name_key", "level", "site_id", "name").agg(
        count("*").alias("credits")
    )
    levels = credit_counts.groupBy("name_key", "level").agg(
        *alias_columns(
            site_id=_most_frequent_value("site_id"),
            name=_most_frequent_value("name"),
            credits=F.sum("credits"),
        )
    )

    level = col("level")
    name_window = Window.partitionBy("name_key")
    ordered_window = name_window.orderBy("level")
    prev_level = lag(level).over(ordered_window)
    starts_band = (
        prev_level.isNull()
        | (prev_level == NO_LEVEL)
        | (level - prev_level > MAX_DRIFT)
    )
    banded = levels.withColumn(
        "band", F.max(when(starts_band, level)).over(ordered_window)
    )

    band_window = Window.partitionBy("name_key", "band")
    valid_band = when(level != NO_LEVEL, col("band"))
    has_single_band = (
        F.min(valid_band)
        .over(name_window)
        .eqNullSafe(F.max(valid_band).over(name_window))
    )
    local_id = concat(
        lit("local-"), substring(md5(concat_ws(":", "name_key", "band")), 1, 20)
    )
    name_site_id = when(
        has_single_band, _most_frequent_value("site_id").over(name_window)
    )
    person = coalesce(
        "site_id",
        _most_frequent_value("site_id").over(band_window),
        name_site_id,
        local_id,
    )
    people = banded.select(
        "name_key",
        level,
        struct(
            *alias_columns(
                person=person,
                person_name=_most_frequent_value("name").over(band_window),
            )
        ).alias("who"),
        when(level != NO_LEVEL, F.sum("credits").over(band_window))
        .otherwise(0)
        .alias("credits"),
    )
    resolved_person = when(level != NO_LEVEL, col("who")).otherwise(
        _most_frequent_value("who").over(name_window)
    )
    return people.withColumn("who", resolved_person).select(
        "name_key", "level", "who.*"
    )


def _most_frequent_value(column: str) -> Column:
    """Return the non-null value with the most credits, breaking ties by the smallest value."""
    return min_by(
        column, when(col(column).isNotNull(), struct(-col("credits"), column))
    )
