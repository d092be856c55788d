"""Extract film credits using the ids in crawl records, and aggregate the ratings of the credited films."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    transform,
)

from reelyard.crawl.cast import cast_or_empty
from reelyard.functions.links import id_number, person_id, title_id
from reelyard.functions.text import blank_to_null, strip
from reelyard.operators.frames import materialize, alias_columns, all_not_null
from reelyard.operators.keyed import latest_per_key
from reelyard.operators.skew import salted_join


def extract_film_credits(records: DataFrame) -> DataFrame:
    """Return (film_id, director_id, actors) from each film's latest record. `actors` lists (person_id, name)."""

    def build_credit(actor: Column) -> Column:
        name = blank_to_null(strip(actor["actor_name"]))
        return struct(
            person_id(actor["actor_link"]).alias("person_id"), name.alias("name")
        )

    actors = F.filter(
        transform(cast_or_empty(), build_credit),
        lambda actor: actor["person_id"].isNotNull(),
    )
    films = records.select(
        "record_id",
        title_id("movie_imdb_link").alias("film_id"),
        person_id("director_info.director_link").alias("director_id"),
        actors.alias("actors"),
    )
    return latest_per_key(
        films.filter(all_not_null("film_id")), ["film_id"], ["record_id"]
    ).drop("record_id")


def _with_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `stars`, the rating statistics of the movies with each film's IMDb id. Apply before exploding the cast."""
    stats = struct(
        *alias_columns(movies=count("*"), total=F.sum("rating"), best=F.max("rating"))
    ).alias("stars")
    return films.withColumn("imdbid", id_number("film_id")).join(
        ratings.groupBy("imdbid").agg(stats), "imdbid", "left"
    )


def _aggregate_credits(credits: DataFrame, key: list[str]) -> DataFrame:
    """Aggregate film count, minimum name and ratings per key. Ids differing only in padding share rated movies."""
    per_imdb_id = credits.groupBy(*key, "imdbid").agg(
        *alias_columns(
            films=count_distinct("film_id"), name=F.min("name"), stars=F.max("stars")
        )
    )
    return per_imdb_id.groupBy(*key).agg(
        *alias_columns(
            name=F.min("name"),
            films=F.sum("films"),
            rated_movies=coalesce(F.sum("stars.movies"), lit(0)),
        ),
        *alias_columns(
            mean_rating=F.sum("stars.total") / F.sum("stars.movies"),
            best_rating=F.max("stars.best"),
        ),
    )


def ratings_by_actor(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each actor's film count and rating statistics across all credits, not just lead roles."""
    credits = _with_ratings(films, ratings).select(
        "film_id", "imdbid", "stars", inline("actors")
    )
    return _aggregate_credits(credits, ["person_id"]).withColumnRenamed(
        "name", "actor_name"
    )


def find_frequent_collaborators(
    films: DataFrame, ratings: DataFrame, min_films: int = 2
) -> DataFrame:
    """Return director-actor pairs with at least `min_films` films and their mean rating, excluding self-pairs."""
    directed_films = materialize(
        _with_ratings(films.filter(all_not_null("director_id")), ratings)
    )
    credits = directed_films.select("*", inline("actors")).filter(
        col("person_id") != col("director_id")
    )
    frequent_pairs = _aggregate_credits(credits, ["director_id", "person_id"]).filter(
        col("films") >= min_films
    )
    pairs = materialize(
        frequent_pairs.select("director_id", "person_id", "films", "mean_rating")
    )
    director_film_counts = directed_films.groupBy("director_id").agg(
        count("*").alias("directed")
    )
    return salted_join(pairs, director_film_counts, ["director_id"]).select(
        "director_id",
        col("person_id").alias("actor_id"),
        "films",
        (col("films") / col("directed")).alias("director_share"),
        "mean_rating",
    )
