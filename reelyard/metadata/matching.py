"""Join metadata to the catalogue to build the labelled table, and report on the films dropped in the process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    sequence,
    some,
    struct,
    try_divide,
    when,
)

from reelyard.functions.ascii import lower_ascii
from reelyard.functions.links import catalog_imdbid, metadata_imdbid
from reelyard.functions.text import strip, to_integer
from reelyard.metadata.cleaning import clean
from reelyard.operators.frames import (
    materialize,
    materialize_with_metrics,
    alias_columns,
    all_not_null,
    add_missing_keys,
)
from reelyard.operators.skew import salted_join

OUTCOMES = ["unrated", "unlinked", "bad_id", "no_metadata", "incomplete", "trainable"]
MAX_YEAR_GAP = 1

_NAME_AND_YEAR = r"(?s)\A(.*) \(([0-9]{4})\)\z"


def _with_valid_imdbid(metadata: DataFrame) -> DataFrame:
    return metadata.withColumn("imdbid", metadata_imdbid("movie_imdb_link")).filter(
        all_not_null("imdbid")
    )


def _with_completeness(metadata: DataFrame) -> DataFrame:
    return metadata.withColumn(
        "complete",
        col("budget").isNotNull() & col("cast_total_facebook_likes").isNotNull(),
    )


def label_movies(rated_movies: DataFrame, metadata: DataFrame) -> DataFrame:
    """Label each metadata row with the id and rating of every rated movie that matches the IMDb id in its link.

    A row is `complete` if it has both numeric features that the tree models need. Both sides are reshuffled on
    the IMDb id, so adaptive query execution can split skewed keys.
    """
    return rated_movies.drop("title", "genres").join(
        _with_completeness(_with_valid_imdbid(metadata)), "imdbid"
    )


def coverage(
    movies: DataFrame, rating_totals: DataFrame, links: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count catalogue movies and their ratings by the stage at which they end in the training data funnel."""
    imdb_ids = links.select(
        "movieid", *alias_columns(imdbid=catalog_imdbid("imdbid"), linked=lit(True))
    )
    joined = (
        movies.select("movieid")
        .join(rating_totals, "movieid", "left")
        .join(imdb_ids, "movieid", "left")
    )
    catalog, metrics = materialize_with_metrics(joined, movies=count("*"))
    completeness = (
        _with_completeness(_with_valid_imdbid(metadata))
        .groupBy("imdbid")
        .agg(some("complete").alias("complete"))
    )
    outcome = (
        when(col("rating_count").isNull(), "unrated")
        .when(col("linked").isNull(), "unlinked")
        .when(col("imdbid").isNull(), "bad_id")
        .when(col("complete").isNull(), "no_metadata")
        .when(~col("complete"), "incomplete")
        .otherwise("trainable")
    )
    counts = (
        salted_join(catalog, completeness, ["imdbid"], "left")
        .groupBy(outcome.alias("outcome"))
        .agg(*alias_columns(movie_count=count("*"), rating_count=F.sum("rating_count")))
    )
    report = add_missing_keys(
        counts, "outcome", OUTCOMES, zeros=["movie_count", "rating_count"]
    )
    return report.withColumn("share", try_divide("movie_count", lit(metrics["movies"])))


def find_title_collisions(raw_df: DataFrame) -> DataFrame:
    """Find titles shared by several films, where deduplicating by title would keep only one of them."""
    cleaned = clean(raw_df.select("line_no", "movie_title", "movie_imdb_link"))
    per_film = cleaned.groupBy(
        "movie_title", metadata_imdbid("movie_imdb_link").alias("imdbid")
    ).agg(*alias_columns(rows=count("*"), last_line=F.max("line_no")))
    per_title = per_film.groupBy("movie_title").agg(
        *alias_columns(row_count=F.sum("rows"), films=count("imdbid")),
        *alias_columns(
            kept_line_no=F.max("last_line"), kept_imdbid=max_by("imdbid", "last_line")
        ),
    )
    lost_films = col("films") - col("kept_imdbid").isNotNull().cast("int")
    return per_title.filter(col("films") > 1).withColumn("lost_films", lost_films)


def find_duplicate_films(rated_movies: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find films that appear more than once in the labelled table, and flag those with conflicting ratings.

    Duplicates occur when catalogue movies share an IMDb id, or a renamed film is stored under several titles.
    Each side is pre-aggregated to one row per IMDb id, so the pairs are counted without join fan-out.
    """
    movie_stats = rated_movies.groupBy("imdbid").agg(
        *alias_columns(
            movies=count("*"),
            lowest_rating=F.min("rating"),
            highest_rating=F.max("rating"),
        )
    )
    title_counts = (
        _with_valid_imdbid(metadata).groupBy("imdbid").agg(count("*").alias("titles"))
    )
    films = movie_stats.join(title_counts, "imdbid").withColumn(
        "row_count", col("movies") * col("titles")
    )
    conflicting = (col("lowest_rating") < col("highest_rating")).alias("conflicting")
    return films.filter(col("row_count") > 1).select(
        "imdbid",
        "row_count",
        "movies",
        "titles",
        "lowest_rating",
        "highest_rating",
        conflicting,
    )


def propose_links(
    movies: DataFrame, links: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Suggest IMDb ids for movies without a valid link, matching metadata on name and on year within `MAX_YEAR_GAP`.

    Candidates are reduced to the best one per name and year before the join, so common titles don't fan out.
    """
    valid_links = links.filter(catalog_imdbid("imdbid").isNotNull())
    name = regexp_extract(strip("title"), _NAME_AND_YEAR, 1)
    normalised_name = regexp_replace(name, r"(?s)\A(.*), (The|A)\z", "$2 $1")
    year = to_integer(regexp_extract(strip("title"), _NAME_AND_YEAR, 2))
    unlinked = movies.join(valid_links, "movieid", "left_anti")
    unlinked_keys = unlinked.select(
        "movieid", *alias_columns(name=lower_ascii(normalised_name), year=year)
    ).dropna()

    with_year_gaps = _with_valid_imdbid(metadata).withColumn(
        "gap", explode(sequence(lit(-MAX_YEAR_GAP), lit(MAX_YEAR_GAP)))
    )
    best_candidates = with_year_gaps.groupBy(
        *alias_columns(
            name=lower_ascii("movie_title"),
            year=col("title_year").cast("bigint") + col("gap"),
        )
    ).agg(
        F.min(struct(F.abs("gap").alias("year_gap"), "imdbid", "movie_title")).alias(
            "best"
        ),
        count("*").alias("candidates"),
    )
    matched = salted_join(materialize(unlinked_keys), best_candidates, ["name", "year"])
    return matched.select(
        "movieid", "best.imdbid", "best.movie_title", "best.year_gap", "candidates"
    )
