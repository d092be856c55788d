"""Aggregate individual ratings into one whole-star rating per movie.

Ratings are pre-aggregated to a count and a sum before any join. These totals can be merged incrementally,
and they prevent heavily rated movies from skewing joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from reelyard.functions.links import SITE_ROOT, catalog_imdbid, title_url
from reelyard.operators.frames import alias_columns, all_not_null

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
STAR_CLASSES = range(6)


def clip_to_scale(estimate: Column) -> Column:
    return least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING))


def star_class(mean: Column) -> Column:
    """Round a mean rating to whole stars. Halves round away from zero, so 2.5 becomes 3."""
    return F.round(mean).cast("int")


def mean_rating() -> Column:
    """Compute the mean rating from `rating_sum` and `rating_count`."""
    return (col("rating_sum") / col("rating_count")).alias("mean_rating")


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return alias_columns(
        rating_count=F.sum("rating_count"), rating_sum=F.sum("rating_sum")
    )


def drop_null_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null rating. Duplicates are preserved."""
    return ratings.filter(col("rating").isNotNull())


def rating_totals(ratings: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate batch or streaming ratings into (movieid, *extra_keys, rating_count, rating_sum)."""
    aggs = alias_columns(rating_count=count("*"), rating_sum=F.sum("rating"))
    return drop_null_ratings(ratings).groupBy("movieid", *extra_keys).agg(*aggs)


def rate_movies(totals: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """Inner-join rating totals with movies and links. An invalid IMDb ID becomes null and its row is kept."""
    joined = totals.join(movies, "movieid").join(links, "movieid")
    return joined.select(
        "movieid",
        "title",
        star_class(mean_rating()).alias("rating"),
        "genres",
        catalog_imdbid("imdbid").alias("imdbid"),
        "rating_count",
        mean_rating(),
    )


def merge_load_totals(previous_totals: DataFrame, load_totals: DataFrame) -> DataFrame:
    """Merge an incremental load into the totals, adding each movie's `previous_rating` and `new_ratings` count."""
    existing = previous_totals.withColumn("previous_rating", star_class(mean_rating()))
    combined = existing.unionByName(
        load_totals.withColumn("new_ratings", col("rating_count")),
        allowMissingColumns=True,
    )
    change_aggs = alias_columns(
        previous_rating=F.max("previous_rating"),
        new_ratings=coalesce(F.sum("new_ratings"), lit(0)),
    )
    return combined.groupBy("movieid").agg(*rollup_aggregates(), *change_aggs)


def rating_changes(totals: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """Classify each movie's star rating as inserted, updated or unchanged, given the `merge_load_totals` output."""
    previous_rating = col("previous_rating")
    rating = star_class(mean_rating())
    action = (
        when(previous_rating.isNull(), "inserted")
        .when(previous_rating == rating, "unchanged")
        .otherwise("updated")
    )
    matched_totals = totals.join(movies, "movieid", "left_semi").join(
        links, "movieid", "left_semi"
    )
    return matched_totals.select(
        "movieid",
        previous_rating,
        rating.alias("rating"),
        "rating_count",
        "new_ratings",
        action.alias("action"),
    )


def build_seed_urls(movies: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """Build a crawler seed URL for each row with an `imdbid`. The output column is also named `imdbid`."""
    return movies.filter(all_not_null("imdbid")).select(
        title_url(col("imdbid"), site_root).alias("imdbid")
    )
