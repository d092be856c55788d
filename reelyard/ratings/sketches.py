"""Approximate rating aggregates using fixed-size sketches, which avoid shuffling every user or movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    year,
)

from reelyard.functions.dates import utc_date
from reelyard.functions.lists import split_tags
from reelyard.functions.sketches import distinct_sketch, merge_group
from reelyard.operators.frames import alias_columns, all_not_null
from reelyard.ratings.stars import drop_null_ratings


def raters_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per UTC year and overall (period 'all').

    One HyperLogLog sketch is built per movie and year, then merged by genre and period.
    """
    dated_ratings = drop_null_ratings(ratings).filter(all_not_null("rated_at"))
    per_movie = dated_ratings.groupBy(
        "movieid", year(utc_date("rated_at")).cast("string").alias("year")
    ).agg(*alias_columns(rating_count=count("*"), users=distinct_sketch("userid")))
    merge_aggs = alias_columns(
        rating_count=F.sum("rating_count"), users=hll_union_agg("users")
    )
    by_genre = per_movie.join(movies, "movieid").withColumn(
        "genre", explode(split_tags("genres"))
    )
    per_year = by_genre.groupBy("genre", "year").agg(*merge_aggs)
    per_period = per_year.withColumn(
        "period", explode(array("year", lit("all")))
    ).groupBy("genre", "period")
    raters = hll_sketch_estimate("users").alias("raters")
    return per_period.agg(*merge_aggs).select("genre", "period", "rating_count", raters)


def most_rated(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every movie with at least `min_share` of all ratings, and none with less than half that share.

    Uses a single-pass frequent-items sketch whose count error is below `min_share` / 4 of all ratings.
    """
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    groups = (
        drop_null_ratings(ratings)
        .select("movieid", merge_group())
        .groupBy("merge_group")
    )
    sketches = groups.agg(
        *alias_columns(
            rows=count("*"),
            sketch=expr(f"approx_top_k_accumulate(movieid, {max_items_tracked})"),
        )
    )
    # Group by a dummy key: Spark can't combine zero sketches, which a global aggregate attempts on empty partitions.
    merged = sketches.groupBy(col("rows") > 0).agg(
        *alias_columns(
            total_ratings=F.sum("rows"),
            sketch=expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
        )
    )
    frequent_items = merged.select(
        "total_ratings", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return frequent_items.filter(
        col("count") >= 0.75 * min_share * col("total_ratings")
    ).select(
        col("item").alias("movieid"),
        col("count").alias("rating_count"),
        "total_ratings",
    )
