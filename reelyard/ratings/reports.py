"""Exact rating reports. Each pre-aggregates the ratings before any join, explode or sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    greatest,
    lag,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
)

from reelyard.functions.dates import utc_date, utc_month
from reelyard.functions.lists import split_tags
from reelyard.functions.text import regexp_extract_or_null, strip
from reelyard.operators.frames import alias_columns, all_not_null
from reelyard.operators.keyed import top_per_key
from reelyard.ratings.stars import (
    mean_rating,
    rating_totals,
    star_class,
    rollup_aggregates,
    drop_null_ratings,
)

ALL = ""


def compute_movie_statistics(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count, distinct rater count, mean, median, standard deviation and star rating.

    A movie has at most ten distinct half-star values, so the median and standard deviation come from its histogram.
    """
    count = col("rating_count")
    value = col("rating")
    summary = (
        rating_totals(ratings, "rating")
        .groupBy("movieid")
        .agg(
            *rollup_aggregates(),
            *alias_columns(
                squares=F.sum(count * value * value),
                median=percentile(value, 0.5, count),
            ),
        )
    )
    rater_counts = (
        drop_null_ratings(ratings)
        .groupBy("movieid")
        .agg(count_distinct("userid").alias("raters"))
    )
    sum_squared_deviations = greatest(
        col("squares") - col("rating_sum") * mean_rating(), lit(0.0)
    )
    return summary.join(rater_counts, "movieid").select(
        "movieid",
        "rating_count",
        "raters",
        mean_rating(),
        col("median").alias("median_rating"),
        sqrt(try_divide(sum_squared_deviations, count - 1)).alias("spread"),
        star_class(mean_rating()).alias("rating"),
    )


def ratings_from_latest_votes(ratings: DataFrame) -> DataFrame:
    """Compare each movie's star rating from the latest vote per user with its star rating from all rows.

    Null timestamps are treated as earliest, and ties are broken by the higher rating.
    """
    latest_vote = F.max(struct("rated_at", "rating"))["rating"]
    per_user = (
        drop_null_ratings(ratings)
        .groupBy("movieid", "userid")
        .agg(
            *alias_columns(
                vote=latest_vote, rating_count=F.count("*"), rating_sum=F.sum("rating")
            )
        )
    )
    per_movie = per_user.groupBy("movieid").agg(
        *rollup_aggregates(), *alias_columns(voters=F.count("*"), mean_vote=avg("vote"))
    )
    rating = star_class(col("mean_vote"))
    all_rows_rating = star_class(mean_rating())
    return per_movie.select(
        "movieid",
        "voters",
        *alias_columns(
            dropped_rows=col("rating_count") - col("voters"),
            mean_rating=col("mean_vote"),
        ),
        *alias_columns(
            rating=rating,
            all_rows_rating=all_rows_rating,
            changed=rating != all_rows_rating,
        ),
    )


def ratings_by_genre_and_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by genre and release decade, with '' marking subtotal rows.

    A cube would count a movie once per genre in the subtotals, so '' is appended to each movie's genres instead.
    """
    movie_totals = rating_totals(ratings).join(movies, "movieid")
    exploded = (
        movie_totals.withColumn("decade", _extract_decade("title"))
        .withColumn("genre", explode(array_append(split_tags("genres"), ALL)))
        .withColumn("decade", explode(array("decade", lit(ALL))))
    )
    totals = exploded.groupBy("genre", "decade").agg(
        F.count("*").alias("movie_count"), *rollup_aggregates()
    )
    return totals.select(
        "genre", "decade", "movie_count", "rating_count", mean_rating()
    )


def _extract_decade(title_col: str) -> Column:
    decade_prefix = regexp_extract_or_null(strip(title_col), r"\(([0-9]{3})[0-9]\)\z")
    return coalesce(concat(decade_prefix, lit("0")), lit("unknown"))


def get_top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, top_n: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Return the `top_n` highest-rated movies per genre, among those with at least `min_ratings` ratings."""
    eligible_movies = (
        rating_totals(ratings)
        .filter(col("rating_count") >= min_ratings)
        .join(movies, "movieid")
    )
    by_genre = eligible_movies.select(
        "*", mean_rating(), explode(split_tags("genres")).alias("genre")
    )
    ranked = top_per_key(
        by_genre,
        ["genre"],
        [desc("mean_rating"), desc("rating_count"), asc("movieid")],
        top_n,
    )
    return ranked.select(
        "genre", "rank", "movieid", "title", "rating_count", "mean_rating"
    )


def monthly_history(ratings: DataFrame) -> DataFrame:
    """Return each movie's cumulative star rating for every month it was rated, windowing over monthly aggregates."""
    monthly_totals = rating_totals(
        ratings.filter(all_not_null("rated_at")),
        utc_month("rated_at").alias("month_start"),
    )
    movie_window = Window.partitionBy("movieid").orderBy("month_start")
    total_count = F.sum("rating_count").over(movie_window)
    history = monthly_totals.select(
        "movieid",
        "month_start",
        col("rating_count").alias("month_count"),
        *alias_columns(
            total_count=total_count,
            total_mean=F.sum("rating_sum").over(movie_window) / total_count,
        ),
    ).withColumn("rating", star_class(col("total_mean")))
    return history.withColumn(
        "changed",
        coalesce(lag("rating").over(movie_window) != col("rating"), lit(False)),
    )


def daily_genre_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return (genre, rating_date, rating_count, rating_sum) by UTC date. A rating counts in each genre of its movie."""
    daily_totals = rating_totals(
        ratings.filter(all_not_null("rated_at")),
        utc_date("rated_at").alias("rating_date"),
    )
    by_genre = daily_totals.join(movies, "movieid").withColumn(
        "genre", explode(split_tags("genres"))
    )
    return by_genre.groupBy("genre", "rating_date").agg(*rollup_aggregates())
