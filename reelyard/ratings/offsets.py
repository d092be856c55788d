"""Baseline predictor that models a rating as the global mean plus user and movie offsets (bias terms).

The offsets minimise squared error with L2 regularization. Given the movie offsets, each user offset has a
closed-form solution, so the user terms are eliminated and the system is solved for the movies only.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide

from reelyard.functions.sampling import is_held_out
from reelyard.operators.frames import materialize, alias_columns, all_not_null
from reelyard.operators.linear import solve_two_sided
from reelyard.operators.skew import HotKeys
from reelyard.ratings.stars import (
    clip_to_scale,
    mean_rating,
    rating_totals,
    rollup_aggregates,
)

PENALTY = 5.0

# Keeps offsets within 0.002 stars of the optimum, far below the noise in a single vote.
PREDICTION_TOLERANCE = 0.01


class Offsets(NamedTuple):
    overall_mean: float | None
    movies: DataFrame
    users: DataFrame


def fit_offsets(
    totals: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-8
) -> Offsets:
    """Fit offsets to rating totals per (movieid, userid). Each movie offset's error is at most tolerance / penalty.

    `totals` is scanned several times, so it should come from a materialized DataFrame.
    """
    count = col("rating_count")
    global_mean = totals.agg(try_divide(F.sum("rating_sum"), F.sum(count))).first()[0]
    residual_sum = col("rating_sum") - (global_mean or 0.0) * count

    pairs = totals.filter(all_not_null("userid"))
    null_movie_flag = isnull("movieid").cast("int")
    user_aggs = alias_columns(
        size=F.count("*"),
        stray_count=F.sum(null_movie_flag * count),
        stray_sum=F.sum(null_movie_flag * col("rating_sum")),
    )
    users = materialize(
        pairs.groupBy(col("userid").alias("group")).agg(
            *rollup_aggregates(), *user_aggs
        )
    )
    movies = materialize(
        pairs.groupBy(col("movieid").alias("node")).agg(*rollup_aggregates())
    )
    equation = {"diagonal": count + penalty, "target": residual_sum}
    edges = pairs.select("movieid", "userid", count).toDF("node", "group", "weight")
    solution, offset_sums = solve_two_sided(
        movies.withColumns(equation), users.withColumns(equation), edges, tolerance
    )

    movie_offsets = movies.join(solution, "node").select(
        col("node").alias("movieid"),
        count,
        mean_rating(),
        col("x").alias("movie_offset"),
    )
    non_null_movie_totals = {
        "rating_count": count - col("stray_count"),
        "rating_sum": col("rating_sum") - col("stray_sum"),
    }
    user_totals = (
        users.withColumns(non_null_movie_totals)
        .filter(count > 0)
        .join(offset_sums, "group")
    )
    user_columns = alias_columns(
        userid=col("group"),
        user_offset=(residual_sum - col("total")) / (count + penalty),
    )
    return Offsets(global_mean, movie_offsets, user_totals.select(*user_columns))


def adjust_for_rater_bias(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Return each movie's raw mean rating and its `adjusted_rating`, corrected for rater bias."""
    offsets = fit_offsets(materialize(rating_totals(ratings, "userid")), penalty)
    adjusted = col("movie_offset") + lit(offsets.overall_mean)
    return offsets.movies.select(
        "movieid", "rating_count", "mean_rating", adjusted.alias("adjusted_rating")
    )


def fit_to_training_votes(
    ratings: DataFrame, penalty: float = PENALTY
) -> tuple[DataFrame, Offsets]:
    """Return all votes as (userid, movieid, rating, held_out) and the offsets fitted on the 90% training split.

    A vote is the mean of one user's ratings of one movie.
    """
    all_votes = materialize(
        rating_totals(ratings, "userid").select(
            "userid",
            "movieid",
            *alias_columns(
                rating=mean_rating(), held_out=is_held_out("userid", "movieid")
            )
        )
    )
    training = all_votes.filter("not held_out").select(
        "movieid",
        "userid",
        *alias_columns(rating_count=lit(1), rating_sum=col("rating"))
    )
    return all_votes, fit_offsets(training, penalty, PREDICTION_TOLERANCE)


def predicted_vote(offsets: Offsets) -> Column:
    """Build the `prediction` column from the global mean, user_offset and movie_offset. Null offsets count as 0."""
    terms = (coalesce(term, lit(0.0)) for term in ("user_offset", "movie_offset"))
    return clip_to_scale(sum(terms, lit(offsets.overall_mean))).alias("prediction")


def predict_held_out_votes(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Predict the held-out votes. `cold` flags cold-start rows, whose user or movie was not seen in training."""
    all_votes, offsets = fit_to_training_votes(ratings, penalty)
    held_out = all_votes.filter(col("held_out") & lit(offsets.overall_mean is not None))
    with_movie_offset = HotKeys(held_out, ["movieid"]).join(
        held_out, offsets.movies, "left"
    )
    with_offsets = HotKeys(held_out, ["userid"]).join(
        with_movie_offset, offsets.users, "left"
    )
    is_cold_start = isnull("user_offset") | isnull("movie_offset")
    return with_offsets.select(
        "userid",
        "movieid",
        "rating",
        is_cold_start.alias("cold"),
        predicted_vote(offsets),
    )
