"""Reports on the ratings in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.ratings import (
    offsets,
    recommendations,
    reports,
    similarity,
    sketches,
    stars,
)
from reelyard.sources.inputs import Inputs, read_input, read_inputs


def rated_movies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each linked movie's whole-star rating, IMDb ID, rating count and mean, without writing any output."""
    ratings, movies, links = read_inputs(spark, inputs, "ratings", "movies", "links")
    return stars.rate_movies(stars.rating_totals(ratings), movies, links)


def movie_rating_statistics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each movie's rating count, distinct rater count, mean, median and standard deviation."""
    return reports.compute_movie_statistics(read_input(spark, inputs, "ratings"))


def latest_vote_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute star ratings from each user's latest vote and flag those changed by deduplication."""
    return reports.ratings_from_latest_votes(read_input(spark, inputs, "ratings"))


def genre_decade_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate ratings by genre and release decade, with subtotals."""
    return reports.ratings_by_genre_and_decade(
        *read_inputs(spark, inputs, "movies", "ratings")
    )


def top_movies_per_genre(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the 10 highest-rated movies per genre, among those with at least 20 ratings."""
    return reports.get_top_movies_per_genre(
        *read_inputs(spark, inputs, "movies", "ratings")
    )


def rating_class_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each movie's cumulative star rating by month, showing how quickly the label stabilizes."""
    return reports.monthly_history(read_input(spark, inputs, "ratings"))


def approx_raters_by_genre(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the distinct rater count for each genre, per year and overall."""
    return sketches.raters_by_genre(*read_inputs(spark, inputs, "ratings", "movies"))


def approx_most_rated(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the movies that account for at least 0.2% of all ratings."""
    return sketches.most_rated(read_input(spark, inputs, "ratings"))


def bias_adjusted_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each movie's rating adjusted for rater bias."""
    return offsets.adjust_for_rater_bias(read_input(spark, inputs, "ratings"))


def personal_rating_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return held-out votes with predictions from the user and movie bias model."""
    return offsets.predict_held_out_votes(read_input(spark, inputs, "ratings"))


def recommend_movies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each user's top 10 unrated movies by predicted rating."""
    return recommendations.recommend(read_input(spark, inputs, "ratings"))


def similar_movies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each movie's 10 most similar movies by audience overlap."""
    return similarity.find_similar_movies(read_input(spark, inputs, "ratings"))
