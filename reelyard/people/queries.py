"""Reports on the actors and directors in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.people import credits, identity, network, spelling
from reelyard.ratings.queries import rated_movies
from reelyard.sources.inputs import Inputs, read_flat_files, read_input, read_inputs


def _read_film_credits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return credits.extract_film_credits(read_input(spark, inputs, "crawl_records"))


def actor_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate audience ratings for each actor across all of their films."""
    return credits.ratings_by_actor(
        _read_film_credits(spark, inputs), rated_movies(spark, inputs)
    )


def director_actor_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return recurring director-actor pairs with the mean rating of their shared films."""
    return credits.find_frequent_collaborators(
        _read_film_credits(spark, inputs), rated_movies(spark, inputs)
    )


def cast_centrality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute PageRank on the collaboration graph, a measure of prominence that is independent of like counts."""
    return network.compute_centrality(_read_film_credits(spark, inputs))


def collaboration_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the connected components of people linked by shared films."""
    return network.find_collaboration_groups(_read_film_credits(spark, inputs))


def resolve_people(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign a person id to every name in the flat files, merging spelling variants and disambiguating shared names."""
    return identity.resolve_credits(
        read_flat_files(spark, inputs), read_input(spark, inputs, "crawl_records")
    )


def correct_manual_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match each manually entered director and actor name to its spelling in the crawled data."""
    return spelling.correct_names(
        *read_inputs(
            spark, inputs, "manual_metadata", "movie_metadata", "crawl_records"
        )
    )
