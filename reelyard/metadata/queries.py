"""Report queries over the flat metadata files in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.metadata import matching, profiling, reports
from reelyard.metadata.reading import read_labelled, read_metadata, read_upcoming
from reelyard.ratings.queries import rated_movies
from reelyard.ratings.stars import rating_totals
from reelyard.schemas import CATEGORY_FEATURES, NUMBER_FEATURES
from reelyard.sources.inputs import Inputs, read_flat_files, read_input, read_inputs


def profile_metadata_columns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile each column of both flat files and infer its type."""
    return profiling.profile_columns(read_flat_files(spark, inputs))


def metadata_violations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find values in both flat files that violate the declared schema or yield no join key."""
    return profiling.find_violations(read_flat_files(spark, inputs))


def fill_default_estimates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the loaders' hard-coded fill values with estimates from the data."""
    return profiling.estimate_defaults(read_input(spark, inputs, "movie_metadata"))


def approx_vocabulary_sizes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the cardinality of each categorical feature."""
    return profiling.estimate_distinct_counts(
        read_input(spark, inputs, "movie_metadata"), CATEGORY_FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute approximate percentiles of budget and cast likes."""
    return profiling.estimate_percentiles(
        read_metadata(spark, inputs, *NUMBER_FEATURES), NUMBER_FEATURES
    )


def catalog_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the catalogue movies dropped at each stage of building the training table."""
    movies, ratings, links = read_inputs(spark, inputs, "movies", "ratings", "links")
    return matching.coverage(
        movies,
        rating_totals(ratings),
        links,
        read_metadata(spark, inputs, *NUMBER_FEATURES),
    )


def title_collisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find distinct films that overwrite each other because the metadata table is keyed by title."""
    return matching.find_title_collisions(read_input(spark, inputs, "movie_metadata"))


def repeated_labels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find films that are duplicated in the training data, possibly with conflicting labels."""
    return matching.find_duplicate_films(
        rated_movies(spark, inputs), read_metadata(spark, inputs)
    )


def match_unlinked_movies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Propose an IMDb ID, matched on title and year, for movies whose link is missing or invalid."""
    movies, links = read_inputs(spark, inputs, "movies", "links")
    return matching.propose_links(
        movies, links, read_metadata(spark, inputs, "title_year")
    )


def budget_returns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report budget, gross and the film with the highest return for each release year."""
    return reports.returns_by_year(
        read_metadata(spark, inputs, "title_year", "budget", "gross")
    )


def score_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the IMDb score with the mean audience rating, by decade."""
    return reports.score_agreement_by_decade(
        read_labelled(spark, inputs, "title_year", "imdb_score")
    )


def keyword_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which plot keywords are associated with high or low star ratings."""
    return reports.ratings_by_keyword(read_labelled(spark, inputs, "plot_keywords"))


def upcoming_track_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the ratings of earlier movies by each upcoming movie's director and lead actor."""
    columns = ["title_year", "director_name", "actor_1_name"]
    return reports.compute_track_records(
        read_upcoming(spark, inputs, *columns), read_labelled(spark, inputs, *columns)
    )
