"""Read cleaned tables directly from an input folder, so reports can run without a prior load.

Callers specify the columns they need because Spark can't prune columns through the deduplication by title.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.metadata.cleaning import UPCOMING_DEFAULTS, get_latest_line_per_title
from reelyard.metadata.matching import label_movies
from reelyard.ratings.queries import rated_movies
from reelyard.schemas import NUMBER_FEATURES
from reelyard.sources.inputs import Inputs, read_input


def _read_lines(
    spark: SparkSession, inputs: Inputs, name: str, *columns: str
) -> DataFrame:
    return read_input(spark, inputs, name).select(
        *dict.fromkeys(["line_no", "movie_title", *columns])
    )


def read_metadata(spark: SparkSession, inputs: Inputs, *columns: str) -> DataFrame:
    """Read the title, IMDb link and requested columns for each released film."""
    return get_latest_line_per_title(
        _read_lines(spark, inputs, "movie_metadata", "movie_imdb_link", *columns)
    )


def read_upcoming(spark: SparkSession, inputs: Inputs, *columns: str) -> DataFrame:
    """Read the title and requested columns for each upcoming film."""
    return get_latest_line_per_title(
        _read_lines(spark, inputs, "upcoming_movies", *columns), UPCOMING_DEFAULTS
    )


def read_labelled(spark: SparkSession, inputs: Inputs, *columns: str) -> DataFrame:
    """Read the rated movies that have metadata, including the requested metadata columns."""
    return label_movies(
        rated_movies(spark, inputs),
        read_metadata(spark, inputs, *NUMBER_FEATURES, *columns),
    )
