"""Read model inputs directly from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.metadata.reading import read_labelled, read_upcoming
from reelyard.models.features import complete_rows, with_split
from reelyard.operators.frames import materialize
from reelyard.schemas import FEATURES
from reelyard.sources.inputs import Inputs


def read_split(spark: SparkSession, inputs: Inputs, *extra_columns: str) -> DataFrame:
    """Read labelled movies with their features and holdout flag, materialized because fitting takes many passes."""
    return materialize(
        with_split(read_labelled(spark, inputs, *FEATURES, *extra_columns))
    )


def read_scorable(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the upcoming movies that have no missing features."""
    return complete_rows(read_upcoming(spark, inputs, *FEATURES))
