"""Jobs that run SQL against a target's warehouse tables, registered as named views."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.frames import materialize
from reelyard.plans.scoring import train_and_score
from reelyard.sources.inputs import Inputs
from reelyard.sources.warehouse import Warehouse

# Pre-aggregate rated movies by IMDb ID before joining the metadata to avoid fan-out on duplicate IDs.
RATING_OUTLOOK = r"""
    WITH rated AS (
        SELECT imdbid, count(*) AS movies, sum(rating) AS stars FROM rated_movies GROUP BY imdbid
    ), films AS (
        SELECT genres, movies, stars, NULL AS prediction
        FROM metadata
        JOIN rated ON imdbid = try_cast(regexp_extract(movie_imdb_link, r'/tt([0-9]+)/[^/]+\z') AS BIGINT)
        UNION ALL
        SELECT genres, 0, 0, rating FROM predictions JOIN upcoming USING (movie_title)
    )
    SELECT genre, sum(movies) AS rated_rows, try_divide(sum(stars), sum(movies)) AS mean_rating,
           count(prediction) AS predicted_rows, avg(prediction) AS mean_prediction
    FROM films LATERAL VIEW explode(array_remove(array_distinct(split(genres, '[|]')), '')) AS genre
    GROUP BY genre"""


def sql(spark: SparkSession, target: str, statement: str) -> DataFrame:
    """Run a SQL statement against the target's warehouse tables."""
    Warehouse(spark, target).register_views()
    return spark.sql(statement)


def sql_rating_outlook(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    statement: str = RATING_OUTLOOK,
) -> DataFrame:
    """Query the stored predictions and print the result; by default, predicted versus actual ratings by genre.

    Runs `train_and_score` first if the target has no predictions.
    """
    warehouse = Warehouse(spark, target)
    if not warehouse.predictions.exists():
        train_and_score(spark, inputs, warehouse.location)
    result = materialize(sql(spark, warehouse.location, statement))
    result.show()
    return result
