"""Jobs that train models on the warehouse tables and predict ratings for upcoming movies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from reelyard.functions.lists import literal_array
from reelyard.metadata.matching import label_movies
from reelyard.models.evaluation import accuracy_table, run_model_comparison
from reelyard.models.features import (
    MIN_CATEGORY_ROWS,
    ROW_KEY,
    complete_rows,
    with_split,
)
from reelyard.models.reading import read_scorable, read_split
from reelyard.models.trees import TrainingSet, load_forest, save_forest
from reelyard.operators.frames import materialize, alias_columns
from reelyard.plans.metadata import load_metadata, load_upcoming
from reelyard.plans.ratings import load_rated_movies
from reelyard.schemas import FEATURES
from reelyard.session import run_concurrently
from reelyard.sources.inputs import Inputs
from reelyard.sources.warehouse import Warehouse

PREVIEW_ROWS = 20


def labelled_movies(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Load ratings and metadata, register the warehouse's SQL views, and join the two tables on IMDb ID."""
    warehouse = Warehouse(spark, target)
    load_jobs = (load_rated_movies, load_metadata)
    run_concurrently(
        spark, [partial(job, spark, inputs, warehouse.location) for job in load_jobs]
    )
    warehouse.register_views()
    return label_stored_movies(warehouse)


def train_and_score(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    min_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Load ratings, metadata and upcoming movies, then train, evaluate and predict with `score_stored_tables`."""
    location = Warehouse(spark, target).location
    load_jobs = (load_rated_movies, load_metadata, load_upcoming)
    run_concurrently(
        spark, [partial(job, spark, inputs, location) for job in load_jobs]
    )
    return score_stored_tables(spark, location, min_rows)


def score_stored_tables(
    spark: SparkSession, target: str, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Compare three models on the warehouse tables and store the random forest's predictions for upcoming movies.

    Prints the accuracies and a preview of the predictions. Tree models pool categories with fewer than `min_rows` rows.
    """
    warehouse = Warehouse(spark, target)
    for table in (warehouse.rated_movies, warehouse.metadata, warehouse.upcoming):
        if not table.exists():
            raise FileNotFoundError(f"Nothing has been loaded into {table.path}")
    store_labelled(warehouse)
    store_predictions(warehouse, min_rows)
    return warehouse.predictions.read()


def score_with_saved_forest(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Fit and save a random forest if the target has none, then score with `predict_rating_probabilities`."""
    warehouse = Warehouse(spark, target)
    ensure_forest(warehouse, inputs)
    return predict_rating_probabilities(spark, inputs, warehouse.location)


def predict_rating_probabilities(
    spark: SparkSession, inputs: Inputs, target: str
) -> DataFrame:
    """Predict rating class probabilities for each upcoming movie with the saved forest. No training data is read."""
    forest = load_forest(Warehouse(spark, target).forest)
    scored = forest.predict(read_scorable(spark, inputs))
    class_labels = literal_array(forest.encoding.classes, "int")
    class_probabilities = arrays_zip(
        *alias_columns(rating=class_labels, probability=col("probabilities"))
    )
    per_class = scored.select("movie_title", "prediction", inline(class_probabilities))
    return per_class.withColumn("chosen", col("rating") == col("prediction")).drop(
        "prediction"
    )


def label_stored_movies(warehouse: Warehouse) -> DataFrame:
    labelled = label_movies(warehouse.rated_movies.read(), warehouse.metadata.read())
    return labelled.select(*warehouse.labelled.schema.names)


def store_labelled(warehouse: Warehouse) -> None:
    warehouse.labelled.overwrite(label_stored_movies(warehouse), unique=True)


def store_predictions(warehouse: Warehouse, min_rows: int = MIN_CATEGORY_ROWS) -> None:
    """Train on the labelled table, save the forest and model accuracies, then write predictions for upcoming movies.

    The random forest is always used for scoring, even when another model is more accurate.
    """
    split = with_split(warehouse.labelled.read())
    comparison = run_model_comparison(
        materialize(split.select(*ROW_KEY, *FEATURES, "rating", "holdout")), min_rows
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(save_forest, comparison.forest, warehouse.forest),
            partial(
                warehouse.model_accuracy.overwrite, accuracy_table(comparison.outcomes)
            ),
        ],
    )
    scored = comparison.forest.predict(
        complete_rows(warehouse.upcoming.read(bookkeeping=True))
    )
    warehouse.predictions.overwrite(
        scored.withColumnRenamed("prediction", "rating"), unique=True
    )

    warehouse.model_accuracy.read().orderBy("model").show()
    preview(warehouse.predictions.read()).show(PREVIEW_ROWS, truncate=60)


def preview(predictions: DataFrame) -> DataFrame:
    return predictions.orderBy("movie_title").limit(PREVIEW_ROWS)


def ensure_forest(warehouse: Warehouse, inputs: Inputs) -> None:
    if not warehouse.forest.exists():
        save_forest(
            TrainingSet.of_split(read_split(warehouse.spark, inputs)).fit_forest(),
            warehouse.forest,
        )
