"""Feature, model and evaluation queries that run on an input directory without persisting results.

All tree models pool categories with fewer than `min_rows` training rows.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.metadata.reading import read_labelled, read_upcoming
from reelyard.models import bayes, budgets, diagnostics, evaluation, inspection
from reelyard.models.features import (
    CODES,
    MIN_CATEGORY_ROWS,
    ROW_KEY,
    CategoryEncoder,
    build_vocabulary,
    complete_rows,
    with_split,
)
from reelyard.models.reading import read_scorable, read_split
from reelyard.models.trees import TrainingSet
from reelyard.operators.frames import materialize, all_not_null
from reelyard.schemas import CATEGORY_FEATURES, FEATURES, NUMBER_FEATURES
from reelyard.sources.inputs import Inputs, read_inputs


def _select_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    return predictions.filter(all_not_null("prediction")).select(
        *ROW_KEY, "holdout", *columns
    )


def holdout_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split the labelled movies deterministically into about 90% training and 10% holdout."""
    return with_split(read_labelled(spark, inputs)).select(
        *ROW_KEY, "imdbid", "rating", "bucket", "holdout"
    )


def category_vocabulary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the distinct values of the five categorical features with their codes."""
    return build_vocabulary(read_labelled(spark, inputs, *FEATURES))


def tree_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Encode each complete labelled movie as a label and seven numeric features."""
    split_df = read_split(spark, inputs)
    encoded = CategoryEncoder(build_vocabulary(split_df)).encode(
        complete_rows(split_df)
    )
    return encoded.select(*ROW_KEY, "rating", *CODES, *NUMBER_FEATURES, "holdout")


def bayes_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Encode all labelled movies, including incomplete ones, as a label and five category codes."""
    split_df = read_split(spark, inputs)
    return (
        CategoryEncoder(build_vocabulary(split_df))
        .encode(split_df)
        .select(*ROW_KEY, "rating", *CODES, "holdout")
    )


def scoring_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Encode the upcoming movies with the training vocabularies."""
    encoded = CategoryEncoder(category_vocabulary(spark, inputs)).encode(
        read_scorable(spark, inputs)
    )
    return encoded.select("movie_title", *CODES, *NUMBER_FEATURES)


def feature_relevance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure each categorical column's association with the rating, including `country`, which the models don't use."""
    return diagnostics.compute_rating_association(
        read_split(spark, inputs, "country"), [*CATEGORY_FEATURES, "country"]
    )


def upcoming_category_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the drift in category distributions between the labelled and upcoming movies."""
    return diagnostics.compute_category_drift(
        read_labelled(spark, inputs, *FEATURES), read_upcoming(spark, inputs, *FEATURES)
    )


def decision_tree_predictions(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return the actual rating and decision tree prediction for each complete labelled movie."""
    split_df = read_split(spark, inputs)
    tree = TrainingSet.of_split(split_df, min_rows).fit_tree()
    return _select_predictions(
        tree.predict(complete_rows(split_df)), "rating", "prediction"
    )


def random_forest_predictions(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return the actual rating and random forest prediction for each complete labelled movie."""
    split_df = read_split(spark, inputs)
    forest = TrainingSet.of_split(split_df, min_rows).fit_forest()
    return _select_predictions(
        forest.predict(complete_rows(split_df)), "rating", "prediction"
    )


def mean_rating_regression(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return the unrounded mean rating and regression forest prediction for each complete labelled movie."""
    split_df = read_split(spark, inputs)
    predictions = TrainingSet.of_split(split_df, min_rows).estimate_means(
        complete_rows(split_df)
    )
    return _select_predictions(predictions, "mean_rating", "prediction")


def naive_bayes_parameters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the class priors and feature weights of multinomial naive Bayes."""
    return bayes.multinomial_parameters(bayes_features(spark, inputs))


def naive_bayes_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the actual rating and multinomial naive Bayes prediction for each labelled movie."""
    encoded = materialize(bayes_features(spark, inputs))
    return _select_predictions(
        bayes.predict_multinomial(encoded), "rating", "prediction"
    )


def categorical_bayes_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the actual rating and categorical naive Bayes prediction for each labelled movie."""
    split_df = read_split(spark, inputs)
    encoder = CategoryEncoder(build_vocabulary(split_df))
    predictions = bayes.predict_categorical(
        materialize(encoder.encode(split_df)), list(encoder.sizes.values())
    )
    return _select_predictions(predictions, "rating", "prediction", "probability")


def compare_models(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Compare the holdout accuracy of the decision tree, random forest and naive Bayes models."""
    return evaluation.accuracy_table(
        evaluation.run_model_comparison(read_split(spark, inputs), min_rows).outcomes
    )


def confusion_matrices(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return the holdout confusion matrix for each of the three models."""
    return evaluation.confusion_table(
        evaluation.run_model_comparison(read_split(spark, inputs), min_rows).outcomes
    )


def forest_calibration(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Report the random forest's probability calibration as holdout accuracy per confidence level."""
    split_df = read_split(spark, inputs)
    forest = TrainingSet.of_split(split_df, min_rows).fit_forest()
    return evaluation.calibration_table(
        forest.predict(complete_rows(split_df).filter("holdout"))
    )


def tune_forest(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Tune the random forest's depth and number of trees by cross-validation on the training rows."""
    return evaluation.cross_validate(read_split(spark, inputs), min_rows)


def backtest_by_year(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Backtest the random forest's accuracy by training on earlier movies and evaluating on a later year."""
    return evaluation.backtest(read_split(spark, inputs, "title_year"), min_rows)


def decision_tree_nodes(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return the fitted decision tree as a table of rules."""
    split_df = read_split(spark, inputs)
    return inspection.extract_tree_rules(
        TrainingSet.of_split(split_df, min_rows).fit_tree(), build_vocabulary(split_df)
    )


def forest_feature_importance(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Rank the seven features by random forest feature importance."""
    return inspection.compute_feature_importance(
        spark, TrainingSet.of_split(read_split(spark, inputs), min_rows).fit_forest()
    )


def forest_category_usage(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Report which directors, actors and other categories the forest splits on, and which it pools as rare."""
    split_df = read_split(spark, inputs)
    return inspection.compute_category_usage(
        TrainingSet.of_split(split_df, min_rows).fit_forest(), split_df
    )


def estimate_missing_budgets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a budget for every released and upcoming movie, imputing missing values from its other metadata."""
    return budgets.estimate_budgets(
        *read_inputs(spark, inputs, "movie_metadata", "upcoming_movies")
    )


def explain_predictions(
    spark: SparkSession, inputs: Inputs, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return each feature's contribution, in stars, to each upcoming movie's prediction."""
    forest = TrainingSet.of_split(read_split(spark, inputs), min_rows).fit_forest()
    return inspection.explain(forest, read_scorable(spark, inputs))
