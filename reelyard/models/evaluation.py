"""Model evaluation: holdout accuracy, confusion matrices, cross-validation and backtests."""

from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from reelyard.models.bayes import predict_multinomial
from reelyard.models.features import (
    CODES,
    MIN_CATEGORY_ROWS,
    CategoryEncoder,
    build_vocabulary,
    compute_category_totals,
    complete_rows,
    training_rows,
)
from reelyard.models.trees import RatingModel, TrainingSet
from reelyard.operators.frames import (
    literal_table,
    materialize,
    alias_columns,
    all_not_null,
    union_all,
    add_missing_keys,
)
from reelyard.ratings.stars import STAR_CLASSES
from reelyard.session import run_concurrently

MODELS = ["decision_tree", "random_forest", "naive_bayes"]


class ModelComparison(NamedTuple):
    """The fitted random forest, and each model's `row_count` grouped by holdout, rating and prediction."""

    forest: RatingModel
    outcomes: DataFrame


class Score(NamedTuple):
    """Test set size (`rows`) and correct predictions by the model (`correct`) and the majority baseline (`guessed`)."""

    rows: int
    correct: int
    guessed: int

    @property
    def shares(self) -> tuple[float | None, float | None]:
        """Model accuracy and baseline accuracy."""
        return (
            (self.correct / self.rows, self.guessed / self.rows)
            if self.rows
            else (None, None)
        )


def run_model_comparison(
    split_df: DataFrame, min_rows: int = MIN_CATEGORY_ROWS
) -> ModelComparison:
    """Fit the three models concurrently. The tree models use only complete rows; naive Bayes uses all rows.

    The input should be materialized. Category totals are computed once and joined once per model family.
    """
    spark = split_df.sparkSession
    complete_df = complete_rows(split_df)
    totals = materialize(
        compute_category_totals(complete_df, when(~col("holdout"), col("rating")))
    )

    def fit_trees() -> tuple[RatingModel, RatingModel, DataFrame]:
        examples = TrainingSet(training_rows(complete_df), min_rows, totals)
        tree, forest = run_concurrently(spark, [examples.fit_tree, examples.fit_forest])
        return tree, forest, examples.with_holdout(complete_df.filter("holdout"))

    def predict_naive_bayes() -> DataFrame:
        codes = CategoryEncoder(build_vocabulary(split_df, totals)).encode(split_df)
        return predict_multinomial(
            materialize(codes.select("holdout", "rating", *CODES))
        )

    (tree, forest, encoded), bayes_predictions = run_concurrently(
        spark, [fit_trees, predict_naive_bayes]
    )
    predictions = zip(
        MODELS, [tree.predict(encoded), forest.predict(encoded), bayes_predictions]
    )
    group_columns = ["holdout", "rating", "prediction"]
    combined = union_all(
        *(
            df.select(lit(model).alias("model"), *group_columns)
            for model, df in predictions
        )
    )
    return ModelComparison(
        forest,
        combined.groupBy("model", *group_columns).agg(count("*").alias("row_count")),
    )


def accuracy_table(outcomes: DataFrame) -> DataFrame:
    """Compute each model's holdout accuracy and the `baseline` of always predicting its majority training class."""
    holdout = col("holdout")
    filters = {
        "training": ~holdout,
        "held": holdout,
        "right": holdout & (col("prediction") == col("rating")),
    }
    per_class = outcomes.groupBy("model", "rating").agg(
        *(
            F.sum(when(condition, col("row_count")).otherwise(0)).alias(name)
            for name, condition in filters.items()
        )
    )
    test_count = when(F.sum("training") > 0, F.sum("held"))
    baseline_correct = max_by("held", struct("training", -col("rating")))
    per_model = per_class.groupBy("model").agg(
        *alias_columns(
            training_rows=F.sum("training"),
            holdout_rows=F.sum("held"),
            correct=F.sum("right"),
        ),
        F.round(try_divide(F.sum("right"), test_count), 4).alias("accuracy"),
        F.round(try_divide(baseline_correct, test_count), 4).alias("baseline"),
    )
    return add_missing_keys(
        per_model, "model", MODELS, zeros=["training_rows", "holdout_rows", "correct"]
    )


def confusion_table(outcomes: DataFrame) -> DataFrame:
    """Build each model's confusion matrix on the holdout set, including zero-count cells."""
    holdout_df = outcomes.filter("holdout and prediction is not null").drop("holdout")
    zeros = literal_table(
        outcomes.sparkSession,
        product(MODELS, STAR_CLASSES, STAR_CLASSES, [0]),
        holdout_df.schema,
    )
    matrix = (
        holdout_df.union(zeros)
        .groupBy("model", "rating", "prediction")
        .agg(F.sum("row_count").alias("row_count"))
    )
    with_totals = matrix.withColumn(
        "rating_rows", F.sum("row_count").over(Window.partitionBy("model", "rating"))
    )
    return with_totals.withColumn("share", try_divide("row_count", "rating_rows"))


def calibration_table(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Bin predictions by the probability of the predicted class and compute the accuracy of each bin."""
    confidence = array_max("probabilities")
    bin_start = (
        least(floor(confidence * num_bins), lit(num_bins - 1)) / num_bins
    ).alias("confidence_from")
    error = F.abs(col("prediction") - col("rating"))
    return (
        predictions.filter(all_not_null("prediction"))
        .groupBy(bin_start)
        .agg(
            *alias_columns(row_count=count("*"), mean_confidence=avg(confidence)),
            *alias_columns(
                accuracy=avg((error == 0).cast("int")),
                within_one_star=avg((error <= 1).cast("int")),
            ),
        )
    )


def _score_forest(examples: TrainingSet, test: DataFrame, *settings: int) -> Score:
    if not examples.size:
        return Score(0, 0, 0)
    correct_counts = [
        count_if(col("rating") == pred)
        for pred in (col("prediction"), examples.commonest_class)
    ]
    return Score(
        *examples.fit_forest(*settings)
        .predict(test)
        .agg(count("*"), *correct_counts)
        .first()
    )


def cross_validate(
    split_df: DataFrame,
    min_rows: int = MIN_CATEGORY_ROWS,
    depths: tuple[int, ...] = (4, 8, 12),
    tree_counts: tuple[int, ...] = (6, 18),
    num_folds: int = 3,
) -> DataFrame:
    """Compute cross-validated random forest accuracy for each depth and tree count, excluding holdout rows."""
    spark = split_df.sparkSession
    df = training_rows(complete_rows(split_df))
    fold_masks = [col("bucket") % num_folds == fold for fold in range(num_folds)]
    training_sets = run_concurrently(
        spark, [partial(TrainingSet, df.filter(~mask), min_rows) for mask in fold_masks]
    )

    param_grid = sorted(product(depths, tree_counts))
    trials = [
        partial(_score_forest, examples, df.filter(mask), *params)
        for params in param_grid
        for examples, mask in zip(training_sets, fold_masks)
    ]
    fold_scores = run_concurrently(spark, trials)
    scores = [
        Score(*map(sum, zip(*fold_scores[i : i + num_folds])))
        for i in range(0, len(trials), num_folds)
    ]

    best_index = max(range(len(param_grid)), key=lambda i: scores[i].correct)
    report = [
        (*param_grid[i], score.rows, *score.shares, i == best_index)
        for i, score in enumerate(scores)
    ]
    schema = "max_depth int, num_trees int, validated_rows bigint, accuracy double, baseline double, best boolean"
    return literal_table(spark, report, schema)


def backtest(
    labelled: DataFrame, min_rows: int = MIN_CATEGORY_ROWS, num_years: int = 3
) -> DataFrame:
    """For each of the latest release years, compute the accuracy of a random forest trained only on earlier years."""
    spark = labelled.sparkSession
    df = complete_rows(labelled)
    year = col("title_year")
    latest_years = [
        row.title_year
        for row in df.select(year).distinct().orderBy(year.desc()).take(num_years + 1)
    ]

    def evaluate_year(test_year: int) -> tuple:
        examples = TrainingSet(df.filter(year < test_year), min_rows)
        score = _score_forest(examples, df.filter(year == test_year))
        return test_year, examples.size, score.rows, *score.shares

    report = run_concurrently(
        spark, [partial(evaluate_year, test_year) for test_year in latest_years[:-1]]
    )
    schema = "title_year int, training_rows bigint, test_rows bigint, accuracy double, baseline double"
    return literal_table(spark, report, schema)
