"""Naive Bayes on category codes. Fitting is a single aggregation and prediction is a column expression."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    exp,
    get,
    lit,
    log1p,
    struct,
    try_divide,
)

from reelyard.models.features import CODES, FeatureLookup, training_rows
from reelyard.operators.frames import literal_table

TIE_MARGIN = 1e-9


class Parameter(NamedTuple):
    rating: int
    feature: str
    class_rows: int
    code_sum: int
    log_prior: float
    log_weight: float


def fit_multinomial(encoded: DataFrame) -> list[Parameter]:
    """Compute each class's log prior and per-feature log weights, with Laplace smoothing.

    This model is weak because it treats category codes as counts, unlike `predict_categorical`.
    """
    class_stats = sorted(
        training_rows(encoded)
        .groupBy("rating")
        .agg(F.count("*"), *map(F.sum, CODES))
        .collect()
    )
    log_priors = _log_priors({rating: count for rating, count, *_ in class_stats})
    return [
        Parameter(
            rating,
            code,
            count,
            total,
            log_priors[rating],
            math.log((total + 1) / (sum(totals) + len(CODES))),
        )
        for rating, count, *totals in class_stats
        for code, total in zip(CODES, totals)
    ]


def multinomial_parameters(encoded: DataFrame) -> DataFrame:
    schema = "rating int, feature string, class_rows bigint, code_sum bigint, log_prior double, log_weight double"
    return literal_table(encoded.sparkSession, fit_multinomial(encoded), schema)


def predict_multinomial(encoded: DataFrame) -> DataFrame:
    """Add `prediction`: the highest-scoring class (lowest class on ties), or null if there are no training rows."""
    scores: dict[int, Column] = {}
    for parameter in fit_multinomial(encoded):
        partial_score = scores.get(parameter.rating, lit(parameter.log_prior))
        scores[parameter.rating] = (
            partial_score + col(parameter.feature) * parameter.log_weight
        )
    return _with_best_class(encoded, scores, margin=0.0).drop("probability")


def predict_categorical(encoded: DataFrame, vocabulary_sizes: list[int]) -> DataFrame:
    """Add `prediction` and its `probability` using categorical naive Bayes."""
    train_df = training_rows(encoded)
    class_counts = dict(sorted(train_df.groupBy("rating").count().collect()))
    per_class = array(
        *(count_if(col("rating") == rating) for rating in class_counts)
    ).cast("array<bigint>")
    codes = train_df.unpivot("rating", CODES, "feature", "value")
    count_lookup = FeatureLookup(
        codes.groupBy("feature", "value").agg(per_class.alias("rows")), CODES, "rows"
    )

    joined = count_lookup.attach(encoded, [f"{code}_rows" for code in CODES])
    scores = {}
    for index, (rating, log_prior) in enumerate(_log_priors(class_counts).items()):
        intercept = log_prior - sum(
            math.log(class_counts[rating] + size + 1) for size in vocabulary_sizes
        )
        scores[rating] = intercept + sum(
            log1p(coalesce(get(f"{code}_rows", index), lit(0))) for code in CODES
        )
    return _with_best_class(joined, scores, TIE_MARGIN).select(
        *encoded.columns, "prediction", "probability"
    )


def _log_priors(class_counts: dict[int, int]) -> dict[int, float]:
    total = sum(class_counts.values()) + len(class_counts)
    return {
        rating: math.log((count + 1) / total) for rating, count in class_counts.items()
    }


def _with_best_class(
    df: DataFrame, scores: dict[int, Column], margin: float
) -> DataFrame:
    class_scores = array(
        *(struct(lit(rating), score) for rating, score in scores.items())
    )
    scored = df.withColumn(
        "classes", class_scores.cast("array<struct<rating: int, score: double>>")
    )
    max_score = col("best")
    top_classes = F.filter(
        "classes", lambda entry: entry["score"] >= max_score - margin
    )
    normalizer = aggregate(
        "classes", lit(0.0), lambda acc, entry: acc + exp(entry["score"] - max_score)
    )
    predicted = scored.withColumn("best", array_max("classes.score")).withColumn(
        "winner", array_min(top_classes)
    )
    probability = try_divide(exp(col("winner.score") - max_score), normalizer)
    return predicted.select(
        *df.columns,
        col("winner.rating").alias("prediction"),
        probability.alias("probability"),
    )
