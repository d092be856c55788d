"""Categorical feature diagnostics: association with ratings, and drift between training and upcoming movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, sqrt, try_divide, when

from reelyard.models.features import complete_rows, unpivot_features
from reelyard.operators.frames import (
    materialize_with_metrics,
    alias_columns,
    union_all,
    add_missing_keys,
)
from reelyard.schemas import CATEGORY_FEATURES


def compute_rating_association(labelled: DataFrame, features: list[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each feature and the rating, over the complete rows.

    There are at most six classes, so each row of the contingency table needs only a few counts.
    """
    complete_df = complete_rows(labelled)
    class_counts = dict(complete_df.groupBy("rating").count().collect())
    total = sum(class_counts.values())

    deviation = lit(0.0)
    for rating, count in sorted(class_counts.items()):
        expected = F.count("*") * (count / total)
        deviation += (count_if(col("rating") == rating) - expected) ** 2 / expected
    grouped = complete_df.unpivot("rating", features, "feature", "value").groupBy(
        "feature", "value"
    )

    min_dof = least(F.count("*"), lit(len(class_counts))) - 1
    chi_square = when(min_dof > 0, F.sum("deviation"))
    cramers_v = sqrt(try_divide(chi_square, min_dof * total))
    metrics = alias_columns(
        categories=F.count("*"), classes=lit(len(class_counts)), chi_square=chi_square
    )
    report = (
        grouped.agg(deviation.alias("deviation"))
        .groupBy("feature")
        .agg(*metrics, cramers_v.alias("cramers_v"))
    )
    return add_missing_keys(
        report, "feature", features, zeros=["categories", "classes"]
    )


def compute_category_drift(labelled: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Per feature, count upcoming rows and values unseen in training and compute the total variation `distance`."""
    datasets = [
        complete_rows(movies).select(*CATEGORY_FEATURES, lit(is_new).alias("is_new"))
        for movies, is_new in ((labelled, False), (upcoming, True))
    ]
    counts = {"old": count_if(~col("is_new")), "new": count_if("is_new")}
    combined, totals = materialize_with_metrics(union_all(*datasets), **counts)
    value_counts = (
        unpivot_features(combined, "is_new")
        .groupBy("feature", "value")
        .agg(*alias_columns(**counts))
    )

    old_share, new_share = (
        try_divide(column, lit(totals[column])) for column in counts
    )
    is_unseen = col("old") == 0
    report = value_counts.groupBy("feature").agg(
        *alias_columns(
            upcoming_rows=F.sum("new"), unseen_rows=F.sum(when(is_unseen, col("new")))
        ),
        *alias_columns(
            unseen_values=count_if(is_unseen),
            distance=F.sum(F.abs(old_share - new_share)) / 2,
        ),
    )
    return add_missing_keys(
        report,
        "feature",
        CATEGORY_FEATURES,
        zeros=["upcoming_rows", "unseen_rows", "unseen_values"],
    )
