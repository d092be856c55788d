"""Train/holdout splitting, categorical feature vocabularies and feature encoding.

Director and actor cardinality grows with the data, so vocabularies stay in DataFrames rather than driver-side lists.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from reelyard.functions.sampling import HOLDOUT_BUCKET, hash_bucket
from reelyard.operators.frames import (
    materialize,
    materialize_with_metrics,
    alias_columns,
    all_not_null,
)
from reelyard.operators.ordered import sum_before
from reelyard.operators.skew import HotKeys, fits_broadcast, row_bytes
from reelyard.schemas import CATEGORY_FEATURES, NUMBER_FEATURES

ROW_KEY = ["movieid", "movie_title"]
CODES = [
    "director_code",
    "actor_code",
    "language_code",
    "content_rating_code",
    "genres_code",
]

# Smoothing strength: each category is treated as having this many extra rows at the global mean.
PRIOR_ROWS = 5
# Categories with fewer training rows are pooled, because their mean would largely leak each row's own label.
MIN_CATEGORY_ROWS = 5


def with_split(labelled: DataFrame) -> DataFrame:
    """Add `bucket` and `holdout`. Both depend only on the IMDb ID, so duplicates of a film stay in the same split."""
    bucketed = labelled.withColumn("bucket", hash_bucket("imdbid"))
    return bucketed.withColumn("holdout", col("bucket") == HOLDOUT_BUCKET)


def complete_rows(movies: DataFrame) -> DataFrame:
    """Return rows with no missing features. Cleaned strings are never null, so only numeric features are checked."""
    return movies.filter(all_not_null(*NUMBER_FEATURES))


def training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(~col("holdout"))


def unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the categorical features into (feature, value) rows, so a single aggregation covers all five."""
    return df.unpivot(list(id_columns), CATEGORY_FEATURES, "feature", "value")


def compute_category_totals(df: DataFrame, training_rating: Column) -> DataFrame:
    """Per (feature, value), compute `row_count`, plus `rating_count` and `rating_sum` over the non-null ratings."""
    totals = alias_columns(
        row_count=count("*"), rating_count=count("rating"), rating_sum=F.sum("rating")
    )
    return (
        unpivot_features(df.withColumn("rating", training_rating), "rating")
        .groupBy("feature", "value")
        .agg(*totals)
    )


def build_vocabulary(labelled: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Return (feature, value, code, row_count) over the complete rows. Codes start at 0, in code point order.

    Pass the result of `compute_category_totals` for those rows as `totals` to avoid recomputing it.
    """
    totals = (
        compute_category_totals(complete_rows(labelled), lit(None))
        if totals is None
        else totals
    )
    indexed = sum_before(
        totals.select("feature", "value", "row_count"),
        ["feature"],
        ["value"],
        code=lit(1),
    )
    return indexed.select("feature", "value", col("code").cast("int"), "row_count")


class FeatureLookup:
    """A lookup table keyed by (feature, value). Sizes are measured once to choose each feature's join strategy."""

    def __init__(self, table: DataFrame, features: Sequence[str], entry_column: str):
        feature_masks = [col("feature") == feature for feature in features]
        self.table, metrics = materialize_with_metrics(
            table.select("feature", "value", entry_column),
            sizes=struct(*(count_if(mask) for mask in feature_masks)),
            bytes=struct(
                *(
                    F.sum(when(mask, row_bytes("value", entry_column)))
                    for mask in feature_masks
                )
            ),
        )
        self.sizes = dict(zip(features, metrics["sizes"]))
        self._large = [
            name
            for name, size in zip(features, metrics["bytes"])
            if not fits_broadcast(size or 0)
        ]

    def attach(self, df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
        """Left join each feature's lookup entries onto `df` as `output_columns`. Unmatched values get null."""
        if self._large:
            df = materialize(df)
            hot_keys = HotKeys(
                df.select(explode(array(*self._large)).alias("value")), ["value"]
            )
        for feature, name in zip(self.sizes, output_columns, strict=True):
            lookup_df = (
                self.table.filter(col("feature") == feature)
                .drop("feature")
                .toDF(feature, name)
            )
            if feature in self._large:
                df = hot_keys.on(feature).join(df, lookup_df, "left")
            else:
                df = df.join(broadcast(lookup_df), feature, "left")
        return df


class CategoryEncoder(FeatureLookup):
    """Replaces categories with integer codes. Out-of-vocabulary values are encoded as the vocabulary size."""

    def __init__(self, vocabulary: DataFrame):
        super().__init__(vocabulary, CATEGORY_FEATURES, "code")

    def encode(self, df: DataFrame) -> DataFrame:
        return (
            self.attach(df, CODES)
            .fillna(dict(zip(CODES, self.sizes.values())))
            .drop(*CATEGORY_FEATURES)
        )


class TargetEncoder(NamedTuple):
    """Encodes each category as its mean training rating, smoothed towards the global mean (`overall`).

    Supports any cardinality. Unseen categories and those with fewer than `min_rows` rows fall back to `overall`.
    """

    lookup: FeatureLookup
    overall: float
    min_rows: int

    @classmethod
    def fit(cls, totals: DataFrame, global_mean: float, min_rows: int) -> Self:
        """Fit the encoder from the result of `compute_category_totals` over the training ratings."""
        rating_count = col("rating_count")
        smoothed_mean = (col("rating_sum") + PRIOR_ROWS * global_mean) / (
            rating_count + PRIOR_ROWS
        )
        means = totals.filter(rating_count >= max(min_rows, 1)).withColumn(
            "mean", smoothed_mean
        )
        return cls(
            FeatureLookup(means, CATEGORY_FEATURES, "mean"), global_mean, min_rows
        )

    def attach(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return `df` joined to the category means, and a column expression for each encoded feature."""
        names = [f"{feature}_mean" for feature in self.lookup.sizes]
        return self.lookup.attach(df, names), [
            coalesce(name, lit(self.overall)) for name in names
        ]
