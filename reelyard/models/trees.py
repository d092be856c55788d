"""Decision tree and random forest models fitted with Spark ML.

Spark ML's native categorical splits need one bin per category, and director and actor cardinality grows with the
data. Categories are therefore target-encoded as their mean training rating. A threshold on that mean splits the
categories into two sets, as Spark ML would, and keeps the cost of a tree independent of cardinality.
"""

import json
import math
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, get, lit, rint

from reelyard.functions.lists import literal_array
from reelyard.functions.sampling import SEED
from reelyard.models.features import (
    MIN_CATEGORY_ROWS,
    ROW_KEY,
    TargetEncoder,
    FeatureLookup,
    compute_category_totals,
    complete_rows,
    training_rows,
)
from reelyard.operators.frames import materialize, alias_columns, union_all
from reelyard.ratings.stars import STAR_CLASSES, clip_to_scale
from reelyard.schemas import CATEGORY_FEATURES, FEATURES, NUMBER_FEATURES
from reelyard.sources import paths
from reelyard.sources.versions import SUCCESS_MARKER, VersionedFolder

MAX_DEPTH = 8
MAX_BINS = 32
NUM_TREES = 6
REGRESSION_TREES = 12

# Multiples of this step sum exactly in floating point, so task completion order can't affect tied splits.
MEAN_STEP = 1 / 64

ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 4


@dataclass(frozen=True)
class Encoding:
    """A model's feature and label encoding: target-encoded categories and zero-based class indices."""

    means: TargetEncoder
    classes: list[int]

    def with_features(self, movies: DataFrame) -> DataFrame:
        """Add the `features` vector. Its size is set in the metadata so Spark ML needs no job to infer it."""
        joined, mean_columns = self.means.attach(movies)
        vector = array_to_vector(
            array(*mean_columns, *NUMBER_FEATURES).cast("array<double>")
        )
        metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
        return joined.select(
            *movies.columns, vector.alias("features", metadata=metadata)
        )

    def label(self) -> Column:
        """Return the class index column. The class count is set in the metadata so Spark ML needs no pass to infer it."""
        class_index = (
            array_position(literal_array(self.classes, "int"), col("rating")) - 1
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(STAR_CLASSES)}}
        return class_index.cast("double").alias("label", metadata=metadata)

    def stars(self, class_index: Column) -> Column:
        return get(literal_array(self.classes, "int"), class_index.cast("int"))


@dataclass(frozen=True)
class RatingModel:
    """A fitted tree or forest with its encoding. `classifier` is None if the training set was empty."""

    encoding: Encoding
    classifier: Model | None

    def apply(self, movies: DataFrame) -> DataFrame:
        """Score complete rows, keeping all classifier output columns and converting `prediction` to a star rating.

        An existing `features` column is reused and must come from this model's encoding.
        """
        encoded = (
            movies
            if "features" in movies.columns
            else self.encoding.with_features(movies)
        )
        scored = self.classifier.transform(encoded)
        return scored.withColumn("prediction", self.encoding.stars(col("prediction")))

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add `prediction` and class `probabilities` to complete rows. Both are null if there is no classifier."""
        if self.classifier is None:
            column_types = {"prediction": "int", "probabilities": "array<double>"}
            return movies.withColumns(
                {
                    name: lit(None).cast(data_type)
                    for name, data_type in column_types.items()
                }
            )
        probabilities = F.slice(
            vector_to_array("probability"), 1, len(self.encoding.classes)
        )
        return self.apply(movies).select(
            *movies.columns, "prediction", probabilities.alias("probabilities")
        )


def save_forest(forest: RatingModel, folder: VersionedFolder) -> None:
    """Save the forest and its encoding as a new version. The previous version stays current until the write completes."""
    spark = folder.spark
    path = folder.next_version().path
    if forest.classifier is not None:
        forest.classifier.write().session(spark).save(f"{path}/classifier")
    lookup, global_mean, min_rows = forest.encoding.means
    lookup.table.write.parquet(f"{path}/category_means")
    metadata = {
        "classes": forest.encoding.classes,
        "overall": global_mean,
        "min_rows": min_rows,
    }
    paths.write_text_file(spark, f"{path}/encoding.json", json.dumps(metadata))
    paths.write_text_file(spark, f"{path}/{SUCCESS_MARKER}")


def load_forest(folder: VersionedFolder) -> RatingModel:
    if not folder.exists():
        raise FileNotFoundError(f"No model has been saved in {folder.path}")
    spark = folder.spark
    path = folder.current()[-1].path
    metadata = json.loads(paths.read_text_file(spark, f"{path}/encoding.json"))
    lookup = FeatureLookup(
        spark.read.parquet(f"{path}/category_means"), CATEGORY_FEATURES, "mean"
    )
    encoding = Encoding(
        TargetEncoder(lookup, metadata["overall"], metadata["min_rows"]),
        metadata["classes"],
    )
    reader = RandomForestClassificationModel.read().session(spark)
    return RatingModel(
        encoding, reader.load(f"{path}/classifier") if encoding.classes else None
    )


class TrainingSet:
    """Complete labelled rows, encoded once and reused across fits. The input should be materialized.

    Bootstrap sampling depends on each row's partition and position. Partitioning and sort order are therefore
    derived only from the row key and row count, which makes fits reproducible on any cluster and for any input order.

    Pass `totals`, the result of `compute_category_totals` on these rows' ratings, to avoid an extra scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_rows: int = MIN_CATEGORY_ROWS,
        totals: DataFrame | None = None,
    ):
        self.class_rows = dict(rows.groupBy("rating").count().collect())
        self.size = sum(self.class_rows.values())
        global_mean = sum(
            rating * count for rating, count in self.class_rows.items()
        ) / (self.size or 1)
        totals = (
            compute_category_totals(rows, col("rating")) if totals is None else totals
        )
        self.encoding = Encoding(
            TargetEncoder.fit(totals, global_mean, min_rows), sorted(self.class_rows)
        )
        self._examples = self._lay_out(rows) if self.size else None

    @classmethod
    def of_split(
        cls, split_df: DataFrame, min_rows: int = MIN_CATEGORY_ROWS
    ) -> "TrainingSet":
        """Build a training set from the complete, non-holdout rows."""
        return cls(training_rows(complete_rows(split_df)), min_rows)

    @property
    def commonest_class(self) -> int | None:
        """The majority-class baseline: the most frequent rating, with ties going to the lowest."""
        return min(
            self.class_rows,
            key=lambda rating: (-self.class_rows[rating], rating),
            default=None,
        )

    def fit_tree(self, max_depth: int = MAX_DEPTH) -> RatingModel:
        return self._fit(
            DecisionTreeClassifier(
                impurity="gini", maxDepth=max_depth, maxBins=MAX_BINS, seed=SEED
            )
        )

    def fit_forest(
        self, max_depth: int = MAX_DEPTH, num_trees: int = NUM_TREES
    ) -> RatingModel:
        forest = RandomForestClassifier(
            impurity="gini",
            maxDepth=max_depth,
            numTrees=num_trees,
            maxBins=MAX_BINS,
            seed=SEED,
            leafCol="leaves",
        )
        return self._fit(forest)

    def with_holdout(self, holdout_df: DataFrame) -> DataFrame:
        """Encode complete holdout rows and union them with the already encoded training rows as (holdout, rating, features)."""
        encoded = materialize(
            self.encoding.with_features(holdout_df).select(
                "holdout", "rating", "features"
            )
        )
        if self._examples is None:
            return encoded
        training_columns = alias_columns(
            holdout=lit(False), rating=self.encoding.stars(col("label"))
        )
        return union_all(encoded, self._examples.select(*training_columns, "features"))

    def estimate_means(self, movies: DataFrame) -> DataFrame:
        """Fit a regression forest to `mean_rating` and add its `prediction`, which is null if the training set is empty."""
        if self._examples is None:
            return movies.withColumn("prediction", lit(None).cast("double"))
        forest = RandomForestRegressor(
            labelCol="mean_rating",
            maxDepth=MAX_DEPTH,
            numTrees=REGRESSION_TREES,
            featureSubsetStrategy="0.5",
            bootstrap=False,
            maxBins=MAX_BINS,
            seed=SEED,
        )
        predictions = forest.fit(self._examples).transform(
            self.encoding.with_features(movies)
        )
        return predictions.select(
            *movies.columns, clip_to_scale(col("prediction")).alias("prediction")
        )

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        num_partitions = max(MIN_PARTITIONS, math.ceil(self.size / ROWS_PER_PARTITION))
        sorted_df = (
            self.encoding.with_features(rows)
            .repartition(num_partitions, *ROW_KEY)
            .sortWithinPartitions(*ROW_KEY)
        )
        columns = ["features", self.encoding.label()]
        if "mean_rating" in rows.columns:
            columns.append(
                (rint(col("mean_rating") / MEAN_STEP) * MEAN_STEP).alias("mean_rating")
            )
        return materialize(sorted_df.select(*columns))

    def _fit(self, classifier: Estimator) -> RatingModel:
        return RatingModel(
            self.encoding,
            None if self._examples is None else classifier.fit(self._examples),
        )
