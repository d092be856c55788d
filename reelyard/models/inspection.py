"""Inspect fitted tree models: decision rules, feature importances and per-prediction feature contributions.

A tree of depth 8 has at most 511 nodes regardless of the training data, so trees are traversed on the driver.
"""

from collections.abc import Iterator

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count_if,
    get,
    inline,
    isnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    zip_with,
)

from reelyard.functions.lists import literal_array
from reelyard.models.features import CODES, complete_rows, unpivot_features
from reelyard.models.trees import RatingModel
from reelyard.operators.frames import literal_table, alias_columns
from reelyard.schemas import CATEGORY_FEATURES, DOUBLE, FEATURES, INT, TEXT, struct
from reelyard.sources.paths import new_scratch_path

Tree = dict[int, Row]
ROOT = 0

EXPLANATION_SCHEMA = struct(
    movie_title=TEXT,
    feature=TEXT,
    value=TEXT,
    contribution=DOUBLE,
    base_rating=DOUBLE,
    expected_rating=DOUBLE,
    rating=INT,
)


def _read_trees(spark: SparkSession, model: RatingModel) -> list[Tree]:
    """Return each tree's nodes keyed by ID. PySpark only exposes them through a saved model's Parquet data."""
    if model.classifier is None:
        return []
    model_path = new_scratch_path(spark)
    model.classifier.write().session(spark).save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data")
    trees: dict[int, Tree] = {}
    for row in nodes_df.collect():
        tree_id, node = (row.treeID, row.nodeData) if "treeID" in row else (0, row)
        trees.setdefault(tree_id, {})[node.id] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def _is_leaf(node: Row) -> bool:
    return node.leftChild < 0


def extract_tree_rules(model: RatingModel, vocabulary: DataFrame) -> DataFrame:
    """Return one row per decision tree node. Node n has children 2n (left) and 2n + 1 (right).

    Numeric values up to `threshold` and vocabulary codes in `left_codes` go to the left child. The branch
    containing the pooled and unseen categories is always reported as the right child.
    """
    spark = vocabulary.sparkSession
    classes = model.encoding.classes
    target_encoder = model.encoding.means
    nodes, category_splits = [], []
    for tree in _read_trees(spark, model):
        stack = [(1, tree[ROOT])]
        while stack:
            node_id, node = stack.pop()
            feature = threshold = None
            if not _is_leaf(node):
                feature = FEATURES[node.split.featureIndex]
                split_values = node.split.leftCategoriesOrThreshold
                left = tree[node.leftChild]
                right = tree[node.rightChild]
                if feature in CATEGORY_FEATURES:
                    category_splits.append((node_id, feature, split_values[0]))
                    left, right = (
                        (right, left)
                        if target_encoder.overall <= split_values[0]
                        else (left, right)
                    )
                else:
                    threshold = split_values[0]
                stack += [(2 * node_id, left), (2 * node_id + 1, right)]
            depth = node_id.bit_length() - 1
            nodes.append(
                (
                    node_id,
                    depth,
                    feature,
                    threshold,
                    node.rawCount,
                    classes[int(node.prediction)],
                )
            )

    splits = broadcast(
        literal_table(spark, category_splits, "node_id int, feature string, cut double")
    )
    node_categories = vocabulary.join(
        target_encoder.lookup.table, ["feature", "value"]
    ).join(splits, "feature")
    left_codes = array_join(
        sort_array(collect_list("code")).cast("array<string>"), ","
    ).alias("left_codes")
    codes = (
        node_categories.filter(_is_split_from_pool(col("cut"), target_encoder.overall))
        .groupBy("node_id")
        .agg(left_codes)
    )
    schema = "node_id int, depth int, feature string, threshold double, training_rows bigint, prediction int"
    rules = literal_table(spark, nodes, schema).join(codes, "node_id", "left")
    rules = rules.replace(dict(zip(CATEGORY_FEATURES, CODES)), subset=["feature"])
    return rules.select(
        "node_id",
        "depth",
        "feature",
        "threshold",
        "left_codes",
        "training_rows",
        "prediction",
    )


def compute_category_usage(model: RatingModel, split_df: DataFrame) -> DataFrame:
    """Report whether each category in the complete rows is pooled and how many `splits` separate it from the pool."""
    target_encoder = model.encoding.means
    thresholds = [[] for _ in FEATURES]
    for tree in _read_trees(split_df.sparkSession, model):
        for node in tree.values():
            if not _is_leaf(node):
                thresholds[
                    node.split.featureIndex
                ] += node.split.leftCategoriesOrThreshold
    thresholds_by_feature = map_from_arrays(
        lit(FEATURES), literal_array(thresholds, "array<double>")
    )
    separating_splits = F.filter(
        thresholds_by_feature[col("feature")],
        lambda x: _is_split_from_pool(x, target_encoder.overall),
    )

    values = unpivot_features(complete_rows(split_df), "holdout").filter(
        lit(model.classifier is not None)
    )
    counts = values.groupBy("feature", "value").agg(
        count_if(~col("holdout")).alias("training_rows")
    )
    return counts.join(
        target_encoder.lookup.table, ["feature", "value"], "left"
    ).select(
        *counts.columns,
        *alias_columns(
            min_rows=lit(target_encoder.min_rows),
            pooled=isnull("mean"),
            splits=size(separating_splits),
        ),
    )


def _is_split_from_pool(threshold: Column, pooled_mean: float) -> Column:
    return (col("mean") <= threshold) != (lit(pooled_mean) <= threshold)


def compute_feature_importance(spark: SparkSession, model: RatingModel) -> DataFrame:
    """Rank features by their share of the Gini impurity decrease, averaged across trees."""
    importances = (
        model.classifier.featureImportances.toArray().tolist()
        if model.classifier
        else [0.0] * len(FEATURES)
    )
    ranked = sorted(zip(FEATURES, importances), key=lambda entry: (-entry[1], entry[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return literal_table(spark, rows, "feature string, importance double, rank int")


def explain(model: RatingModel, movies: DataFrame) -> DataFrame:
    """Return one row per complete movie and feature, with the contribution of the feature's `value` in stars.

    At each split on a movie's decision path, the change in mean training rating from parent to child is
    attributed to the split feature. `base_rating` plus the seven contributions therefore equals
    `expected_rating`, the mean rating weighted by class probability. `rating` is the most probable class.
    """
    spark = movies.sparkSession
    classes = model.encoding.classes
    if model.classifier is None:
        return literal_table(spark, [], EXPLANATION_SCHEMA)

    trees = _read_trees(spark, model)
    # With very few rows, a tree's bootstrap sample can be empty. Exclude such trees from the average.
    num_nonempty_trees = sum(any(tree[ROOT].impurityStats) for tree in trees) or 1
    base_rating = (
        sum(_node_mean_rating(tree[ROOT], classes) for tree in trees)
        / num_nonempty_trees
    )
    leaf_contributions = [
        list(_iter_leaf_contributions(tree, tree[ROOT], classes, [0.0] * len(FEATURES)))
        for tree in trees
    ]
    contribution_lookup = literal_array(leaf_contributions, "array<array<double>>")
    leaf_indices = vector_to_array("leaves").cast("array<int>")
    mean_contributions = aggregate(
        zip_with(
            contribution_lookup,
            leaf_indices,
            lambda leaves, leaf_index: get(leaves, leaf_index),
        ),
        lit([0.0] * len(FEATURES)),
        lambda totals, contributions: zip_with(
            totals, contributions, lambda acc, x: acc + x / num_nonempty_trees
        ),
    )

    scored = model.apply(movies).withColumn("contribution", mean_contributions)
    expected_rating = aggregate(
        "contribution", lit(base_rating), lambda acc, x: acc + x
    )
    values = array(*(col(feature).cast("string") for feature in FEATURES))
    return scored.select(
        "movie_title",
        inline(
            arrays_zip(
                *alias_columns(feature=lit(FEATURES), value=values), "contribution"
            )
        ),
        *alias_columns(
            base_rating=lit(base_rating),
            expected_rating=expected_rating,
            rating=col("prediction"),
        ),
    )


def _node_mean_rating(node: Row, classes: list[int]) -> float:
    return sum(rating * count for rating, count in zip(classes, node.impurityStats)) / (
        sum(node.impurityStats) or 1
    )


def _iter_leaf_contributions(
    tree: Tree, node: Row, classes: list[int], contributions: list[float]
) -> Iterator[list[float]]:
    """Yield the per-feature contributions along the path to each leaf, left to right to match Spark's leaf indices."""
    if _is_leaf(node):
        yield contributions
        return
    for child in (tree[node.leftChild], tree[node.rightChild]):
        child_contributions = list(contributions)
        child_contributions[node.split.featureIndex] += _node_mean_rating(
            child, classes
        ) - _node_mean_rating(node, classes)
        yield from _iter_leaf_contributions(tree, child, classes, child_contributions)
