"""Tests for tree model accuracy, determinism, holdout isolation and consistency with the evaluation reports."""

import math
import os
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from reelyard.metadata.sql import CLEAN_METADATA, CLEAN_UPCOMING, LABELLED
from reelyard.models import evaluation, queries, sql
from reelyard.models.bayes import predict_multinomial
from reelyard.models.features import (
    CODES,
    CategoryEncoder,
    build_vocabulary,
    complete_rows,
    with_split,
)
from reelyard.models.reading import read_split
from reelyard.models.trees import TrainingSet
from reelyard.plans import scoring
from reelyard.schemas import CATEGORY_FEATURES, FEATURES, NUMBER_FEATURES
from tests.helpers import (
    assert_same_rows,
    select_columns,
    collect_rows,
    run_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def large_inputs():
    """Return the path to a dataset large enough for meaningful holdout metrics."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def predictions(spark, large_inputs):
    return {
        "decision_tree": collect_rows(
            queries.decision_tree_predictions(spark, large_inputs)
        ),
        "random_forest": collect_rows(
            queries.random_forest_predictions(spark, large_inputs)
        ),
        "naive_bayes": run_sql(sql.NAIVE_BAYES_PREDICTIONS, large_inputs),
    }


@pytest.fixture(scope="module")
def stored_stars(spark, sample_inputs):
    return dict(scoring.train_and_score(spark, sample_inputs).collect())


def get_most_common_rating(rows):
    counts = Counter(row["rating"] for row in rows)
    return min(counts, key=lambda rating: (-counts[rating], rating))


def split_train_holdout(rows):
    return [
        [row for row in rows if row["holdout"] == is_holdout]
        for is_holdout in (False, True)
    ]


@pytest.mark.parametrize("model", ["decision_tree", "random_forest"])
def test_tree_models_outperform_majority_class_baseline(
    predictions, large_inputs, model
):
    columns = ["movieid", "movie_title", "holdout", "rating"]
    assert_same_rows(
        select_columns(predictions[model], *columns),
        select_columns(run_sql(sql.TREE_FEATURES, large_inputs), *columns),
    )
    majority_rating = get_most_common_rating(split_train_holdout(predictions[model])[0])
    for rows in split_train_holdout(predictions[model]):
        baseline = fmean(row["rating"] == majority_rating for row in rows)
        assert (
            fmean(row["prediction"] == row["rating"] for row in rows) > baseline + 0.15
        )


def test_model_comparison_and_confusion_matrices_match_predictions(
    spark, large_inputs, predictions
):
    accuracies, confusion_cells = [], []
    for model, rows in predictions.items():
        training, holdout = split_train_holdout(rows)
        counts, totals = Counter(
            (row["rating"], row["prediction"]) for row in holdout
        ), Counter(row["rating"] for row in holdout)
        correct = sum(counts[rating, rating] for rating in totals)
        accuracies.append(
            {
                "model": model,
                "training_rows": len(training),
                "holdout_rows": len(holdout),
                "correct": correct,
            }
            | {
                "accuracy": round(correct / len(holdout), 4),
                "baseline": round(
                    totals[get_most_common_rating(training)] / len(holdout), 4
                ),
            }
        )
        confusion_cells += [
            {
                "model": model,
                "rating": rating,
                "prediction": prediction,
                "row_count": counts[rating, prediction],
            }
            | {
                "rating_rows": totals[rating],
                "share": (
                    counts[rating, prediction] / totals[rating]
                    if totals[rating]
                    else None
                ),
            }
            for rating in range(6)
            for prediction in range(6)
        ]
    assert_same_rows(queries.compare_models(spark, large_inputs), accuracies)
    assert_same_rows(queries.confusion_matrices(spark, large_inputs), confusion_cells)


def test_traversing_tree_nodes_reproduces_predictions(spark, large_inputs, predictions):
    nodes = {
        node.node_id: node
        for node in queries.decision_tree_nodes(spark, large_inputs).collect()
    }
    class_counts = defaultdict(Counter)
    predicted_rows = []
    for row in run_sql(sql.TREE_FEATURES, large_inputs):
        node = nodes[1]
        class_counts[1][row["rating"]] += not row["holdout"]
        while node.feature:
            value = row[node.feature]
            go_left = (
                value <= node.threshold
                if node.left_codes is None
                else str(value) in node.left_codes.split(",")
            )
            node = nodes[2 * node.node_id + (not go_left)]
            class_counts[node.node_id][row["rating"]] += not row["holdout"]
        predicted_rows.append(row | {"prediction": node.prediction})

    assert_same_rows(
        select_columns(predicted_rows, *predictions["decision_tree"][0]),
        predictions["decision_tree"],
    )
    for node in nodes.values():
        assert node.training_rows == class_counts[node.node_id].total()
        assert class_counts[node.node_id][node.prediction] == max(
            class_counts[node.node_id].values()
        )
        assert 2**node.depth <= node.node_id < 2 ** (node.depth + 1) <= 512


@pytest.mark.parametrize("large", [False, True])
def test_tree_models_learn_high_cardinality_categories(spark, request, large):
    """The rating depends only on the director, of which there are 200 with equal frequency."""
    if large:
        request.getfixturevalue("as_if_large")
    columns = dict.fromkeys(CATEGORY_FEATURES, lit("")) | dict.fromkeys(
        NUMBER_FEATURES, F.hash("id")
    )
    columns |= dict.fromkeys(["movieid", "imdbid", "movie_title"], col("id"))
    columns |= {
        "director_name": (col("id") % 200).cast("string"),
        "rating": pmod(F.hash(col("id") % 200), 5) + 1,
    }
    split_df = with_split(spark.range(4_000).withColumns(columns))
    training_set = TrainingSet.of_split(split_df)
    for model in (training_set.fit_tree(), training_set.fit_forest()):
        assert (
            fmean(
                row.prediction == row.rating
                for row in model.predict(split_df.filter("holdout")).collect()
            )
            > 0.95
        )


def test_only_rare_categories_are_pooled(spark, large_inputs):
    train_counts = Counter()
    for row in run_sql(
        f"FROM ({LABELLED}) JOIN ({sql.TREE_FEATURES}) USING (movieid, movie_title)",
        large_inputs,
    ):
        train_counts.update(
            {
                (feature, row[feature]): int(not row["holdout"])
                for feature in CATEGORY_FEATURES
            }
        )
    usage = queries.forest_category_usage(spark, large_inputs, min_rows=3).collect()
    assert {row[:2]: row[2:5] for row in usage} == {
        key: (count, 3, count < 3) for key, count in train_counts.items()
    }
    assert not any(row.splits for row in usage if row.pooled)
    assert (
        fmean(
            row.splits > 0
            for row in usage
            if row.feature == "director_name" and not row.pooled
        )
        > 0.8
    )


def test_estimated_budgets_outperform_constant_imputation(spark, large_inputs):
    movies = queries.estimate_missing_budgets(spark, large_inputs).collect()
    source_rows = {
        "metadata": run_sql(CLEAN_METADATA, large_inputs),
        "upcoming": run_sql(CLEAN_UPCOMING, large_inputs),
    }
    titles = [
        (source, row["movie_title"])
        for source, rows in source_rows.items()
        for row in rows
    ]
    assert sorted(movie[:2] for movie in movies) == sorted(titles)
    assert all(
        movie.budget == (movie.known_budget or math.floor(movie.estimate + 0.5)) > 0
        for movie in movies
    )
    assert (
        fmean(
            movie.known_budget is None for movie in movies if movie.source == "upcoming"
        )
        > 0.5
    )
    holdout = [
        movie
        for movie in movies
        if movie.source == "metadata" and movie.holdout and movie.known_budget
    ]
    log_mse = fmean(
        math.log(movie.estimate / movie.known_budget) ** 2 for movie in holdout
    )
    assert log_mse < 0.85**2 * fmean(
        math.log(4_500_000 / movie.known_budget) ** 2 for movie in holdout
    )


def test_missing_budgets_are_imputed_from_single_known_budget(spark, tmp_path):
    released = [
        {"line_no": n, "movie_title": f"Film {n}", "budget": raw}
        for n, raw in enumerate(["700", "0", None])
    ]
    inputs = write_inputs(
        tmp_path,
        movie_metadata=released,
        upcoming_movies=[released[0] | {"budget": "9"}],
    )
    movies = sorted(queries.estimate_missing_budgets(spark, inputs).collect())
    assert [movie.budget for movie in movies] == [700, 700, 700, 9]


def test_high_confidence_predictions_are_more_accurate(
    spark, large_inputs, predictions
):
    buckets = sorted(queries.forest_calibration(spark, large_inputs).collect())
    _, holdout = split_train_holdout(predictions["random_forest"])
    correct = sum(row["prediction"] == row["rating"] for row in holdout)
    assert sum(bucket.row_count for bucket in buckets) == len(holdout)
    assert sum(
        bucket.row_count * bucket.accuracy for bucket in buckets
    ) == pytest.approx(correct)
    assert all(
        0 <= bucket.mean_confidence - bucket.confidence_from <= 0.1 + 1e-9
        for bucket in buckets
    )
    large_buckets = [bucket for bucket in buckets if bucket.row_count >= 50]
    assert large_buckets[0].accuracy < large_buckets[-1].accuracy


def test_feature_importances(spark, large_inputs):
    ranked = (
        queries.forest_feature_importance(spark, large_inputs).orderBy("rank").collect()
    )
    assert {row.feature for row in ranked} == set(FEATURES) and ranked[
        0
    ].feature == "budget"
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert [row.importance for row in ranked] == sorted(
        (row.importance for row in ranked), reverse=True
    )


def test_regression_outperforms_mean_baseline(spark, large_inputs):
    training, holdout = split_train_holdout(
        collect_rows(queries.mean_rating_regression(spark, large_inputs))
    )
    training_mean = fmean(row["mean_rating"] for row in training)
    for rows in (training, holdout):
        mse = fmean((row["prediction"] - row["mean_rating"]) ** 2 for row in rows)
        assert mse < 0.6**2 * fmean(
            (training_mean - row["mean_rating"]) ** 2 for row in rows
        )


def test_forest_is_independent_of_row_order_and_holdout_labels(spark, sample_inputs):
    split_df = read_split(spark, sample_inputs)
    altered_df = split_df.repartition(3).withColumn(
        "rating", when(col("holdout"), 1).otherwise(col("rating"))
    )
    first_df, second_df = (
        TrainingSet.of_split(df).fit_forest().predict(complete_rows(split_df))
        for df in (split_df, altered_df)
    )
    assert_same_rows(first_df, second_df, tolerance=0)


def test_regression_is_independent_of_row_order_and_holdout_targets(
    spark, sample_inputs
):
    split_df = read_split(spark, sample_inputs)
    altered_df = split_df.repartition(3).withColumn(
        "mean_rating", when(~col("holdout"), col("mean_rating"))
    )
    first_df, second_df = (
        TrainingSet.of_split(df).estimate_means(complete_rows(split_df))
        for df in (split_df, altered_df)
    )
    assert_same_rows(first_df, second_df, tolerance=0)


@pytest.mark.parametrize("classes", [{2, 4}, {5}])
def test_models_predict_only_classes_seen_in_training(spark, odd_inputs, classes):
    rating = when(col("movieid") % 2 == 0, min(classes)).otherwise(max(classes))
    split_df = read_split(spark, odd_inputs).withColumn("rating", rating)
    assert {
        row.prediction
        for row in evaluation.run_model_comparison(split_df).outcomes.collect()
    } == classes


def test_train_and_score_reads_labelled_movies_once(spark, odd_inputs, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        scoring,
        "with_split",
        lambda df: with_split(df.mapInArrow(count_rows, df.schema)),
    )
    scoring.train_and_score(spark, odd_inputs)
    assert rows_read.value == len(run_sql(LABELLED, odd_inputs))


@pytest.mark.parametrize("min_rows", [0, 5])
def test_model_comparison_matches_separately_fitted_models(spark, odd_inputs, min_rows):
    """The input includes duplicate rows, null directors and a language that appears only in the holdout set."""
    overrides = {
        "director_name": when(col("movieid") % 3 > 0, col("director_name")),
        "language": when(col("holdout"), "Unheard").otherwise(col("language")),
    }
    split_df = read_split(spark, odd_inputs).withColumns(overrides)
    split_df = split_df.union(split_df.filter("movieid % 4 = 0"))
    training_set = TrainingSet.of_split(split_df, min_rows)
    comparison = evaluation.run_model_comparison(split_df, min_rows)
    expected_dfs = [
        model.predict(complete_rows(split_df))
        for model in (training_set.fit_tree(), training_set.fit_forest())
    ]
    expected_dfs.append(
        predict_multinomial(
            CategoryEncoder(build_vocabulary(split_df)).encode(split_df)
        )
    )
    assert {row[:4]: row.row_count for row in comparison.outcomes.collect()} == Counter(
        (model, row.holdout, row.rating, row.prediction)
        for model, df in zip(evaluation.MODELS, expected_dfs)
        for row in df.collect()
    )
    assert_same_rows(
        comparison.forest.encoding.means.lookup.table,
        training_set.encoding.means.lookup.table,
        tolerance=0,
    )


@pytest.mark.parametrize("size", [1, 3])
def test_models_train_on_tiny_dataset_with_unique_categories(spark, tmp_path, size):
    movie_ids = range(1, size + 1)
    metadata_rows = [
        dict.fromkeys([*FEATURES, "movie_title"], str(n))
        | {"line_no": n, "movie_imdb_link": f"/tt{n}/x"}
        for n in movie_ids
    ]
    inputs = write_inputs(
        tmp_path,
        movies=[(n,) for n in movie_ids],
        links=[(n, str(n)) for n in movie_ids],
        ratings=[(1, n, 4.0) for n in movie_ids],
        movie_metadata=metadata_rows,
        upcoming_movies=metadata_rows[:1],
    )
    assert scoring.score_with_saved_forest(spark, inputs).collect() == [
        ("1", 4, 1.0, True)
    ]
    assert queries.decision_tree_nodes(spark, inputs).select(
        "node_id", "prediction"
    ).collect() == [(1, 4)]
    assert {
        row.expected_rating
        for row in queries.explain_predictions(spark, inputs).collect()
    } == {4.0}
    assert {
        row.prediction
        for row in queries.mean_rating_regression(spark, inputs).collect()
    } == {4.0}


def test_naive_bayes_breaks_ties_by_lowest_class(spark):
    tied_df = spark.range(2).select(
        (4 - col("id")).cast("int").alias("rating"), lit(False).alias("holdout")
    )
    predictions_df = predict_multinomial(
        tied_df.withColumns(dict.fromkeys(CODES, lit(3)))
    )
    assert [row.prediction for row in predictions_df.collect()] == [3, 3]


def test_cross_validation(spark, sample_inputs):
    keys = {
        (row["movieid"], row["movie_title"])
        for row in run_sql(sql.TREE_FEATURES, sample_inputs)
        if not row["holdout"]
    }
    rows = [
        row
        for row in run_sql(sql.HOLDOUT_SPLIT, sample_inputs)
        if (row["movieid"], row["movie_title"]) in keys
    ]
    majority_ratings = [
        get_most_common_rating([row for row in rows if row["bucket"] % 3 != fold])
        for fold in range(3)
    ]
    baseline = fmean(
        row["rating"] == majority_ratings[row["bucket"] % 3] for row in rows
    )

    report = sorted(queries.tune_forest(spark, sample_inputs).collect())
    assert [row[:3] for row in report] == [
        (depth, trees, len(rows)) for depth in (4, 8, 12) for trees in (6, 18)
    ]
    assert all(
        row.baseline == pytest.approx(baseline) and row.accuracy > baseline
        for row in report
    )
    assert [row for row in report if row.best] == [
        max(report, key=lambda row: row.accuracy)
    ]


def test_backtest(spark, large_inputs):
    rows = [row for row in run_sql(LABELLED, large_inputs) if row["complete"]]
    report = sorted(queries.backtest_by_year(spark, large_inputs).collect())
    assert [fold.title_year for fold in report] == sorted(
        {row["title_year"] for row in rows}
    )[-3:]
    for fold in report:
        training = [row for row in rows if row["title_year"] < fold.title_year]
        hits = [
            row["rating"] == get_most_common_rating(training)
            for row in rows
            if row["title_year"] == fold.title_year
        ]
        assert (fold.training_rows, fold.test_rows, fold.baseline) == (
            len(training),
            len(hits),
            pytest.approx(fmean(hits)),
        )
        assert fold.accuracy > fold.baseline


def test_every_scorable_movie_has_predicted_rating(stored_stars, sample_inputs):
    assert set(stored_stars) == {
        row["movie_title"] for row in run_sql(sql.SCORING_FEATURES, sample_inputs)
    }
    assert 1 < len(set(stored_stars.values())) and set(stored_stars.values()) <= {
        1,
        2,
        3,
        4,
        5,
    }


def test_saved_forest_scores_without_training_data(
    spark, sample_inputs, stored_stars, tmp_path
):
    scores = collect_rows(
        scoring.score_with_saved_forest(spark, sample_inputs, str(tmp_path))
    )
    only_upcoming = {"upcoming_movies": f"{sample_inputs}/upcoming_movies.parquet"}
    assert_same_rows(
        scoring.score_with_saved_forest(spark, only_upcoming, str(tmp_path)),
        scores,
        tolerance=0,
    )

    probabilities_by_title = defaultdict(dict)
    for row in scores:
        probabilities_by_title[row["movie_title"]][row["rating"]] = row["probability"]
    assert sorted(
        (row["movie_title"], row["rating"]) for row in scores if row["chosen"]
    ) == sorted(stored_stars.items())
    for title, probabilities in probabilities_by_title.items():
        assert sum(probabilities.values()) == pytest.approx(1)
        assert probabilities[stored_stars[title]] == max(probabilities.values())


def test_feature_contributions_sum_to_expected_rating(
    spark, sample_inputs, stored_stars
):
    scored_df = scoring.score_with_saved_forest(spark, sample_inputs)
    expected = dict(
        scored_df.groupBy("movie_title")
        .agg(F.sum(col("rating") * col("probability")))
        .collect()
    )
    total_contributions = Counter()
    abs_contributions = Counter()
    explanations = queries.explain_predictions(spark, sample_inputs).collect()
    for row in explanations:
        total_contributions[row.movie_title] += row.contribution
        abs_contributions[row.feature] += abs(row.contribution)
    assert len(explanations) == len(FEATURES) * len(expected)
    assert all(
        abs_contributions["budget"] > abs_contributions[feature]
        for feature in CATEGORY_FEATURES[:3]
    )
    for row in explanations:
        assert row.rating == stored_stars[row.movie_title]
        assert row.base_rating + total_contributions[row.movie_title] == pytest.approx(
            row.expected_rating
        )
        assert row.expected_rating == pytest.approx(expected[row.movie_title])
